"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table `name` of the folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Names like the given ones that no column of `df` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def map_rows(df: DataFrame, schema: str, rows: Callable[[Iterator[dict]], Iterable[tuple]]) -> DataFrame:
    """Run `rows` once per partition, on dictionaries; its tuples become rows of `schema`.

    Both sides pass in Arrow batches, and a batch of results is sent as soon as it holds
    enough rows, so a partition is never held whole.
    """
    wanted = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one_by_one() -> Iterator[dict]:
            for batch in batches:
                for start in range(0, batch.num_rows, 512):
                    yield from batch.slice(start, 512).to_pylist()

        def packed(out: list[tuple]) -> pa.RecordBatch:
            columns = zip(*out, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
            )

        out: list[tuple] = []
        for row in rows(one_by_one()):
            out.append(row)
            if len(out) == 4096:
                yield packed(out)
                out = []
        if out:
            yield packed(out)

    return df.mapInArrow(run, wanted)


def shared_folder(spark: SparkSession) -> str:
    """The folder of checkpoints, which the driver and all executors reach.

    A session without one, as in tests, gets one of its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared folder, so that a lost executor loses none of it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """`df` computed once, written as Parquet to the shared folder, and read from there.

    Takes less room than `stored`, and tells Spark the size, so that short tables are read in few parts.
    """
    folder = f"{shared_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def same_text(doc_id: str, text_hash: str) -> Column:
    """Joins rows of one text, also where ids are null or repeated."""
    return F.col("doc_id").eqNullSafe(F.col(doc_id)) & F.col("text_hash").eqNullSafe(F.col(text_hash))
