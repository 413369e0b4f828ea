"""Stored tables: partitioned Parquet writes, versions with one switch, and typed reads.

A versioned table keeps every version in a folder of its own. Creating one small
file makes a version the current one, so a stop at any point leaves either the old
table or the new one, and a reader never meets half of each.

Paths are always arguments. The storage root for jobs that keep state comes
from the session's ``spark.checkpoint.dir``, the shared folder a cluster names
for lineage cuts and job state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION, SWITCHES = "version-", "_current"


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which the driver and all executors reach.

    A session that names none, as in local tests, gets a temporary one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{shared_folder(spark)}/demand_mart/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, for several steps that read it; the rows are stored in a fresh folder."""
    path = f"{new_workspace(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or (code is None and "Path does not exist" in str(err))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, so codes keep leading zeros."""
    return spark.read.schema(schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table; a missing table is an empty frame, other errors fail."""
    try:
        df = read_table(spark, path, schema)
        df.schema  # resolves the path now, so a missing table is caught here
        return df
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_frame(spark, schema)
        raise


def write_partitions(df: DataFrame, path: str, by, dealt: bool = False) -> None:
    """Replace the partitions present in ``df`` and keep all others.

    The rebalance hint lets adaptive execution split a hot partition into
    several files instead of one huge task. Rows that are already ``dealt`` to
    tasks by partition are written where they are.
    """
    ((df if dealt else df.hint("rebalance", *by)).write.partitionBy(*by)
       .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the versions that were made current, the latest last."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{SWITCHES}")
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Store ``df`` as the new version of a table that it may itself read.

    The rows are written to a folder that no reader knows. The file created
    last carries that folder's name, and its existence alone is the switch,
    which needs no rename and so works on object stores too. Frames read
    before go on with their version. Assumes one writer at a time.
    """
    versions = _versions(spark, path)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    name = f"{VERSION}{number:010d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path.rstrip('/')}/{name}")
    fs, switch = _fs(spark, f"{path.rstrip('/')}/{SWITCHES}/{name}")
    fs.create(switch, False).close()


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a versioned table has a current version."""
    return bool(_versions(spark, path))


def read_current(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The current version of a table; one that was never stored is empty."""
    versions = _versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{versions[-1]}")


def old_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier versions. They can be deleted once no running job reads them; the library keeps them."""
    return [f"{path.rstrip('/')}/{name}" for name in _versions(spark, path)[:-1]]
