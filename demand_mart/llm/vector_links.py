"""Link vectors of one label that point almost the same way, with filters of random directions.

A filter is a direction; it holds all vectors that lean towards it. The directions are put together
from short codes, one for each part of a rotated vector. A vector therefore finds its filters
without looking at most directions: it lists all that it exceeds a threshold for, which follows
the direction that fits it best. Two vectors that point almost the same way share a filter.
Vectors that share one are compared in full precision, in blocks. Only numbers of links and one
link per vector leave a block, so a large group of near copies never becomes a list of pairs.
Equal vectors take part once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.llm.common import map_rows, table, written
from demand_mart.llm.components import connected_components
from demand_mart.llm.words import TermSet

SIMILAR = 0.98
#: So many directions per vector keep vectors that aren't alike apart, however many there are.
DIRECTIONS = 256
#: The most codes for one part of a vector. With more directions, vectors are cut into more parts.
CODES = 4096
#: How far below its best direction a filter may lie for a vector, in standard deviations. At 0.3, of
#: pairs with a cosine of 0.98 fewer than one in a thousand share no filter.
REACH = 0.3
#: Vectors that are compared in one go; a larger filter is split, and each of its parts meets the others.
BLOCK, ROWS = 4096, 256
MIX = np.uint64(0x9E3779B97F4A7C15)


class Directions:
    """Directions for vectors of any length, built from `parts` codes with `codes` values each."""

    def __init__(self, vectors: int) -> None:
        wanted = DIRECTIONS * max(vectors, 1)
        self.parts = max(2, math.ceil(math.log(wanted, CODES)))
        self.codes = max(8, math.ceil(wanted ** (1 / self.parts)))

    def filters(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The filters of each unit vector: row numbers, ascending, and filter numbers."""
        size = units.shape[1]
        turned = units.astype(np.float32) @ _rotation(size)
        row, gap, found = np.arange(len(units)), np.zeros(len(units), np.float32), np.zeros(len(units), np.uint64)
        cuts = np.linspace(0, size, self.parts + 1).astype(int)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a == b:
                continue
            fit = turned[:, a:b] @ _codebook(size, i, b - a, self.codes)
            below = fit.max(axis=1, keepdims=True) - fit
            in_row, code = np.nonzero(below <= REACH / math.sqrt(size))
            below = below[in_row, code]
            # Every direction so far goes on with every code that is near enough for the same vector.
            first = np.searchsorted(in_row, np.arange(len(units) + 1))
            times = np.diff(first)[row]
            old = np.repeat(np.arange(len(row)), times)
            new = np.arange(len(old)) - np.repeat(np.cumsum(times) - times, times) + first[row[old]]
            gap = gap[old] + below[new]
            near = gap <= REACH / math.sqrt(size)
            row, gap, found = row[old][near], gap[near], found[old][near] * np.uint64(self.codes) + code[new][near].astype(np.uint64)
        return row, found


@lru_cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0].astype(np.float32)


@lru_cache
def _codebook(size: int, part: int, width: int, codes: int) -> np.ndarray:
    """Random directions for one part of a vector, one per column. Their length is the part's share of it."""
    found = np.random.default_rng([size, part, codes]).normal(size=(width, codes))
    return (found / np.linalg.norm(found, axis=0) * math.sqrt(width / size)).astype(np.float32)


def unit_vectors(found: np.ndarray) -> np.ndarray:
    """The vectors at length one, in double precision. Squares of very large or small numbers stay in range."""
    found = found.astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def usable_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors, for the vectors of each length that have a direction."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten()
    starts = np.cumsum(lengths) - lengths
    numbers = values.fill_null(float("nan")).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == size)
        found = numbers[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(found).all(axis=1) & found.any(axis=1)
        if usable.any():
            yield rows[usable], found[usable]


def _named(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding, a number for the label, and a name of 128 bits for label and vector; without a label all are null."""
    known = F.col("label").isNotNull()
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("embedding") if single else F.col("embedding").cast("array<double>")).alias("embedding"),
        F.when(known, F.xxhash64("label")).alias("kind"),
        F.when(known, F.xxhash64("label", "embedding")).alias("high"), F.when(known, F.xxhash64("embedding", "label")).alias("low"),
    )


def _map_vectors(vectors: DataFrame, schema: str, rows) -> DataFrame:
    """Run `rows` on the columns of each batch of labelled vectors, and on row numbers and vectors of equal length."""
    wanted = vectors.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                for numbers, found in usable_vectors(part["embedding"]):
                    yield pa.RecordBatch.from_arrays(rows(part, numbers, found), names=wanted.names)

    return vectors.filter("kind IS NOT NULL AND vec_id IS NOT NULL").mapInArrow(run, wanted)


def members_of_filters(vectors: DataFrame) -> DataFrame:
    """(filter, kind, high, low, vector, shared, first, copies): what meets in each filter, equal vectors once.

    `shared` lists the vector's filters that others may share; filters of one vector are left out as far as they are known.
    """
    directions = Directions(vectors.count())

    def numbered(part: pa.RecordBatch, numbers: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, found = directions.filters(unit_vectors(own))
        kind = part["kind"].to_numpy(zero_copy_only=False)[numbers].view(np.uint64)
        found = (found ^ kind[row]) * MIX
        return row, (found ^ found >> np.uint64(32)).view(np.int64)

    def filters(part: pa.RecordBatch, numbers: np.ndarray, own: np.ndarray) -> list:
        return [pa.array(numbered(part, numbers, own)[1])]

    named = _named(vectors)
    held = _map_vectors(named.select("vec_id", "kind", "embedding"), "term long", filters).groupBy("term").count()
    size = 1 << min(30, max(20, math.ceil(math.log2(64 * max(vectors.count(), 1)))))  # 128 MB at most
    crowded = vectors.sparkSession.sparkContext.broadcast(TermSet(held.filter("count > 1").select("term"), size))

    def members(part: pa.RecordBatch, numbers: np.ndarray, own: np.ndarray) -> list:
        row, found = numbered(part, numbers, own)
        wanted = crowded.value.has(found)
        row, found = row[wanted], found[wanted]
        order = np.lexsort((found, row))
        row, found = row[order], found[order]
        ends = np.searchsorted(row, np.arange(len(own) + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
        data, at = pa.array([v.tobytes() for v in own], pa.binary()), pa.array(row)
        kind, high, low, vec_id = (part[c].take(pa.array(numbers[row])) for c in ("kind", "high", "low", "vec_id"))
        return [pa.array(found), kind, high, low, data.take(at), lists.take(at), vec_id]

    schema = "filter long, kind long, high long, low long, vector binary, shared array<long>, vec_id long"
    return _map_vectors(named, schema, members).groupBy("filter", "kind", "high", "low", "vector", "shared").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )


def links_in_block(some: list[dict], kind_of_number: type, similar: float) -> Iterator[tuple]:
    """(high, low, first, root, n) per vector with links here: the least `first` that they lead to, and the number of others.

    In a block of two parts, only vectors of different parts meet. A pair counts where it first shares a filter.
    """
    some.sort(key=lambda r: r["first"])
    units = unit_vectors(np.asarray([np.frombuffer(r["vector"], kind_of_number) for r in some]))
    kinds, parts, copies = (np.asarray([r[c] for r in some]) for c in ("kind", "part", "copies"))
    here, parted = some[0]["filter"], some[0]["one"] != some[0]["two"]
    earlier: dict[int, list[int]] = {}
    for i, r in enumerate(some):
        for other in r["shared"]:
            if other >= here:
                break
            earlier.setdefault(other, []).append(i)
    met = [np.asarray(x) for x in earlier.values() if len(x) > 1]
    root, n = np.arange(len(some)), np.zeros(len(some), np.int64)
    for start in range(0, len(some), ROWS):
        end = min(start + ROWS, len(some))
        alike = (units[start:end] @ units.T >= similar) & (kinds[start:end, None] == kinds)
        if parted:
            alike &= parts[start:end, None] != parts
        alike[np.arange(end - start), np.arange(start, end)] = False
        for i in np.flatnonzero(alike.any(axis=1)).tolist():
            joined = root[alike[i]]
            if (joined != root[start + i]).any():
                joined = np.unique(np.append(joined, root[start + i]))
                root[np.isin(root, joined)] = joined[0]
        for both in met:
            rows = both[(both >= start) & (both < end)]
            if len(rows):
                alike[np.ix_(rows - start, both)] = False
        n[start:end] = alike @ copies
    for i, r in enumerate(some):
        if n[i] or root[i] != i:
            yield r["high"], r["low"], r["first"], some[root[i]]["first"], int(n[i])


def link_vectors(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Vectors are linked if their labels are equal and the cosine of their angle, in double precision, is at least
    `similar`. n_links counts the other rows that are linked directly, component_id is the smallest vec_id that links
    lead to, and `kept` marks the row with that id. A vector that is null, zero or has null or infinite components, one
    without a label, and one without an id are linked with nothing. So are vectors of different lengths. Every row
    gives a row; rows with the same id are one member of a component.
    """
    members = written(members_of_filters(vectors))
    sizes = members.groupBy("filter").agg(F.count("*").alias("n")).filter("n > 1").select("filter", F.ceil(F.col("n") / BLOCK).alias("parts"))
    placed = members.join(sizes, "filter").withColumn("part", F.expr("pmod(high, parts)"))
    met = placed.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))).select(
        "filter", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
        "part", "kind", "high", "low", "vector", "shared", "first", "copies",
    )
    block = ["filter", "one", "two"]
    number = np.float32 if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else np.float64

    def rows(some: Iterator[dict]) -> Iterator[tuple]:
        for _, own in groupby(some, lambda r: (r["filter"], r["one"], r["two"])):
            for _, equal in groupby(sorted(own, key=lambda r: len(r["vector"])), lambda r: len(r["vector"])):
                yield from links_in_block(list(equal), number, similar)

    found = written(map_rows(
        met.repartition(*block).sortWithinPartitions(*block), "high long, low long, first long, root long, n long", rows
    ))
    roots = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b"))).toDF("first", "root")
    copies = members.filter("copies > 1").select("high", "low", "first", (F.col("copies") - 1).alias("n")).distinct()
    numbers = found.select("high", "low", "first", "n").unionByName(copies).groupBy("high", "low", "first").agg(F.sum("n").alias("n"))
    known = numbers.join(roots, "first", "left").select(
        F.col("high").alias("h"), F.col("low").alias("l"), "n", F.coalesce("root", "first").alias("root")
    )
    named = _named(vectors).select("vec_id", "high", "low")
    return named.join(known, (F.col("high") == F.col("h")) & (F.col("low") == F.col("l")) & F.col("vec_id").isNotNull(), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("root", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def document_vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Links among all vectors of the collection."""
    return link_vectors(table(spark, root, "embeddings"))
