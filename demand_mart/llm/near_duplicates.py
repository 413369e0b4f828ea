"""Group texts that are nearly the same, by weighted MinHash over their shingles.

A shingle is five consecutive words. It weighs as much as it is frequent in its text and rare
in the collection. Improved consistent weighted sampling picks shingles of a text such that
two texts share a pick with a probability equal to their weighted Jaccard similarity. Texts
that share all picks of a band are candidates, and their similarity is then computed in full.
Texts also are similar if they share enough shingles without weights, so that neither the size of
a group nor that of the collection decides. Copies of a text count once.

The most central text of a bucket meets all others first, which joins most of a group. Then all
candidates that are still in different classes are compared, in blocks of bounded size. Within a
block, only texts that share one of their rarest shingles can be similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.llm.common import fresh, map_rows, table, written
from demand_mart.llm.components import connected_components
from demand_mart.llm.words import TermSet, word_hashes

SHINGLE, SIMILAR = 5, 0.8
BANDS, ROWS = 12, 3
#: Texts of a bucket that are compared in one go; a larger bucket is split, and each of its blocks meets the others.
BLOCK = 256
#: A shingle counts as common from this share of texts on, and weighs less the more common it is.
COMMON = 1e-3
#: Shingles are first counted in cells that many of them share, and the cells are sent in parts.
CELLS, CELL_PART = 1 << 21, 1 << 14
#: The random variables of the sampling come from a pool; a shingle's hash picks its own.
POOL = 1 << 16
_random = np.random.default_rng(9)
R = _random.gamma(2, 1, (POOL, BANDS * ROWS)).astype(np.float32)
LOG_C = np.log(_random.gamma(2, 1, (POOL, BANDS * ROWS))).astype(np.float32)
BETA = _random.random((POOL, BANDS * ROWS), np.float32)
#: What sampling minimises, for shingles of weight one.
PLAIN = LOG_C + R * (BETA - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of a text as ascending numbers, and how often each occurs. A shorter text is one shingle."""
    words = word_hashes(text).view(np.uint64)
    if not len(words):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    size = min(SHINGLE, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ words[i : i + len(out)]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out, return_counts=True)


def crowded_cells(texts: DataFrame, least: float) -> np.ndarray:
    """Whether at least `least` shingles of `texts` fall into each of CELLS cells.

    A shingle in that many texts always is in such a cell, however the texts are split.
    """

    def rows(some: Iterator[dict]) -> Iterator[tuple]:
        held = np.zeros(CELLS, np.uint32)
        for row in some:
            np.add.at(held, cell(shingles(row["text"])[0]), 1)
        yield from ((i, part.tobytes()) for i, part in enumerate(held.reshape(-1, CELL_PART)) if part.any())

    def summed(parts: Iterator[dict]) -> Iterator[tuple]:
        sums: dict[int, np.ndarray] = {}
        for row in parts:
            sums[row["part"]] = sums.get(row["part"], 0) + np.frombuffer(row["held"], np.uint32).astype(np.int64)
        yield from ((i, np.packbits(n >= least).tobytes()) for i, n in sums.items())

    out = np.zeros((CELLS // CELL_PART, CELL_PART), bool)
    held = map_rows(texts.select("text"), "part int, held binary", rows).repartition("part")
    for row in map_rows(held, "part int, bits binary", summed).collect():  # CELLS bits at most
        out[row.part] = np.unpackbits(np.frombuffer(row.bits, np.uint8))
    return out.ravel()


def cell(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64(CELLS - 1)).astype(np.int64)


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles in at least a COMMON share of `texts`, and their weights; all others weigh one.

    Those in crowded cells are counted exactly. There are no more common ones than shingles in 1 / COMMON texts.
    """
    total = texts.count()
    least = max(2, COMMON * total)
    crowded = texts.sparkSession.sparkContext.broadcast(crowded_cells(texts, least))

    def rows(some: Iterator[dict]) -> Iterator[tuple]:
        held, size = [], 0

        def counted() -> Iterator[tuple]:
            if held:
                kinds, times = np.unique(np.concatenate(held), return_counts=True)
                yield from zip(kinds.view(np.int64).tolist(), times.tolist(), strict=True)

        for row in some:
            found = shingles(row["text"])[0]
            held.append(found[crowded.value[cell(found)]])
            size += len(held[-1])
            if size > 4_000_000:
                yield from counted()
                held, size = [], 0
        yield from counted()

    counts = map_rows(texts.select("text"), "shingle long, n long", rows).groupBy("shingle").agg(F.sum("n").alias("n"))
    shingle, n = (c.to_numpy() for c in counts.filter(F.col("n") >= least).toArrow().columns)
    return shingle.view(np.uint64), np.log(total / n) / np.log(1 / COMMON)


class Sampler:
    """Weighs the shingles of texts, picks from them, and compares them."""

    def __init__(self, common: tuple[np.ndarray, np.ndarray]) -> None:
        found, weights = common
        order = np.argsort(found)
        self.common, self.weights = found[order], np.maximum(weights[order], 0.05)

    def weighted(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found, times = shingles(text)
        weights = times.astype(np.float64)
        if len(self.common) and len(found):
            at = np.minimum(np.searchsorted(self.common, found), len(self.common) - 1)
            weights = np.where(self.common[at] == found, weights * self.weights[at], weights)
        return found, weights

    def bands(self, text: str | None) -> set[int]:
        """Numbers for the bands of picks, with weights and without; a text without words has none."""
        found, weights = self.weighted(text)
        if not len(found):
            return set()
        pool = (found >> np.uint64(20)).astype(np.int64) & (POOL - 1)
        value, level = PLAIN[pool], np.zeros((1, BANDS * ROWS))
        out = self.joined(found, np.argmin(value, axis=0), level[0])
        if odd := np.flatnonzero(weights != 1).tolist():
            level = np.zeros(value.shape)
            log, own = np.log(weights[odd])[:, None], pool[odd]
            level[odd] = np.floor(log / R[own] + BETA[own])
            value[odd] = LOG_C[own] - R[own] * (level[odd] - BETA[own] + 1)
            pick = np.argmin(value, axis=0)
            out |= self.joined(found, pick, level[pick, np.arange(len(pick))])
        return out

    @staticmethod
    def joined(found: np.ndarray, pick: np.ndarray, level: np.ndarray) -> set[int]:
        """One number for the picks of each band."""
        picks = (found[pick] ^ level.astype(np.int64).view(np.uint64) * MIX).reshape(BANDS, ROWS)
        out = np.arange(1, BANDS + 1, dtype=np.uint64)
        for i in range(ROWS):
            out = (out ^ picks[:, i]) * MIX
            out ^= out >> np.uint64(31)
        return set(out.view(np.int64).tolist())

    def packed(self, text: str | None) -> bytes:
        """The shingles by half of their hash, then places and weights of those that don't weigh one, and their number.

        Shingles of a long text that agree in that half count as one, with the weight of both.
        """
        found, weights = self.weighted(text)
        found, first = np.unique((found >> np.uint64(32)).astype(np.uint32), return_index=True)
        weights = np.add.reduceat(weights, first) if len(first) else weights
        odd = np.flatnonzero(weights != 1).astype(np.uint32)
        parts = found, odd, weights[odd].astype(np.float32), np.uint32([len(odd)])
        return b"".join(p.tobytes() for p in parts)


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(data, np.uint32)
    odd = int(numbers[-1])
    found = numbers[: len(numbers) - 1 - 2 * odd]
    weights = np.ones(len(found))
    weights[numbers[len(found) : len(found) + odd]] = numbers[len(found) + odd : -1].view(np.float32)
    return found, weights


def similarity(a: bytes, b: bytes) -> float:
    """The Jaccard similarity of two packed texts, with weights or without, whichever is higher."""
    (x, v), (y, w) = unpacked(a), unpacked(b)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = float(np.minimum(v[i], w[j]).sum())
    plain = len(i) / max(len(x) + len(y) - len(i), 1)
    return max(plain, shared / max(float(v.sum() + w.sum()) - shared, 1e-9))


def similar_pairs(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    """Those of `pairs` (a, b) that are similar enough; `packed` has each text's shingles."""
    names = pairs.selectExpr("inline(array(struct(a AS term), struct(b AS term)))")
    wanted = pairs.sparkSession.sparkContext.broadcast(TermSet(names))

    def needed(some: Iterator[dict]) -> Iterator[tuple]:
        yield from ((r["text_key"], r["packed"]) for r in some if wanted.value.has(np.asarray([r["text_key"]]))[0])

    packed = map_rows(packed, "text_key long, packed binary", needed)
    texts = pairs.join(packed.toDF("a", "in_a"), "a").join(packed.toDF("b", "in_b"), "b")

    def rows(both: Iterator[dict]) -> Iterator[tuple]:
        yield from ((r["a"], r["b"]) for r in both if similarity(r["in_a"], r["in_b"]) >= SIMILAR)

    return map_rows(texts.select("a", "b", "in_a", "in_b"), "a long, b long", rows)


def links_in_block(texts: list[dict]) -> Iterator[tuple[int, int]]:
    """Links (a, b) that join all classes with similar texts here.

    `texts` have text_key, root, packed, and the part they belong to. If there are two parts, only texts of different parts meet.
    Shingles are ordered by how many of the texts hold them. Similar texts share one of the first, up
    to the place from which on too little would be left to share.
    """
    lists = [unpacked(t["packed"]) for t in texts]
    _, own, times = np.unique(np.concatenate([found for found, _ in lists]), return_inverse=True, return_counts=True)
    roots, first_part, parted = [t["root"] for t in texts], texts[0]["part"], texts[0]["part"] != texts[-1]["part"]
    holders: dict[int, list[int]] = {}
    end = 0
    for j, (_, weights) in enumerate(lists):
        mine = own[end : end + len(weights)]
        end += len(weights)
        order = np.lexsort((mine, times[mine]))
        left = np.cumsum(weights[order][::-1])[::-1]
        needed = max(np.count_nonzero(left >= (SIMILAR - 1e-6) * left[0]), int((1 - SIMILAR) * len(mine) + 1e-6) + 1)
        rarest = mine[order[:needed]]
        rarest = rarest[times[rarest] > 1].tolist()
        if not parted or texts[j]["part"] != first_part:
            for i in {i for shingle in rarest for i in holders.get(shingle, ())}:
                if roots[i] != roots[j] and similarity(texts[i]["packed"], texts[j]["packed"]) >= SIMILAR:
                    yield texts[i]["text_key"], texts[j]["text_key"]
                    gone, stays = roots[j], roots[i]
                    roots = [stays if r == gone else r for r in roots]
        if not parted or texts[j]["part"] == first_part:
            for shingle in rarest:
                holders.setdefault(shingle, []).append(j)


def links_between(classes: DataFrame, buckets: DataFrame, packed: DataFrame) -> DataFrame:
    """Links (a, b) between all classes that have similar texts in a common bucket.

    The largest class of a bucket is put into parts of its own, which meet the parts of the rest but not each other.
    """
    members = written(
        buckets.select("bucket", "text_key").join(classes.toDF("text_key", "root"), "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    )
    sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("kinds")
    )
    small = F.col("n") <= BLOCK
    rest = F.when(small, 1).otherwise(F.ceil((F.col("n") - F.col("largest.n")) / BLOCK)).cast("long")
    large = F.when(small, 0).otherwise(F.ceil(F.col("largest.n") / BLOCK)).cast("long")
    split = sizes.filter("kinds > 1").select("bucket", F.col("largest.root").alias("most"), rest.alias("rest"), large.alias("large"))
    placed = members.join(split, "bucket").withColumn("lot", F.xxhash64("text_key", "bucket")).withColumn(
        "part", F.expr("IF(root = most AND large > 0, rest + pmod(lot, large), pmod(lot, rest))")
    )
    met = placed.select("bucket", "text_key", "root", "part", F.explode(F.expr("sequence(0L, IF(part < rest, rest + large, rest) - 1)")).alias("other"))
    met = met.select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "text_key", "root")
    block = ["bucket", "low", "high"]
    blocks = met.join(packed, "text_key").repartition(*block).sortWithinPartitions(*block, "part")

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        for _, some in groupby(texts, lambda t: (t["bucket"], t["low"], t["high"])):
            yield from links_in_block(list(some))

    return map_rows(blocks, "a long, b long", rows)


def text_key(text: str = "text") -> Column:
    """Names a text by a 64-bit hash of its content; null counts as empty.

    Among a billion texts, two different ones share a name with a probability of three in a hundred.
    """
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(text_key, root) of all texts that are similar to another; texts of one class have the same root."""
    spark = docs.sparkSession
    texts = written(docs.select(text_key().alias("text_key"), "text").dropDuplicates(["text_key"]))
    sampler = spark.sparkContext.broadcast(Sampler(common_shingles(texts)))  # bounded, see common_shingles

    def banded(some: Iterator[dict]) -> Iterator[tuple]:
        yield from ((r["text_key"], band) for r in some for band in sampler.value.bands(r["text"]))

    found = written(map_rows(texts, "text_key long, bucket long", banded))
    shared = found.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = found.join(shared, "bucket")
    # The text that the others of a group were copied from shares a bucket with more of them than they do with each other.
    central = buckets.groupBy("text_key").agg(F.sum("n").alias("company"))
    buckets = written(buckets.join(central, "text_key").select("bucket", "text_key", "company"))
    wanted = spark.sparkContext.broadcast(TermSet(buckets.select(F.col("text_key").alias("term")).distinct()))

    def packed_texts(some: Iterator[dict]) -> Iterator[tuple]:
        for r in some:
            if wanted.value.has(np.asarray([r["text_key"]]))[0]:
                yield r["text_key"], sampler.value.packed(r["text"])

    packed = written(map_rows(texts, "text_key long, packed binary", packed_texts))

    # At first every text is a class of its own, and the most central one of a bucket meets all others.
    central = buckets.groupBy("bucket").agg(F.max(F.struct("company", "text_key"))["text_key"].alias("host"))
    pairs = central.join(buckets, "bucket").filter("host != text_key")
    pairs = pairs.select(F.greatest("host", "text_key").alias("a"), F.least("host", "text_key").alias("b")).distinct()
    classes = connected_components(similar_pairs(written(pairs), packed))
    new = written(links_between(classes, buckets, packed))
    return classes if new.isEmpty() else connected_components(classes.toDF("a", "b").union(new))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, the class of its text, its smallest doc_id, and the size of the class.

    Texts are in one class if a chain of similar texts joins them. Equal texts always are; null
    texts and texts without any character equal each other. A text that is like no other is a
    class of its own. Every row gives a row, also one with a null or repeated id.
    """
    keys = docs.select("doc_id", text_key().alias("text_key"))
    classes = near_duplicate_classes(docs).select(F.col("node").alias("text_key"), "root")
    members = written(keys.join(classes, "text_key", "left").select("doc_id", F.coalesce("root", "text_key").alias("root")))
    sizes = members.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return members.join(sizes, "root").select("doc_id", "group_id", "group_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all columns, of which only the first of each class stays.

    The first has the smallest doc_id; rows that repeat its id and text go as well.
    """
    key, root, first = fresh(docs, "text_key", "root", "first")
    classes = near_duplicate_classes(docs).select(F.col("node").alias(key), F.col("root").alias(root))
    rows = docs.groupBy("doc_id", text_key().alias(key)).agg(F.count("*").alias("n")).join(classes, key, "left")
    ranked = F.struct(F.col("doc_id").isNull(), "doc_id", key, "n")
    kept = written(rows.groupBy(F.coalesce(root, key)).agg(F.min(ranked).alias(first)))
    name = F.struct(f"{first}.doc_id", f"{first}.{key}").alias(first)
    here = F.struct("doc_id", text_key()).eqNullSafe(F.col(first))
    once = docs.join(kept.filter(F.col(first)["n"] == 1).select(name), here, "left_semi")
    again = docs.join(kept.filter(F.col(first)["n"] > 1).select(name), here, "left_semi")
    return once.union(again.dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near duplicates among all documents."""
    return group_near_duplicates(table(spark, root, "documents"))
