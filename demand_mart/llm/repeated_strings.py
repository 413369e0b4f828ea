"""Remove long strings that occur more than once in a text collection, with longest-previous-factor arrays.

The longest previous factor of a position is the longest string that starts there and also
earlier. In suffix order, the nearest smaller positions before and after it give that match,
and the nearest larger ones give a match that comes later. Only strings of a set length count,
so suffixes are ordered by so many bytes. Those that agree in them stand together, by
position, and their direct neighbours are the previous and the next match.

No task could order all suffixes of a large collection. Each string of that length is
therefore assigned to its anchor, the short passage in it with the least hash. Equal strings
have equal anchors. Only where an anchor occurs again are suffixes compared, anchor by anchor.
Stretches that are equal as a whole are compared by hash and take part once. If an anchor has
too many different stretches for one task, its strings are matched by digest in a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.llm.common import map_rows, same_text, stored, table
from demand_mart.llm.words import BYTE_VALUES, TermSet

LENGTH = 400
#: Different stretches of one anchor that a task compares, and starts of strings in a stretch.
STRETCHES, STARTS = 1_000, 1_024
#: Bytes of stretches whose suffixes are ordered together, as far as whole anchors allow.
TOGETHER = 1 << 18
#: The bits that select what a pass over the texts sends on; others that pass are joined away.
SELECTED = 1 << 27

BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(2 * n, base & (1 << 64) - 1, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each `width` consecutive bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power("up", BASE, len(data)), out=sums[1:])
    out = (sums[width:] - sums[:-width]) * _power("down", pow(BASE, -1, 1 << 64), len(data) - width + 1)
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(32)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the stretches of strings with one anchor start, their anchors, and whether each stretch holds its anchor more than once.

    The last start closes the last stretch. Only a stretch that holds its anchor again can hold equal strings.
    """
    if len(data) < length:
        return np.zeros(1, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    width = min(64, length // 2)
    hashes = rolling_hashes(np.frombuffer(data, np.uint8), width)
    span = length - width + 1
    least = sliding_minimum(hashes, span)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]])
    sizes = np.diff(starts)
    if sizes.max() > STARTS:
        starts = np.concatenate([*(np.arange(a, b, STARTS) for a, b in zip(starts, starts[1:], strict=False)), starts[-1:]])
    found = least[starts[:-1]]
    kinds, own = np.unique(found, return_inverse=True)
    ends = np.zeros(1 << 16, bool)
    ends[kinds & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(ends[hashes & np.uint64(0xFFFF)])  # all anchors, and a few others
    kind = np.minimum(np.searchsorted(kinds, hashes[at]), len(kinds) - 1)
    anchor = kinds[kind] == hashes[at]
    # Places of each anchor in order, one anchor after the other.
    places = np.sort(kind[anchor] * len(data) + at[anchor])
    first, last = own * len(data) + starts[:-1], own * len(data) + starts[1:] + span - 1
    return starts, found.view(np.int64), np.searchsorted(places, last) - np.searchsorted(places, first) > 1


def previous_and_next(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the starts of all strings of `length` bytes in `pieces`, in order: the piece, and whether an equal one starts before or after it."""
    text = np.frombuffer(b"".join(pieces) + bytes(length + 8), np.uint8).astype(np.uint64)
    n = len(text) - length - 8
    rank = np.zeros(n, np.uint64)
    size = min(8, length)
    for i in range(size):
        rank = rank << np.uint64(8) | text[i : i + n]
    sizes = np.asarray([len(p) for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), sizes - length + 1)
    starts = np.arange(len(owner)) + (owner * (length - 1))
    parts = 3 if n < 1 << 21 else 2  # so many ranks fit into 64 bits
    while size < length:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        bits, longer = np.uint64(64 // parts), min(size * parts, length)
        # The last one ends where the longer string does, and overlaps the one before if need be.
        steps = [min(i * size, longer - size) for i in range(1, parts)]
        places = np.arange(n) if longer < length else starts
        padded = np.concatenate([rank, np.zeros(longer, np.uint64)])
        rank = padded[places]
        for step in steps:
            rank = rank << bits | padded[places + step]
        size = longer
    if length <= 8:
        rank = rank[starts]
    order = np.argsort(rank, kind="stable")  # suffix order; equal ones by position
    equal = rank[order[1:]] == rank[order[:-1]]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]] = equal
    later[order[:-1]] = equal
    return owner, earlier, later


def runs(marked: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Every occurrence of a stretch whose anchor occurs again: anchor, content, n starts, doc_id, text_hash, at, near."""

    def all_anchors(texts: Iterator[dict]) -> Iterator[tuple]:
        for row in texts:
            _, found, near = anchors((row["text"] or "").encode(), length)
            yield from zip(found.tolist(), (1 + near).tolist(), strict=True)

    counted = map_rows(docs.select("text"), "term long, n long", all_anchors).groupBy("term").agg(F.sum("n").alias("n"))
    again = docs.sparkSession.sparkContext.broadcast(TermSet(counted.filter("n > 1").select("term"), SELECTED))

    def stretches(texts: Iterator[dict]) -> Iterator[tuple]:
        for row in texts:
            data = (row["text"] or "").encode()
            starts, found, near = anchors(data, length)
            for i in np.flatnonzero(again.value.has(found)).tolist():
                a, b = int(starts[i]), int(starts[i + 1])
                yield int(found[i]), xxhash.xxh3_64_intdigest(data[a : b - 1 + length]) - (1 << 63), b - a, row["doc_id"], row["text_hash"], a, bool(near[i])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(map_rows(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"),
        f"anchor long, content long, n int, doc_id {kind}, text_hash long, at int, near boolean", stretches,
    ))


def with_bytes(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """`wanted`, stretches at (doc_id, text_hash, at), with their bytes. The texts aren't moved for it."""
    term = F.col("content").bitwiseXOR(F.col("text_hash"))
    chosen = docs.sparkSession.sparkContext.broadcast(TermSet(wanted.select(term.alias("term")).distinct(), SELECTED))

    def cut(texts: Iterator[dict]) -> Iterator[tuple]:
        for row in texts:
            data = (row["text"] or "").encode()
            starts = anchors(data, length)[0].tolist()
            stretches = [data[a : b - 1 + length] for a, b in zip(starts, starts[1:], strict=False)]
            contents = np.asarray([xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in stretches], np.int64)
            for i in np.flatnonzero(chosen.value.has(contents ^ row["text_hash"])).tolist():
                yield row["doc_id"], row["text_hash"], starts[i], stretches[i]

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = map_rows(texts, f"in_doc {kind}, in_text long, from int, bytes binary", cut)
    return wanted.join(found, same_text("in_doc", "in_text") & (F.col("at") == F.col("from"))).dropDuplicates(["anchor", "content"])


def match_in_tasks(stretches: DataFrame, length: int) -> DataFrame:
    """(anchor, content, first, last, earlier) for runs of strings with an equal one elsewhere; anchors stay whole."""

    def rows(some: Iterator[dict]) -> Iterator[tuple]:
        def matched(held: list[dict]) -> Iterator[tuple]:
            held.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text_hash"], r["at"]))
            owner, *found = previous_and_next([bytes(r["bytes"]) for r in held], length)
            cuts = np.searchsorted(owner, np.arange(len(held) + 1))
            for row, a, b in zip(held, cuts, cuts[1:], strict=False):
                for earlier, marked in ((True, found[0]), (False, found[0] | found[1])):
                    yield from ((row["anchor"], row["content"], x, y, earlier) for x, y in runs(marked[a:b]))

        held, size = [], 0
        for _, group in groupby(some, lambda r: r["anchor"]):
            held += group
            size = sum(len(r["bytes"]) for r in held)
            if size > TOGETHER:
                yield from matched(held)
                held = []
        if held:
            yield from matched(held)

    by_anchor = stretches.repartition("anchor").sortWithinPartitions("anchor")
    return map_rows(by_anchor, "anchor long, content long, first int, last int, earlier boolean", rows)


def match_by_digest(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors with any number of stretches: equal strings meet by digest, and only their number and the first one do."""

    def rows(some: Iterator[dict]) -> Iterator[tuple]:
        for r in some:
            data = bytes(r["bytes"])
            for i in range(len(data) - length + 1):
                digest = xxhash.xxh3_128_intdigest(data[i : i + length])
                yield r["anchor"], r["content"], r["doc_id"], r["text_hash"], r["at"] + i, i, (digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63)

    kind = stretches.schema["doc_id"].dataType.simpleString()
    strings = map_rows(stretches, f"anchor long, content long, doc_id {kind}, text_hash long, at int, i int, high long, low long", rows)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "at")
    equal = strings.groupBy(F.col("high").alias("h"), F.col("low").alias("l")).agg(F.count("*").alias("n"), F.min(place).alias("first_place")).filter("n > 1")
    found = strings.join(equal, (F.col("high") == F.col("h")) & (F.col("low") == F.col("l")))
    kinds = F.explode(F.when(place == F.col("first_place"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
    return found.select("anchor", "content", F.col("i").alias("first"), (F.col("i") + 1).alias("last"), kinds.alias("earlier"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """(doc_id, text_hash, spans): the bytes inside strings of `length` bytes that also start earlier, or elsewhere."""
    occurrences = repeated_stretches(docs, length)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "at")
    contents = occurrences.groupBy("anchor", "content", "n").agg(
        F.count("*").alias("copies"), F.min(place).alias("original"), F.max("near").alias("near")
    )
    crowds = contents.groupBy("anchor").agg(F.count("*").alias("crowd"), F.max("near").alias("any_near")).filter("crowd > 1 OR any_near")
    contents = stored(contents.join(crowds, "anchor", "left"))
    compared = contents.filter("crowd IS NOT NULL").select("anchor", "content", "crowd", "original.doc_id", "original.text_hash", "original.at")
    compared = stored(with_bytes(docs, compared, length))
    matches = match_in_tasks(compared.filter(F.col("crowd") <= STRETCHES), length).union(
        match_by_digest(compared.filter(F.col("crowd") > STRETCHES), length)
    )
    spans = F.array_sort(F.collect_list(F.struct("first", "last")))
    matches = matches.filter(F.col("earlier") == keep_first).groupBy("anchor", "content").agg(spans.alias("matched"))
    # Strings that start side by side were matched one by one; they leave as one run.
    matches = matches.withColumn("matched", F.expr("""
        zip_with(
            filter(matched, (m, i) -> i = 0 OR get(matched, i - 1).last < m.first),
            filter(matched, (m, i) -> i = size(matched) - 1 OR get(matched, i + 1).first > m.last),
            (a, b) -> named_struct('first', a.first, 'last', b.last))
    """))
    known = contents.join(matches, ["anchor", "content"], "left").filter("copies > 1 OR matched IS NOT NULL")
    known = known.select(F.col("anchor").alias("a"), F.col("content").alias("c"), "copies", "original", "matched")
    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("n").alias("last")))
    copied = (F.col("copies") > 1) & ~(F.lit(keep_first) & (place == F.col("original")))
    found = occurrences.join(known, (F.col("anchor") == F.col("a")) & (F.col("content") == F.col("c"))).select(
        "doc_id", "text_hash", "at", F.explode(F.when(copied, whole).otherwise(F.col("matched"))).alias("m")
    )
    span = F.struct((F.col("at") + F.col("m.first")).alias("start"), (F.col("at") + F.col("m.last") - 1 + length).alias("end"))
    return found.groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("spans"))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, with_text: bool = False) -> DataFrame:
    """Per row of `docs`: doc_id, bytes, removed bytes, removed runs, and the digest of the bytes that stay.

    A byte goes if it lies in a string of `length` bytes that also starts earlier, in the order
    of doc_id and position; without `keep_first`, also if that string only starts later. What
    stays is added on request (`kept`, binary). A null text counts as empty. Every row gives a
    row. Rows that repeat an id and its text are one text found twice: with `keep_first`, each
    keeps what it holds first.
    """
    spans = repeated_spans(docs, length, keep_first).withColumnsRenamed({"doc_id": "in_doc", "text_hash": "in_text"})
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(spans, same_text("in_doc", "in_text"), "left")

    def rows(some: Iterator[dict]) -> Iterator[tuple]:
        for row in some:
            data, kept, at, n = (row["text"] or "").encode(), [], 0, 0
            for span in sorted(row["spans"] or (), key=lambda s: s["start"]):
                if span["start"] > at or not n:
                    kept.append(data[at : span["start"]])
                    n += 1
                at = max(at, span["end"])
            kept = b"".join([*kept, data[at:]])
            yield row["doc_id"], len(data), len(data) - len(kept), n, hashlib.sha256(kept).hexdigest(), *([kept] if with_text else [])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return map_rows(texts.select("doc_id", "text", "spans"), schema, rows)


def document_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """All documents without any string of 400 bytes that the collection holds twice."""
    return remove_repeated_strings(table(spark, root, "documents"), keep_first=False)
