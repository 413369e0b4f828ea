"""Compare the word use of sources within a language, over all words that are frequent enough.

A first pass counts in how many documents of its language each term occurs. The terms that stay are
dealt to shards, and each shard gets a minimal perfect hash: a small table that gives every term a
slot of its own, without gaps. A second pass looks terms up in the broadcast shards, checks them
against the stored ones, and adds to dense arrays, one per source and shard. Only arrays are
shuffled and summed, so a common term or a large source costs no more than others.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import nsmallest
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_mart.llm.common import map_rows, table, written

#: Runs of letters; all signs beyond ASCII count as letters.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
LEAST_DOCUMENTS = 30
SCALE, PRIOR = 1_000_000_000, 5
TOP = 50
#: Terms of a shard, on average, and terms that one broadcast may hold. A larger vocabulary takes several passes over the texts.
SHARD, BROADCAST = 2_048, 1 << 22
#: Different terms, or array cells, that a task keeps before it sends them on.
HELD = 1 << 20
#: Sources of one shard that are compared in one go.
BLOCK = 256
#: Moves that a bucket of a perfect hash tries at once.
TRIES = 256
MIX = 0x9E3779B97F4A7C15


def terms_of(text: str) -> list[bytes]:
    return TERM.findall(text.encode().lower())  # bytes only change from A to Z


class PerfectHash:
    """A slot for each of some different keys, from 0 on without gaps. Other keys have none."""

    def __init__(self, keys: list[bytes]) -> None:
        self.seed = 0
        while len(set(self._hashes(keys).tolist())) < len(keys):
            self.seed += 1
        hashes, n = self._hashes(keys), len(keys)
        self.moves = np.zeros(max(1, n // 4), np.uint64)
        buckets = hashes % np.uint64(len(self.moves))
        order, free = np.argsort(buckets, kind="stable"), np.ones(n, bool)
        groups = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1) if n else []
        slots = np.zeros(n, np.int64)
        # Full buckets first: each tries moves until all of its keys fall on free slots.
        for own in sorted(groups, key=len, reverse=True):
            move = 0
            while True:
                at = np.sort(self._slots(hashes[own], np.arange(move, move + TRIES, dtype=np.uint64)[:, None], n))
                fits = np.flatnonzero(free[at].all(axis=1) & (at[:, 1:] != at[:, :-1]).all(axis=1))
                if len(fits):
                    break
                move += TRIES
            self.moves[buckets[own[0]]] = move + fits[0]
            free[at[fits[0]]] = False
            slots[own] = self._slots(hashes[own], self.moves[buckets[own]], n)
        self.keys = [keys[i] for i in np.argsort(slots).tolist()]

    def _hashes(self, keys: list[bytes]) -> np.ndarray:
        return np.fromiter((xxhash.xxh3_64_intdigest(k, self.seed) for k in keys), np.uint64, len(keys))

    @staticmethod
    def _slots(hashes: np.ndarray, moves: np.ndarray, n: int) -> np.ndarray:
        mixed = (hashes ^ moves * np.uint64(MIX)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(n)).astype(np.int64)

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """The slot of each key, and -1 for those that aren't stored."""
        if not self.keys:
            return np.full(len(keys), -1)
        hashes = self._hashes(keys)
        at = self._slots(hashes, self.moves[hashes % np.uint64(len(self.moves))], len(self.keys))
        return np.asarray([s if self.keys[s] == k else -1 for s, k in zip(at.tolist(), keys, strict=True)], np.int64)


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(lang, term, n): in how many documents of the language each term occurs."""

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        held: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[tuple]:
            yield from ((lang, term, n) for lang, own in held.items() for term, n in own.items())
            held.clear()

        for row in texts:
            held[row["lang"]].update(set(terms_of(row["text"])))
            if sum(map(len, held.values())) > HELD:
                yield from counted()
        yield from counted()

    return map_rows(docs.select("lang", "text"), "lang string, term binary, n long", rows).groupBy("lang", "term").agg(F.sum("n").alias("n"))


def shard_of(term: bytes, shards: int) -> int:
    return xxhash.xxh3_64_intdigest(term, MIX) % shards


def vocabulary(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, shards, shard, terms): the terms in at least `least` documents of their language, dealt to shards."""
    kept = written(document_frequencies(docs).filter(F.col("n") >= least).select("lang", "term"))
    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))

    def rows(some: Iterator[dict]) -> Iterator[tuple]:
        yield from ((r["lang"], r["shards"], shard_of(r["term"], r["shards"]), r["term"]) for r in some)

    dealt = map_rows(kept.join(sizes, "lang"), "lang string, shards int, shard int, term binary", rows)
    return written(dealt.groupBy("lang", "shards", "shard").agg(F.sort_array(F.collect_list("term")).alias("terms")))  # SHARD terms, more or less


def dense_counts(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(lang, source, shard, counts): how often a source has each term of a shard, in the order of the shard's slots."""
    spark = docs.sparkSession

    def hashed(some: Iterator[dict]) -> Iterator[tuple]:
        for r in some:
            own = PerfectHash(r["terms"])
            yield r["lang"], r["shards"], r["shard"], own.keys, own.moves.tobytes(), own.seed

    shards = written(map_rows(vocab, "lang string, shards int, shard int, keys array<binary>, moves binary, seed int", hashed))
    passes = max(1, math.ceil((shards.agg(F.sum(F.size("keys"))).first()[0] or 0) / BROADCAST))
    found = None
    for turn in range(passes):
        tables: dict[str, dict[int, PerfectHash]] = defaultdict(dict)
        of_lang = {}
        for r in shards.filter(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == turn).toLocalIterator():
            own = PerfectHash.__new__(PerfectHash)
            own.keys, own.moves, own.seed = [bytes(k) for k in r["keys"]], np.frombuffer(r["moves"], np.uint64), r["seed"]
            tables[r["lang"]][r["shard"]] = own
            of_lang[r["lang"]] = r["shards"]
        known = spark.sparkContext.broadcast((dict(tables), of_lang))

        def recounted(texts: Iterator[dict], known=known) -> Iterator[tuple]:
            tables, of_lang = known.value
            held: dict[tuple, Counter] = defaultdict(Counter)
            arrays: dict[tuple, np.ndarray] = {}

            def added() -> None:
                for (lang, source), own in held.items():
                    parts: dict[int, list[bytes]] = defaultdict(list)
                    for term in own:
                        parts[shard_of(term, of_lang[lang])].append(term)
                    for shard, some in parts.items():
                        if hashing := tables[lang].get(shard):
                            slots = hashing.slots(some)
                            times = np.fromiter((own[t] for t in some), np.int64, len(some))
                            if (slots >= 0).any():
                                dense = arrays.setdefault((lang, source, shard), np.zeros(len(hashing.keys), np.int64))
                                dense[slots[slots >= 0]] += times[slots >= 0]
                held.clear()

            def sent() -> Iterator[tuple]:
                yield from ((*key, dense.tobytes()) for key, dense in arrays.items())
                arrays.clear()

            for row in texts:
                if row["lang"] in tables:
                    held[row["lang"], row["source"]].update(terms_of(row["text"]))
                    if sum(map(len, held.values())) > HELD:
                        added()
                        if sum(map(len, arrays.values())) > 4 * HELD:
                            yield from sent()
            added()
            yield from sent()

        some = map_rows(docs.select("lang", "source", "text"), "lang string, source string, shard int, counts binary", recounted)
        found = some if found is None else found.union(some)

    def summed(some: Iterator[dict]) -> Iterator[tuple]:
        for key, own in groupby(some, lambda r: (r["lang"], r["source"], r["shard"])):
            total = 0
            for r in own:
                total = total + np.frombuffer(r["counts"], np.int64)
            yield *key, total.tobytes(), int(total.sum())

    key = ["lang", "source", "shard"]
    counts = map_rows(found.repartition(*key).sortWithinPartitions(*key), "lang string, source string, shard int, counts binary, n long", summed)
    keys = shards.select("lang", "shard", "keys")
    return written(counts), keys


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * terms)), exact: three decimal digits at a time fit into 64 bits."""
    left, whole = counts + PRIOR, total + PRIOR * terms
    out = left // whole
    left = left % whole
    for _ in range(3):
        left = left * 1000
        out = out * 1000 + left // whole
        left = left % whole
    return out + 1


def compared_in_shard(some: list[dict], keys: list[bytes]) -> Iterator[tuple]:
    """(source, part, item, value) for the sources of one shard: distances to each other, and the first terms above the language's share."""
    lang = next(r for r in some if r["source"] is None)
    sources = [r for r in some if r["source"] is not None]
    terms = len(keys)

    def share(r: dict) -> np.ndarray:
        own = np.frombuffer(r["counts"], np.int64) if r["counts"] else np.zeros(terms, np.int64)
        return shares(own, r["total"], r["terms"])

    overall, found = share(lang), np.asarray([share(r) for r in sources]).reshape(-1, terms)
    parted = some[0]["one"] != some[0]["two"]
    for i, r in enumerate(sources):
        far = np.abs(found - found[i]).sum(axis=1).tolist()
        yield from (
            (r["source"], "pair", other["source"], d) for j, (other, d) in enumerate(zip(sources, far, strict=True))
            if i != j and (not parted or other["block"] != r["block"])
        )
        if r["block"] == r["one"] == r["two"] and r["counts"]:
            above = np.flatnonzero((np.frombuffer(r["counts"], np.int64) > 0) & (found[i] > overall))
            gaps = (found[i] - overall)[above].tolist()
            yield from ((r["source"], "term", t.decode(), -d) for d, t in nsmallest(TOP, ((-d, keys[k]) for d, k in zip(gaps, above.tolist(), strict=True))))


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """How far the sources of each language are from each other, and which terms set each source apart.

    Terms are runs of letters, with A to Z in lower case; those in at least `least` documents of their language count.
    A term's share in a source or a language is 1 + floor(10^9 * (count + 5) / (all counts + 5 * number of terms)).
    Part `pair` has a row for every other source of the language (item), with the sum of the differences in share over
    all terms. Part `term` has the first 50 terms that the source uses more than the language does, by difference.
    Rows are ranked from 1 within language, source and part. Null texts, languages and sources count as empty strings.
    Rows that repeat others count again. No rows give no rows; a language without frequent terms has distances of 0.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = written(docs.select("lang", "source").distinct())
    counts, keys = dense_counts(docs, vocabulary(docs, least))
    terms = keys.groupBy("lang").agg(F.sum(F.size("keys")).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    known = groups.join(totals, ["lang", "source"], "left").join(terms, "lang").join(blocks, "lang").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "terms", "blocks",
        F.expr("pmod(xxhash64(source), blocks)").alias("block"),
    )

    def of_language(some: Iterator[dict]) -> Iterator[tuple]:
        for key, own in groupby(some, lambda r: (r["lang"], r["shard"])):
            total = sum(np.frombuffer(r["counts"], np.int64) for r in own)
            yield *key, total.tobytes(), int(total.sum())

    by_shard = counts.select("lang", "shard", "counts").repartition("lang", "shard").sortWithinPartitions("lang", "shard")
    overall = written(map_rows(by_shard, "lang string, shard int, counts binary, n long", of_language))
    whole = overall.groupBy("lang").agg(F.sum("n").alias("total"))

    # Every source meets every shard, also those it has no terms of; sources in blocks, which meet each other.
    dealt = known.join(keys.select("lang", "shard"), "lang").join(counts.drop("n"), ["lang", "source", "shard"], "left")
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "lang", "shard", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "source", "block", "counts", "total", "terms",
    )
    pairs = dealt.select("lang", "shard", "one", "two", "terms").distinct()
    languages = pairs.join(overall.drop("n"), ["lang", "shard"]).join(whole, "lang").join(keys, ["lang", "shard"])
    met = dealt.withColumn("keys", F.lit(None).cast("array<binary>")).unionByName(languages, allowMissingColumns=True)
    order = ["lang", "shard", "one", "two"]

    def rows(some: Iterator[dict]) -> Iterator[tuple]:
        for key, own in groupby(some, lambda r: tuple(r[c] for c in order)):
            own = list(own)
            keys = next(r["keys"] for r in own if r["source"] is None)
            yield from ((key[0], *found) for found in compared_in_shard(own, keys))

    found = written(map_rows(met.repartition(*order).sortWithinPartitions(*order), "lang string, source string, part string, item string, value long", rows))
    distances = found.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    bare = groups.join(terms, "lang", "left_anti")
    others = bare.join(bare.select("lang", F.col("source").alias("item")), "lang").filter("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")
    )
    own = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    near = found.filter("part = 'term'").withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= TOP)
    return distances.union(others).withColumn("rank", F.row_number().over(own)).union(near)


def document_source_terms(spark: SparkSession, root: str) -> DataFrame:
    """The word use of all sources of all documents."""
    return compare_sources(table(spark, root, "documents"))
