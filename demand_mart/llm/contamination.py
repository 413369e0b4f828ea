"""Find passages of benchmark items in a text collection with a distributed positional index.

A passage is a window of consecutive words of an item. Words are counted over the collection,
and each window is looked up by its rarest word, or by its three rarest ones to find near passages
too. The index stores a posting of such a word where another rare word of the same window stands
near it: text, position and the words around. Shifted by the word's offset in the window, a posting
gives the place where the whole passage would have to be, and the words around tell whether it is
there, in full or only in part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.llm.common import fresh, map_rows, same_text, stored, table
from demand_mart.llm.words import TermSet, word_hashes

WINDOW = 10
#: A passage is near where this share of its words stands around its rarest word, in any order.
NEAR = 0.8
#: One of so many different words always stands in a near passage, which may lack two of ten.
LOOKED_UP = 3
#: Bits that say which two words belong together: 16 MB.
PAIR_BITS = 1 << 27


def passages(items: DataFrame) -> DataFrame:
    """(item_id, at, words) for each window of the items; an item with fewer words is one window."""

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        for row in texts:
            words = word_hashes(row["text"]).tolist()
            for at in range(max(1, len(words) - WINDOW + 1) if words else 0):
                yield row["item_id"], at, words[at : at + WINDOW]

    return map_rows(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"), "item_id string, at int, words array<long>", rows)


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n): how often each of `terms` occurs in `docs`, for those that do."""
    wanted = docs.sparkSession.sparkContext.broadcast(TermSet(terms))

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        held, size = [], 0

        def counted() -> Iterator[tuple]:
            if held:
                kinds, times = np.unique(np.concatenate(held), return_counts=True)
                yield from zip(kinds.tolist(), times.tolist(), strict=True)

        for row in texts:
            words = word_hashes(row["text"])
            held.append(words[wanted.value.has(words)])
            size += len(held[-1])
            if size > 4_000_000:
                yield from counted()
                held, size = [], 0
        yield from counted()

    return map_rows(docs.select("text"), "term long, n long", rows).groupBy("term").agg(F.sum("n").alias("n")).join(terms, "term", "left_semi")


def index_terms(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The postings of `pairs` (term, other), one row per text.

    A row has n_words, and the term, position and words around of each occurrence of a term
    that has one of its others less than a window away. A term without another (zero) is posted
    wherever it occurs. A few more postings pass, since pairs are looked up by bits of their hash.
    """
    context = docs.sparkSession.sparkContext
    wanted = context.broadcast(TermSet(pairs.select(F.explode(F.array("term", "other")).alias("term")).distinct()))
    together = context.broadcast(TermSet(pairs.select(F.col("term").bitwiseXOR(F.col("other")).alias("term")), PAIR_BITS))
    beside = WINDOW - 1

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        for row in texts:
            words = word_hashes(row["text"])
            places = np.flatnonzero(wanted.value.has(words))
            rare = words[places]
            paired = together.value.has(rare)
            for step in range(1, WINDOW):
                first = np.flatnonzero(places[step:] - places[:-step] < WINDOW)
                first = first[together.value.has(rare[first] ^ rare[first + step])]
                paired[first] = paired[first + step] = True
            places, padded = places[paired], np.pad(words, (beside, beside + 1))
            around = np.lib.stride_tricks.sliding_window_view(padded, 2 * beside + 1)[places]
            postings = zip(words[places].tolist(), places.tolist(), around.tolist(), strict=True)
            yield row["doc_id"], row["text_hash"], len(words), [{"term": t, "place": p, "around": a} for t, p, a in postings]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"),
        f"doc_id {kind}, text_hash long, n_words long, postings array<struct<term: long, place: int, around: array<long>>>",
        rows,
    )


def find_passages(docs: DataFrame, items: DataFrame, looked_up: int = LOOKED_UP) -> tuple[DataFrame, DataFrame]:
    """The index of `docs` for `items`, and the passages found with it. One word looked up is enough for exact passages.

    A match has doc_id, text_hash, item_id, the first word and the number of words, and says
    whether it is exact or only near.
    """
    windows = passages(items)
    terms = windows.select("item_id", "at", "words", F.posexplode("words").alias("offset", "term"))
    counts = term_counts(docs, terms.select("term").distinct())
    # A window with a word that the collection lacks can't occur in full, but still be near by the others.
    once = terms.groupBy("item_id", "at", "words", "term").agg(F.min("offset").alias("offset"))
    rarest = once.join(counts, "term").groupBy("item_id", "at", "words").agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("rarest"))
    # With at most two of ten words missing, two of the four rarest are there. A lone word has no other.
    others = F.slice("rarest", 1, looked_up + 1)["term"]
    wanted = stored(rarest.select("item_id", "words", others.alias("others"), F.explode(F.slice("rarest", 1, looked_up)).alias("r"))
                    .select("item_id", "words", "others", "r.term", "r.offset"))
    pairs = wanted.select("term", F.explode(F.when(F.size("others") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_remove("others", F.col("term")))).alias("other"))
    index = stored(index_terms(docs, pairs.select("term", "other").distinct()))
    places = index.select("doc_id", "text_hash", F.explode("postings").alias("p")).select("doc_id", "text_hash", "p.*")
    size = F.size("words")
    exact = F.slice("around", F.lit(WINDOW) - F.col("offset"), size) == F.col("words")
    near = F.size(F.array_intersect("words", "around")) >= NEAR * F.size(F.array_distinct("words"))
    found = places.join(wanted.drop("others"), "term").filter(exact | near).select(
        "doc_id", "text_hash", "item_id", (F.col("place") - F.col("offset")).alias("first"), size.alias("n"), exact.alias("exact")
    )
    return index, found


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, its words, those inside passages of items, and the items with such passages.

    Null texts and texts without words have none. Every row gives a row, also one with a null
    or repeated id. An item without an id is named by the empty string. n_near_items also
    counts the items of which a passage is near.
    """
    index, found = find_passages(docs, items)
    hits = found.groupBy(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text")).agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.struct("first", "n")))).alias("spans"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.count_distinct("item_id").alias("n_near_items"),
    )
    n_hit = F.expr("""
        aggregate(spans, named_struct('n', 0L, 'end', 0L), (a, s) -> named_struct(
            'n', a.n + greatest(0L, s.first + s.n - greatest(s.first, a.end)), 'end', greatest(a.end, s.first + s.n)), a -> a.n)
    """)
    return index.join(hits, same_text("in_doc", "in_text"), "left").select(
        "doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (F.coalesce(n_hit, F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs`, with all columns, whose text holds no full passage of an item."""
    _, found = find_passages(docs, items, looked_up=1)
    (hit,) = fresh(docs, "hit")
    hits = found.filter("exact").select(F.struct("doc_id", "text_hash").alias(hit)).distinct()
    return docs.join(hits, F.struct("doc_id", F.xxhash64("text")).eqNullSafe(F.col(hit)), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all benchmark items in all documents."""
    return find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
