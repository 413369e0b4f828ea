"""Identify the language of texts with Bloom filters that answer for all languages at once.

Each slot of the filter holds a bit for every language, so one look at the slots of an n-gram
returns the set of languages that use it. Over a whole text, the n-grams of each language are
counted. Each count is corrected for the n-grams that its filter would accept by chance, and
the largest one decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.llm.common import fresh, held_out, map_rows, table

NGRAM, HASHES = 4, 3
#: An n-gram belongs to a language that writes it at least this often; so no language has more than 1 / SHARE.
SHARE = 2e-5
#: About how many texts of each language are learned from.
TEXTS_PER_LANGUAGE = 5_000
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters that are no letters count as one space.
FOLD = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def ngrams(text: str) -> np.ndarray:
    """The n-grams of a text as numbers, without those that start or end in more than a space."""
    data = np.frombuffer(b"  " + text.lower().encode().translate(FOLD) + b"  ", np.uint8).astype(np.uint32)
    kept = (data[:-1] != 0x20) | (data[1:] != 0x20)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return grams[kept[:-2] & kept[1:-1] & kept[2:]]


def slots(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The slots of each n-gram, one array for each hash function; `size` is a power of two."""
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(HASHES):
        yield (mixed >> np.uint64(44 - 13 * i)) & np.uint64(size - 1)


@dataclass
class LanguageFilters:
    """Filters for up to 64 languages each, and how often each language accepts an n-gram by chance."""

    languages: list[str]
    masks: list[np.ndarray]
    chance: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, list[int]]) -> LanguageFilters:
        languages = sorted(grams)
        most = max(map(len, grams.values()), default=1)
        size = 1 << max(12, (16 * most - 1).bit_length())
        masks = [np.zeros(size, np.uint64) for _ in range(0, len(languages), 64)]
        chance = []
        for i, language in enumerate(languages):
            mask, bit = masks[i // 64], np.uint64(1 << i % 64)
            for slot in slots(np.asarray(grams[language], np.uint32), size):
                mask[slot] |= bit
            chance.append(np.mean(mask & bit != 0) ** HASHES)
        return cls(languages, masks, np.asarray(chance))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the text's n-grams."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        grams = ngrams(text)
        counts: list[int] = []
        for mask in self.masks:
            found = mask[next(places := slots(grams, len(mask)))]
            for place in places:
                found &= mask[place]
            kinds, times = np.unique(found, return_counts=True)
            here = min(64, len(self.languages) - len(counts))
            counts += [int(times[(kinds >> np.uint64(i)) & np.uint64(1) == 1].sum()) for i in range(here)]
        true = (np.asarray(counts) - len(grams) * self.chance) / (1 - self.chance)
        best = int(np.argmax(true))
        return self.languages[best], float(min(1.0, max(0.0, true[best] / max(1, len(grams)))))


def learn_filters(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilters:
    """Filters from texts with a known language that are not held out.

    About `per_language` texts of each are used, picked by a hash of their text. What comes to
    the driver is at most 1 / SHARE n-grams a language.
    """
    known = docs.select("doc_id", "text", "lang").filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().toLocalIterator()}
    if not sizes:
        return LanguageFilters.of({})
    part = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    picked = known.filter(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) < part[F.col("lang")] * 1_000_000)

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for row in texts:
            kinds, times = np.unique(ngrams(row["text"]), return_counts=True)
            counts[row["lang"]].update(dict(zip(kinds.tolist(), times.tolist(), strict=True)))
        yield from ((lang, gram, n) for lang, own in counts.items() for gram, n in own.items())

    counted = map_rows(picked, "lang string, gram long, n long", rows).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = counted.withColumn("all", F.sum("n").over(_by("lang")))
    grams: dict[str, list[int]] = {lang: [] for lang in sizes}
    for r in counted.filter(F.col("n") >= F.col("all") * SHARE).select("lang", "gram").toLocalIterator():
        grams[r.lang].append(r.gram)
    return LanguageFilters.of(grams)


def _by(column: str):
    from pyspark.sql import Window

    return Window.partitionBy(column)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Per row of `docs`: doc_id, held_out, the predicted language and its score from 0 to 1.

    A text that is null or has no letter is `und`, with score 0. Among equal languages the
    first by name wins. Every row gives a row, also one with a null or repeated id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        known = shared.value
        for row in texts:
            yield row["doc_id"], row["held_out"], *known.predict(row["text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return map_rows(texts, f"doc_id {kind}, held_out boolean, lang_pred string, score double", rows)


def keep_known_languages(docs: DataFrame, filters: LanguageFilters, least: float = 0.3) -> DataFrame:
    """The rows of `docs`, with all columns, whose text is in one of the languages.

    Rows go whose text has no letter, is null, or has under `least` of its n-grams in the best language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda t: shared.value.predict(t)[1])

    (name,) = fresh(docs, "language_score")
    return docs.withColumn(name, score("text")).filter(F.col(name) >= least).drop(name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from those that are not held out."""
    docs = table(spark, root, "documents")
    return identify_languages(docs, learn_filters(docs))
