"""Find phrases whose words stand together far more often than apart, per language.

Words are numbered by hash, and only those that are frequent enough can be in a phrase. Each task
counts what follows a word in a trie: the first word leads to a hash container that holds the next
three words, and a container that grows too large bursts into one for each second word. When the
trie is full, its largest subtrees leave it as sorted runs. The runs of a prefix of two words meet
in one place, where merging them gives the exact number of every phrase with that prefix. A
phrase that occurs everywhere has been counted within each task before, so few rows of it meet. A
prefix of two very common words has many followers, so its runs are also dealt by the third word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_mart.llm.common import map_rows, table, written
from demand_mart.llm.words import TermSet, hashes_and_starts

LONGEST = 4
LEAST = 30
TOP = 2_000
#: Of a phrase's occurrences, so many hundredths inside one longer phrase make it a part of that.
INSIDE = 80
#: Words are separated by blanks and tabs, pieces of text by these signs.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Each byte in lower case, zero between words. No word has a blank, so its number stands for the zero byte.
SIGNS = np.arange(256, dtype=np.uint8)
SIGNS[ord("A") : ord("Z") + 1] += 32
SIGNS[0] = ord(" ")
SIGNS[[ord(" "), ord("\t"), *ENDS]] = 0
IS_END = np.isin(np.arange(256), list(ENDS))
#: Followers that a container may hold before it bursts, and that a whole trie may hold.
BURST, HELD = 4_096, 1 << 19
#: Characters of texts that are taken together.
TOGETHER = 1 << 18
#: Followers in one run that is sent on, and occurrences of words for each part that runs are merged in.
RUN, PART = 1 << 12, 1 << 19
#: There are at most so many very common words: each makes up a share of all words that is the inverse of this.
VERY_COMMON = 1_000_000
#: Likewise, at most so many common words have the same number in all runs.
COMMON = 1 << 17
#: The phrases of a language are ranked in so many lots first.
LOTS = 256
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_in_pieces(text: str, lang: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word a number that depends on the language, the number of its piece, and its first and last byte."""
    data = np.frombuffer(text.encode(), np.uint8)
    signs = SIGNS[data]
    found, starts = hashes_and_starts(signs)
    lengths = np.diff(np.flatnonzero(np.diff(np.concatenate([[False], signs != 0, [False]]))))[::2]
    piece = np.cumsum(IS_END[data])[starts] if len(starts) else starts
    numbers = (found.view(np.uint64) ^ np.uint64(lang & (1 << 64) - 1)) * MIX
    return numbers ^ numbers >> np.uint64(29), piece, starts, starts + lengths


def joined_texts(rows: Iterator[dict]) -> Iterator[tuple[str, int, str]]:
    """Language, its number and texts of it, joined by line ends, which no phrase crosses."""
    held: dict[tuple[str, int], list[str]] = {}
    size = 0
    for row in rows:
        held.setdefault((row["lang"], row["lang_number"]), []).append(row["text"])
        size += len(row["text"]) + 1
        if size > TOGETHER:
            yield from ((*lang, "\n".join(texts)) for lang, texts in held.items())
            held, size = {}, 0
    yield from ((*lang, "\n".join(texts)) for lang, texts in held.items())


class PhraseTrie:
    """Numbers of phrases, by first word, and in large subtrees also by second word."""

    def __init__(self) -> None:
        self.subtrees: dict[int, dict] = {}
        self.burst: set[int] = set()
        self.sizes: dict[int, int] = {}
        self.held = 0

    def add(self, words: np.ndarray, first: int, last: int) -> None:
        """Count the words from `first` to `last`, each together with the words after it; a zero ends a phrase."""
        words = words[first : last + LONGEST - 1]
        padded = np.concatenate([words, np.zeros(LONGEST - 1, np.uint64)])
        after = np.lib.stride_tricks.sliding_window_view(padded[1:], LONGEST - 1).copy()
        for i in range(1, LONGEST - 1):
            after[after[:, i - 1] == 0, i] = 0
        starts = np.flatnonzero((words != 0) & (after[:, 0] != 0))
        starts = starts[starts < last - first]
        starts = starts[np.argsort(words[starts])]
        own, rests = words[starts], after[starts].view(f"V{8 * (LONGEST - 1)}").ravel().tolist()
        ends = np.flatnonzero(np.concatenate([own[1:] != own[:-1], [True]])) + 1 if len(own) else starts
        start = 0
        for word, end in zip(own[ends - 1].tolist(), ends.tolist(), strict=True):
            self.count(word, rests[start:end])
            start = end

    def count(self, first: int, rests: list[bytes]) -> None:
        """Count each of `rests`, the words after an occurrence of `first`."""
        subtree, new = self.subtrees.setdefault(first, {}), 0
        if first in self.burst:
            for rest in rests:
                second, rest = rest[:8], rest[8:]
                container = subtree.get(second)
                if container is None:
                    container = subtree[second] = {}
                if rest in container:
                    container[rest] += 1
                else:
                    container[rest] = 1
                    new += 1
        else:
            new -= len(subtree)
            for rest in rests:
                subtree[rest] = subtree.get(rest, 0) + 1
            new += len(subtree)
        self.held += new
        self.sizes[first] = size = self.sizes.get(first, 0) + new
        if size >= BURST and first not in self.burst:
            self.subtrees[first] = parts = {}
            for key, n in subtree.items():
                parts.setdefault(key[:8], {})[key[8:]] = n
            self.burst.add(first)

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of LONGEST words, and their numbers, from the largest subtrees, until at most `keep` are left."""
        firsts, rests, numbers = [], [], []
        for first in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.held <= keep:
                break
            subtree, size = self.subtrees.pop(first), self.sizes.pop(first)
            self.held -= size
            if first in self.burst:
                self.burst.remove(first)
                rests += [second + rest for second, own in subtree.items() for rest in own]
                numbers += [n for own in subtree.values() for n in own.values()]
            else:
                rests += subtree
                numbers += subtree.values()
            firsts.append((first, size))
        out = np.empty((len(numbers), LONGEST), np.uint64)
        out[:, 0] = np.repeat(np.asarray([f for f, _ in firsts], np.uint64), np.asarray([n for _, n in firsts], np.int64))
        out[:, 1:] = np.frombuffer(b"".join(rests), np.uint64).reshape(-1, LONGEST - 1)
        return out, np.asarray(numbers, np.int64)


class Numbering:
    """Short numbers for common words, the most common ones first."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.order = np.argsort(words)
        self.in_order = words[self.order]

    def packed(self, phrases: np.ndarray, numbers: np.ndarray) -> bytes:
        """A sorted run, column by column, and these byte by byte, which compresses well. Words that are not common are listed in it."""
        words, own = np.unique(phrases, return_inverse=True)
        at = np.minimum(np.searchsorted(self.in_order, words), max(0, len(self.words) - 1))
        known = self.in_order[at] == words if len(self.words) else np.zeros(len(words), bool)
        short = np.empty(len(words), np.uint32)
        short[known] = self.order[at[known]] if len(self.words) else 0
        short[~known] = len(self.words) + np.arange(np.count_nonzero(~known))
        columns = np.ascontiguousarray(short[own.reshape(phrases.shape)].T)
        head = np.asarray([np.count_nonzero(~known), len(numbers)], np.uint64)
        return b"".join(x.tobytes() for x in (head, words[~known], numbers, columns.reshape(-1).view(np.uint8).reshape(-1, 4).T))

    def unpacked(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The phrases of a run and their numbers."""
        words, n = np.frombuffer(data, np.uint64, 2).tolist()
        columns = np.frombuffer(data, np.uint8, offset=16 + 8 * (words + n)).reshape(4, -1).T.copy().view(np.uint32)
        listed = np.concatenate([self.words, np.frombuffer(data, np.uint64, words, 16)])
        return listed[columns.reshape(LONGEST, n).T], np.frombuffer(data, np.int64, n, 16 + 8 * words)


def merged(phrases: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each phrase once, in order."""
    order = np.lexsort(phrases.T[::-1])
    phrases, numbers = phrases[order], numbers[order]
    new = np.flatnonzero(np.concatenate([[True], (phrases[1:] != phrases[:-1]).any(axis=1)])) if len(order) else order
    return phrases[new], np.add.reduceat(numbers, new) if len(order) else numbers


def word_counts(docs: DataFrame) -> DataFrame:
    """(term, lang, word, n) for all words of `docs` (lang, lang_number, text)."""

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        held: dict[int, list] = {}
        for lang, lang_number, text in joined_texts(texts):
            data = text.encode()
            found, _, starts, ends = words_in_pieces(text, lang_number)
            kinds, first, times = np.unique(found, return_index=True, return_counts=True)
            for kind, at, n in zip(kinds.view(np.int64).tolist(), first.tolist(), times.tolist(), strict=True):
                if kind in held:
                    held[kind][2] += n
                else:
                    held[kind] = [lang, data[starts[at] : ends[at]].lower(), n]
            if len(held) > HELD // 2:
                yield from ((kind, *own) for kind, own in held.items())
                held.clear()
        yield from ((kind, *own) for kind, own in held.items())

    counted = map_rows(docs, "term long, lang string, word binary, n long", rows)
    return counted.groupBy("term", "lang", "word").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, words: DataFrame, total: int, least: int) -> DataFrame:
    """(terms, n) for each phrase of 2 to LONGEST `words` (term, n) that occurs at least `least` times in `docs`."""
    context, parts = docs.sparkSession.sparkContext, total // PART + 1
    frequent = context.broadcast(TermSet(words.select("term"), 1 << 27))
    common = words.filter(F.col("n") >= max(PART, total // VERY_COMMON + 1)).select("term").toArrow()["term"].to_numpy()
    common = context.broadcast(np.sort(common.view(np.uint64)))
    numbered = words.filter(F.col("n") >= max(least, total // COMMON + 1)).select("term", "n").toArrow().sort_by([("n", "descending"), ("term", "ascending")])
    # Zero stands for no word and is in most runs.
    numbering = context.broadcast(Numbering(np.concatenate([np.zeros(1, np.uint64), numbered["term"].to_numpy().view(np.uint64)])))

    def runs(trie: PhraseTrie, keep: int) -> Iterator[tuple]:
        phrases, numbers = trie.spill(keep)
        crowded = np.isin(phrases[:, :2], common.value).all(axis=1)
        prefix = (phrases[:, 0] ^ phrases[:, 1] * MIX ^ np.where(crowded, phrases[:, 2], 0)) * MIX
        part = (prefix >> np.uint64(32)) % np.uint64(parts)
        order = np.lexsort((*phrases.T[::-1], part))
        phrases, numbers, part = phrases[order], numbers[order], part[order]
        ends = np.flatnonzero(np.concatenate([part[1:] != part[:-1], [True]])) + 1 if len(part) else part.astype(int)
        start = 0
        for end in ends.tolist():
            for at in range(start, end, RUN):
                some = slice(at, min(at + RUN, end))
                yield int(part[at]), numbering.value.packed(phrases[some], numbers[some])
            start = end

    def counted(texts: Iterator[dict]) -> Iterator[tuple]:
        trie, waiting, size = PhraseTrie(), [], 0

        def added() -> Iterator[tuple]:
            words = np.concatenate([np.empty(0, np.uint64), *waiting])
            for start in range(0, len(words), HELD // 4):
                trie.add(words, start, start + HELD // 4)
                if trie.held > HELD:
                    yield from runs(trie, HELD // 2)

        for _, lang_number, text in joined_texts(texts):
            found, piece, _, _ = words_in_pieces(text, lang_number)
            found[~frequent.value.has(found.view(np.int64))] = 0
            # A zero between pieces keeps phrases inside them.
            waiting += [np.insert(found, np.flatnonzero(np.diff(piece)) + 1, 0), np.zeros(1, np.uint64)]
            size += len(waiting[-2])
            if size > HELD // 4:
                yield from added()
                waiting, size = [], 0
        yield from added()
        yield from runs(trie, 0)

    def summed(some: Iterator[dict]) -> Iterator[tuple]:
        for _, own in groupby(some, lambda r: r["part"]):
            phrases, numbers, held, enough = [], [], 0, HELD
            for r in own:
                run = numbering.value.unpacked(r["run"])
                phrases.append(run[0])
                numbers.append(run[1])
                held += len(run[1])
                if held > enough:
                    both = merged(np.concatenate(phrases), np.concatenate(numbers))
                    phrases, numbers, held = [both[0]], [both[1]], len(both[1])
                    enough = max(HELD, 2 * held)
            found, n = merged(np.concatenate(phrases), np.concatenate(numbers))
            for size in range(2, LONGEST + 1):
                # A phrase occurs wherever it starts a longer one.
                rows = found[:, size - 1] != 0
                first, times = found[rows][:, :size], n[rows]
                if len(first):
                    new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]).any(axis=1)]))
                    sums = np.add.reduceat(times, new)
                    # The numbers of a prefix that was dealt by the third word are added up later.
                    often = (sums >= least) | (np.isin(first[new][:, :2], common.value).all(axis=1) if size == 2 else False)
                    yield from zip(first[new][often].view(np.int64).tolist(), sums[often].tolist(), strict=True)

    sent = map_rows(docs, "part int, run binary", counted)
    found = map_rows(sent.repartition("part").sortWithinPartitions("part"), "terms array<long>, n long", summed)
    return found.groupBy("terms").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The first `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are in lower case from A to Z, and stay inside pieces that end at punctuation or a line's end. A phrase has 2 to 4
    words and occurs `least` times (a) or more. Cut in two, it scores 2000000 * a / (l + r), rounded down, with the numbers l
    and r of its parts; the cut with the lowest score counts, the first of those that tie. A phrase is left out if a longer
    one holds it and occurs at least 80 hundredths as often. n is the number of words of the language. Ties in score go by
    a, then by phrase. Texts without a language are one named `und`; null texts have no words. Rows that repeat others count
    again. No frequent phrases give no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_number"), F.coalesce("text", F.lit("")).alias("text"))
    words = written(word_counts(docs))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    total = totals.agg(F.sum("total")).first()[0] or 0
    words = written(words.filter(F.col("n") >= least))
    found = written(phrase_counts(docs, words, total, least))

    # The parts of every cut, each of which is a phrase or a word that occurs at least as often.
    cuts = found.select("terms", "n", F.explode(F.expr("sequence(1, size(terms) - 1)")).alias("cut"))
    sides = cuts.selectExpr("terms", "n", "cut", "slice(terms, 1, cut) AS l_part", "slice(terms, cut + 1, size(terms) - cut) AS r_part")
    known = written(found.union(words.select(F.array("term"), "n")))
    sides = sides.join(known.toDF("l_part", "l"), "l_part").join(known.toDF("r_part", "r"), "r_part")
    sides = sides.withColumn("score", F.expr("CAST(2000000 AS DECIMAL(8, 0)) * CAST(n AS DECIMAL(20, 0)) DIV (l + r)"))
    scored = sides.groupBy("terms", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = F.expr("flatten(transform(sequence(2, size(terms) - 1), k -> transform(sequence(1, size(terms) - k + 1), i -> slice(terms, i, k))))")
    longer = found.filter("size(terms) > 2").select(F.explode(inner).alias("terms"), F.col("n").alias("around")).groupBy("terms").agg(F.max("around").alias("around"))
    kept = scored.join(longer, "terms", "left").filter(F.col("around").isNull() | (100 * F.col("around") < INSIDE * F.col("n")))

    # Numbers become words again for the phrases that can be among the first; all that tie with the last of them stay.
    some = kept.select("terms", F.col("n").alias("a"), "best.*").join(words.select(F.col("term").alias("first"), "lang"), F.col("terms")[0] == F.col("first"))
    # The first of a language are among the first of each lot, so no task sorts all phrases of a language.
    for parts in ([F.pmod(F.xxhash64("terms"), F.lit(LOTS))], []):
        by_score = Window.partitionBy("lang", *parts).orderBy(F.desc("score"), F.desc("a"))
        some = some.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top)
    some = written(some.drop("place", "first"))
    spelled = some.select("terms", F.posexplode("terms").alias("at", "term")).join(words.select("term", "word"), "term")
    spelled = spelled.groupBy("terms").agg(F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("words"))
    phrases = some.join(spelled.select("terms", F.array_join("words.word", " ").alias("phrase")), "terms").join(totals, "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return phrases.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of all documents."""
    return collocations(table(spark, root, "documents"))
