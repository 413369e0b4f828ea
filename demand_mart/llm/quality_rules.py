"""Quality rules whose limits follow the data, per language and source.

Each text is measured with built-in functions only. Quantile sketches of the measures are built
per language and source, in parts that are merged. A text fails where a measure lies far above
what is usual in its group. The limits of a language bound those of its sources, so a source full
of faults can't make them usual.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.llm.common import stored, table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENDS = ".,;:!?"

#: Measure: the least distance from the middle half that counts as far.
MEASURES = {
    "symbol_share": 0.05,
    "capital_share": 0.25,
    "end_share": 0.10,
    "repeated_line_share": 0.50,
    "repeated_word_share": 0.35,
    "word_length": 4.0,
}
#: With so many texts, a group's own limits count as much as those of the level above.
ENOUGH = 200
#: How many times the width of the middle half a measure may lie above it.
REACH = 6.0
SKETCH_SIZE = 400


def _count(text: str, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, lang, source, and counts of words, symbols and repeats in the whole text."""
    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.select(
        "doc_id", "lang", "source",
        F.translate("text", SPACES, " " * len(SPACES)).alias("spaced"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACES}]")).alias("lines"),
        F.regexp_replace("text", f"[^{SYMBOLS}{ENDS}A-Z]+", "").alias("marks"),
    )
    counted = parts.select(
        "doc_id", "lang", "source", "lines",
        F.array_remove(F.split("spaced", " "), "").alias("words"),
        F.length(F.replace("spaced", F.lit(" "))).cast("long").alias("word_chars"),
        *(_count("marks", signs).alias(name) for name, signs in (("n_symbols", SYMBOLS), ("n_capitals", CAPITALS), ("n_ends", ENDS))),
    )
    # Each window of three words becomes one number: a hash above, its position below.
    n = F.size("words")
    with_bits = counted.select("*", n.cast("long").alias("n_words"), F.length(F.bin(n)).alias("bits"))
    windows = with_bits.withColumn("windows", F.expr("""
        CASE WHEN n_words < 3 THEN array() ELSE sort_array(transform(
            sequence(0L, n_words - 3),
            i -> shiftleft(xxhash64(get(words, int(i)), get(words, int(i) + 1), get(words, int(i) + 2)), bits) + i)) END
    """))
    # In sorted order, equal windows are neighbours; what is kept are the positions of those with an equal one.
    repeated = windows.withColumn("repeated", F.expr("""
        sort_array(transform(
            filter(windows, (w, j) ->
                coalesce(shiftright(get(windows, j - 1), bits) = shiftright(w, bits), false)
                OR coalesce(shiftright(get(windows, j + 1), bits) = shiftright(w, bits), false)),
            w -> w & (shiftleft(1L, bits) - 1)))
    """))
    # Windows overlap: each adds the words up to the next one, three at most.
    return repeated.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_capitals", "n_ends",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""
            aggregate(repeated, named_struct('n', 0L, 'end', 0L),
                (a, at) -> named_struct('n', a.n + at + 3 - greatest(at, a.end), 'end', at + 3), a -> a.n)
        """).alias("n_repeat_words"),
    )


def rated(counts: DataFrame) -> DataFrame:
    """The counts with the measures that limits are set for."""

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return counts.select(
        "*",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_ends", "word_chars").alias("end_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("word_chars", "n_words").alias("word_length"),
    )


def limits(sketches: DataFrame) -> DataFrame:
    """The highest value of each measure that is still usual, per language and source (limit_<measure>).

    Faults raise a measure, so its upper half is taken to be no wider than its lower half: a fault that up to half of a
    source's texts share doesn't raise the limit. Each source counts once for the limit of its language, and no source
    goes beyond that. The fewer texts a source or a language has, the more it follows the level above.
    """

    def usual(measure: str, least: float) -> Column:
        low, middle, high = (F.kll_sketch_get_quantile_double(F.col(f"s_{measure}"), F.lit(at)) for at in (0.25, 0.5, 0.75))
        high = F.least(high, 2 * middle - low)
        return high + F.greatest(F.lit(least), REACH * (high - low))

    def blended(own: str, above: str, n: str) -> Column:
        return (F.col(own) * F.col(n) + F.col(above) * ENOUGH) / (F.col(n) + ENOUGH)

    own = sketches.select("lang", "source", "n", *(usual(m, least).alias(f"own_{m}") for m, least in MEASURES.items()))
    languages = own.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("n").alias("n_lang"), *(F.median(f"own_{m}").alias(f"lang_{m}") for m in MEASURES))
    everything = languages.agg(*(F.median(f"lang_{m}").alias(f"all_{m}") for m in MEASURES))
    languages = languages.join(everything).select("of_lang", *(blended(f"lang_{m}", f"all_{m}", "n_lang").alias(f"lang_{m}") for m in MEASURES))
    return own.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("g_lang"), F.col("source").alias("g_source"),
        *(F.least(blended(f"own_{m}", f"lang_{m}", "n"), f"lang_{m}").alias(f"limit_{m}") for m in MEASURES),
    )


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, the counts, base_failed and kept.

    base_failed marks texts of under 50 words, or with over half of their words in repeated
    passages. `kept` is true where that is false and no measure passes its limit. A null text
    has no words. A null language or source is a group of its own. Every row gives a row, also
    one with a null or repeated id.
    """
    texts = stored(rated(measured(docs)))
    sketches = texts.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(f"s_{m}") for m in MEASURES)
    )
    within = reduce(Column.__and__, (F.col(m) <= F.col(f"limit_{m}") for m in MEASURES))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return texts.join(
        limits(sketches), F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")), "left"
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & within).alias("kept"),
    )


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """All documents under limits that follow their language and source."""
    return apply_quality_rules(table(spark, root, "documents"))
