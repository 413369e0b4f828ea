"""Learned operators by their accuracy on held-out rows, near duplicates by full comparison, and the pipeline."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from demand_mart.llm import common, language_masks, near_duplicates, quality_votes

from .conftest import ordered


def test_languages(spark, small_root, odd_texts):
    docs = common.table(spark, small_root, "documents")
    filters = language_masks.learn_filters(docs)
    found = language_masks.identify_languages(docs, filters).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language_masks.identify_languages(odd_texts, filters).collect()
    assert len(odd) == odd_texts.count()
    assert {r.lang_pred for r in odd if r.doc_id in (1, 2, 3)} == {"und"}


def test_quality(spark, small_root, odd_texts):
    docs, labels = common.table(spark, small_root, "documents"), common.table(spark, small_root, "labels")
    model = quality_votes.learn_quality(docs, labels)
    found = quality_votes.score_quality(docs, model).filter("held_out").join(labels, "doc_id")
    assert found.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    assert quality_votes.score_quality(odd_texts, model).filter("score BETWEEN 0 AND 1").count() == odd_texts.count()


def test_words_count_for_quality(spark, small_root):
    """Good texts score lower once all letters are swapped for others, which leaves case, digits and signs as they are."""
    docs, labels = common.table(spark, small_root, "documents"), common.table(spark, small_root, "labels")
    model = quality_votes.learn_quality(docs, labels)
    good = docs.join(labels.filter("quality = 1"), "doc_id").filter(common.held_out(F.col("doc_id"))).select("doc_id", "text")
    small = "abcdefghijklmnopqrstuvwxyz"
    turned = small[13:] + small[:13]
    swapped = good.withColumn("text", F.translate("text", small + small.upper(), turned + turned.upper()))
    before, after = (quality_votes.score_quality(d, model).select("doc_id", F.col("score").alias(name)) for d, name in ((good, "a"), (swapped, "b")))
    assert before.join(after, "doc_id").select(F.avg((F.col("b") < F.col("a")).cast("int"))).first()[0] > 0.95


@pytest.mark.parametrize("length", [1_000, 1_001, 40_000, 40_001])
def test_repeats_count_at_any_distance(length):
    """A text that is there twice is half new, whatever its length."""
    pick = np.random.default_rng(2)
    text = "".join(map(chr, pick.integers(33, 127, length)))
    repeated, new = quality_votes.term_counts(text * 2)[quality_votes.TERMS :]
    assert repeated / (repeated + new) == pytest.approx(0.5, abs=0.01)


def test_near_duplicates(spark, odd_root):
    docs = common.table(spark, odd_root, "documents")
    rows = docs.select("doc_id", "text").collect()
    sampler = near_duplicates.Sampler(near_duplicates.common_shingles(docs.dropDuplicates(["text"])))
    packed = [sampler.packed(r.text) for r in rows]
    holders: dict = {}
    for i, own in enumerate(packed):
        for shingle in near_duplicates.unpacked(own)[0].tolist():
            holders.setdefault(shingle, []).append(i)
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    pairs = {p for own in holders.values() if len(own) < 300 for p in combinations(own, 2)}
    for a, b in pairs:
        if near_duplicates.similarity(packed[a], packed[b]) >= 0.8:
            group[top(a)] = top(b)
    seen: dict = {}
    for i, r in enumerate(rows):
        group[top(i)] = top(seen.setdefault(r.text or "", i))
    members: dict = {}
    for i, r in enumerate(rows):
        members.setdefault(top(i), []).append(r.doc_id)
    want = [(d, min(own), len(own)) for own in members.values() for d in own]
    assert ordered(near_duplicates.group_near_duplicates(docs).collect()) == ordered(want)


def test_very_long_near_copies(spark):
    """Texts so long that some of their shingles agree in half of their hash."""
    pick = np.random.default_rng(6)
    words = [f"w{i}" for i in pick.integers(0, 10**6, 150_000)]
    texts = [" ".join(words), " ".join(words[:140_000]), " ".join(words[5_000:] + ["end"]), " ".join(words[:40_000])]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert ordered(got) == [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1)]


@pytest.mark.parametrize("copies", [1, 50])
def test_group_and_table_size_do_not_decide(spark, copies):
    """A text and one with a few other words are similar, alone in a table and beside many copies."""
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([*[(i, text) for i in range(copies)], (99, text + " and some more words")], "doc_id long, text string")
    assert {r.group_size for r in near_duplicates.group_near_duplicates(docs).collect()} == {copies + 1}


def test_weights_do_not_depend_on_the_split(spark):
    """A phrase in 0.3 % of the texts is common, also where each partition has it once at most."""
    texts = [(f"a{i} b{i} c{i} d{i} e{i}" if i % 333 else "one phrase that many have",) for i in range(3_000)]
    docs = spark.createDataFrame(texts, "text string")
    for parts in (1, 20):
        found, weights = near_duplicates.common_shingles(docs.repartition(parts))
        assert found.tolist() == near_duplicates.shingles(texts[0][0])[0].tolist()
        assert weights == pytest.approx(np.log(3_000 / 10) / np.log(1_000))


def test_all_candidates_of_a_crowded_bucket_meet(spark):
    """Two similar texts among many that are less alike, and a large class that only one of its members links to another text."""
    pick = np.random.default_rng(1)
    template = " ".join(f"t{i}" for i in range(100))
    texts = [f"{template} " + " ".join(f"u{n}" for n in pick.integers(0, 10**9, 40)) for _ in range(700)]
    texts.append(texts[7] + " and a few more words")
    group = [f"{template} {' '.join(f'g{i}' for i in range(60))} " + " ".join(f"h{k}x{i}" for i in range(8)) for k in range(400)]
    texts += [*group, group[5] + " " + " ".join(f"z{i}" for i in range(30))]
    sampler = near_duplicates.Sampler((np.empty(0, np.uint64), np.empty(0)))
    packed = spark.createDataFrame([(i, bytearray(sampler.packed(t))) for i, t in enumerate(texts)], "text_key long, packed binary")
    buckets = spark.range(len(texts)).selectExpr("1L AS bucket", "id AS text_key")
    classes = spark.createDataFrame([(i, 701) for i in range(702, 1101)], "node long, root long")
    links = {tuple(sorted(r)) for r in near_duplicates.links_between(classes, buckets, packed).collect()}
    assert links == {(7, 700), (706, 1101)}


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_columns(spark, odd_root, odd_texts, empty):
    docs = odd_texts.filter("false") if empty else odd_texts
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_root)
        assert kept.columns == docs.columns, name
        assert kept.count() == 0 if empty else kept.count() <= docs.count()
    assert corpus_pipeline.encoded(spark, docs, odd_root).count() == docs.count()


def test_one_of_each_group_stays(spark, odd_texts):
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(odd_texts).filter("text LIKE 'the same text%'").collect()]
    assert kept == [8]
