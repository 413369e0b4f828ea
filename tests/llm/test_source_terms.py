"""Word use of sources, against a plain program with exact numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from demand_mart.llm import common, source_terms

from .conftest import ordered


def compared(texts: list[tuple], least: int) -> list[tuple]:
    """The same comparison, term by term."""
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in texts:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or ""].add(source or "")
        held[lang or ""].update({*terms})
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def share(own, kept=kept):
            whole = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 5) // whole for t in kept}

        overall = share(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources - {s})
            terms = sorted((overall[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > overall[t])[:50]
            out += [(lang, s, part, item, -d, i) for part, found in (("pair", pairs), ("term", terms)) for i, (d, _, item) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("settings", [{}, {"BROADCAST": 500, "SHARD": 64, "HELD": 200, "BLOCK": 2}])
def test_sources_are_compared_exactly(spark, odd_root, odd_texts, monkeypatch, settings):
    """Also with several passes, many shards, counts sent in parts, and sources that meet in blocks."""
    for name, value in settings.items():
        monkeypatch.setattr(source_terms, name, value)
    docs = common.table(spark, odd_root, "documents").select("text", "lang", "source").union(odd_texts.select("text", "lang", "source"))
    for least in (4, 30):
        got = source_terms.compare_sources(docs, least).collect()
        assert ordered(got) == ordered(compared([(r.lang, r.source, r.text) for r in docs.collect()], least))


def test_no_documents_and_no_frequent_terms(spark, odd_texts):
    assert source_terms.compare_sources(odd_texts.filter("false")).count() == 0
    few = spark.createDataFrame([("en", "a", "x y"), ("en", "b", None)], "lang string, source string, text string")
    assert ordered(source_terms.compare_sources(few).collect()) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_perfect_hash_has_a_slot_for_each_key():
    for n in (0, 1, 2, 5_000):
        keys = [f"k{i}".encode() for i in range(n)]
        found = source_terms.PerfectHash(keys)
        assert sorted(found.slots(keys).tolist()) == list(range(n))
        assert found.slots([b"other", b"k-1"]).tolist() == [-1, -1]


def test_shares_of_very_large_counts():
    count, total = 7 * 10**14 + 3, 9 * 10**14
    assert source_terms.shares(source_terms.np.array([count, 0]), total, 10).tolist() == [
        1 + 10**9 * (n + 5) // (total + 50) for n in (count, 0)
    ]
