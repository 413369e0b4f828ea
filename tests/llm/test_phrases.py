"""Phrases of words that stand together, against a plain program over the same texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from demand_mart.llm import common, phrases

from .conftest import ordered


def plain_phrases(texts: list[tuple], least: int, top: int) -> list[tuple]:
    times, totals = defaultdict(Counter), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            times[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in times.items():
        found = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        around = Counter()
        for p, n in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], n)
        rows = []
        for p, a in found.items():
            if 100 * around[p] < 80 * a:
                score, cut = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return out


@pytest.mark.parametrize("settings", [{}, {"BURST": 3, "HELD": 64, "RUN": 7, "PART": 50, "COMMON": 12}])
def test_phrases_are_counted_exactly(spark, odd_root, odd_texts, monkeypatch, settings):
    """Also where containers burst, tries spill all the time, and prefixes of common words are split."""
    for name, value in settings.items():
        monkeypatch.setattr(phrases, name, value)
    pick = random.Random(3)
    words = ["New", "york", "is", "é", "\x00a", "漢字", "a-b", "#", "x\x1cy"]
    made_up = [("en", " ".join(pick.choices(words, k=40)) + pick.choice(".,\n\t ") + "New York City hall") for _ in range(60)]
    docs = spark.createDataFrame(made_up, "lang string, text string").union(odd_texts.select("lang", "text"))
    if not settings:
        docs = docs.union(common.table(spark, odd_root, "documents").select("lang", "text"))
    texts = [(r.lang, r.text) for r in docs.collect()]
    for least, top in ((30, 2_000), (4, 25)):
        got = phrases.collocations(docs, least, top).collect()
        assert ordered(got) == ordered(plain_phrases(texts, least, top))


def test_no_texts(spark, odd_texts):
    assert phrases.collocations(odd_texts.filter("false")).count() == 0
