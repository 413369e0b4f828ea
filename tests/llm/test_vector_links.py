"""Links between vectors, against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from demand_mart.llm import common, vector_links

from .conftest import ordered


def all_links(rows: list[tuple]) -> list[tuple]:
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    group, n = list(range(len(rows))), [0] * len(rows)

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for at, i in enumerate(usable):
        for j in usable[at + 1 :]:
            (a, v, x), (b, w, y) = rows[i], rows[j]
            if x == y and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                n[i] += 1
                n[j] += 1
                low, high = sorted((top(i), top(j)), key=lambda k: rows[k][0])
                group[high] = low
    return [(d, n[i], rows[top(i)][0], rows[top(i)][0] == d) for i, (d, _, _) in enumerate(rows)]


@pytest.mark.parametrize("block", [4_096, 20])
def test_links(spark, odd_root, monkeypatch, block):
    """Groups of near copies, chains, equal vectors, other labels, and vectors without a direction; also in many small blocks."""
    monkeypatch.setattr(vector_links, "BLOCK", block)
    pick = np.random.default_rng(3)
    rows = [(r.vec_id, r.embedding, r.label) for r in common.table(spark, odd_root, "embeddings").select("vec_id", "embedding", "label").collect()]
    center = pick.normal(size=64)
    for i in range(90):
        rows.append((10_000 - i, (center + pick.normal(size=64) * 0.12).tolist(), 3))
    step = pick.normal(size=64) / 8
    rows += [(20_000 + i, (center + i * step).tolist(), 4) for i in range(30)]
    rows += [(30_000 + i, center.tolist(), 5 + i % 2) for i in range(30)]
    rows += [(40_000, (2 * center).tolist(), 5), (40_001, [0.0] * 64, 5), (40_002, None, 5), (40_003, [], 5), (40_004, [float("nan")] * 64, 5)]
    rows += [(40_005, [None] * 64, 5), (40_006, center.tolist(), None), (40_007, [1.0], 5), (40_008, [3.0], 5), (40_009, [1e30] * 64, 5), (40_010, [1e-30] * 64, 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [tuple(r) for r in vectors.collect()]
    with np.errstate(all="ignore"):
        assert ordered(vector_links.link_vectors(vectors).collect()) == ordered(all_links(rows))


def test_similar_vectors_share_a_filter():
    """Pairs at the least cosine that counts, for collections of several sizes."""
    pick = np.random.default_rng(4)
    one, turn = pick.normal(size=(2, 4_000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    turn -= (turn * one).sum(axis=1, keepdims=True) * one
    other = 0.98 * one + np.sqrt(1 - 0.98**2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    for vectors in (500, 50_000, 10**6):
        directions = vector_links.Directions(vectors)
        own, its = ({*zip(*(x.tolist() for x in directions.filters(v)), strict=True)} for v in (one, other))
        assert len({row for row, _ in own & its}) >= 0.999 * len(one)


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a"), (None, [1.0, 2.0], "a"), (2, [2.0, 4.0], "a"), (3, [2.0, 4.0], "b")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    assert ordered(vector_links.link_vectors(vectors).collect()) == ordered(
        [(1, 2, 1, True), (1, 2, 1, True), (None, 0, None, True), (2, 2, 1, False), (3, 0, 3, True)]
    )
    assert vector_links.link_vectors(vectors.filter("false")).count() == 0
