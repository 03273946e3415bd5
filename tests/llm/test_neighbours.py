"""Nearest neighbours against brute force, on random vectors made for the test."""

from __future__ import annotations

import numpy as np

from orderlake.llm.neighbours import nearest_neighbours


def test_recall_order_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v for i, v in enumerate(rng.standard_normal((600, 16)))}
    vectors |= {i: vectors[40] for i in range(600, 660)}
    odd = [(None, [1.0] * 16), (1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + odd + [(5, vectors[5].tolist())]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    hits = 0
    queries = [i for i in vectors if i % 20 == 0]
    assert {r.query_id for r in found} == set(queries)
    for q in queries:
        exact = sorted((-float((v * vectors[q]).sum()), i) for i, v in vectors.items() if i != q)[:20]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, *_ in own] == list(range(1, 21))
        assert [(-s, i) for _, i, s in own] == sorted((-s, i) for _, i, s in own)
        assert all(abs(s - float((vectors[i] * vectors[q]).sum())) < 1e-12 for _, i, s in own)
        hits += len({i for _, i in exact} & {i for _, i, _ in own})
    assert hits >= 0.9 * 20 * len(queries)
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_small_tables_give_all_other_vectors(spark):
    vectors = np.random.default_rng(4).standard_normal((10, 16))
    rows = [(20 * i, v.tolist()) for i, v in enumerate(vectors)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a, _ in rows for b, _ in rows if a != b}
