"""Nearest vectors against comparing every query with every vector."""

from __future__ import annotations

import numpy as np
import pytest

from paperlens.llm import nearest_vectors as search

VECTORS = "vec_id long, embedding array<double>, leaves string, score double"


def exact(vectors, queries, k):
    """Each query's k nearest as (vec_id, score)."""
    ids = np.array([i for i, _ in vectors])
    matrix = np.array([v for _, v in vectors])
    out = {}
    for i, v in queries:
        score = matrix @ np.array(v)
        order = [j for j in np.lexsort((ids, -score.round(12))) if ids[j] != i][:k]
        out[i] = [(int(ids[j]), score[j]) for j in order]
    return out


@pytest.mark.parametrize("small", [False, True])
def test_recall_and_exact_scores(spark, monkeypatch, small):
    if small:  # small leaves, shards and blocks, so that all the ways to split work are taken
        for name, value in {"LEAF_ROWS": 32, "SHARD_ROWS": 100, "SHARD_QUERIES": 7, "FIT_ROWS": 300}.items():
            monkeypatch.setattr(search, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 12)) * 3
    values = (centres[rng.integers(0, 30, 1500)] + rng.normal(size=(1500, 12))).tolist()
    values[100:400] = [values[100]] * 300  # one vector that is very common
    usable = list(enumerate(values))
    odd = [None, [], [0.0] * 12, [None, *values[1][1:]], [float("nan")] * 12, [float("inf"), *values[1][1:]], [9.0] * 5]
    rows = [(i, v, "x", 1.0) for i, v in [*usable, *((5000 + i, v) for i, v in enumerate(odd)), (None, values[3])]]
    rows += [rows[7], rows[7]]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    queries = vectors.filter("vec_id % 20 = 0 or vec_id > 4999 or vec_id is null or vec_id in (7, 101)")
    got = {}
    for r in search.nearest_vectors(vectors, queries, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    want = exact(usable, [(i, v) for i, v in usable if i % 20 == 0 or i in (7, 101)], 10)
    assert set(got) == set(want)
    hits = 0
    for i, found in got.items():
        assert [rank for rank, _, _ in found] == list(range(1, 11))
        for _, other, score in found:
            assert other != i and score == pytest.approx(np.dot(values[i], values[other]), abs=1e-9)
        hits += len({other for _, other, _ in found} & {other for other, _ in want[i]})
    assert hits >= 0.9 * 10 * len(want)
    assert [other for _, other, _ in got[120]] == [other for other, _ in want[120]]  # copies: the smallest ids


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], None, None), (2, [1.0, 2.0], None, None), (3, [-4.0, 1.0], None, None)], VECTORS)
    got = search.nearest_vectors(few, few.filter("vec_id <> 2")).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == {(1, 1, 2, 5.0), (1, 2, 3, -2.0), (3, 1, 1, -2.0), (3, 2, 2, -2.0)}
    assert search.nearest_vectors(few.limit(0), few).count() == 0
    assert search.nearest_vectors(few, few.limit(0)).count() == 0
