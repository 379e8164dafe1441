"""Neighbours found on the graph against all neighbours."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ferrolens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, point string, label int"


def test_most_neighbours_are_found(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(700, 16))
    vectors *= random.uniform(0.95, 1.05, (700, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors.astype(np.float32)
    vectors[100:160] = vectors[100]  # copies
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [math.nan] * 16), (904, [None] + [1.0] * 15), (None, [1.0] * 16),
           (905, [math.inf] * 16), (3, vectors[3].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame([(i, v, "p", 1) for i, v in rows], SCHEMA)
    found = neighbours.search(neighbours.build_index(table), table.where("vec_id % 20 = 0"), 20).collect()
    exact = vectors.astype(float)
    hits = 0
    for query in range(0, 700, 20):
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(700), -np.round(scores, 9))) if i != query][:20]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 21))
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 0.95 * 35 * 20
    assert {r.query_id for r in found} == set(range(0, 700, 20))


@pytest.mark.parametrize("clusters", [0, 30])
def test_most_neighbours_are_found_among_vectors_of_unequal_length(spark, clusters):
    random = np.random.default_rng(7)
    vectors = random.normal(size=(3000, 64))
    if clusters:
        vectors = random.normal(size=(clusters, 64))[random.integers(0, clusters, 3000)] + 0.3 * vectors
    vectors *= random.uniform(1, 4, (3000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), "p", 1) for i, v in enumerate(vectors.astype(np.float32))], SCHEMA)
    found = {}
    for row in neighbours.search(neighbours.build_index(table), table.where("vec_id % 20 = 0"), 20).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(found[i] & set(np.argsort(-scores[i])[:20].tolist())) for i in range(0, 3000, 20)]
    assert np.mean(hits) >= 18 and min(hits) > 0, (np.mean(hits), min(hits))


def test_few_or_no_vectors(spark):
    assert neighbours.build_index(spark.createDataFrame([(1, None, "", 1)], SCHEMA)) is None
    two = spark.createDataFrame([(1, [1.0, 0.0], "", 1), (2, [0.5, 0.5], "", 1)], SCHEMA)
    found = neighbours.search(neighbours.build_index(two), two).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    one = two.where("vec_id = 1")
    assert neighbours.search(neighbours.build_index(one), one).collect() == []
