"""Exact search against the scores of all pairs, counted in Python's whole numbers."""

from __future__ import annotations

import math
import random

import pytest

from ferrolens.llm import top_k

SCHEMA = "vec_id long, embedding array<double>, id string, shard int, tile int, score double"


def brute_force(rows, queries, k):
    """All scores of each query, sorted; queries that repeat a row are answered each time."""
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query, vector in whole:
        if query in queries:
            scores = sorted((-min(max(sum(a * b for a, b in zip(vector, other)), 1 - 2 ** 63), 2 ** 63 - 1), i) for i, other in whole
                            if i != query and len(other) == len(vector))
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, rows, queries, k):
    table = spark.createDataFrame([(i, v, "x", 1, 2, 0.5) for i, v in rows], SCHEMA)
    return sorted(map(tuple, top_k.largest_products(table, table.where(table.vec_id.isin(queries)), k).collect()))


def test_every_list_equals_the_sorted_scores_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 12)  # many shards, so that lists merge over several levels
    monkeypatch.setattr(top_k, "TILE_QUERIES", 7)
    monkeypatch.setattr(top_k, "MERGED_LISTS", 3)
    random.seed(3)
    rows = [(i, [random.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[4][1]) for i in range(300, 400)]  # a third are copies, so scores tie
    rows += [(400, None), (401, [1.0, None]), (402, [math.nan] * 6), (403, [math.inf] * 6), (None, [1.0] * 6), (404, []),
             (405, []), (406, [0.0] * 6), (407, [1.0, 2.0]), (408, [3.0, -1.0]), (409, [1e9, 1e9]), (410, [-7e8, 3e8]),
             rows[8], rows[10]]
    queries = [*range(0, 411, 5), 401, 402, 404, 406, 407, 409]
    assert search(spark, rows, queries, 5) == brute_force(rows, queries, 5)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-0.001])]])
def test_fewer_vectors_than_asked_for(spark, rows):
    assert search(spark, rows, [0, 1], 5) == brute_force(rows, [0, 1], 5)


def test_every_fiftieth_embedding_is_answered(spark, data_root):
    import pyarrow.parquet as pq
    for folder in ("sf0.001", "odd"):
        rows = list(zip(*pq.read_table(f"{data_root}/{folder}/embeddings.parquet").select(["vec_id", "embedding"]).to_pydict().values()))
        found = sorted(map(tuple, top_k.embedding_products(spark, f"{data_root}/{folder}").collect()))
        assert found == brute_force(rows, {i for i, _ in rows if i is not None and i % 50 == 0}, 5)
