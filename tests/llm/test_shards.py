"""Shards are complete, equal in size and in random order."""

from __future__ import annotations

from collections import Counter

from ferrolens.llm import sharding
from tests.llm.texts import ODD, documents


def test_every_row_has_one_place(spark):
    rows = [(i, f"text {i}", "en", "a") for i in range(500)] + ODD
    docs = documents(spark, rows).repartition(3)
    found = sharding.shuffle_into_shards(docs, shards=7, bucket_bytes=4000).collect()
    assert Counter(r.text for r in found) == Counter(r[1] for r in rows)
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    ids = [r.doc_id for r in sorted(found, key=lambda r: (r.slot, r.shard)) if r.doc_id and 10 <= r.doc_id < 500]
    rising = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
    assert 0.4 < rising < 0.6


def test_no_rows_have_no_places(spark):
    assert sharding.shuffle_into_shards(documents(spark, [])).collect() == []
