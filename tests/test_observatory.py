"""The load and refresh jobs over the small test scale."""

from __future__ import annotations

import os

import pytest

from ferrolens.operators import overview, quality
from ferrolens.plans import observatory
from ferrolens.plans.store import TableStore
from tests.oracle import _same


def _counts(df):
    return {r.source_table: r.nb_lignes for r in df.collect()}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_load_guard_force_and_summaries(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "store")
    first = _counts(observatory.load_observatory(spark, source, target))
    assert first["trajets"] == spark.read.parquet(f"{source}/trip_feed.parquet").count()
    assert first["villes"] == spark.read.parquet(f"{source}/communes.parquet").count()
    store = TableStore(spark, target)
    entries = store.catalog().count()
    assert _counts(observatory.load_observatory(spark, source, target)) == first
    assert store.catalog().count() == entries
    trips_before = _rows(store.read("table", "trajets"))
    forced = _counts(observatory.load_observatory(spark, source, target, force=True))
    assert forced == first
    after = _rows(store.read("table", "trajets"))
    assert len(after) == len(trips_before)
    assert all(_same(a, b) for x, y in zip(after, trips_before) for a, b in zip(x, y))
    ids = [r.id for r in store.read("table", "trajets").select("id").collect()]
    assert sorted(ids) == list(range(1, first["trajets"] + 1))
    tables = observatory.committed_tables(store)
    stored = observatory.read_summary(spark, target, "overview_kpis").first()
    live = overview.overview_kpis(tables["trajets"]).first()
    assert all(_same(a, b) for a, b in zip(stored, live))
    stored_q = _rows(observatory.read_summary(spark, target, "volume_by_source"))
    assert stored_q == _rows(quality.volume_by_source(tables["trajets"]))


def test_refresh_named_summaries_and_unknown_names(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "store")
    observatory.load_observatory(spark, source, target, refresh=False)
    got = {r.summary: r.nb_lignes for r in observatory.refresh_summaries(
        spark, source, target, ["anomalies", "distance_bins"]).collect()}
    assert got["anomalies"] == 6
    assert observatory.read_summary(spark, target, "distance_bins").count() == \
        got["distance_bins"]
    with pytest.raises(ValueError, match="nope"):
        observatory.refresh_summaries(spark, source, target, ["nope"])


def test_limit_and_append_without_truncate(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "store")
    observatory.load_observatory(spark, source, target, trajets_limit=10, refresh=False)
    store = TableStore(spark, target)
    assert store.read("table", "trajets").count() == 10
    more = os.path.join(scratch, "more-trips")
    for name, rows in (("communes", 0), ("commune_clusters", 0), ("trip_feed", 5)):
        spark.read.parquet(f"{source}/{name}.parquet").limit(rows).write.parquet(f"{more}/{name}.parquet")
    observatory.load_observatory(spark, more, target, force=True, no_truncate=True, refresh=False)
    ids = sorted(r.id for r in store.read("table", "trajets").collect())
    assert ids == list(range(1, 16))
