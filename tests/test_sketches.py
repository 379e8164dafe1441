"""The sketch-based indicators stay within their stated error on the sample tables."""

from __future__ import annotations

import os

import pytest

from ferrolens.operators import overview
from ferrolens.plans import reports
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values, v, p, tol=0.01):
    """``v`` has a rank among ``values`` within ``tol * n`` of the rank ``p * n``."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return below <= (p + tol) * n and upto >= (p - tol) * n


def test_approx_distance_median(spark, folder):
    _, rows = duckdb_rows(folder, "SELECT distance_km FROM trip_feed "
                                  "WHERE distance_km IS NOT NULL AND NOT isnan(distance_km)")
    values = [r[0] for r in rows]
    got = reports.approx_distance_median(spark, folder).first()
    assert got["n"] == len(values)
    assert got["distance_mediane_km"] in set(values)
    assert _rank_ok(values, got["distance_mediane_km"], 0.5)


def test_approx_co2_quartiles(spark, folder):
    _, rows = duckdb_rows(folder, "SELECT mode, co2_per_pkm FROM trip_feed "
                                  "WHERE mode IN ('train', 'flight') AND co2_per_pkm IS NOT NULL")
    by_mode: dict[str, list[float]] = {}
    for mode, v in rows:
        by_mode.setdefault(mode, []).append(v)
    got = {r["mode"]: r for r in reports.approx_co2_quartiles(spark, folder).collect()}
    assert set(got) == set(by_mode)
    for mode, values in by_mode.items():
        r = got[mode]
        assert r["count"] == len(values)
        assert r["q1"] <= r["mediane"] <= r["q3"]
        for p, v in ((0.25, r["q1"]), (0.5, r["mediane"]), (0.75, r["q3"])):
            assert _rank_ok(values, v, p), (mode, p, v)


def test_approx_served_communes(spark, folder):
    _, rows = duckdb_rows(folder, f"SELECT count(*) FROM ({overview.SERVED_COMMUNES_SQL.strip()})")
    exact = rows[0][0]
    estimate = reports.approx_served_communes(spark, folder).first()[0]
    assert (estimate == 0) == (exact == 0)
    assert abs(estimate - exact) <= 0.05 * exact
