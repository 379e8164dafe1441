"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import inspect
import os

import pytest

from ferrolens.plans import reports
from ferrolens.plans.loaded import trips_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


RUNNERS = [(name, fn) for name, fn in inspect.getmembers(reports, inspect.isfunction)
           if fn.__module__ == reports.__name__ and not name.startswith("_")
           and name not in ("loaded_tables", "fragility_model", "log_records")]


@pytest.mark.parametrize("name,runner", RUNNERS)
def test_no_python_evaluation(spark, data_root, name, runner):
    plan = _plan(runner(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_resolution_uses_broadcast_lookups(spark, data_root):
    resolved = trips_table(spark, os.path.join(data_root, "sf0.001")) \
        .select("id", "departure_citycode", "arrival_citycode")
    resolved.collect()
    final = _plan(resolved)
    # Both trip ends probe a broadcast lookup; the second probe reuses the
    # first one's broadcast, and the alias pass needs no join at all.
    assert final.count("BroadcastHashJoin") >= 2
    assert "ReusedExchange" in final
    assert "SortMergeJoin" not in final


def test_filters_and_columns_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(reports.co2_by_distance_band(spark, folder))
    assert "EqualTo(mode,train)" in plan
    assert "route_long_name" not in plan


def test_aggregates_do_not_number_trips(spark, data_root):
    plan = _plan(reports.overview_kpis(spark, os.path.join(data_root, "sf0.001")))
    assert "row_index" not in plan
