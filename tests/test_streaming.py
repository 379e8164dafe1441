"""Streaming jobs equal their batch counterparts and survive restarts."""

from __future__ import annotations

import datetime as dt
import os
from ferrolens.streaming import requests as request_streams
from tests import rows

T0 = dt.datetime(2026, 11, 2, 10, 0, 0)


def _event(i, seconds, arrive, status=200):
    ts = T0 + dt.timedelta(seconds=seconds)
    return {"event_id": i, "ts": ts, "ingest_ts": T0 + dt.timedelta(seconds=arrive),
            "container": "api-1", "method": "GET", "path": "/a", "status": status,
            "duration_ms": 10.0}


def _write(spark, folder, part, events):
    rows.events(spark, events).coalesce(1).write.parquet(
        os.path.join(folder, f"request_events.parquet/part={part}"))


def test_late_events_are_bounded_by_the_watermark(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(spark, src, 1, [_event(i, 600 + i, 601 + i) for i in range(5)])
    _write(spark, src, 2, [_event(50, 0, 700)])  # ten minutes late
    work = os.path.join(scratch, "work")
    request_streams.start_request_metrics(spark, src, f"{work}/w", f"{work}/c",
                                          max_files_per_trigger=1).awaitTermination()
    got = request_streams.read_request_metrics(spark, f"{work}/w")
    on_time = got.where("length_s = 60").agg({"nb": "sum"}).first()[0]
    assert 5 * 4 <= on_time <= 6 * 4


def test_copies_in_any_order_leave_the_first_delivered(spark, scratch):
    src = os.path.join(scratch, "in")
    first = [_event(i, i, i + 1) for i in range(10)]
    late = [{**e, "ingest_ts": e["ingest_ts"] + dt.timedelta(hours=7)} for e in first]
    _write(spark, src, 1, late[:5])  # the later copy arrives first
    _write(spark, src, 2, first)
    _write(spark, src, 3, late[5:])
    work = os.path.join(scratch, "work")
    for _ in range(2):  # the second run finds nothing new
        got = request_streams.dedup_request_events(spark, src, work).collect()
        assert sorted((r.event_id, r.ingest_ts) for r in got) == \
            [(e["event_id"], e["ingest_ts"]) for e in first]


def test_an_event_with_two_times_counts_once(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(spark, src, 1, [_event(1, 0, 1), _event(2, 5, 6)])
    _write(spark, src, 2, [{**_event(1, 600, 700)}])
    got = request_streams.stream_request_metrics(spark, src, os.path.join(scratch, "work"))
    assert got.where("length_s = 60").agg({"nb": "sum"}).first()[0] == 2 * 4
    assert got.count() == got.select("length_s", "window_start").distinct().count()


def test_dedup_stream_keeps_one_row_per_event(spark, scratch):
    src = os.path.join(scratch, "in")
    first = [_event(i, i, i + 1) for i in range(20)]
    _write(spark, src, 1, first)
    _write(spark, src, 2, [{**e, "ingest_ts": e["ingest_ts"] + dt.timedelta(hours=5)}
                           for e in first[:5]])
    work = os.path.join(scratch, "work")
    request_streams.start_event_dedup(spark, src, f"{work}/e", f"{work}/c",
                                      max_files_per_trigger=1).awaitTermination()
    _write(spark, src, 3, [first[7]] + [_event(99, 99, 100)])
    request_streams.start_event_dedup(spark, src, f"{work}/e", f"{work}/c").awaitTermination()
    got = {r.event_id: r.ingest_ts
           for r in request_streams.read_unique_events(spark, f"{work}/e").collect()}
    assert sorted(got) == list(range(20)) + [99]
    assert all(got[e["event_id"]] == e["ingest_ts"] for e in first)


# Per window: the distinct events that are on time in arrival order (none
# earlier-arrived has a ts more than 2 minutes later) and all distinct events.
_METRIC_BOUNDS_SQL = """
WITH firsts AS (
  SELECT event_id, arg_min(ts, ingest_ts) AS ts, min(ingest_ts) AS ingest_ts,
         arg_min(status, ingest_ts) AS status
  FROM request_events GROUP BY event_id),
ordered AS (
  SELECT *, max(ts) OVER (ORDER BY ingest_ts, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM firsts),
flagged AS (
  SELECT ts, status BETWEEN 500 AND 599 AS err,
         coalesce(ts >= seen - INTERVAL 2 MINUTE, true) AS on_time FROM ordered),
fanned AS (
  SELECT l.length_s, (epoch_us(ts) // 15000000 - k) * 15000000 AS start_us, err, on_time
  FROM flagged, (VALUES (60), (300)) l(length_s), range(0, 20) r(k)
  WHERE k < l.length_s // 15)
SELECT length_s, make_timestamp(start_us) AS window_start,
       count(*) FILTER (WHERE on_time) AS lo, count(*) AS hi,
       count(*) FILTER (WHERE on_time AND err) AS lo_5xx, count(*) FILTER (WHERE err) AS hi_5xx
FROM fanned GROUP BY ALL"""


def test_metrics_stream_within_its_lateness_bounds(spark, data_root):
    from tests.oracle import duckdb_rows
    folder = os.path.join(data_root, "sf0.01")
    _, bounds = duckdb_rows(folder, _METRIC_BOUNDS_SQL)
    limits = {(r[0], r[1]): r[2:] for r in bounds}
    got = {(r["length_s"], r["window_start"]): (r["nb"], r["nb_5xx"])
           for r in request_streams.stream_request_metrics(spark, folder).collect()}
    for key, (nb, nb_5xx) in got.items():
        lo, hi, lo_5xx, hi_5xx = limits[key]
        assert lo <= nb <= hi and lo_5xx <= nb_5xx <= hi_5xx, (key, nb, nb_5xx, limits[key])
    missing = [k for k, v in limits.items() if v[0] > 0 and k not in got]
    assert not missing, missing[:5]
