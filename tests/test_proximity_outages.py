"""Nearest stations anywhere on the globe, and outages with the requests that fall into them."""

from __future__ import annotations

import datetime as dt
import math
import random

from ferrolens.operators import outages, proximity
from ferrolens.plans.reports import _written
from ferrolens.sources.schemas import SCRAPE_UP
from tests.rows import events, villes


def distance(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def nearest(spark, stations, others, more=()):
    table = villes(spark, [{"citycode": c, "lat_insee": p[0], "lon_insee": p[1], "has_gare": True} for c, p in stations.items()]
                   + [{"citycode": c, "lat_insee": p[0], "lon_insee": p[1], "has_gare": g} for (c, p), g in
                      zip(others.items(), [None, False] * len(others))] + list(more))
    return {r.citycode: (r.gare_citycode, r.distance_km) for r in proximity.nearest_station(table, _written).collect()}


def test_nearest_stations_equal_those_of_all_pairs_on_the_whole_globe(spark):
    random.seed(2)
    stations = {f"s{i:02d}": (random.uniform(-60, 60), random.uniform(-180, 180)) for i in range(25)}
    stations |= {"pole": (89.9, 10.0), "west": (0.0, -179.99), "twin": (0.0, -179.99)}
    others = {f"c{i:02d}": (math.degrees(math.asin(random.uniform(-1, 1))), random.uniform(-180, 180)) for i in range(60)}
    others |= {"polar": (89.9, -170.0), "east": (0.0, 179.99), "same": stations["s03"]}
    found = nearest(spark, stations, others, [{"citycode": "x", "lat_insee": math.nan, "lon_insee": 1.0}, {"citycode": "y"}])
    assert found.keys() == others.keys()
    for code, point in others.items():
        station, km = min(((distance(point, p), s) for s, p in stations.items()))[::-1]
        assert found[code][0] == station and math.isclose(found[code][1], km, abs_tol=1e-9), code
    assert found["east"][0] == "twin" and found["polar"][0] == "pole" and found["same"] == ("s03", 0.0)


def test_stations_close_together_are_not_all_compared(spark):
    random.seed(4)
    stations = {f"s{i:03d}": (45 + random.uniform(0, 0.1), 5 + random.uniform(0, 0.1)) for i in range(400)} | {"far": (-30.0, 100.0)}
    others = {f"c{i:02d}": (45 + random.uniform(0, 0.1), 5 + random.uniform(0, 0.1)) for i in range(20)} | {"lone": (10.0, 60.0)}
    rows = [{"citycode": c, "lat_insee": p[0], "lon_insee": p[1]} for c, p in stations.items()]
    assert proximity.first_side(villes(spark, rows).selectExpr("lat_insee lat", "lon_insee lon")) < 2.0 ** -12
    found = nearest(spark, stations, others)
    for code, point in others.items():
        station, km = min(((distance(point, p), s) for s, p in stations.items()))[::-1]
        assert found[code][0] == station and math.isclose(found[code][1], km, abs_tol=1e-9), code


def test_one_station_at_the_other_end_of_the_world_or_none(spark):
    assert math.isclose(nearest(spark, {"s": (10.0, 20.0)}, {"c": (-10.0, -160.0)})["c"][1], 6371 * math.pi, rel_tol=1e-7)
    assert nearest(spark, {}, {"c": (1.0, 1.0)}) == {"c": (None, None)}
    assert nearest(spark, {"s": (1.0, 1.0)}, {}) == {}


def at(minutes):
    return dt.datetime(2026, 11, 1, 22, 0) + dt.timedelta(minutes=minutes)


def test_outages_over_midnight_and_the_requests_in_them(spark):
    ups = {0: 1, 30: 0, 60: 0, 90: None, 119: 0, 121: 0, 150: math.nan, 180: 1, 210: 0, 240: 1, 270: 0}
    rows = [(at(m), "api", "a", up if up is None else float(up)) for m, up in ups.items()]
    rows += [(at(180), "api", "a", 1.0), (at(60), "api", "a", 1.0), (at(100), "db", "b", 0.0), (at(3000), "db", "b", 1.0),
             (at(0), "ok", "c", 1.0), (at(0), "gone", "d", None)]
    samples = spark.createDataFrame(rows, SCRAPE_UP)
    calls = [(1, 30, 500), (1, 30, 500), (2, 29, 500), (3, 179, 200), (4, 180, 503), (5, 120, None), (6, 5000, 599), (7, 250, 600)]
    requests = events(spark, [{"event_id": i, "ts": at(m), "status": s} for i, m, s in calls])
    found = sorted(map(tuple, outages.service_outages(samples, requests).collect()))
    assert found == [("api", "a", at(30), at(180), 9000.0, 4, 3, 1), ("api", "a", at(210), at(240), 1800.0, 1, 0, 0),
                     ("api", "a", at(270), None, None, 1, 1, 1), ("db", "b", at(100), at(3000), 174000.0, 1, 4, 1)]
    none = outages.service_outages(samples, requests.limit(0)).collect()
    assert len(none) == 4 and all(r.nb_requetes == r.nb_5xx == 0 for r in none)
