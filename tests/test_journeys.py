"""Journeys against a search through all chains of trains, on small made-up timetables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from ferrolens.operators import journeys
from ferrolens.plans import reports
from ferrolens.plans.reports import _written
from tests.rows import trips, villes

DAY = dt.date(2026, 6, 15)


def clock(minutes: int) -> str:
    return f"{minutes // 60:02d}:{minutes % 60:02d}:00"


def train(dep, arr, leaves, arrives, **more):
    return {"mode": "train", "departure_citycode": dep, "arrival_citycode": arr, "departure_time": leaves,
            "arrival_time": arrives, "service_start_date": DAY, "service_end_date": DAY, **more}


def fewest_and_earliest(rows, start, leave, change):
    """Per place the earliest arrival over all chains, and the fewest trips among chains arriving then."""
    found, chains = {}, [(start, leave - change, 0)]
    while chains:
        at, ready, n = chains.pop()
        for dep, arr, leaves, arrives in rows:
            if dep == at and leaves >= ready + change and n < 6:
                chains.append((arr, arrives, n + 1))
                if arr != start:
                    found[arr] = min(found.get(arr, (arrives, n + 1)), (arrives, n + 1))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_earliest_arrivals_equal_those_over_all_chains(spark, seed):
    random.seed(seed)
    rows = []
    for _ in range(45):
        dep, arr = random.sample("ABCDEFG", 2)
        leaves = random.randrange(300, 1500, 15)
        rows.append((dep, arr, leaves, leaves + random.randrange(10, 200, 5)))
    table = trips(spark, [train(a, b, clock(c), clock(d)) for a, b, c, d in rows + rows[:9]])
    found = journeys.earliest_arrivals(table, "A", DAY, _written).collect()
    expected = fewest_and_earliest(rows, "A", 360, 10)
    assert sorted(map(tuple, found)) == sorted((k, clock(t), n) for k, (t, n) in expected.items())


def test_a_later_arrival_with_fewer_trips_can_win(spark):
    rows = [train("A", "B", "06:00:00", "06:30:00"), train("B", "C", "06:40:00", "07:00:00"),
            train("A", "C", "06:00:00", "07:30:00"), train("C", "D", "23:50:00", "24:20:00"),
            train("D", "E", "24:29:59", "25:00:00"), train("D", "F", "24:30:00", "25:00:00"),
            train("C", "G", "7:45:00", "08:00:00"), train("C", "H", "08:00:00", "07:59:59"), train("C", "I", "08:61:00", "09:00:00"),
            train("C", "J", "08:00:00", "09:00:00", days_of_week="0111111"), train("C", "K", "08:00:00", "09:00:00", mode="bus")]
    found = {r.citycode: (r.heure_arrivee, r.nb_trajets)
             for r in journeys.earliest_arrivals(trips(spark, rows), "A", DAY, _written).collect()}
    assert found == {"B": ("06:30:00", 1), "C": ("07:00:00", 2), "D": ("24:20:00", 2), "F": ("25:00:00", 3)}
    for start in ("Z", None):
        assert journeys.earliest_arrivals(trips(spark, rows), start, DAY, _written).collect() == []


def test_rail_beside_flights_on_a_busy_hub(spark):
    random.seed(9)
    rows = [(dep, arr, t, t + random.randrange(20, 300)) for dep, arr in (("A", "H"), ("H", "B"), ("H", "C"), ("A", "C"), ("D", "H"))
            for t in random.sample(range(300, 1600), 40)]
    flights = [train("A", "B", "08:00:00", "09:10:00", mode="flight", emissions_co2=1500.0)] * 2 + [
        train("A", "C", "08:00:00", "09:00:00", mode="flight", emissions_co2=float("nan")),
        train("A", "C", "08:00:00", "08:55:00", mode="flight"), train("B", "A", "23:00:00", "24:10:00", mode="flight"),
        train("D", "C", "10:00:00", "11:00:00", mode="flight", emissions_co2=500.0)]
    table = trips(spark, [train(a, b, clock(c), clock(d)) for a, b, c, d in rows] + flights)
    found = {(r[0], r[1]): tuple(r)[2:] for r in journeys.flights_with_rail_alternative(table, DAY, _written).collect()}

    def rail(dep, arr):
        ways = [(d - c, 0) for a, b, c, d in rows if (a, b) == (dep, arr)]
        ways += [(h - c, 1) for a, b, c, d in rows for e, f, g, h in rows if (a, b, e, f) == (dep, e, b, arr) and g >= d + 10]
        return min(ways, default=(None, None))

    assert found == {("A", "B"): (2, 70.0, 3.0, *rail("A", "B")), ("A", "C"): (2, 55.0, 0.0, *rail("A", "C")),
                     ("B", "A"): (1, 70.0, 0.0, None, None), ("D", "C"): (1, 60.0, 0.5, *rail("D", "C"))}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_train_of_the_day_reaches_a_place_sooner(spark, data_root, scale):
    """Every usable train from a reached commune agrees with the result, and some train explains each arrival."""
    folder = os.path.join(data_root, scale)
    found = {r.citycode: r.heure_arrivee for r in reports.earliest_arrivals(spark, folder).collect()}
    villes = reports.villes_table(spark, folder)
    start = reports.resolve.commune_name_lookup(villes).where("name_norm = 'paris'").first().citycode
    day = journeys.day_trips(reports.resolved_trips(spark, folder, villes), DAY).where("mode = 'train'").collect()
    reached = {c: sum(int(x) * y for x, y in zip(t.split(":"), (3600, 60, 1))) for c, t in found.items()} | {start: 6 * 3600 - 600}
    arrivals = {}
    for t in day:
        if t.dep in reached and t.leaves >= reached[t.dep] + 600:
            arrivals[t.arr] = min(arrivals.get(t.arr, t.arrives), t.arrives)
    arrivals.pop(start, None)
    reached.pop(start)
    assert arrivals == reached


@pytest.mark.parametrize("seed", range(3))
def test_people_within_reach_equal_a_search_through_all_chains(spark, seed):
    random.seed(seed)
    rows = []
    for _ in range(60):
        dep, arr = random.sample("ABCDEFGH", 2)
        leaves = random.randrange(300, 1500, 10)
        rows.append((dep, arr, leaves, leaves + random.randrange(0, 150, 5)))
    people = {c: p for c, p in zip("ABCDEFG", (1.0, 2.0, 4.0, None, float("nan"), 8.0, 16.0))}
    towns = villes(spark, [{"citycode": c, "population_insee": p} for c, p in people.items()])
    table = trips(spark, [train(a, b, clock(c), clock(d)) for a, b, c, d in rows + rows[:9]])
    for limit in (120, 45):
        reached = {dep: set() for dep, *_ in rows}
        chains = [(dep, arr, leaves, arrives) for dep, arr, leaves, arrives in rows if arrives - leaves <= limit]
        while chains:
            start, at, left, arrived = chains.pop()
            reached[start].add(at)
            chains += [(start, arr, left, arrives) for dep, arr, leaves, arrives in rows
                       if dep == at and leaves >= arrived + 10 and arrives <= left + limit]
        expected = sorted((start, len(found - {start}), sum(people.get(c) or 0 for c in found - {start} - {"E"}))
                          for start, found in reached.items())
        found = journeys.population_within_reach(table, towns, DAY, _written, limit).collect()
        assert sorted(map(tuple, found)) == expected


def test_people_within_reach_of_a_hub_without_listing_journeys(spark):
    """Every place has trains to a hub and from it all day; only the day's trains are ever written."""
    places, written = [f"P{i:03d}" for i in range(60)], []

    def store(table, label):
        written.append(label)
        return _written(table, label)

    rows = [train(*ends, clock(t), clock(t + 50)) for p in places for t in range(300, 1400, 60) for ends in ((p, "H"), ("H", p))]
    towns = villes(spark, [{"citycode": c, "population_insee": 2.0} for c in [*places, "H"]])
    found = journeys.population_within_reach(trips(spark, rows), towns, DAY, store).collect()
    assert sorted(map(tuple, found)) == [(c, 60, 120.0) for c in ["H", *places]]
    assert written == ["day-trains"]


def test_people_within_reach_by_trains_and_changes_that_take_no_time(spark):
    rows = [train(a, b, "08:00:00", t) for a, b, t in
            (("C", "D", "08:00:00"), ("B", "C", "08:00:00"), ("A", "B", "08:00:00"), ("D", "E", "10:00:00"), ("D", "F", "10:00:01"))]
    towns = villes(spark, [{"citycode": c, "population_insee": 1.0} for c in "ABCDEF"])
    found = journeys.population_within_reach(trips(spark, rows), towns, DAY, _written, change_minutes=0).collect()
    assert sorted(map(tuple, found)) == [("A", 4, 4.0), ("B", 3, 3.0), ("C", 2, 2.0), ("D", 1, 1.0)]
