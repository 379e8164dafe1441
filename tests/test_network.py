"""Critical links against closing every link in turn, on small made-up networks."""

from __future__ import annotations

import random

import pytest

from ferrolens.operators import network
from ferrolens.plans.reports import _written
from tests.rows import trips, villes


def side_of(start, links):
    """The communes that the links join to ``start``."""
    found, waiting = {start}, [start]
    while waiting:
        at = waiting.pop()
        for link in links:
            if at in link:
                other = link[0] if link[1] == at else link[1]
                if other not in found:
                    found.add(other)
                    waiting.append(other)
    return found


@pytest.mark.parametrize("seed", range(3))
def test_critical_links_are_those_whose_closure_divides(spark, seed):
    random.seed(seed)
    codes = [f"{i:02d}" for i in range(26)]
    people = {c: random.choice([None, float("nan"), 100.0 * i]) for i, c in enumerate(codes[:-2])}
    pairs = [random.sample(codes, 2) for _ in range(26)] + [["X1", "X2"]]  # one network of two communes: a tie
    pairs += [list(reversed(pairs[0])), pairs[1]]
    rows = [{"mode": "train", "departure_citycode": a, "arrival_citycode": b} for a, b in pairs]
    rows += [{"mode": "bus", "departure_citycode": "00", "arrival_citycode": "X1"}, {"mode": "train", "departure_citycode": "00"},
             {"mode": "train", "departure_citycode": "00", "arrival_citycode": "00"}]
    expected = []
    links = {tuple(sorted(p)) for p in pairs}
    for a, b in links:
        sides = [side_of(end, links - {(a, b)}) for end in (b, a)]
        if sides[0] != sides[1]:
            cut = min(sides, key=len)
            known = [people.get(c) for c in cut]
            expected.append((a, b, sum(tuple(sorted(p)) == (a, b) for p in pairs), b if b in cut else a, len(cut),
                             sum(p for p in known if p is not None and p == p)))
    towns = villes(spark, [{"citycode": c, "population_insee": p} for c, p in people.items()])
    found = network.critical_links(trips(spark, rows), towns, _written).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_a_line_is_cut_anywhere_and_no_trains_give_no_links(spark):
    rows = [{"mode": "train", "departure_citycode": f"{i:02d}", "arrival_citycode": f"{i + 1:02d}"} for i in range(11)]
    found = {r.citycode_a: (r.citycode_coupe, r.nb_communes) for r in
             network.critical_links(trips(spark, rows), villes(spark, []), _written).collect()}
    assert found == {f"{i:02d}": (f"{i:02d}", i + 1) if i < 5 else (f"{i + 1:02d}", 11 - i) for i in range(11)}
    assert network.critical_links(trips(spark, []), villes(spark, []), _written).collect() == []
