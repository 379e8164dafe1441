"""Communes with and without night trains."""

from __future__ import annotations

import os

from ferrolens.operators import scenarios
from ferrolens.plans import reports
from ferrolens.plans.reports import _written
from tests.rows import trips, villes


def test_a_commune_served_by_night_alone_loses_its_station(spark, data_root):
    model = reports.fragility_model(spark, os.path.join(data_root, "sf0.001"))
    towns = villes(spark, [{"citycode": c, "lat_insee": 45.0, "lon_insee": lon, "has_gare": c == "C", "dist_gare_min_m": 5.0}
                           for c, lon in (("A", 1.0), ("B", 2.0), ("C", 3.0), ("D", None))])
    rows = [{"mode": "train", "departure_citycode": c, "departure_station": c, "route_id": r, "departure_time": t, "is_night_train": n}
            for c, r, t, n in (("A", "1", "08:00:00", False), ("A", "2", "22:00:00", True), ("A", "1", "09:00:00", None),
                               ("B", "2", "23:00:00", True))]
    stations = {c.cluster for c in model.centroids if c.has_gare}
    found = {r.citycode: r for r in scenarios.night_train_withdrawal(trips(spark, rows), towns, model, _written).collect()}
    assert {c: (r.nb_trains_avant, r.nb_trains_apres) for c, r in found.items()} == {"A": (3, 2), "B": (1, 0), "C": (0, 0), "D": (0, 0)}
    assert {c: (r.cluster_avant in stations, r.cluster_apres in stations) for c, r in found.items()} == {
        "A": (True, True), "B": (True, False), "C": (False, False), "D": (False, False)}

    served = {r.citycode: r for r in scenarios.served_communes(towns, trips(spark, rows[:1]), _written).collect()}
    assert (served["A"].nb_lignes_total, served["A"].amplitude_moy_h, served["A"].dist_gare_min_m) == (1, 0.0, None)
    assert 78_000 < served["B"].dist_gare_min_m < 79_000 and served["D"].dist_gare_min_m is None

    same = scenarios.night_train_withdrawal(trips(spark, rows[:1] + rows[2:3]), towns, model, _written)
    assert same.where("nb_trains_avant = nb_trains_apres AND cluster_avant = cluster_apres").count() == 4
