"""Attaching trips and clusters to communes."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferrolens.functions.text import norm
from ferrolens.operators.resolve import (commune_name_lookup, resolve_by_alias,
                                         resolve_by_coordinates, resolve_by_name,
                                         resolve_trip_cities)
from tests import rows


def _communes(spark):
    return rows.villes(spark, [
        {"citycode": "75056", "city_name": "Paris", "has_gare": True, "population_insee": 2e6},
        {"citycode": "69123", "city_name": "Lyon", "has_gare": True, "population_insee": 5e5},
        {"citycode": "13055", "city_name": "Marseille", "has_gare": True},
        {"citycode": "01001", "city_name": "Saint-Denis", "has_gare": False,
         "population_insee": 9e4},
        {"citycode": "01002", "city_name": "Saint-Denis", "has_gare": True,
         "population_insee": 10.0},
        {"citycode": "01003", "city_name": "SAINT-DENIS", "has_gare": None,
         "population_insee": 1e6},
        {"citycode": "02001", "city_name": "Œuilly", "has_gare": False},
        {"citycode": "02002", "city_name": "L’Étang-Salé", "has_gare": False},
        {"citycode": "02003", "city_name": "Ville", "has_gare": False, "population_insee": None},
        {"citycode": "02004", "city_name": "Ville", "has_gare": False, "population_insee": 5.0},
        {"citycode": "02000", "city_name": "Ville", "has_gare": False, "population_insee": 5.0},
    ])


def test_norm_folds_case_accents_and_ligatures(spark):
    df = spark.createDataFrame([("Œuilly-lès-Bains",), ("L’Étang Salé",), ("STRAßE",),
                                ("Paris-Nord ",), ("école",), ("Huế",), ("ﬁnistère",)], "x string")
    got = [r[0] for r in df.select(norm(F.col("x"))).collect()]
    assert got == ["oeuilly-les-bains", "l'etang sale", "strasse", "paris-nord ", "ecole", "hue", "finistere"]


def test_name_lookup_prefers_station_then_population_then_code(spark):
    lookup = {r.name_norm: r.citycode for r in commune_name_lookup(_communes(spark)).collect()}
    assert lookup["saint-denis"] == "01002"
    assert lookup["ville"] == "02000"
    assert lookup["oeuilly"] == "02001"
    assert lookup["l'etang-sale"] == "02002"


def test_trip_resolution_cases(spark):
    trips = rows.trips(spark, [
        {"departure_city": "lyon", "departure_country": "FR",
         "arrival_city": "Paris 09 Opera", "arrival_country": "FR"},
        {"departure_city": "Paris-Nord", "departure_country": "FR",
         "arrival_city": "paris bercy", "arrival_country": "FR"},
        {"departure_city": "Lyon", "departure_country": "fr",
         "arrival_city": "Lyon", "arrival_country": "DE"},
        {"departure_city": "Inconnue", "departure_country": "FR",
         "arrival_city": "SAINT-DENIS", "arrival_country": "FR"},
        {"departure_city": "oeuilly", "departure_country": "FR",
         "arrival_city": None, "arrival_country": "FR"},
        {"departure_city": "Marseille Saint-Charles", "departure_country": "FR",
         "arrival_city": "L'Etang-Sale", "arrival_country": None},
    ])
    villes = _communes(spark)
    got = {r.id: (r.departure_citycode, r.arrival_citycode)
           for r in resolve_trip_cities(trips, villes).collect()}
    assert got == {1: ("69123", "75056"), 2: (None, "75056"), 3: (None, None),
                   4: (None, "01002"), 5: ("02001", None), 6: ("13055", None)}
    exact = {r.id: (r.departure_citycode, r.arrival_citycode)
             for r in resolve_by_name(trips, villes).collect()}
    assert exact[1] == ("69123", None) and exact[2] == (None, None)
    alias = sorted((r.id, r.side, r.citycode) for r in resolve_by_alias(trips, villes).collect())
    assert alias == [(1, "arrival", "75056"), (2, "arrival", "75056"),
                     (6, "departure", "13055")]


def test_resolution_keeps_row_count_with_repeated_rows(spark):
    one = {"departure_city": "Lyon", "departure_country": "FR", "arrival_city": "Lyon",
           "arrival_country": "FR"}
    trips = rows.trips(spark, [one] * 5)
    assert resolve_trip_cities(trips, _communes(spark)).count() == 5


def test_coordinates_round_half_away_from_zero(spark):
    villes = rows.villes(spark, [
        {"citycode": "A", "city_name": "a", "lat_insee": 45.00005, "lon_insee": -1.00005},
        {"citycode": "B", "city_name": "b", "lat_insee": 46.0, "lon_insee": 2.0,
         "has_gare": False, "population_insee": 100.0},
        {"citycode": "C", "city_name": "c", "lat_insee": 46.0, "lon_insee": 2.0,
         "has_gare": True, "population_insee": 1.0},
        {"citycode": "D", "city_name": "d", "lat_insee": None, "lon_insee": 3.0},
    ])
    clusters = rows.clusters(spark, [
        {"row_id": 1, "city_name": "a", "cluster": 0, "lat_insee": 45.0001,
         "lon_insee": -1.0001},
        {"row_id": 2, "city_name": "b", "cluster": 0, "lat_insee": 46.0000149,
         "lon_insee": 1.99999},
        {"row_id": 3, "city_name": "x", "cluster": 0, "lat_insee": 45.00004,
         "lon_insee": -1.00005},
        {"row_id": 4, "city_name": "d", "cluster": 0, "lat_insee": None, "lon_insee": 3.0},
        {"row_id": 5, "city_name": "e", "cluster": 0, "lat_insee": 10.0, "lon_insee": 10.0,
         "citycode": "KEEP"},
    ])
    got = {r.row_id: r.citycode for r in resolve_by_coordinates(clusters, villes).collect()}
    assert got == {1: "A", 2: "C", 3: None, 4: None, 5: "KEEP"}


def test_names_are_folded_once_however_many_trips_have_them(spark):
    towns = rows.villes(spark, [{"citycode": "1", "city_name": "Besançon"}])
    trips = rows.trips(spark, [{"departure_city": "BESANÇON", "departure_country": "FR"}] * 3).select(
        "id", "departure_city", "departure_country", "arrival_city", "arrival_country")
    coded = resolve_trip_cities(trips, towns)
    assert [r.departure_citycode for r in coded.collect()] == ["1"] * 3
    steps = coded._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [step for step in steps if "translate(" in step and "id#" in step]
