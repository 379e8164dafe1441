"""Trip indicators on small hand-built tables, with their traps."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ferrolens.operators import carbon, explorer, overview, quality
from tests import rows


def _bands(spark, rows_):
    return spark.createDataFrame(rows_, "dist_min double, nb_trajets bigint, train_pkm double, "
                                        "train_emissions_g double")


def test_co2_avoided_example_and_factor_law(spark):
    bands = _bands(spark, [(0.0, 10, 400_000.0, 800_000.0), (50.0, 10, 600_000.0, 1_200_000.0)])
    got = carbon.co2_avoided(bands, 200).collect()
    assert [r.avion_t for r in got] == [80.0, 120.0]
    assert got[0].co2_avion_estime_t == 200.0
    assert got[0].co2_train_total_t == 2.0
    assert got[0].co2_evite_t == 198.0
    assert got[0].max_km == 50.0
    doubled = carbon.co2_avoided(bands, 400).collect()
    assert [r.avion_t for r in doubled] == [160.0, 240.0]
    default = carbon.co2_avoided(bands, None).first()
    assert default.facteur_avion_g_par_pkm == 230.0
    assert carbon.co2_avoided(bands, 0).first().facteur_avion_g_par_pkm == 230.0
    for bad in (-1, 1000.5):
        with pytest.raises(ValueError):
            carbon.co2_avoided(bands, bad)


def test_bands_ignore_flights_nan_and_null(spark):
    trips = rows.trips(spark, [
        {"mode": "train", "distance_km": 49.9, "emissions_co2": 10.0},
        {"mode": "train", "distance_km": 50.0, "emissions_co2": 5.0},
        {"mode": "train", "distance_km": 50.0, "emissions_co2": 5.0},
        {"mode": "train", "distance_km": float("nan"), "emissions_co2": 1.0},
        {"mode": "train", "distance_km": 10.0, "emissions_co2": None},
        {"mode": "flight", "distance_km": 10.0, "emissions_co2": 1.0},
        {"mode": "Train", "distance_km": 10.0, "emissions_co2": 1.0},
    ])
    got = sorted(tuple(r) for r in carbon.co2_by_distance_band(trips).collect())
    assert got == [(0.0, 1, 49.9, 10.0), (50.0, 2, 100.0, 10.0)]


def test_co2_distribution_interpolates(spark):
    trips = rows.trips(spark, [{"mode": "train", "co2_per_pkm": v} for v in (1.0, 2.0, 3.0, 10.0)]
                       + [{"mode": "flight", "co2_per_pkm": 100.0}])
    got = {r.mode: r for r in carbon.co2_distribution(trips).collect()}
    assert got["train"].mediane == 2.5
    assert got["train"].q1 == 1.75 and got["train"].q3 == 4.75
    assert got["flight"]["count"] == 1 and got["flight"].q1 == 100.0
    approx = {r.mode: r for r in carbon.approx_co2_quartiles(trips).collect()}
    assert approx["train"].mediane in (2.0, 3.0)


def test_day_night_split_and_kpis_on_empty_input(spark):
    empty = rows.trips(spark, [])
    split = {r.segment: (r.nb_trajets, r.part) for r in overview.day_night_split(empty).collect()}
    assert split == {"jour": (0, 0.0), "nuit": (0, 0.0)}
    kpi = overview.overview_kpis(empty).first()
    assert kpi.total_trajets == 0 and kpi.part_nuit == 0.0 and kpi.nb_operateurs == 0
    assert kpi.distance_mediane_km is None and kpi.co2_moyen_par_pkm is None
    assert kpi.emissions_co2_totales_t == 0.0 and kpi.part_transfrontalier == 0.0


def test_overview_kpis_counts(spark):
    trips = rows.trips(spark, [
        {"agency_name": "A", "is_night_train": True, "departure_country": "FR",
         "arrival_country": "", "distance_km": 1.0, "departure_citycode": "X",
         "emissions_co2": 2e6},
        {"agency_name": "", "is_night_train": None, "departure_country": "FR",
         "arrival_country": "FR", "distance_km": 2.0, "arrival_citycode": "X"},
        {"agency_name": "a", "is_night_train": False, "departure_country": "fr",
         "arrival_country": None, "distance_km": 3.0, "arrival_citycode": "Y"},
        {"agency_name": None, "distance_km": 10.0, "co2_per_pkm": 4.0},
        {"agency_name": "A", "distance_km": float("nan")},
    ])
    k = overview.overview_kpis(trips).first()
    assert k.total_trajets == 5 and k.part_nuit == 0.2
    assert k.nb_operateurs == 2 and k.nb_villes_desservies == 2 and k.nb_pays == 2
    assert k.part_transfrontalier == 0.2
    assert k.distance_mediane_km == 2.5
    assert k.co2_moyen_par_pkm == 4.0 and k.emissions_co2_totales_t == 2.0


def test_night_flag_null_is_day_in_aggregates_but_fails_filters(spark):
    trips = rows.trips(spark, [{"mode": "train", "distance_km": 30.0, "is_night_train": f}
                               for f in (True, False, None)])
    bins = explorer.distance_bins(trips).first()
    assert (bins.bin_min, bins.count_jour, bins.count_nuit) == (25.0, 2, 1)
    assert explorer.filter_trips(trips, is_night=False).count() == 1
    assert explorer.filter_trips(trips, is_night=True).count() == 1
    assert explorer.filter_trips(trips, is_night=None).count() == 3


def ids(df):
    return sorted(r.id for r in df.collect())


def test_filter_trips_criteria(spark):
    trips = rows.trips(spark, [
        {"mode": "train", "agency_name": "A", "distance_km": 0.0},
        {"mode": "train", "agency_name": "A ", "distance_km": 5.0},
        {"mode": "bus", "agency_name": "A", "distance_km": float("nan")},
        {"mode": "train", "agency_name": "A", "distance_km": None},
    ])
    assert ids(explorer.filter_trips(trips, mode="", agency_name="A")) == [1, 3, 4]
    assert ids(explorer.filter_trips(trips, distance_min_km=0)) == [1, 2]
    assert ids(explorer.filter_trips(trips, distance_max_km=0)) == [1]
    assert ids(explorer.filter_trips(trips, mode="train", distance_min_km=1,
                                     distance_max_km=5)) == [2]


def test_page_trips_order_and_pages(spark):
    trips = rows.trips(spark, [{"distance_km": float(i % 7)} for i in range(40)]
                       + [{"distance_km": float("nan")}, {"distance_km": None}])
    page1 = explorer.page_trips(trips, "-distance_km", 1, 20).collect()
    assert page1[0].total == 42 and page1[0].pages == 3 and len(page1) == 20
    assert page1[0].distance_km is None and math.isnan(page1[1].distance_km)
    assert page1[2].distance_km == 6.0
    last = explorer.page_trips(trips, "distance_km", 3, 20).collect()
    assert len(last) == 2 and last[-1].distance_km is None
    assert explorer.page_trips(trips, "distance_km", 4, 20).count() == 0
    by_id = explorer.page_trips(trips, "-unknown", 1, 5).collect()
    assert [r.id for r in by_id] == [42, 41, 40, 39, 38]
    with pytest.raises(ValueError):
        explorer.page_trips(trips, "id", 1, 201)


def test_distance_histogram_width(spark):
    bins = spark.createDataFrame([(0.0, 1, 0), (75.0, 2, 1), (100.0, 4, 0), (225.0, 1, 1)],
                                 "bin_min double, count_jour bigint, count_nuit bigint")
    got = [tuple(r) for r in explorer.distance_histogram(bins, 110).collect()]
    assert got == [(100, 0.0, 100.0, 3, 1), (100, 100.0, 200.0, 4, 0), (100, 200.0, 300.0, 1, 1)]
    assert explorer.distance_histogram(bins, 25).count() == 4
    for bad in (10, 1001):
        with pytest.raises(ValueError):
            explorer.distance_histogram(bins, bad)


def test_top_operators_ties_and_bounds(spark):
    vols = spark.createDataFrame([("B", 5, 1), ("A", 5, 0), ("C", 9, 9), ("D", 1, 0)],
                                 "agency_name string, nb_trajets bigint, nb_nuit bigint")
    got = [(r.agency_name, r.part_nuit) for r in overview.top_operators(vols, 3).collect()]
    assert got == [("C", 1.0), ("A", 0.0), ("B", 0.2)]
    with pytest.raises(ValueError):
        overview.top_operators(vols, 51)


def test_quality_counts(spark):
    trips = rows.trips(spark, [{"trip_id": "T1", "source": None}, {"trip_id": "T1", "source": ""},
                               {"trip_id": None, "source": "a"}, {"trip_id": None, "source": "a"},
                               {"trip_id": "T2", "source": "a", "distance_km": 1.0}])
    dups = [tuple(r) for r in quality.duplicate_trip_ids(trips).collect()]
    assert dups == [("T1", 2)]
    vol = [tuple(r) for r in quality.volume_by_source(trips).collect()]
    assert vol == [("a", 3), ("", 1), ("(inconnu)", 1)]
    villes = rows.villes(spark, [{"citycode": "1", "city_name": "x", "lat_insee": 1.0}])
    clusters = rows.clusters(spark, [{"row_id": 1, "city_name": "x", "cluster": 0}])
    anomalies = {r.type: (r.nb, r.severite) for r in
                 quality.anomalies(trips, villes, clusters).collect()}
    assert anomalies == {"trip_id_dupliques": (1, "warn"), "depart_non_resolu": (5, "warn"),
                         "arrivee_non_resolue": (5, "warn"), "distance_manquante": (4, "info"),
                         "cluster_non_rattache": (1, "info"),
                         "ville_sans_coordonnees": (1, "error")}


def test_completeness_and_constraints(spark):
    trips = rows.trips(spark, [{"trip_id": ""}, {"trip_id": None}])
    villes = rows.villes(spark, [{"citycode": "1", "city_name": "x"},
                                 {"citycode": "1", "city_name": None, "code_dept": "1234"}])
    clusters = rows.clusters(spark, [{"row_id": 1, "city_name": "x", "cluster": 0,
                                      "citycode": "9"}])
    comp = quality.completeness({"trajets": trips, "villes": villes,
                                 "clusters": clusters.limit(0)})
    got = {(r.source_table, r.colonne): (r.nb_nuls, r.taux_complet) for r in comp.collect()}
    assert len(got) == 84
    assert got[("trajets", "trip_id")] == (1, 0.5)
    assert got[("clusters", "row_id")] == (0, 1.0)
    rules = {(r.source_table, r.rule): r.nb for r in
             quality.constraint_violations(trips, villes, clusters).collect()}
    assert rules == {("villes", "primary_key"): 2, ("villes", "not_null"): 1,
                     ("villes", "length"): 1, ("clusters", "primary_key"): 0,
                     ("clusters", "not_null"): 0, ("clusters", "foreign_key"): 1,
                     ("trajets", "primary_key"): 0}
    with pytest.raises(ValueError, match="villes.primary_key=2"):
        quality.assert_publishable(quality.constraint_violations(trips, villes, clusters))


def test_operator_profiles_rescale_and_rank(spark):
    card = spark.createDataFrame(
        [("A", 10, 2, 0.5, 100.0, 4.0), ("B", 30, 1, 0.0, None, 2.0), ("C", 20, 2, 0.5, 300.0, 2.0)],
        "agency_name string, nb_trajets bigint, nb_routes bigint, part_nuit double, "
        "distance_moy_km double, co2_moy_par_pkm double")
    got = {(r.agency_name, r.mesure): (r.valeur_normalisee, r.rang)
           for r in overview.operator_profiles(card).collect()}
    assert got[("A", "nb_trajets")] == (0.0, 3) and got[("B", "nb_trajets")] == (1.0, 1)
    assert got[("B", "distance_moy_km")] == (None, 3)
    assert got[("B", "co2_moy_par_pkm")] == (0.0, 1) and got[("C", "co2_moy_par_pkm")][1] == 2
    assert got[("A", "co2_moy_par_pkm")] == (1.0, 3)
    assert got[("A", "nb_routes")] == (1.0, 1) and got[("C", "nb_routes")] == (1.0, 2)
