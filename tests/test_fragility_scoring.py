"""Fragility summaries and the nearest-centroid scorer."""

from __future__ import annotations

import math

import pytest

from ferrolens.operators import fragility, scoring
from tests import rows


def test_cluster_profiles_rescale_across_cluster_means(spark):
    means = spark.createDataFrame(
        [(0, "a", "Faible", 3, 30000.0, None), (1, "b", "Élevée", 2, 10000.0, None),
         (2, "c", "Modérée", 1, 20000.0, None)],
        "cluster int, cluster_nom string, niveau_fragilite string, effectif bigint, "
        "revenu_median_uc double, taux_sans_voiture double")
    for f in fragility.PROFILE_FEATURES[2:]:
        means = means.withColumn(f, means["effectif"].cast("double"))
    got = {(r.cluster, r.nom): r.moyenne_normalisee
           for r in fragility.cluster_profiles(means).collect()}
    assert [got[(c, "revenu_median_uc")] for c in (0, 1, 2)] == [1.0, 0.0, 0.5]
    assert [got[(c, "taux_sans_voiture")] for c in (0, 1, 2)] == [None, None, None]
    assert len(got) == 3 * 6


def test_cluster_summary_modes_and_ties(spark):
    clusters = rows.clusters(spark, [
        {"row_id": 1, "city_name": "x", "cluster": 0, "cluster_nom": "b", "niveau_fragilite": "Élevée"},
        {"row_id": 2, "city_name": "x", "cluster": 0, "cluster_nom": "a", "niveau_fragilite": "Faible"},
        {"row_id": 3, "city_name": "x", "cluster": 0, "cluster_nom": None, "niveau_fragilite": "Faible"},
        {"row_id": 4, "city_name": "x", "cluster": 1, "cluster_nom": None, "niveau_fragilite": None},
    ])
    got = [tuple(r) for r in fragility.cluster_summary(clusters).collect()]
    assert got == [(0, "a", "Faible", 3), (1, None, None, 1)]


def test_fragility_by_area_severity_order_and_matrix(spark):
    villes = rows.villes(spark, [{"citycode": "1", "city_name": "x", "code_region": "R"},
                                 {"citycode": "2", "city_name": "y", "code_region": None}])
    levels = ["Inconnu", "Élevée", "Faible", "Modérée", "", None, "Faible", "Autre"]
    clusters = rows.clusters(spark, [
        {"row_id": i, "city_name": "x", "cluster": 0, "citycode": "1", "niveau_fragilite": lvl}
        for i, lvl in enumerate(levels)] + [
        {"row_id": 99, "city_name": "y", "cluster": 0, "citycode": "2",
         "niveau_fragilite": "Faible"},
        {"row_id": 98, "city_name": "z", "cluster": 0, "citycode": None,
         "niveau_fragilite": "Faible"}])
    by_area = fragility.fragility_by_area(clusters, villes)
    got = [(r.cle, r.niveau, r.nb) for r in by_area.collect()]
    assert got == [("R", "Faible", 2), ("R", "Modérée", 1), ("R", "Élevée", 1),
                   ("R", "Autre", 1), ("R", "Inconnu", 1)]
    matrix = [tuple(r) for r in fragility.fragility_matrix(by_area).collect()]
    assert matrix == [("R", 2, 0, 1, 0, 1)]
    with pytest.raises(ValueError):
        fragility.fragility_by_area(clusters, villes, by="code_postal")


def _population_model(*centroids):
    feature = scoring.Feature("population", 0, None, None, True)
    cents = tuple(scoring.Centroid(c, g, p, f"c{c}", lvl, (math.log1p(v),))
                  for c, g, p, lvl, v in centroids)
    return scoring.FragilityModel((feature,), {}, cents).validate()


def test_one_feature_model_assigns_within_stratum(spark):
    model = _population_model((0, True, 0, "Faible", 1000.0), (1, True, 1, "Modérée", 1e6),
                              (2, False, 0, "Élevée", 500.0))
    inputs = spark.createDataFrame(
        [("a", True, 2000.0), ("b", True, 800_000.0), ("c", False, 2000.0),
         ("d", None, 2000.0)], "citycode string, has_gare boolean, population double")
    for name in scoring.RAW_INPUTS:
        if name not in inputs.columns:
            inputs = inputs.withColumn(name, inputs["population"] * 0)
    feats = scoring.fragility_features(inputs, model.medians)
    got = {r.citycode: (r.cluster, r.cluster_nom, r.niveau_fragilite) for r in
           scoring.assign_clusters(scoring.scale_features(feats, model), model).collect()}
    assert got == {"a": (0, "c0", "Faible"), "b": (1, "c1", "Modérée"),
                   "c": (2, "c2", "Élevée"), "d": (None, None, None)}


def test_equidistant_centroids_go_to_lower_position(spark):
    model = _population_model((7, True, 1, "Faible", 10.0), (3, True, 0, "Faible", 10.0))
    scaled = spark.createDataFrame([("a", True, [math.log1p(10.0)])],
                                   "citycode string, has_gare boolean, vector array<double>")
    assert scoring.assign_clusters(scaled, model).first().cluster == 3


def test_station_distance_and_imputation(spark):
    inputs = spark.createDataFrame([("a", True, 5000.0, None), ("b", False, 5000.0, None),
                                    ("c", False, None, None), ("d", None, 5000.0, 2.0)],
                                   "citycode string, has_gare boolean, dist_gare_min_m double, "
                                   "population double")
    for name in scoring.RAW_INPUTS:
        if name not in inputs.columns:
            inputs = inputs.withColumn(name, inputs["population"] * 0)
    feats = {r.citycode: r for r in scoring.fragility_features(
        inputs, {"dist_gare_min_m": 7600.0}).collect()}
    assert feats["a"].dist_gare_corrected == 0.0
    assert feats["b"].dist_gare_corrected == 5000.0
    assert feats["c"].dist_gare_corrected == 7600.0
    assert feats["d"].dist_gare_corrected is None
    assert feats["a"].population == 1.0 and feats["d"].population == 2.0
    assert feats["a"].stress_mobilite == 0.0


def test_clip_then_log_and_null_stays_null(spark):
    feature_log = scoring.Feature("population", 0, 20.0, 1000.0, True)
    feature_lin = scoring.Feature("part_65plus", 1, 0.1, 0.5, False)
    model = scoring.FragilityModel((feature_log, feature_lin), {}, ())
    feats = spark.createDataFrame([("a", True, 5.0, 0.9), ("b", True, 1e9, None)],
                                  "citycode string, has_gare boolean, population double, "
                                  "part_65plus double")
    got = {r.citycode: r.vector for r in scoring.scale_features(feats, model).collect()}
    assert got["a"] == [math.log1p(20.0), 0.5]
    assert got["b"] == [math.log1p(1000.0), None]


def test_model_rejects_wrong_centroid_length():
    feature = scoring.Feature("population", 0, None, None, True)
    bad = scoring.Centroid(0, True, 0, "c0", "Faible", (1.0, 2.0))
    with pytest.raises(ValueError, match="centroid length"):
        scoring.FragilityModel((feature,), {}, (bad,)).validate()


def test_model_agreement_rollup(spark):
    clusters = rows.clusters(spark, [
        {"row_id": 1, "city_name": "x", "cluster": 0, "citycode": "a"},
        {"row_id": 2, "city_name": "x", "cluster": 0, "citycode": "b"},
        {"row_id": 3, "city_name": "x", "cluster": 1, "citycode": "c"},
        {"row_id": 4, "city_name": "x", "cluster": 1, "citycode": None},
        {"row_id": 5, "city_name": "x", "cluster": 1, "citycode": "d"}])
    scored = spark.createDataFrame([("a", 0), ("b", 1), ("c", 1), ("d", None)],
                                   "citycode string, cluster int")
    got = {r.cluster: (r.nb, r.nb_accord, r.taux_accord)
           for r in scoring.model_agreement(clusters, scored).collect()}
    assert got == {0: (2, 1, 0.5), 1: (1, 1, 1.0), None: (3, 2, 2 / 3)}
