"""Fitting the stratified fragility model with Spark ML k-means.

Medians and clipping bounds are exact aggregates over all communes; the
centroids come from distributed k-means, one model per station stratum.
Clusters are then ranked by a fragility score and given five levels.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrolens.operators import fragility, scoring
from ferrolens.plans.loaded import villes_table
from ferrolens.sources.tables import read_table

# Direction of each feature in the fragility score: +1 when a larger value
# means a more fragile commune, -1 when it means a better served one.
FRAGILITY_DIRECTION = {
    "dist_gare_corrected": 1.0, "stress_mobilite": 1.0, "nb_lignes_total": -1.0,
    "nb_trajets_moy_arret": -1.0, "amplitude_moy_h": -1.0, "densite_pop_km2": -1.0,
    "population": -1.0, "part_65plus": 1.0, "revenu_median_uc": -1.0,
}

CENTROID_SCHEMA = ("cluster int, has_gare boolean, position int, cluster_nom string, "
                   "niveau_fragilite string, centroid array<double>")


def _fitted_model(spark: SparkSession, villes: DataFrame, model_features: DataFrame,
                  iqr_k: float) -> scoring.FragilityModel:
    medians = {r["name"]: r["impute_median"]
               for r in scoring.fit_impute_medians(villes).collect()}
    feats = scoring.fragility_features(scoring.scoring_input(villes), medians)
    bounds = {r["name"]: r for r in scoring.fit_winsor_bounds(feats, iqr_k).collect()}
    flags = {r["name"]: bool(r["log_scaled"]) for r in model_features.collect()
             if r["position"] is not None}
    features = tuple(scoring.Feature(n, i, bounds[n]["clip_lo"], bounds[n]["clip_hi"],
                                     flags.get(n, n != "part_65plus"))
                     for i, n in enumerate(scoring.FEATURES))
    return scoring.FragilityModel(features, medians, ())


def fit_fragility_model(spark: SparkSession, folder: str, k_with_station: int = 4,
                        k_without_station: int = 4, iqr_k: float = 1.5,
                        seed: int = 7) -> DataFrame:
    """Fit centroids per station stratum and label them by fragility.

    A stratum with fewer different communes than clusters gets a cluster for each.

    Returns rows shaped like the model's centroid table: ``cluster,
    has_gare, position, cluster_nom, niveau_fragilite, centroid``.
    """
    villes = villes_table(spark, folder)
    model = _fitted_model(spark, villes, read_table(spark, folder, "model_features"), iqr_k)
    feats = scoring.fragility_features(scoring.scoring_input(villes), model.medians)
    scaled = scoring.scale_features(feats, model).where(F.col("has_gare").isNotNull())
    vectors = scaled.select("has_gare", "vector", array_to_vector("vector").alias("features"))
    fitted = []
    for has_gare, k in ((True, k_with_station), (False, k_without_station)):
        stratum = vectors.where(F.col("has_gare") == F.lit(has_gare))
        k = min(k, stratum.select("vector").distinct().count())
        if k > 1:
            centres = KMeans(k=k, seed=seed, featuresCol="features").fit(stratum).clusterCenters()
        else:  # k-means needs two clusters at least
            centres = [stratum.agg(Summarizer.mean(F.col("features"))).first()[0]] if k else []
        fitted += [(has_gare, i, [float(x) for x in c]) for i, c in enumerate(centres)]
    if not fitted:
        return spark.createDataFrame([], CENTROID_SCHEMA)
    n = len(scoring.FEATURES)
    means = [sum(c[2][j] for c in fitted) / len(fitted) for j in range(n)]
    spread = [max(1e-12, (sum((c[2][j] - means[j]) ** 2 for c in fitted) / len(fitted)) ** 0.5)
              for j in range(n)]
    score = {id(c): sum(FRAGILITY_DIRECTION[f] * (c[2][j] - means[j]) / spread[j]
                        for j, f in enumerate(scoring.FEATURES)) for c in fitted}
    ranked = sorted(fitted, key=lambda c: score[id(c)])
    levels = fragility.LEVELS
    rows = []
    for cluster_id, c in enumerate(ranked):
        level = levels[min(len(levels) - 1, cluster_id * len(levels) // len(ranked))]
        label = "Gare" if c[0] else "Sans gare"
        rows.append((cluster_id, c[0], c[1], f"c{cluster_id} - {label}", level, c[2]))
    return spark.createDataFrame(rows, CENTROID_SCHEMA)
