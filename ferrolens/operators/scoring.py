"""Fragility scoring of communes with a stratified nearest-centroid model.

The model (feature order, clip bounds, log flags, imputation medians and
centroids) is a handful of numbers. It is read once on the driver, checked,
and applied as literal expressions, so scoring is a projection that runs on
the executors with no shuffle, on batches and streams alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from ferrolens.sources import sql_views as views

# Raw inputs of the model, as named in the scoring input.
RAW_INPUTS = ("population", "densite_pop_km2", "part_65plus", "revenu_median_uc",
              "nb_lignes_total", "nb_trajets_moy_arret", "amplitude_moy_h",
              "taux_sans_voiture", "distance_dom_trav_med_km", "dist_gare_min_m")

# Features in vector order.
FEATURES = ("dist_gare_corrected", "stress_mobilite", "nb_lignes_total", "nb_trajets_moy_arret",
            "amplitude_moy_h", "densite_pop_km2", "population", "part_65plus",
            "revenu_median_uc")

# Raw inputs that pass through as features unchanged after imputation.
PASSTHROUGH = ("nb_lignes_total", "nb_trajets_moy_arret", "amplitude_moy_h", "densite_pop_km2",
               "population", "part_65plus", "revenu_median_uc")

# Largest model accepted: the parameters are held as literals in the plan.
MAX_MODEL_ROWS = 10_000


@dataclass(frozen=True)
class Feature:
    name: str
    position: int
    clip_lo: float | None
    clip_hi: float | None
    log_scaled: bool


@dataclass(frozen=True)
class Centroid:
    cluster: int
    has_gare: bool
    position: int
    cluster_nom: str | None
    niveau_fragilite: str | None
    centroid: tuple[float, ...]


@dataclass(frozen=True)
class FragilityModel:
    features: tuple[Feature, ...]
    medians: dict
    centroids: tuple[Centroid, ...]

    def validate(self) -> "FragilityModel":
        n = len(self.features)
        bad = [c.cluster for c in self.centroids if len(c.centroid) != n]
        if bad:
            raise ValueError(f"centroid length differs from the {n} model features "
                             f"for cluster(s) {bad}")
        return self


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"{what} has more than {MAX_MODEL_ROWS} rows; not a model table")
    return rows


def read_model(model_features: DataFrame, model_centroids: DataFrame) -> FragilityModel:
    """Collect and check the (small) model tables."""
    frows = _bounded_rows(model_features, "model_features")
    features = tuple(sorted(
        (Feature(r["name"], int(r["position"]), r["clip_lo"], r["clip_hi"], bool(r["log_scaled"]))
         for r in frows if r["position"] is not None), key=lambda f: f.position))
    medians = {r["name"]: r["impute_median"] for r in frows if r["impute_median"] is not None}
    crows = _bounded_rows(model_centroids, "model_centroids")
    centroids = tuple(sorted(
        (Centroid(int(r["cluster"]), bool(r["has_gare"]), int(r["position"]), r["cluster_nom"],
                  r["niveau_fragilite"], tuple(float(x) for x in r["centroid"]))
         for r in crows), key=lambda c: (c.has_gare, c.position)))
    return FragilityModel(features, medians, centroids).validate()


def scoring_input(villes: DataFrame) -> DataFrame:
    """Communes as scoring input: code, station flag and the ten raw inputs."""
    renamed = {"population": F.col("population_insee")}
    return villes.select("citycode", "has_gare", *[
        renamed.get(n, F.col(n)).cast("double").alias(n) for n in RAW_INPUTS])


def fragility_features(inputs: DataFrame, medians: dict) -> DataFrame:
    """Impute the raw inputs, then derive station distance and mobility stress.

    A NULL input takes the model's median, else 1.0 for population, else 0.0.
    """
    def filled(name: str) -> Column:
        default = medians.get(name)
        if default is None:
            default = 1.0 if name == "population" else 0.0
        return F.coalesce(F.col(name).cast("double"), F.lit(float(default)))
    dist = (F.when(F.col("has_gare"), F.lit(0.0))
            .when(~F.col("has_gare"), filled("dist_gare_min_m")))
    stress = filled("taux_sans_voiture") * filled("distance_dom_trav_med_km")
    return inputs.select("citycode", "has_gare", dist.alias("dist_gare_corrected"),
                         stress.alias("stress_mobilite"),
                         *[filled(n).alias(n) for n in PASSTHROUGH])


def _scaled(feature: Feature) -> Column:
    x = F.col(feature.name).cast("double")
    clipped = x
    if feature.clip_lo is not None:
        clipped = F.greatest(clipped, F.lit(float(feature.clip_lo)))
    if feature.clip_hi is not None:
        clipped = F.least(clipped, F.lit(float(feature.clip_hi)))
    if feature.log_scaled:
        clipped = F.log1p(F.greatest(clipped, F.lit(0.0)))
    # greatest and least skip NULLs, so a NULL input is restored explicitly.
    return F.when(x.isNotNull(), clipped)


def scale_features(features: DataFrame, model: FragilityModel) -> DataFrame:
    """Clip each feature to its bounds and log-scale the flagged ones, as a vector."""
    return features.select("citycode", "has_gare",
                           F.array(*[_scaled(f) for f in model.features]).alias("vector"))


def _distance(vector: Column, centroid: tuple[float, ...]) -> Column:
    total = None
    for i, c in enumerate(centroid):
        term = F.pow(vector[i] - F.lit(float(c)), F.lit(2.0))
        total = term if total is None else total + term
    return F.sqrt(total)


def _nearest(vector: Column, centroids: list[Centroid]) -> Column:
    if not centroids:
        return F.lit(None).cast("int")
    candidates = F.array(*[F.struct(_distance(vector, c.centroid).alias("d"),
                                    F.lit(c.position).alias("p"), F.lit(c.cluster).alias("c"))
                           for c in centroids])
    return F.array_min(candidates)["c"]


def assign_clusters(scaled: DataFrame, model: FragilityModel) -> DataFrame:
    """Nearest centroid within the row's station stratum; ties to the lower position."""
    with_gare = [c for c in model.centroids if c.has_gare]
    without = [c for c in model.centroids if not c.has_gare]
    cluster = (F.when(F.col("has_gare"), _nearest(F.col("vector"), with_gare))
               .when(~F.col("has_gare"), _nearest(F.col("vector"), without)))
    names = F.create_map(*[x for c in model.centroids
                           for x in (F.lit(c.cluster), F.lit(c.cluster_nom))])
    levels = F.create_map(*[x for c in model.centroids
                            for x in (F.lit(c.cluster), F.lit(c.niveau_fragilite))])
    out = scaled.withColumn("cluster", cluster.cast("int"))
    return out.select("citycode", "cluster",
                      F.try_element_at(names, F.col("cluster")).alias("cluster_nom"),
                      F.try_element_at(levels, F.col("cluster")).alias("niveau_fragilite"))


def score_communes(villes: DataFrame, model: FragilityModel) -> DataFrame:
    """Impute, derive, clip, log-scale and assign every commune."""
    features = fragility_features(scoring_input(villes), model.medians)
    scored = assign_clusters(scale_features(features, model), model)
    return villes.select("citycode", "city_name", "has_gare").join(scored, "citycode") \
        .select("citycode", "city_name", "has_gare", "cluster", "cluster_nom",
                "niveau_fragilite")


def model_agreement(clusters: DataFrame, scored: DataFrame) -> DataFrame:
    """How often the scorer reproduces the stored partition, per cluster and overall.

    The overall row has a NULL cluster (the rollup's grand total).
    """
    pairs = (clusters.where(F.col("citycode").isNotNull()).select("citycode", "cluster")
             .join(scored.select("citycode", F.col("cluster").alias("_pred")), "citycode")
             .where(F.col("_pred").isNotNull()))
    out = pairs.rollup("cluster").agg(
        F.count(F.lit(1)).alias("nb"),
        F.count_if(F.col("_pred") == F.col("cluster")).alias("nb_accord"))
    return out.withColumn("taux_accord", F.col("nb_accord") / F.col("nb")) \
        .orderBy(F.col("cluster").asc_nulls_last())


def fit_impute_medians(villes: DataFrame) -> DataFrame:
    """Exact medians of the ten raw inputs over all communes: ``name, impute_median``."""
    inputs = scoring_input(villes)
    wide = inputs.agg(*[F.percentile(n, F.lit(0.5)).cast("double").alias(n)
                        for n in RAW_INPUTS])
    return wide.unpivot([], list(RAW_INPUTS), "name", "impute_median")


def fit_winsor_bounds(features: DataFrame, k: float) -> DataFrame:
    """Interquartile clipping bounds of the nine features: q1 - k*IQR, q3 + k*IQR."""
    if k is None or k < 0:
        raise ValueError("the interquartile multiplier k must be given and non-negative")
    wide = features.agg(*[F.percentile(n, F.array(F.lit(0.25), F.lit(0.75))).alias(n)
                          for n in FEATURES])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("name"), F.col(n)[0].alias("q1"), F.col(n)[1].alias("q3"))
        for n in FEATURES])).alias("b"))
    iqr = F.col("b.q3") - F.col("b.q1")
    return long.select(F.col("b.name").alias("name"), F.col("b.q1").alias("q1"),
                       F.col("b.q3").alias("q3"),
                       (F.col("b.q1") - F.lit(float(k)) * iqr).alias("clip_lo"),
                       (F.col("b.q3") + F.lit(float(k)) * iqr).alias("clip_hi"))


# --- the fitted medians in plain SQL over the raw tables, for checking ---

FIT_IMPUTE_MEDIANS_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS name, CAST(quantile_cont({'population_insee' if n == 'population' else n}, 0.5)"
    f" AS DOUBLE) AS impute_median FROM communes" for n in RAW_INPUTS)


def _median_sql(name: str) -> str:
    default = "1.0" if name == "population" else "0.0"
    source = "population_insee" if name == "population" else name
    return (f"coalesce(CAST({source} AS DOUBLE), (SELECT impute_median FROM model_features "
            f"WHERE name = '{name}'), {default}) AS {name}")


# Imputed inputs and the nine features of every commune.
FEATURES_CTE = """imputed AS (
  SELECT citycode, has_gare, """ + ", ".join(_median_sql(n) for n in RAW_INPUTS) + """
  FROM communes),
features AS (
  SELECT citycode, has_gare,
         CASE WHEN has_gare THEN 0.0 WHEN NOT has_gare THEN dist_gare_min_m END
           AS dist_gare_corrected,
         taux_sans_voiture * distance_dom_trav_med_km AS stress_mobilite, """ + \
    ", ".join(PASSTHROUGH) + """
  FROM imputed)"""

# Each feature clipped and log-scaled by the model, gathered in position order.
VECTORS_CTE = """long AS (
  SELECT citycode, has_gare, name, x FROM features
  UNPIVOT INCLUDE NULLS (x FOR name IN (""" + ", ".join(FEATURES) + """))),
scaled AS (
  SELECT l.citycode, l.has_gare, m.position,
         CASE WHEN l.x IS NULL THEN NULL
              WHEN m.log_scaled THEN ln(1 + greatest(least(greatest(l.x, m.clip_lo), m.clip_hi), 0))
              ELSE least(greatest(l.x, m.clip_lo), m.clip_hi) END AS v
  FROM long l JOIN model_features m ON m.name = l.name AND m.position IS NOT NULL),
vectors AS (
  SELECT citycode, has_gare, list(v ORDER BY position) AS vector
  FROM scaled GROUP BY citycode, has_gare)"""

# The nearest centroid of the commune's station stratum.
ASSIGNED_CTE = """assigned AS (
  SELECT v.citycode, arg_min(c.cluster, [sqrt(list_sum(list_transform(
                                 range(1, len(c.centroid) + 1),
                                 lambda i: (v.vector[i] - c.centroid[i]) ** 2))),
                             c.position])
           AS cluster
  FROM vectors v LEFT JOIN model_centroids c ON c.has_gare = v.has_gare
  GROUP BY v.citycode),
scored AS (
  SELECT a.citycode, a.cluster, c.cluster_nom, c.niveau_fragilite
  FROM assigned a LEFT JOIN model_centroids c ON c.cluster = a.cluster)"""

FRAGILITY_FEATURES_SQL = f"WITH {FEATURES_CTE}\nSELECT citycode, has_gare, " + \
    ", ".join(FEATURES) + " FROM features"

SCALE_FEATURES_SQL = f"WITH {FEATURES_CTE},\n{VECTORS_CTE}\nSELECT * FROM vectors"

ASSIGN_CLUSTERS_SQL = f"WITH {FEATURES_CTE},\n{VECTORS_CTE},\n{ASSIGNED_CTE}\n" + \
    "SELECT citycode, cluster, cluster_nom, niveau_fragilite FROM scored"

SCORE_COMMUNES_SQL = f"WITH {FEATURES_CTE},\n{VECTORS_CTE},\n{ASSIGNED_CTE}\n" + """
SELECT s.citycode, v.city_name, v.has_gare, s.cluster, s.cluster_nom, s.niveau_fragilite
FROM scored s JOIN communes v ON v.citycode = s.citycode"""

MODEL_AGREEMENT_SQL = views.CLUSTERS_RESOLVED.rstrip() + f",\n{FEATURES_CTE},\n{VECTORS_CTE},\n" + \
    ASSIGNED_CTE + """
SELECT c.cluster, count(*) AS nb, count(*) FILTER (WHERE s.cluster = c.cluster) AS nb_accord,
       count(*) FILTER (WHERE s.cluster = c.cluster) / count(*) AS taux_accord
FROM clusters c JOIN scored s ON s.citycode = c.citycode
WHERE c.citycode IS NOT NULL AND s.cluster IS NOT NULL
GROUP BY ROLLUP (c.cluster)"""


def fit_winsor_bounds_sql(k: float = 1.5) -> str:
    """The interquartile bounds of :func:`fit_winsor_bounds` in SQL."""
    parts = [f"SELECT '{n}' AS name, quantile_cont({n}, 0.25) AS q1, "
             f"quantile_cont({n}, 0.75) AS q3 FROM features" for n in FEATURES]
    return f"WITH {FEATURES_CTE},\nq AS (" + "\nUNION ALL ".join(parts) + f""")
SELECT name, q1, q3, q1 - {float(k)!r} * (q3 - q1) AS clip_lo, q3 + {float(k)!r} * (q3 - q1) AS clip_hi
FROM q"""


FIT_WINSOR_BOUNDS_SQL = fit_winsor_bounds_sql()
