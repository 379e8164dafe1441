"""Fragility: cluster map rows, counts per area and level, cluster profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ferrolens.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from ferrolens.sources import sql_views as views

# Fragility levels from least to most fragile.
LEVELS = ("Faible", "Faible-modérée", "Modérée", "Modérée-élevée", "Élevée")
# Column names of the levels in the area-by-level table, in the same order.
LEVEL_COLUMNS = ("faible", "faible_moderee", "moderee", "moderee_elevee", "elevee")

AREAS = ("code_region", "code_dept")

# Features profiled per cluster, in display order.
PROFILE_FEATURES = ("revenu_median_uc", "taux_sans_voiture", "part_65plus", "densite_pop_km2",
                    "nb_trajets_total", "dist_gare_min_m")


def level_rank(c: Column) -> Column:
    """Severity rank of a level: 0 to 4 for known levels, 5 for any other."""
    rank = F.lit(len(LEVELS))
    for i, level in reversed(list(enumerate(LEVELS))):
        rank = F.when(c == F.lit(level), F.lit(i)).otherwise(rank)
    return rank


def cluster_points(clusters: DataFrame, villes: DataFrame, has_gare: bool | None = None,
                   code_dept: str | None = None, code_region: str | None = None,
                   broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Located cluster rows, optionally filtered by station flag and area.

    Communes are joined only when an area filter is active, so unresolved
    rows otherwise stay.
    """
    rows = clusters.where(F.col("lat_insee").isNotNull() & F.col("lon_insee").isNotNull())
    if has_gare is not None:
        rows = rows.where(F.col("has_gare") == F.lit(bool(has_gare)))
    if code_dept or code_region:
        areas = villes
        if code_dept:
            areas = areas.where(F.col("code_dept") == F.lit(code_dept))
        if code_region:
            areas = areas.where(F.col("code_region") == F.lit(code_region))
        rows = rows.join(bounded_broadcast(areas.select("citycode"), broadcast_rows),
                         "citycode", "left_semi")
    return rows.select("row_id", "citycode", "city_name", F.col("lat_insee").alias("lat"),
                       F.col("lon_insee").alias("lon"), "cluster", "cluster_nom",
                       "niveau_fragilite")


def fragility_by_area(clusters: DataFrame, villes: DataFrame, by: str = "code_region",
                      broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Cluster rows per (area, level), ordered by area then severity."""
    if by not in AREAS:
        raise ValueError(f"by must be one of {', '.join(AREAS)}")
    areas = bounded_broadcast(villes.select("citycode", F.col(by).alias("cle")), broadcast_rows)
    rows = (clusters.where(F.col("citycode").isNotNull()).join(areas, "citycode")
            .where(F.col("cle").isNotNull() & F.col("niveau_fragilite").isNotNull()
                   & (F.col("niveau_fragilite") != F.lit(""))))
    counts = rows.groupBy("cle", F.col("niveau_fragilite").alias("niveau")).agg(
        F.count(F.lit(1)).alias("nb"))
    return counts.orderBy("cle", level_rank(F.col("niveau")), "niveau")


def fragility_matrix(by_area: DataFrame) -> DataFrame:
    """Area-by-level table: one count column per known level, 0 when absent."""
    known = by_area.where(F.col("niveau").isin(*LEVELS))
    wide = known.groupBy("cle").pivot("niveau", list(LEVELS)).agg(F.sum("nb"))
    return wide.select("cle", *[F.coalesce(F.col(f"`{lvl}`"), F.lit(0)).cast("long").alias(name)
                                for lvl, name in zip(LEVELS, LEVEL_COLUMNS)]).orderBy("cle")


def _summary_aggs() -> list[Column]:
    return [F.mode("cluster_nom", True).alias("cluster_nom"),
            F.mode("niveau_fragilite", True).alias("niveau_fragilite"),
            F.count(F.lit(1)).alias("effectif")]


def cluster_summary(clusters: DataFrame) -> DataFrame:
    """Per cluster: size, most frequent name and most frequent level
    (chosen independently, ties to the smallest), largest first."""
    return (clusters.groupBy("cluster").agg(*_summary_aggs())
            .orderBy(F.col("effectif").desc(), F.col("cluster").asc()))


def cluster_feature_means(clusters: DataFrame) -> DataFrame:
    """The cluster summary plus the mean of each profiled feature."""
    means = [F.avg(f).alias(f) for f in PROFILE_FEATURES]
    return clusters.groupBy("cluster").agg(*_summary_aggs(), *means).orderBy("cluster")


def cluster_profiles(means: DataFrame) -> DataFrame:
    """Each cluster mean rescaled between the smallest and largest cluster mean
    of its feature; one row per cluster and feature."""
    long = means.unpivot(["cluster", "cluster_nom", "niveau_fragilite", "effectif"],
                         list(PROFILE_FEATURES), "nom", "moyenne")
    per_feature = Window.partitionBy("nom")
    lo = F.min("moyenne").over(per_feature)
    hi = F.max("moyenne").over(per_feature)
    scaled = (F.when(F.col("moyenne").isNull(), F.lit(None))
              .when(hi == lo, F.lit(0.0))
              .otherwise((F.col("moyenne") - lo) / (hi - lo)))
    return long.select("cluster", "nom", "cluster_nom", "niveau_fragilite", "effectif",
                       F.col("moyenne").cast("double").alias("moyenne"),
                       scaled.cast("double").alias("moyenne_normalisee"))


# --- the same summaries in plain SQL over the raw tables, for checking ---

_LEVEL_ORDER = "CASE niveau " + " ".join(
    f"WHEN '{lvl}' THEN {i}" for i, lvl in enumerate(LEVELS)) + f" ELSE {len(LEVELS)} END"

CLUSTER_POINTS_SQL = views.CLUSTERS_RESOLVED + """
SELECT row_id, citycode, city_name, lat_insee AS lat, lon_insee AS lon, cluster, cluster_nom,
       niveau_fragilite
FROM clusters WHERE lat_insee IS NOT NULL AND lon_insee IS NOT NULL"""

FRAGILITY_BY_AREA_SQL = views.CLUSTERS_RESOLVED + f"""
SELECT cle, niveau, nb FROM (
  SELECT v.code_region AS cle, c.niveau_fragilite AS niveau, count(*) AS nb
  FROM clusters c JOIN communes v ON c.citycode = v.citycode
  WHERE v.code_region IS NOT NULL AND c.niveau_fragilite IS NOT NULL
    AND c.niveau_fragilite <> ''
  GROUP BY ALL)
ORDER BY cle, {_LEVEL_ORDER}, niveau"""

FRAGILITY_MATRIX_SQL = views.CLUSTERS_RESOLVED + """, by_area AS (
  SELECT v.code_region AS cle, c.niveau_fragilite AS niveau, count(*) AS nb
  FROM clusters c JOIN communes v ON c.citycode = v.citycode
  WHERE v.code_region IS NOT NULL AND c.niveau_fragilite IS NOT NULL GROUP BY ALL)
SELECT cle, """ + ", ".join(
    f"CAST(coalesce(sum(nb) FILTER (WHERE niveau = '{lvl}'), 0) AS BIGINT) AS {name}"
    for lvl, name in zip(LEVELS, LEVEL_COLUMNS)) + f"""
FROM by_area WHERE niveau IN ({", ".join(f"'{lvl}'" for lvl in LEVELS)})
GROUP BY cle ORDER BY cle"""

_SUMMARY_CTE = """noms AS (
  SELECT cluster, cluster_nom FROM (
    SELECT cluster, cluster_nom, row_number() OVER (PARTITION BY cluster
                                                    ORDER BY count(*) DESC, cluster_nom) AS rk
    FROM clusters_typed WHERE cluster_nom IS NOT NULL GROUP BY cluster, cluster_nom)
  WHERE rk = 1),
niveaux AS (
  SELECT cluster, niveau_fragilite FROM (
    SELECT cluster, niveau_fragilite,
           row_number() OVER (PARTITION BY cluster
                              ORDER BY count(*) DESC, niveau_fragilite) AS rk
    FROM clusters_typed WHERE niveau_fragilite IS NOT NULL GROUP BY cluster, niveau_fragilite)
  WHERE rk = 1),
summary AS (
  SELECT s.cluster, n.cluster_nom, l.niveau_fragilite, s.effectif, s.* EXCLUDE (cluster, effectif)
  FROM (SELECT cluster, count(*) AS effectif, """ + ", ".join(
    f"avg({f}) AS {f}" for f in PROFILE_FEATURES) + """
        FROM clusters_typed GROUP BY cluster) s
  LEFT JOIN noms n USING (cluster) LEFT JOIN niveaux l USING (cluster))"""

CLUSTER_SUMMARY_SQL = views.with_ctes(views.CLUSTERS_TYPED_CTE, _SUMMARY_CTE) + """
SELECT cluster, cluster_nom, niveau_fragilite, effectif FROM summary
ORDER BY effectif DESC, cluster"""

CLUSTER_FEATURE_MEANS_SQL = views.with_ctes(views.CLUSTERS_TYPED_CTE, _SUMMARY_CTE) + \
    "SELECT * FROM summary ORDER BY cluster"

CLUSTER_PROFILES_SQL = views.with_ctes(views.CLUSTERS_TYPED_CTE, _SUMMARY_CTE) + """,
long AS (
  UNPIVOT summary ON """ + ", ".join(PROFILE_FEATURES) + """ INTO NAME nom VALUE moyenne)
SELECT cluster, nom, cluster_nom, niveau_fragilite, effectif, moyenne,
       CASE WHEN moyenne IS NULL THEN NULL
            WHEN max(moyenne) OVER (PARTITION BY nom) = min(moyenne) OVER (PARTITION BY nom)
            THEN 0.0
            ELSE (moyenne - min(moyenne) OVER (PARTITION BY nom))
                 / (max(moyenne) OVER (PARTITION BY nom) - min(moyenne) OVER (PARTITION BY nom))
       END AS moyenne_normalisee
FROM long"""
