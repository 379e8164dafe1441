"""Territory: commune map points, coverage per area, service span."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ferrolens.functions.numeric import band_floor
from ferrolens.sources import sql_views as views

# Measures a commune map point can carry.
MAP_DIMENSIONS = ("nb_trajets_total", "has_gare", "accessibilite_ord", "dist_gare_min_m")

AREAS = ("code_dept", "code_region")


def commune_points(villes: DataFrame, dimension: str = "nb_trajets_total",
                   code_dept: str | None = None, code_region: str | None = None,
                   has_gare: bool | None = None) -> DataFrame:
    """Located communes with one measure as ``valeur``, optionally filtered."""
    if dimension not in MAP_DIMENSIONS:
        raise ValueError(f"dimension must be one of {', '.join(MAP_DIMENSIONS)}")
    rows = villes.where(F.col("lat_insee").isNotNull() & F.col("lon_insee").isNotNull())
    if code_dept:
        rows = rows.where(F.col("code_dept") == F.lit(code_dept))
    if code_region:
        rows = rows.where(F.col("code_region") == F.lit(code_region))
    if has_gare is not None:
        rows = rows.where(F.col("has_gare") == F.lit(bool(has_gare)))
    return rows.select("citycode", "city_name", F.col("lat_insee").alias("lat"),
                       F.col("lon_insee").alias("lon"),
                       F.col("population_insee").alias("population"),
                       F.col(dimension).cast("double").alias("valeur"), "has_gare")


def coverage_by_area(villes: DataFrame, by: str = "code_dept",
                     limit: int | None = None) -> DataFrame:
    """Station coverage, trip totals and accessibility per area, busiest first."""
    if by not in AREAS:
        raise ValueError(f"by must be one of {', '.join(AREAS)}")
    out = villes.where(F.col(by).isNotNull()).groupBy(F.col(by).alias("cle")).agg(
        F.count(F.lit(1)).alias("nb_communes"),
        F.coalesce(F.avg(F.col("has_gare").cast("int")), F.lit(0.0)).alias("taux_avec_gare"),
        F.coalesce(F.sum("nb_trajets_total"), F.lit(0)).cast("long").alias("nb_trajets_total"),
        F.avg("accessibilite_ord").alias("accessibilite_moy"),
    ).orderBy(F.col("nb_trajets_total").desc(), F.col("cle").asc())
    return out.limit(limit) if limit else out


def service_span_histogram(villes: DataFrame, bin_h: float = 1.0) -> DataFrame:
    """Communes per band of mean daily service span."""
    if bin_h is None or not 0.5 <= float(bin_h) <= 6:
        raise ValueError("bin_h must be from 0.5 to 6")
    b = float(bin_h)
    bands = villes.where(F.col("amplitude_moy_h").isNotNull()).groupBy(
        band_floor("amplitude_moy_h", b).alias("min_h")).agg(
        F.count(F.lit(1)).alias("nb_communes"))
    return bands.select("min_h", (F.col("min_h") + F.lit(b)).alias("max_h"),
                        "nb_communes").orderBy("min_h")


def after_midnight_share(villes: DataFrame) -> DataFrame:
    """Share of communes whose last departure is after midnight (0.0 if unknown)."""
    return villes.agg(F.coalesce(F.avg(F.col("dernier_depart_apres_minuit").cast("int")),
                                 F.lit(0.0)).alias("part_apres_minuit"))


def commune_detail(villes: DataFrame, clusters: DataFrame, trips: DataFrame) -> DataFrame:
    """Every commune with its fragility cluster and its departure and arrival counts.

    Trips are counted per code before the join, so the joins are all
    commune-sized; with several cluster rows, the smallest row id wins.
    """
    cluster_of = (clusters.where(F.col("citycode").isNotNull()).groupBy("citycode")
                  .agg(F.min_by(F.struct("cluster", "cluster_nom", "niveau_fragilite"),
                                F.col("row_id")).alias("c")))
    deps = (trips.where(F.col("departure_citycode").isNotNull())
            .groupBy(F.col("departure_citycode").alias("citycode"))
            .agg(F.count(F.lit(1)).alias("nb_departs")))
    arrs = (trips.where(F.col("arrival_citycode").isNotNull())
            .groupBy(F.col("arrival_citycode").alias("citycode"))
            .agg(F.count(F.lit(1)).alias("nb_arrivees")))
    return (villes.select("citycode", "city_name", "code_dept", "population_insee", "has_gare",
                          "nb_trajets_total")
            .join(cluster_of, "citycode", "left").join(deps, "citycode", "left")
            .join(arrs, "citycode", "left")
            .select("citycode", "city_name", "code_dept", "population_insee", "has_gare",
                    "nb_trajets_total", F.col("c.cluster").alias("cluster"),
                    F.col("c.cluster_nom").alias("cluster_nom"),
                    F.col("c.niveau_fragilite").alias("niveau_fragilite"),
                    F.coalesce(F.col("nb_departs"), F.lit(0)).cast("long").alias("nb_departs"),
                    F.coalesce(F.col("nb_arrivees"), F.lit(0)).cast("long")
                    .alias("nb_arrivees")))


# --- the same views in plain SQL over the raw tables, for checking ---

COMMUNE_POINTS_SQL = """
SELECT citycode, city_name, lat_insee AS lat, lon_insee AS lon, population_insee AS population,
       CAST(nb_trajets_total AS DOUBLE) AS valeur, has_gare
FROM communes WHERE lat_insee IS NOT NULL AND lon_insee IS NOT NULL"""

COVERAGE_BY_AREA_SQL = """
SELECT code_dept AS cle, count(*) AS nb_communes,
       coalesce(avg(CAST(has_gare AS INTEGER)), 0.0) AS taux_avec_gare,
       CAST(coalesce(sum(nb_trajets_total), 0) AS BIGINT) AS nb_trajets_total,
       avg(accessibilite_ord) AS accessibilite_moy
FROM communes WHERE code_dept IS NOT NULL GROUP BY code_dept
ORDER BY nb_trajets_total DESC, cle"""

SERVICE_SPAN_HISTOGRAM_SQL = """
SELECT CAST(floor(amplitude_moy_h / 1.0) * 1.0 AS DOUBLE) AS min_h,
       CAST(floor(amplitude_moy_h / 1.0) * 1.0 + 1.0 AS DOUBLE) AS max_h, count(*) AS nb_communes
FROM communes WHERE amplitude_moy_h IS NOT NULL GROUP BY 1, 2 ORDER BY min_h"""

AFTER_MIDNIGHT_SHARE_SQL = """
SELECT coalesce(avg(CAST(dernier_depart_apres_minuit AS INTEGER)), 0.0) AS part_apres_minuit
FROM communes"""

COMMUNE_DETAIL_SQL = views.ALL_LOADED + """, cluster_of AS (
  SELECT citycode, arg_min(cluster, row_id) AS cluster, arg_min(cluster_nom, row_id) AS cluster_nom,
         arg_min(niveau_fragilite, row_id) AS niveau_fragilite
  FROM clusters WHERE citycode IS NOT NULL GROUP BY citycode),
deps AS (SELECT departure_citycode AS citycode, count(*) AS n FROM resolved GROUP BY 1),
arrs AS (SELECT arrival_citycode AS citycode, count(*) AS n FROM resolved GROUP BY 1)
SELECT v.citycode, v.city_name, v.code_dept, v.population_insee, v.has_gare, v.nb_trajets_total,
       c.cluster, c.cluster_nom, c.niveau_fragilite, coalesce(d.n, 0) AS nb_departs,
       coalesce(a.n, 0) AS nb_arrivees
FROM communes v LEFT JOIN cluster_of c USING (citycode) LEFT JOIN deps d USING (citycode)
LEFT JOIN arrs a USING (citycode)"""
