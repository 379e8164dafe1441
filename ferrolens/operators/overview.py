"""Network overview: volumes, night share, operators, served places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ferrolens.functions.numeric import is_number, safe_ratio, valid_number, is_night
from ferrolens.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, side_by_side
from ferrolens.operators.quantiles import exact_quantiles
from ferrolens.sources import sql_views as views


def _agency_known() -> Column:
    return F.col("agency_name").isNotNull() & (F.col("agency_name") != F.lit(""))


def served_communes(trips: DataFrame) -> DataFrame:
    """Distinct non-NULL commune codes at either end of a trip: ``citycode``.

    One scan; both ends are exploded and deduplicated with map-side partial
    aggregation, so a hot commune never reaches the shuffle more than once
    per task.
    """
    ends = trips.select(F.explode(F.array("departure_citycode", "arrival_citycode"))
                        .alias("citycode"))
    return ends.where(F.col("citycode").isNotNull()).distinct()


def served_countries(trips: DataFrame) -> DataFrame:
    """Distinct countries at either end, neither NULL nor empty: ``country``."""
    ends = trips.select(F.explode(F.array("departure_country", "arrival_country"))
                        .alias("country"))
    return ends.where(F.col("country").isNotNull() & (F.col("country") != F.lit(""))).distinct()


def _distinct_counts(trips: DataFrame) -> DataFrame:
    """Distinct operators, served communes and countries in one scan.

    Every trip contributes up to five (kind, value) pairs; the pairs are
    deduplicated with map-side partial aggregation and counted per kind, so
    the three distinct counts cost one shuffle of distinct pairs.
    """
    def pair(kind: str, value: Column, keep: Column) -> Column:
        return F.when(keep, F.struct(F.lit(kind).alias("k"), value.alias("v")))

    def known(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != F.lit(""))
    pairs = trips.select(F.explode(F.array_compact(F.array(
        pair("o", F.col("agency_name"), known("agency_name")),
        pair("c", F.col("departure_citycode"), F.col("departure_citycode").isNotNull()),
        pair("c", F.col("arrival_citycode"), F.col("arrival_citycode").isNotNull()),
        pair("p", F.col("departure_country"), known("departure_country")),
        pair("p", F.col("arrival_country"), known("arrival_country"))))).alias("x"))
    distinct = pairs.select("x.k", "x.v").distinct()
    return distinct.agg(F.count_if(F.col("k") == "o").alias("nb_operateurs"),
                        F.count_if(F.col("k") == "c").alias("nb_villes_desservies"),
                        F.count_if(F.col("k") == "p").alias("nb_pays"))


def overview_kpis(trips: DataFrame) -> DataFrame:
    """One row of headline indicators over all trips.

    One global aggregate (counts, shares, mean, total), one deduplication of
    operators, communes and countries, and the exact median distance from
    :func:`exact_quantiles`, which never gathers all distances in one task;
    ``approx_distance_median`` is the one-pass sketch alternative.
    """
    cross = (F.col("departure_country").isNotNull() & F.col("arrival_country").isNotNull()
             & (F.col("departure_country") != F.col("arrival_country")))
    base = trips.agg(
        F.count(F.lit(1)).alias("total_trajets"),
        F.count_if(is_night()).alias("_nuit"),
        F.count_if(cross).alias("_cross"),
        F.avg("co2_per_pkm").alias("co2_moyen_par_pkm"),
        F.sum("emissions_co2").alias("_emis"),
    )
    median = exact_quantiles(trips, valid_number("distance_km"), [0.5]) \
        .select(F.col("quantiles")[0].alias("distance_mediane_km"))
    both = side_by_side(base, median, _distinct_counts(trips))
    return both.select(
        F.col("total_trajets").cast("long").alias("total_trajets"),
        safe_ratio("_nuit", "total_trajets").alias("part_nuit"),
        "nb_operateurs", "nb_villes_desservies", "nb_pays",
        safe_ratio("_cross", "total_trajets").alias("part_transfrontalier"),
        F.col("distance_mediane_km").cast("double").alias("distance_mediane_km"),
        F.col("co2_moyen_par_pkm").cast("double").alias("co2_moyen_par_pkm"),
        (F.coalesce(F.col("_emis"), F.lit(0.0)) / F.lit(1e6)).alias("emissions_co2_totales_t"),
    )


def day_night_split(trips: DataFrame) -> DataFrame:
    """Always two rows, ``jour`` and ``nuit``: a NULL night flag counts as day."""
    return split_by_night(trips.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_night()).alias("nuit")))


def split_by_night(totals: DataFrame) -> DataFrame:
    """The day and the night row from one row of ``n`` trips, ``nuit`` of them by night."""
    both = totals.select(
        F.explode(F.array(
            F.struct(F.lit("jour").alias("segment"), (F.col("n") - F.col("nuit")).alias("c")),
            F.struct(F.lit("nuit").alias("segment"), F.col("nuit").alias("c")))).alias("s"),
        "n")
    return both.select(F.col("s.segment").alias("segment"),
                       F.col("s.c").cast("long").alias("nb_trajets"),
                       safe_ratio(F.col("s.c"), F.col("n")).alias("part"))


def operator_volumes(trips: DataFrame) -> DataFrame:
    """Trips and night trips per operator named neither NULL nor empty."""
    return (trips.where(_agency_known()).groupBy("agency_name")
            .agg(F.count(F.lit(1)).alias("nb_trajets"), F.count_if(is_night()).alias("nb_nuit")))


def top_operators(volumes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest operators (1 to 50), ties by name."""
    if not isinstance(k, int) or not 1 <= k <= 50:
        raise ValueError("k must be an integer from 1 to 50")
    return (volumes.orderBy(F.col("nb_trajets").desc(), F.col("agency_name").asc()).limit(k)
            .select("agency_name", "nb_trajets",
                    safe_ratio("nb_nuit", "nb_trajets").alias("part_nuit")))


def _trips_by_commune(trips: DataFrame, villes: DataFrame, side: str,
                      broadcast_rows: int) -> DataFrame:
    counts = (trips.where(F.col(f"{side}_citycode").isNotNull())
              .groupBy(F.col(f"{side}_citycode").alias("citycode"))
              .agg(F.count(F.lit(1)).alias("nb_trajets")))
    located = villes.where(F.col("lat_insee").isNotNull() & F.col("lon_insee").isNotNull()) \
        .select("citycode", "city_name", F.col("lat_insee").alias("lat"),
                F.col("lon_insee").alias("lon"))
    return (counts.join(bounded_broadcast(located, broadcast_rows), "citycode")
            .select("citycode", "city_name", "lat", "lon", "nb_trajets")
            .orderBy(F.col("nb_trajets").desc(), F.col("citycode").asc()))


def departures_by_commune(trips: DataFrame, villes: DataFrame,
                          broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Trips of all modes per located departure commune, busiest first.

    Trips are counted per code first, so only one row per commune meets the
    (broadcast) commune table.
    """
    return _trips_by_commune(trips, villes, "departure", broadcast_rows)


def arrivals_by_commune(trips: DataFrame, villes: DataFrame,
                        broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Trips of all modes per located arrival commune, busiest first."""
    return _trips_by_commune(trips, villes, "arrival", broadcast_rows)


def approx_distance_median(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median distance from a mergeable quantile sketch.

    Memory is bounded by ``accuracy`` whatever the input size; the rank error
    is about 1/accuracy. Returns ``n`` (exact count) and the median value.
    """
    d = valid_number("distance_km")
    return trips.agg(F.count(d).alias("n"),
                     F.percentile_approx(d, 0.5, accuracy).cast("double")
                     .alias("distance_mediane_km"))


def approx_served_communes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of served communes."""
    ends = trips.select(F.explode(F.array("departure_citycode", "arrival_citycode"))
                        .alias("citycode"))
    return ends.agg(F.approx_count_distinct("citycode", rsd).cast("long")
                    .alias("nb_villes_desservies_approx"))


def cross_border_trips(trips: DataFrame) -> DataFrame:
    """Trips per ordered pair of known, different endpoint countries."""
    cross = trips.where(F.col("departure_country").isNotNull()
                        & F.col("arrival_country").isNotNull()
                        & (F.col("departure_country") != F.col("arrival_country")))
    return (cross.groupBy("departure_country", "arrival_country")
            .agg(F.count(F.lit(1)).alias("nb_trajets"), F.count_if(is_night()).alias("nb_nuit")))


def operator_scorecard(trips: DataFrame) -> DataFrame:
    """Per operator: volume, routes, night share, distance, intensity, emissions.

    The distinct route count runs as its own aggregate over (operator,
    route) pairs and is joined back on the operator key, so the main
    aggregate stays a single hash aggregation.
    """
    known = trips.where(_agency_known())
    main = known.groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("nb_trajets"),
        F.count_if(is_night()).alias("_nuit"),
        F.avg(valid_number("distance_km")).alias("distance_moy_km"),
        F.avg("co2_per_pkm").alias("co2_moy_par_pkm"),
        F.sum(valid_number("emissions_co2")).alias("_emis"))
    routes = (known.where(F.col("route_id").isNotNull()).select("agency_name", "route_id")
              .distinct().groupBy("agency_name").agg(F.count(F.lit(1)).alias("nb_routes")))
    return main.join(routes, "agency_name", "left").select(
        "agency_name", "nb_trajets",
        F.coalesce(F.col("nb_routes"), F.lit(0)).cast("long").alias("nb_routes"),
        safe_ratio("_nuit", "nb_trajets").alias("part_nuit"),
        "distance_moy_km", "co2_moy_par_pkm",
        (F.coalesce(F.col("_emis"), F.lit(0.0)) / F.lit(1e6)).alias("emissions_t"))


# Scorecard measures compared across operators, with the direction in which
# a larger value is better for travellers and the climate.
PROFILE_MEASURES = {"nb_trajets": 1.0, "nb_routes": 1.0, "part_nuit": 1.0,
                    "distance_moy_km": 1.0, "co2_moy_par_pkm": -1.0}


def operator_profiles(scorecard: DataFrame) -> DataFrame:
    """Each operator's scorecard measures rescaled between the smallest and
    largest operator (0 to 1), one row per operator and measure, with the
    operator's rank on that measure (1 = best, ties by name).

    The windows span one measure across operators: one row per operator,
    never per trip.
    """
    long = scorecard.unpivot(["agency_name"], list(PROFILE_MEASURES), "mesure", "valeur") \
        .withColumn("valeur", F.col("valeur").cast("double"))
    per_measure = Window.partitionBy("mesure")
    lo, hi = F.min("valeur").over(per_measure), F.max("valeur").over(per_measure)
    direction = F.create_map(*[x for k, v in PROFILE_MEASURES.items()
                               for x in (F.lit(k), F.lit(v))])[F.col("mesure")]
    scaled = (F.when(F.col("valeur").isNull(), F.lit(None)).when(hi == lo, F.lit(0.0))
              .otherwise((F.col("valeur") - lo) / (hi - lo)))
    best_first = Window.partitionBy("mesure").orderBy(
        (F.col("valeur") * direction).desc_nulls_last(), F.col("agency_name"))
    return long.select("agency_name", "mesure", "valeur", scaled.alias("valeur_normalisee"),
                       F.rank().over(best_first).cast("int").alias("rang"))


def operator_hierarchy(trips: DataFrame) -> DataFrame:
    """Trip counts per (mode, operator), per mode and overall, as one rollup.

    NULL mode or operator values are groups of their own; ``niveau`` tells
    the level apart from a NULL value.
    """
    rolled = trips.rollup("mode", "agency_name").agg(
        F.count(F.lit(1)).alias("nb_trajets"), F.count_if(is_night()).alias("nb_nuit"),
        F.grouping_id().alias("_g"))
    niveau = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    return rolled.select(niveau.cast("int").alias("niveau"), "mode", "agency_name",
                         "nb_trajets", "nb_nuit")


def flow_links(trips: DataFrame) -> DataFrame:
    """Flow-diagram links: departure country to mode, mode to arrival country."""
    def label(c: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.lit("(inconnu)")) \
            .otherwise(F.col(c))
    links = trips.select(F.explode(F.array(
        F.struct(F.lit("depart_mode").alias("etape"), label("departure_country").alias("source"),
                 label("mode").alias("cible")),
        F.struct(F.lit("mode_arrivee").alias("etape"), label("mode").alias("source"),
                 label("arrival_country").alias("cible")))).alias("l"))
    return (links.groupBy(F.col("l.etape").alias("etape"), F.col("l.source").alias("source"),
                          F.col("l.cible").alias("cible"))
            .agg(F.count(F.lit(1)).alias("nb_trajets")))


# --- the same indicators in plain SQL over the raw tables, for checking ---

_KNOWN_AGENCY = "agency_name IS NOT NULL AND agency_name <> ''"

SERVED_COMMUNES_SQL = views.RESOLVED + """
SELECT DISTINCT citycode FROM (
  SELECT departure_citycode AS citycode FROM resolved
  UNION ALL SELECT arrival_citycode FROM resolved) WHERE citycode IS NOT NULL"""

SERVED_COUNTRIES_SQL = views.TRIPS + """
SELECT DISTINCT country FROM (
  SELECT departure_country AS country FROM trips UNION ALL SELECT arrival_country FROM trips)
WHERE country IS NOT NULL AND country <> ''"""

OVERVIEW_KPIS_SQL = views.RESOLVED + f"""
SELECT count(*) AS total_trajets,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE is_night_train) / count(*) END
    AS part_nuit,
  (SELECT count(DISTINCT agency_name) FROM trips WHERE {_KNOWN_AGENCY}) AS nb_operateurs,
  (SELECT count(*) FROM (SELECT DISTINCT citycode FROM (
      SELECT departure_citycode AS citycode FROM resolved
      UNION ALL SELECT arrival_citycode FROM resolved) WHERE citycode IS NOT NULL))
    AS nb_villes_desservies,
  (SELECT count(DISTINCT country) FROM (SELECT departure_country AS country FROM trips
      UNION ALL SELECT arrival_country FROM trips) WHERE country IS NOT NULL AND country <> '')
    AS nb_pays,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE departure_country IS NOT NULL
    AND arrival_country IS NOT NULL AND departure_country <> arrival_country) / count(*) END
    AS part_transfrontalier,
  quantile_cont(distance_km, 0.5) FILTER (WHERE NOT isnan(distance_km)) AS distance_mediane_km,
  avg(co2_per_pkm) AS co2_moyen_par_pkm,
  coalesce(sum(emissions_co2), 0) / 1e6 AS emissions_co2_totales_t
FROM resolved"""

DAY_NIGHT_SPLIT_SQL = views.TRIPS + """, totals AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE is_night_train) AS nuit FROM trips)
SELECT 'jour' AS segment, n - nuit AS nb_trajets,
       CASE WHEN n = 0 THEN 0.0 ELSE (n - nuit) / n END AS part FROM totals
UNION ALL
SELECT 'nuit', nuit, CASE WHEN n = 0 THEN 0.0 ELSE nuit / n END FROM totals"""

OPERATOR_VOLUMES_SQL = views.TRIPS + f"""
SELECT agency_name, count(*) AS nb_trajets, count(*) FILTER (WHERE is_night_train) AS nb_nuit
FROM trips WHERE {_KNOWN_AGENCY} GROUP BY agency_name"""

TOP_OPERATORS_SQL = views.TRIPS + f"""
SELECT agency_name, count(*) AS nb_trajets,
       count(*) FILTER (WHERE is_night_train) / count(*) AS part_nuit
FROM trips WHERE {_KNOWN_AGENCY} GROUP BY agency_name
ORDER BY nb_trajets DESC, agency_name LIMIT 5"""


def _by_commune_sql(side: str) -> str:
    return views.RESOLVED + f"""
SELECT r.{side}_citycode AS citycode, c.city_name, c.lat_insee AS lat, c.lon_insee AS lon,
       count(*) AS nb_trajets
FROM resolved r JOIN communes c ON r.{side}_citycode = c.citycode
WHERE c.lat_insee IS NOT NULL AND c.lon_insee IS NOT NULL
GROUP BY ALL ORDER BY nb_trajets DESC, citycode"""


DEPARTURES_BY_COMMUNE_SQL = _by_commune_sql("departure")
ARRIVALS_BY_COMMUNE_SQL = _by_commune_sql("arrival")

CROSS_BORDER_TRIPS_SQL = views.TRIPS + """
SELECT departure_country, arrival_country, count(*) AS nb_trajets,
       count(*) FILTER (WHERE is_night_train) AS nb_nuit
FROM trips WHERE departure_country IS NOT NULL AND arrival_country IS NOT NULL
  AND departure_country <> arrival_country GROUP BY ALL"""

OPERATOR_SCORECARD_SQL = views.TRIPS + f"""
SELECT agency_name, count(*) AS nb_trajets, count(DISTINCT route_id) AS nb_routes,
       count(*) FILTER (WHERE is_night_train) / count(*) AS part_nuit,
       avg(distance_km) FILTER (WHERE NOT isnan(distance_km)) AS distance_moy_km,
       avg(co2_per_pkm) AS co2_moy_par_pkm,
       coalesce(sum(emissions_co2) FILTER (WHERE NOT isnan(emissions_co2)), 0) / 1e6
         AS emissions_t
FROM trips WHERE {_KNOWN_AGENCY} GROUP BY agency_name"""

OPERATOR_HIERARCHY_SQL = views.TRIPS + """
SELECT CASE grouping(mode, agency_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS niveau,
       mode, agency_name, count(*) AS nb_trajets,
       count(*) FILTER (WHERE is_night_train) AS nb_nuit
FROM trips GROUP BY GROUPING SETS ((mode, agency_name), (mode), ())"""

FLOW_LINKS_SQL = views.TRIPS + """, labelled AS (
  SELECT CASE WHEN departure_country IS NULL OR departure_country = '' THEN '(inconnu)'
              ELSE departure_country END AS dep,
         CASE WHEN mode IS NULL OR mode = '' THEN '(inconnu)' ELSE mode END AS m,
         CASE WHEN arrival_country IS NULL OR arrival_country = '' THEN '(inconnu)'
              ELSE arrival_country END AS arr
  FROM trips)
SELECT 'depart_mode' AS etape, dep AS source, m AS cible, count(*) AS nb_trajets
FROM labelled GROUP BY ALL
UNION ALL
SELECT 'mode_arrivee', m, arr, count(*) FROM labelled GROUP BY ALL"""

_DIRECTION_SQL = "CASE mesure " + " ".join(
    f"WHEN '{k}' THEN {v!r}" for k, v in PROFILE_MEASURES.items()) + " END"

OPERATOR_PROFILES_SQL = f"""
WITH card AS ({OPERATOR_SCORECARD_SQL.strip()}),
long AS (
  SELECT agency_name, mesure, CAST(valeur AS DOUBLE) AS valeur
  FROM card UNPIVOT INCLUDE NULLS (valeur FOR mesure IN ({", ".join(PROFILE_MEASURES)})))
SELECT agency_name, mesure, valeur,
       CASE WHEN valeur IS NULL THEN NULL
            WHEN max(valeur) OVER w = min(valeur) OVER w THEN 0.0
            ELSE (valeur - min(valeur) OVER w) / (max(valeur) OVER w - min(valeur) OVER w)
       END AS valeur_normalisee,
       CAST(rank() OVER (PARTITION BY mesure
                         ORDER BY valeur * {_DIRECTION_SQL} DESC NULLS LAST, agency_name)
            AS INTEGER) AS rang
FROM long WINDOW w AS (PARTITION BY mesure)"""
