"""The loaded tables restated in plain SQL over the raw input tables.

These common table expressions say in SQL what the loaders compute with
DataFrames (typing, file-order ids, name and coordinate resolution), so an
independent SQL engine can check the indicators. They are test material,
written for DuckDB, and are not used by the Spark jobs.
"""

from __future__ import annotations

from ferrolens.functions.text import norm_sql
from ferrolens.operators.resolve import ALIAS_CITIES, HOME_COUNTRY
from ferrolens.sources.schemas import CLUSTERS, TRIP_FEED

# Trips numbered in file order and typed like clean_trips.
FEED_CTE = "feed AS (SELECT row_number() OVER () AS id, * FROM trip_feed)"

TRIPS_CTE = """trips AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(service_start_date, '[0-9]{8}')
         THEN CAST(try_strptime(service_start_date, '%Y%m%d') AS DATE) END AS service_start_date,
    CASE WHEN regexp_full_match(service_end_date, '[0-9]{8}')
         THEN CAST(try_strptime(service_end_date, '%Y%m%d') AS DATE) END AS service_end_date,
    replace(days_of_week, chr(0), '') AS days_of_week,
    lower(is_night_train) = 'true' AS is_night_train)
  FROM feed)"""

# One commune per normalised name: a station first, then the larger population.
NAMES_CTE = f"""names AS (
  SELECT name_norm, citycode FROM (
    SELECT {norm_sql('city_name')} AS name_norm, citycode,
           row_number() OVER (PARTITION BY {norm_sql('city_name')}
                              ORDER BY has_gare DESC NULLS LAST,
                                       population_insee DESC NULLS LAST, citycode) AS rk
    FROM communes) WHERE rk = 1 AND name_norm IS NOT NULL)"""

_ALIASES = ", ".join(f"'{a}'" for a in ALIAS_CITIES)


def _side_joins(side: str, short: str) -> str:
    n = norm_sql(f"t.{side}_city")
    return f"""  LEFT JOIN names {short}e ON t.{side}_country = '{HOME_COUNTRY}' AND {n} = {short}e.name_norm
  LEFT JOIN names {short}a ON t.{side}_country = '{HOME_COUNTRY}'
       AND split_part({n}, ' ', 1) = {short}a.name_norm AND {short}a.name_norm IN ({_ALIASES})"""


# Trips with both commune codes: exact name first, then the big-city alias.
RESOLVED_CTE = f"""resolved AS (
  SELECT t.*, de.citycode AS departure_exact, ae.citycode AS arrival_exact,
         coalesce(de.citycode, da.citycode) AS departure_citycode,
         coalesce(ae.citycode, aa.citycode) AS arrival_citycode
  FROM trips t
{_side_joins('departure', 'd')}
{_side_joins('arrival', 'a')})"""


def _typed_sql(name: str, kind: str) -> str:
    v = f"nullif(regexp_replace(CAST({name} AS VARCHAR), '^\\s+|\\s+$', '', 'g'), '')"
    if kind == "BooleanType()":
        return (f"CASE WHEN {v} IS NULL THEN NULL ELSE lower({v}) IN "
                f"('true', 't', '1', '1.0', 'yes', 'vrai') END")
    if kind in ("IntegerType()", "LongType()"):
        target = "INTEGER" if kind == "IntegerType()" else "BIGINT"
        return f"CAST(trunc(CAST({v} AS DECIMAL(38,18))) AS {target})"
    if kind == "DoubleType()":
        return f"CAST({v} AS DOUBLE)"
    return v


# The cluster export typed by the clusters schema, citycode empty.
CLUSTERS_TYPED_CTE = "clusters_typed AS (SELECT " + ",\n  ".join(
    ("CAST(NULL AS VARCHAR) AS citycode" if f.name == "citycode"
     else f"{_typed_sql(f.name, repr(f.dataType))} AS {f.name}") for f in CLUSTERS.fields
) + "\n  FROM commune_clusters)"

# One commune per point rounded to four decimals.
POINTS_CTE = """points AS (
  SELECT lat_key, lon_key, citycode FROM (
    SELECT round(CAST(lat_insee AS DECIMAL(38,18)), 4) AS lat_key,
           round(CAST(lon_insee AS DECIMAL(38,18)), 4) AS lon_key, citycode,
           row_number() OVER (PARTITION BY round(CAST(lat_insee AS DECIMAL(38,18)), 4),
                                           round(CAST(lon_insee AS DECIMAL(38,18)), 4)
                              ORDER BY has_gare DESC NULLS LAST,
                                       population_insee DESC NULLS LAST, citycode) AS rk
    FROM communes WHERE lat_insee IS NOT NULL AND lon_insee IS NOT NULL) WHERE rk = 1)"""

# Typed clusters attached to communes by rounded coordinates.
CLUSTERS_CTE = """clusters AS (
  SELECT c.* REPLACE (p.citycode AS citycode)
  FROM clusters_typed c LEFT JOIN points p
    ON round(CAST(c.lat_insee AS DECIMAL(38,18)), 4) = p.lat_key
   AND round(CAST(c.lon_insee AS DECIMAL(38,18)), 4) = p.lon_key)"""

# Request events reduced to their first-delivered copy: earliest arrival, then
# the smallest values, NULL first.
EVENTS_CTE = """events AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY ingest_ts, ts NULLS FIRST, container NULLS FIRST, method NULLS FIRST,
               path NULLS FIRST, status NULLS FIRST, duration_ms NULLS FIRST) AS rk
    FROM request_events) WHERE rk = 1)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause holding the given common table expressions."""
    return "WITH " + ",\n".join(ctes) + "\n"


TRIPS = with_ctes(FEED_CTE, TRIPS_CTE)
RESOLVED = with_ctes(FEED_CTE, TRIPS_CTE, NAMES_CTE, RESOLVED_CTE)
CLUSTERS_RESOLVED = with_ctes(CLUSTERS_TYPED_CTE, POINTS_CTE, CLUSTERS_CTE)
ALL_LOADED = with_ctes(FEED_CTE, TRIPS_CTE, NAMES_CTE, RESOLVED_CTE, CLUSTERS_TYPED_CTE,
                       POINTS_CTE, CLUSTERS_CTE)
EVENTS = with_ctes(EVENTS_CTE)


# --- resolution results, for checking the resolution operators ---

COMMUNE_NAME_LOOKUP_SQL = with_ctes(NAMES_CTE) + "SELECT name_norm, citycode FROM names"

RESOLVE_TRIP_CITIES_SQL = RESOLVED + \
    "SELECT id, departure_citycode, arrival_citycode FROM resolved"

RESOLVE_BY_NAME_SQL = RESOLVED + """
SELECT id, departure_exact AS departure_citycode, arrival_exact AS arrival_citycode FROM resolved"""

RESOLVE_BY_ALIAS_SQL = RESOLVED + """
SELECT id, 'departure' AS side, departure_citycode AS citycode FROM resolved
WHERE departure_exact IS NULL AND departure_citycode IS NOT NULL
UNION ALL
SELECT id, 'arrival', arrival_citycode FROM resolved
WHERE arrival_exact IS NULL AND arrival_citycode IS NOT NULL"""

RESOLVE_BY_COORDINATES_SQL = CLUSTERS_RESOLVED + "SELECT row_id, citycode FROM clusters"

RESOLUTION_STATS_SQL = ALL_LOADED + """
SELECT (SELECT count(*) FROM clusters) AS clusters_total,
       (SELECT count(citycode) FROM clusters) AS clusters_resolus,
       count(*) AS trajets_total, count(departure_citycode) AS depart_resolus,
       count(arrival_citycode) AS arrivee_resolus,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100 * count(departure_citycode) / count(*) END
         AS taux_depart,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100 * count(arrival_citycode) / count(*) END
         AS taux_arrivee
FROM resolved"""

CONFORM_TYPES_SQL = with_ctes(CLUSTERS_TYPED_CTE) + """
SELECT row_id, cluster, has_gare, accessibilite_ord, dist_gare_min_m, nb_lignes_total,
       part_65plus, cluster_nom, niveau_fragilite FROM clusters_typed"""


# --- loader results, for checking the ingest jobs ---

INGEST_TRIPS_SQL = "SELECT " + ", ".join(f.name for f in TRIP_FEED.fields) + " FROM trip_feed"

CLEAN_TRIPS_SQL = TRIPS + """
SELECT trip_id, service_start_date, service_end_date, is_night_train, days_of_week FROM trips"""

APPEND_TRIPS_SQL = with_ctes(FEED_CTE) + """
SELECT CAST(id AS BIGINT) AS id, trip_id, CAST(NULL AS VARCHAR) AS departure_citycode,
       CAST(NULL AS VARCHAR) AS arrival_citycode
FROM feed"""

INGEST_CSV_SQL = with_ctes(CLUSTERS_TYPED_CTE) + """
SELECT row_id, city_name, citycode, lat_insee, lon_insee, cluster, cluster_nom, niveau_fragilite,
       has_gare, accessibilite_ord, nb_trajets_total, population FROM clusters_typed"""

# Every commune is compared with every name left without a code.
_WORDS = "list_filter(regexp_split_to_array({0}, '[^\\p{{L}}\\p{{Nd}}]+'), lambda w: w <> '')"

SUGGEST_COMMUNES_SQL = RESOLVED + f""", unresolved AS (
  SELECT departure_city AS ville FROM resolved WHERE departure_country = '{HOME_COUNTRY}' AND departure_citycode IS NULL
  UNION ALL
  SELECT arrival_city FROM resolved WHERE arrival_country = '{HOME_COUNTRY}' AND arrival_citycode IS NULL),
named AS (SELECT ville, count(*) AS nb, {_WORDS.format(norm_sql('ville'))} AS words
          FROM unresolved WHERE ville IS NOT NULL GROUP BY ville),
places AS (SELECT *, {_WORDS.format(norm_sql('city_name'))} AS words FROM communes),
ranked AS (
  SELECT n.ville, n.nb, p.citycode, row_number() OVER (
           PARTITION BY n.ville ORDER BY len(p.words) DESC NULLS LAST, p.has_gare DESC NULLS LAST,
                                         p.population_insee DESC NULLS LAST, p.citycode) AS rk
  FROM named n LEFT JOIN places p ON len(p.words) > 0 AND n.words[1:len(p.words)] = p.words)
SELECT ville, nb, citycode FROM ranked WHERE rk = 1"""
