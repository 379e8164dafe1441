"""Trip explorer: filters, paging, detail, links and distance histograms."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from ferrolens.functions.numeric import band_floor, is_number, safe_ratio, valid_number, is_night
from ferrolens.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from ferrolens.operators.quantiles import exact_quantiles
from ferrolens.sources import sql_views as views

TEXT_CRITERIA = ("mode", "departure_city", "arrival_city", "departure_country",
                 "arrival_country", "agency_name")

# Sort keys a trip page accepts; a leading '-' sorts descending.
SORT_KEYS = ("id", "distance_km", "departure_time", "departure_city", "arrival_city",
             "agency_name", "co2_per_pkm")

PAGE_COLUMNS = ("id", "trip_id", "mode", "departure_city", "arrival_city", "agency_name",
                "departure_time", "distance_km", "co2_per_pkm")


def filter_trips(trips: DataFrame, mode: str | None = None, is_night: bool | None = None,
                 departure_city: str | None = None, arrival_city: str | None = None,
                 departure_country: str | None = None, arrival_country: str | None = None,
                 agency_name: str | None = None, distance_min_km: float | None = None,
                 distance_max_km: float | None = None) -> DataFrame:
    """Trips meeting every active criterion.

    Text criteria are exact and inactive when NULL or empty; ``is_night`` is
    inactive only when NULL, so a NULL flag never passes an active test;
    distance bounds are inclusive and inactive only when NULL. Every test is
    a plain predicate on a stored column, so it reaches the Parquet scan.
    """
    texts = dict(mode=mode, departure_city=departure_city, arrival_city=arrival_city,
                 departure_country=departure_country, arrival_country=arrival_country,
                 agency_name=agency_name)
    out = trips
    for column, value in texts.items():
        if value is not None and value != "":
            out = out.where(F.col(column) == F.lit(value))
    if is_night is not None:
        out = out.where(F.col("is_night_train") == F.lit(bool(is_night)))
    if distance_min_km is not None:
        out = out.where(is_number("distance_km")
                        & (F.col("distance_km") >= F.lit(float(distance_min_km))))
    if distance_max_km is not None:
        out = out.where(is_number("distance_km")
                        & (F.col("distance_km") <= F.lit(float(distance_max_km))))
    return out


def _sort_order(sort: str | None) -> list[Column]:
    sort = sort or "id"
    descending = sort.startswith("-")
    key = sort[1:] if descending else sort
    if key not in SORT_KEYS:
        key = "id"
    # NULL sorts above every value (last ascending, first descending); NaN
    # sorts above numbers, which is Spark's own double order.
    first = F.col(key).desc_nulls_first() if descending else F.col(key).asc_nulls_last()
    return [first, F.col("id").asc()]


def page_trips(trips: DataFrame, sort: str | None = "id", page: int = 1, page_size: int = 50,
               **criteria) -> DataFrame:
    """One sorted page of filtered trips with ``total, page, page_size, pages``.

    The page is a top-k (offset + limit rows kept per task), not a full sort;
    the total is a separate count over the same filter.
    """
    if not isinstance(page, int) or page < 1:
        raise ValueError("page must be an integer from 1")
    if not isinstance(page_size, int) or not 1 <= page_size <= 200:
        raise ValueError("page_size must be an integer from 1 to 200")
    chosen = filter_trips(trips, **criteria)
    total = chosen.agg(F.count(F.lit(1)).alias("total"))
    rows = (chosen.select(*PAGE_COLUMNS).orderBy(*_sort_order(sort))
            .offset((page - 1) * page_size).limit(page_size))
    total_col = total.scalar()
    return rows.select(
        *PAGE_COLUMNS, total_col.alias("total"), F.lit(page).alias("page"),
        F.lit(page_size).alias("page_size"),
        F.ceil(total_col / F.lit(page_size)).cast("int").alias("pages"))


def page_total(trips: DataFrame, page_size: int = 50, **criteria) -> DataFrame:
    """The filtered count and page count alone, for pages past the end."""
    total = filter_trips(trips, **criteria).agg(F.count(F.lit(1)).alias("total"))
    return total.select("total", F.ceil(F.col("total") / F.lit(page_size)).cast("int")
                        .alias("pages"))


def trip_detail(trips: DataFrame, ids: int | Iterable[int] | DataFrame,
                broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Every stored column of the trips whose ids are given (each at most once)."""
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).distinct()
        return trips.join(bounded_broadcast(wanted, broadcast_rows), "id", "left_semi")
    values = [int(ids)] if isinstance(ids, int) else sorted({int(i) for i in ids})
    return trips.where(F.col("id").isin(*values))


def od_links(trips: DataFrame, villes: DataFrame,
             broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Train links between distinct, located communes with counts and means.

    Trips are aggregated per directed code pair before meeting the commune
    table; a hot pair is reduced map-side by partial aggregation.
    """
    trains = trips.where((F.col("mode") == F.lit("train"))
                         & F.col("departure_citycode").isNotNull()
                         & F.col("arrival_citycode").isNotNull()
                         & (F.col("departure_citycode") != F.col("arrival_citycode")))
    links = trains.groupBy(F.col("departure_citycode").alias("dep_citycode"),
                           F.col("arrival_citycode").alias("arr_citycode")).agg(
        F.count(F.lit(1)).alias("nb_trajets"), F.count_if(is_night()).alias("nb_nuit"),
        F.avg(valid_number("distance_km")).alias("distance_moy_km"),
        F.avg(valid_number("co2_per_pkm")).alias("co2_moy_par_pkm"))
    located = bounded_broadcast(
        villes.where(F.col("lat_insee").isNotNull() & F.col("lon_insee").isNotNull())
        .select("citycode", "city_name", "lat_insee", "lon_insee"), broadcast_rows)

    def end(prefix: str) -> DataFrame:
        return located.select(F.col("citycode").alias(f"{prefix}_citycode"),
                              F.col("city_name").alias(f"{prefix}_city"),
                              F.col("lat_insee").alias(f"{prefix}_lat"),
                              F.col("lon_insee").alias(f"{prefix}_lon"))
    return (links.join(end("dep"), "dep_citycode").join(end("arr"), "arr_citycode")
            .select("dep_citycode", "dep_city", "dep_lat", "dep_lon", "arr_citycode",
                    "arr_city", "arr_lat", "arr_lon", "nb_trajets", "nb_nuit",
                    "distance_moy_km", "co2_moy_par_pkm"))


def classify_links(links: DataFrame, night_threshold: float = 0.5) -> DataFrame:
    """Label each link ``nuit`` or ``jour`` by night share and add its midpoint."""
    part = safe_ratio("nb_nuit", "nb_trajets")
    return links.select(
        "dep_citycode", "arr_citycode", "nb_trajets", part.alias("part_nuit"),
        F.when(part >= F.lit(night_threshold), "nuit").otherwise("jour").alias("segment"),
        ((F.col("dep_lat") + F.col("arr_lat")) / 2).alias("mid_lat"),
        ((F.col("dep_lon") + F.col("arr_lon")) / 2).alias("mid_lon"))


def night_links(links: DataFrame, night_threshold: float = 0.5) -> DataFrame:
    """The night network: links whose night share reaches the threshold, with
    their counts, mean distance and midpoint, most night trips first."""
    part = safe_ratio("nb_nuit", "nb_trajets")
    night = links.where(part >= F.lit(float(night_threshold)))
    return night.select(
        "dep_citycode", "dep_city", "arr_citycode", "arr_city", "nb_trajets", "nb_nuit",
        part.alias("part_nuit"), "distance_moy_km",
        ((F.col("dep_lat") + F.col("arr_lat")) / 2).alias("mid_lat"),
        ((F.col("dep_lon") + F.col("arr_lon")) / 2).alias("mid_lon")) \
        .orderBy(F.col("nb_nuit").desc(), "dep_citycode", "arr_citycode")


def top_links(links: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest links (1 to 2000), ties by departure then arrival code."""
    if not isinstance(k, int) or not 1 <= k <= 2000:
        raise ValueError("k must be an integer from 1 to 2000")
    best = links.orderBy(F.col("nb_trajets").desc(), F.col("dep_citycode").asc(),
                         F.col("arr_citycode").asc()).limit(k)
    return best.select(
        "dep_citycode", "arr_citycode", F.col("dep_city").alias("departure_city"),
        F.col("dep_lat").alias("departure_lat"), F.col("dep_lon").alias("departure_lon"),
        F.col("arr_city").alias("arrival_city"), F.col("arr_lat").alias("arrival_lat"),
        F.col("arr_lon").alias("arrival_lon"), "nb_trajets",
        safe_ratio("nb_nuit", "nb_trajets").alias("part_nuit"),
        "distance_moy_km", "co2_moy_par_pkm")


def distance_bins(trips: DataFrame, width_km: float = 25.0) -> DataFrame:
    """Train trips with a distance in fixed 25 km bins, day and night apart."""
    trains = trips.where((F.col("mode") == F.lit("train")) & is_number("distance_km"))
    return (trains.groupBy(band_floor("distance_km", width_km).alias("bin_min"))
            .agg(F.count_if(~is_night()).alias("count_jour"), F.count_if(is_night()).alias("count_nuit")))


def distance_histogram(bins: DataFrame, bin_km: int = 100) -> DataFrame:
    """Wider bins summed from the 25 km bins; the width snaps down to 25 km steps."""
    if not isinstance(bin_km, (int, float)) or not 25 <= bin_km <= 1000:
        raise ValueError("bin_km must be from 25 to 1000")
    w = max(25, int(bin_km // 25 * 25))
    wide = bins.groupBy(band_floor("bin_min", w).alias("min_km")).agg(
        F.sum("count_jour").cast("long").alias("count_jour"),
        F.sum("count_nuit").cast("long").alias("count_nuit"))
    return wide.select(F.lit(w).cast("int").alias("bin_km"), "min_km",
                       (F.col("min_km") + F.lit(float(w))).alias("max_km"),
                       "count_jour", "count_nuit").orderBy("min_km")


def night_share_by_distance(trips: DataFrame, width_km: float) -> DataFrame:
    """Share of night trains per distance band of the given width."""
    if width_km is None or not width_km > 0:
        raise ValueError("width_km must be positive")
    trains = trips.where((F.col("mode") == F.lit("train")) & is_number("distance_km"))
    bands = trains.groupBy(band_floor("distance_km", width_km).alias("dist_min")).agg(
        F.count(F.lit(1)).alias("nb_trajets"), F.count_if(is_night()).alias("nb_nuit"))
    return bands.withColumn("part_nuit", safe_ratio("nb_nuit", "nb_trajets"))


def day_night_comparison(trips: DataFrame) -> DataFrame:
    """Two rows, ``nuit`` and ``jour``, profiling train volume, distance,
    carbon intensity and operators; a NULL flag counts as day."""
    segment = F.when(is_night(), "nuit").otherwise("jour")
    trains = trips.where(F.col("mode") == F.lit("train")).withColumn("segment", segment)
    main = trains.groupBy("segment").agg(
        F.count(F.lit(1)).alias("nb_trajets"),
        F.avg(valid_number("distance_km")).alias("distance_moy_km"),
        F.avg("co2_per_pkm").alias("co2_moy_par_pkm"))
    medians = exact_quantiles(trains, valid_number("distance_km"), [0.5], ["segment"],
                              max_groups=2) \
        .select("segment", F.col("quantiles")[0].alias("distance_mediane_km"))
    operators = (trains.where(F.col("agency_name").isNotNull() & (F.col("agency_name") != ""))
                 .select("segment", "agency_name").distinct()
                 .groupBy("segment").agg(F.count(F.lit(1)).alias("nb_operateurs")))
    both = trips.sparkSession.createDataFrame([("nuit",), ("jour",)], "segment string")
    return (both.join(main, "segment", "left").join(medians, "segment", "left")
            .join(operators, "segment", "left")
            .select("segment",
                    F.coalesce(F.col("nb_trajets"), F.lit(0)).cast("long").alias("nb_trajets"),
                    "distance_moy_km", "distance_mediane_km", "co2_moy_par_pkm",
                    F.coalesce(F.col("nb_operateurs"), F.lit(0)).cast("long")
                    .alias("nb_operateurs")))


# --- the same indicators in plain SQL over the raw tables, for checking ---

_LINKS_CTE = """links AS (
  SELECT departure_citycode AS dep_citycode, arrival_citycode AS arr_citycode,
         count(*) AS nb_trajets, count(*) FILTER (WHERE is_night_train) AS nb_nuit,
         avg(distance_km) FILTER (WHERE NOT isnan(distance_km)) AS distance_moy_km,
         avg(co2_per_pkm) FILTER (WHERE NOT isnan(co2_per_pkm)) AS co2_moy_par_pkm
  FROM resolved WHERE mode = 'train' AND departure_citycode IS NOT NULL
    AND arrival_citycode IS NOT NULL AND departure_citycode <> arrival_citycode
  GROUP BY ALL),
od AS (
  SELECT l.dep_citycode, d.city_name AS dep_city, d.lat_insee AS dep_lat, d.lon_insee AS dep_lon,
         l.arr_citycode, a.city_name AS arr_city, a.lat_insee AS arr_lat, a.lon_insee AS arr_lon,
         l.nb_trajets, l.nb_nuit, l.distance_moy_km, l.co2_moy_par_pkm
  FROM links l JOIN communes d ON l.dep_citycode = d.citycode
  JOIN communes a ON l.arr_citycode = a.citycode
  WHERE d.lat_insee IS NOT NULL AND d.lon_insee IS NOT NULL
    AND a.lat_insee IS NOT NULL AND a.lon_insee IS NOT NULL)"""

OD_LINKS_SQL = views.RESOLVED.rstrip() + ",\n" + _LINKS_CTE + "\nSELECT * FROM od"

CLASSIFY_LINKS_SQL = views.RESOLVED.rstrip() + ",\n" + _LINKS_CTE + """
SELECT dep_citycode, arr_citycode, nb_trajets, nb_nuit / nb_trajets AS part_nuit,
       CASE WHEN nb_nuit / nb_trajets >= 0.5 THEN 'nuit' ELSE 'jour' END AS segment,
       (dep_lat + arr_lat) / 2 AS mid_lat, (dep_lon + arr_lon) / 2 AS mid_lon
FROM od"""

NIGHT_LINKS_SQL = views.RESOLVED.rstrip() + ",\n" + _LINKS_CTE + """
SELECT dep_citycode, dep_city, arr_citycode, arr_city, nb_trajets, nb_nuit,
       nb_nuit / nb_trajets AS part_nuit, distance_moy_km,
       (dep_lat + arr_lat) / 2 AS mid_lat, (dep_lon + arr_lon) / 2 AS mid_lon
FROM od WHERE nb_nuit / nb_trajets >= 0.5
ORDER BY nb_nuit DESC, dep_citycode, arr_citycode"""

TOP_LINKS_SQL = views.RESOLVED.rstrip() + ",\n" + _LINKS_CTE + """
SELECT dep_citycode, arr_citycode, dep_city AS departure_city, dep_lat AS departure_lat,
       dep_lon AS departure_lon, arr_city AS arrival_city, arr_lat AS arrival_lat,
       arr_lon AS arrival_lon, nb_trajets, nb_nuit / nb_trajets AS part_nuit,
       distance_moy_km, co2_moy_par_pkm
FROM od ORDER BY nb_trajets DESC, dep_citycode, arr_citycode LIMIT 100"""

_BINS_CTE = """bins AS (
  SELECT CAST(floor(distance_km / 25) * 25 AS DOUBLE) AS bin_min,
         count(*) FILTER (WHERE is_night_train IS NOT TRUE) AS count_jour,
         count(*) FILTER (WHERE is_night_train) AS count_nuit
  FROM trips WHERE mode = 'train' AND distance_km IS NOT NULL AND NOT isnan(distance_km)
  GROUP BY 1)"""

DISTANCE_BINS_SQL = views.TRIPS.rstrip() + ",\n" + _BINS_CTE + "\nSELECT * FROM bins"

DISTANCE_HISTOGRAM_SQL = views.TRIPS.rstrip() + ",\n" + _BINS_CTE + """
SELECT 100 AS bin_km, CAST(floor(bin_min / 100) * 100 AS DOUBLE) AS min_km,
       CAST(floor(bin_min / 100) * 100 + 100 AS DOUBLE) AS max_km,
       CAST(sum(count_jour) AS BIGINT) AS count_jour, CAST(sum(count_nuit) AS BIGINT) AS count_nuit
FROM bins GROUP BY 2, 3 ORDER BY min_km"""

NIGHT_SHARE_BY_DISTANCE_SQL = views.TRIPS + """
SELECT CAST(floor(distance_km / 100) * 100 AS DOUBLE) AS dist_min, count(*) AS nb_trajets,
       count(*) FILTER (WHERE is_night_train) AS nb_nuit,
       count(*) FILTER (WHERE is_night_train) / count(*) AS part_nuit
FROM trips WHERE mode = 'train' AND distance_km IS NOT NULL AND NOT isnan(distance_km)
GROUP BY 1"""

DAY_NIGHT_COMPARISON_SQL = views.TRIPS + """, segs AS (
  SELECT CASE WHEN is_night_train THEN 'nuit' ELSE 'jour' END AS segment, *
  FROM trips WHERE mode = 'train'),
agg AS (
  SELECT segment, count(*) AS nb_trajets,
         avg(distance_km) FILTER (WHERE NOT isnan(distance_km)) AS distance_moy_km,
         quantile_cont(distance_km, 0.5) FILTER (WHERE NOT isnan(distance_km))
           AS distance_mediane_km,
         avg(co2_per_pkm) AS co2_moy_par_pkm,
         count(DISTINCT agency_name) FILTER (WHERE agency_name <> '') AS nb_operateurs
  FROM segs GROUP BY segment)
SELECT s.segment, coalesce(a.nb_trajets, 0) AS nb_trajets, a.distance_moy_km,
       a.distance_mediane_km, a.co2_moy_par_pkm, coalesce(a.nb_operateurs, 0) AS nb_operateurs
FROM (VALUES ('nuit'), ('jour')) s(segment) LEFT JOIN agg a USING (segment)"""

FILTER_TRIPS_SQL = views.TRIPS + "\nSELECT id, trip_id FROM trips"

PAGE_TRIPS_SQL = views.TRIPS + """, chosen AS (SELECT * FROM trips)
SELECT id, trip_id, mode, departure_city, arrival_city, agency_name, departure_time,
       distance_km, co2_per_pkm, (SELECT count(*) FROM chosen) AS total, 1 AS page,
       50 AS page_size, CAST(ceil((SELECT count(*) FROM chosen) / 50) AS INTEGER) AS pages
FROM chosen ORDER BY distance_km DESC NULLS FIRST, id LIMIT 50"""

TRIP_DETAIL_SQL = views.RESOLVED + """
SELECT CAST(id AS BIGINT) AS id, trip_id, mode, agency_name, departure_city, arrival_city,
       service_start_date, service_end_date, is_night_train, distance_km, emissions_co2,
       departure_citycode, arrival_citycode
FROM resolved"""
