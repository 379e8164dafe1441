"""Carbon: train emissions by distance band, avoided CO2 against flying,
density of distance against intensity, and intensity distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ferrolens.functions.numeric import band_floor, is_number
from ferrolens.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from ferrolens.operators.quantiles import exact_quantiles
from ferrolens.sources import sql_views as views

# Default air emission factor, grams of CO2 per passenger-km.
DEFAULT_AIR_FACTOR = 230.0

COMPARED_MODES = ("train", "flight")


def co2_by_distance_band(trips: DataFrame, width_km: float = 50.0) -> DataFrame:
    """Train trips with distance and emissions per 50 km band.

    One trip is one passenger, so the band's passenger-km is its summed
    distance. Output: ``dist_min, nb_trajets, train_pkm, train_emissions_g``.
    """
    trains = trips.where((F.col("mode") == F.lit("train")) & is_number("distance_km")
                         & F.col("emissions_co2").isNotNull())
    return trains.groupBy(band_floor("distance_km", width_km).alias("dist_min")).agg(
        F.count(F.lit(1)).alias("nb_trajets"),
        F.sum("distance_km").alias("train_pkm"),
        F.sum("emissions_co2").alias("train_emissions_g"))


def air_factor(factor: float | None) -> float:
    """The air factor to use: NULL or 0 means the default; (0, 1000] is allowed."""
    if factor is None or factor == 0:
        return DEFAULT_AIR_FACTOR
    if not 0 < float(factor) <= 1000:
        raise ValueError("the air factor must lie in (0, 1000] g/pkm")
    return float(factor)


def co2_avoided(bands: DataFrame, factor: float | None = None,
                width_km: float = 50.0) -> DataFrame:
    """Tonnes emitted by train per band against the same passenger-km by air.

    Totals repeat on every band row. The total window spans only the band
    rows (one per 50 km of distance range), never trips.
    """
    f = air_factor(factor)
    per_band = bands.select(
        F.col("dist_min").alias("min_km"),
        (F.col("dist_min") + F.lit(float(width_km))).alias("max_km"),
        (F.col("train_emissions_g") / F.lit(1e6)).alias("train_t"),
        (F.lit(f) * F.col("train_pkm") / F.lit(1e6)).alias("avion_t"))
    everything = Window.partitionBy()
    out = per_band.select(
        "min_km", "max_km", "train_t", "avion_t",
        F.lit(f).alias("facteur_avion_g_par_pkm"),
        F.sum("train_t").over(everything).alias("co2_train_total_t"),
        F.sum("avion_t").over(everything).alias("co2_avion_estime_t"))
    return (out.withColumn("co2_evite_t", F.col("co2_avion_estime_t") - F.col("co2_train_total_t"))
            .orderBy("min_km"))


def link_carbon_avoided(trips: DataFrame, villes: DataFrame, factor: float | None = None,
                        broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Carbon avoided by trains against flying, per origin-destination link.

    Train trips counted as in :func:`co2_by_distance_band` whose two ends
    resolve to different communes are summed per directed code pair (partial
    sums in each task before the shuffle), then named from the commune table.
    Tonnes emitted by train are compared with the same passenger-km by air;
    links that avoid the most come first.
    """
    f = air_factor(factor)
    trains = trips.where((F.col("mode") == F.lit("train")) & is_number("distance_km")
                         & F.col("emissions_co2").isNotNull()
                         & F.col("departure_citycode").isNotNull()
                         & F.col("arrival_citycode").isNotNull()
                         & (F.col("departure_citycode") != F.col("arrival_citycode")))
    links = trains.groupBy(F.col("departure_citycode").alias("dep_citycode"),
                           F.col("arrival_citycode").alias("arr_citycode")).agg(
        F.count(F.lit(1)).alias("nb_trajets"), F.sum("distance_km").alias("train_pkm"),
        F.sum("emissions_co2").alias("_grams"))
    names = bounded_broadcast(villes.select("citycode", "city_name"), broadcast_rows)

    def end(prefix: str) -> DataFrame:
        return names.select(F.col("citycode").alias(f"{prefix}_citycode"),
                            F.col("city_name").alias(f"{prefix}_city"))
    named = links.join(end("dep"), "dep_citycode", "left").join(end("arr"), "arr_citycode", "left")
    train_t = F.col("_grams") / F.lit(1e6)
    avion_t = F.lit(f) * F.col("train_pkm") / F.lit(1e6)
    return named.select(
        "dep_citycode", "dep_city", "arr_citycode", "arr_city", "nb_trajets", "train_pkm",
        train_t.alias("train_t"), avion_t.alias("avion_t"), (avion_t - train_t).alias("co2_evite_t"),
        F.lit(f).alias("facteur_avion_g_par_pkm")) \
        .orderBy(F.col("co2_evite_t").desc(), "dep_citycode", "arr_citycode")


def carbon_density(trips: DataFrame) -> DataFrame:
    """Counts of train and flight trips per cell of 50 km by 2 g/pkm, by cell centre."""
    rows = trips.where(F.col("mode").isin(*COMPARED_MODES) & is_number("distance_km")
                       & F.col("co2_per_pkm").isNotNull())
    return rows.groupBy(
        "mode",
        (band_floor("distance_km", 50.0) + F.lit(25.0)).alias("x_km"),
        (band_floor("co2_per_pkm", 2.0) + F.lit(1.0)).alias("y_co2_pkm"),
    ).agg(F.count(F.lit(1)).alias("count"))


def co2_distribution(trips: DataFrame) -> DataFrame:
    """Box-plot summary of intensity per mode with exact interpolated quartiles.

    The quartiles come from :func:`exact_quantiles`, which never gathers one
    mode's values in one task; ``approx_co2_quartiles`` is the one-pass
    sketch alternative.
    """
    rows = trips.where(F.col("mode").isin(*COMPARED_MODES) & F.col("co2_per_pkm").isNotNull())
    summary = rows.groupBy("mode").agg(
        F.count(F.lit(1)).alias("count"), F.min("co2_per_pkm").alias("min"),
        F.max("co2_per_pkm").alias("max"), F.avg("co2_per_pkm").alias("moyenne"))
    quartiles = exact_quantiles(rows, "co2_per_pkm", [0.25, 0.5, 0.75], ["mode"], out="_q",
                                max_groups=len(COMPARED_MODES)) \
        .drop("n")
    return summary.join(quartiles, "mode").select("mode", "count", "min", F.col("_q")[0].alias("q1"),
                          F.col("_q")[1].alias("mediane"), F.col("_q")[2].alias("q3"),
                          "max", "moyenne").orderBy("mode")


def approx_co2_quartiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per mode from a bounded-memory sketch (rank error ~1/accuracy)."""
    rows = trips.where(F.col("mode").isin(*COMPARED_MODES) & F.col("co2_per_pkm").isNotNull())
    summary = rows.groupBy("mode").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("co2_per_pkm", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return summary.select("mode", "count", F.col("_q")[0].alias("q1"),
                          F.col("_q")[1].alias("mediane"), F.col("_q")[2].alias("q3"))


# --- the same indicators in plain SQL over the raw tables, for checking ---

_BANDS_SQL = """bands AS (
  SELECT CAST(floor(distance_km / 50) * 50 AS DOUBLE) AS dist_min, count(*) AS nb_trajets,
         sum(distance_km) AS train_pkm, sum(emissions_co2) AS train_emissions_g
  FROM trips WHERE mode = 'train' AND distance_km IS NOT NULL AND NOT isnan(distance_km)
    AND emissions_co2 IS NOT NULL GROUP BY 1)"""

CO2_BY_DISTANCE_BAND_SQL = views.TRIPS.rstrip() + ",\n" + _BANDS_SQL + "\nSELECT * FROM bands"

CO2_AVOIDED_SQL = views.TRIPS.rstrip() + ",\n" + _BANDS_SQL + """
SELECT dist_min AS min_km, dist_min + 50 AS max_km, train_emissions_g / 1e6 AS train_t,
       230 * train_pkm / 1e6 AS avion_t, 230.0 AS facteur_avion_g_par_pkm,
       sum(train_emissions_g / 1e6) OVER () AS co2_train_total_t,
       sum(230 * train_pkm / 1e6) OVER () AS co2_avion_estime_t,
       sum(230 * train_pkm / 1e6) OVER () - sum(train_emissions_g / 1e6) OVER () AS co2_evite_t
FROM bands ORDER BY min_km"""

LINK_CARBON_AVOIDED_SQL = views.RESOLVED + """, links AS (
  SELECT departure_citycode AS dep_citycode, arrival_citycode AS arr_citycode,
         count(*) AS nb_trajets, sum(distance_km) AS train_pkm, sum(emissions_co2) AS grams
  FROM resolved WHERE mode = 'train' AND distance_km IS NOT NULL AND NOT isnan(distance_km)
    AND emissions_co2 IS NOT NULL AND departure_citycode IS NOT NULL
    AND arrival_citycode IS NOT NULL AND departure_citycode <> arrival_citycode
  GROUP BY ALL)
SELECT l.dep_citycode, d.city_name AS dep_city, l.arr_citycode, a.city_name AS arr_city,
       l.nb_trajets, l.train_pkm, l.grams / 1e6 AS train_t, 230.0 * l.train_pkm / 1e6 AS avion_t,
       230.0 * l.train_pkm / 1e6 - l.grams / 1e6 AS co2_evite_t, 230.0 AS facteur_avion_g_par_pkm
FROM links l LEFT JOIN communes d ON d.citycode = l.dep_citycode
LEFT JOIN communes a ON a.citycode = l.arr_citycode
ORDER BY co2_evite_t DESC, l.dep_citycode, l.arr_citycode"""

CARBON_DENSITY_SQL = views.TRIPS + """
SELECT mode, floor(distance_km / 50) * 50 + 25 AS x_km, floor(co2_per_pkm / 2) * 2 + 1 AS y_co2_pkm,
       count(*) AS count
FROM trips WHERE mode IN ('train', 'flight') AND distance_km IS NOT NULL AND NOT isnan(distance_km)
  AND co2_per_pkm IS NOT NULL
GROUP BY ALL"""

CO2_DISTRIBUTION_SQL = views.TRIPS + """
SELECT mode, count(*) AS count, min(co2_per_pkm) AS min,
       quantile_cont(co2_per_pkm, 0.25) AS q1, quantile_cont(co2_per_pkm, 0.5) AS mediane,
       quantile_cont(co2_per_pkm, 0.75) AS q3, max(co2_per_pkm) AS max, avg(co2_per_pkm) AS moyenne
FROM trips WHERE mode IN ('train', 'flight') AND co2_per_pkm IS NOT NULL
GROUP BY mode ORDER BY mode"""
