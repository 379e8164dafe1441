"""The nearest commune with a station, by great-circle distance.

Communes are points on a unit sphere cut into cubes. A commune without a station
looks into the cubes around its own, which hold every station within one side of a
cube. Who finds none so near looks again in cubes four times as wide. Cubes have no date
line and no poles, so neither needs a rule of its own. The first cubes are so small
that few stations share one, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

EARTH_RADIUS_KM = 6371.0
#: Sides to begin with in radii of the Earth, from about 25 km down to 50 m.
FIRST_SIDES = [2.0 ** -i for i in range(8, 18)]
#: Stations that a station may find in its own first cube on average, itself included.
STATIONS_A_CUBE = 2.0
#: In cubes as wide as the sphere every station is near enough.
LAST_SIDE = 2.0

Store = Callable[[DataFrame, str], DataFrame]


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance between two points in degrees on a sphere; exactly 0 at the same point."""
    half = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + (
        F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _cubes(side: float, around: int) -> Column:
    """The cube that holds a point and those up to ``around`` cubes away along each axis."""
    lat, lon = F.radians("lat"), F.radians("lon")
    places = [F.floor(axis / side) for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    steps = range(-around, around + 1)
    return F.explode(F.array(*[F.struct(*[(p + F.lit(s)).alias(n) for p, s, n in zip(places, (i, j, k), "xyz")])
                               for i in steps for j in steps for k in steps])).alias("cube")


def first_side(stations: DataFrame) -> float:
    """The widest of the first sides at which few stations share a cube; stations: lat, lon."""
    sides = [stations.select(F.lit(side).alias("side"), _cubes(side, 0)) for side in FIRST_SIDES]
    shared = (reduce(DataFrame.unionByName, sides).groupBy("side", "cube").agg(F.count(F.lit(1)).cast("double").alias("n"))
              .groupBy("side").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("mean")))
    widest = shared.where(F.col("mean") <= STATIONS_A_CUBE).agg(F.max("side")).first()[0]
    return widest or FIRST_SIDES[-1]


def nearest_station(villes: DataFrame, store: Store) -> DataFrame:
    """For each commune without a station the nearest one that has one: ``citycode, gare_citycode, distance_km``.

    Communes lacking a coordinate take no part. Equal distances go to the
    smallest code; both results are NULL if no station takes part. ``store``
    writes a table under a label and reads it back, once for each width.
    """
    located = (villes.select("citycode", F.col("lat_insee").alias("lat"), F.col("lon_insee").alias("lon"), "has_gare")
               .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")))
    stations = store(located.where("has_gare").groupBy("lat", "lon").agg(F.min("citycode").alias("gare_citycode")), "stations")
    waiting = store(located.where(~F.coalesce("has_gare", F.lit(False))).select("citycode", "lat", "lon"), "without-station")
    none = F.lit(None)
    if stations.isEmpty():
        return waiting.select("citycode", none.cast("string").alias("gare_citycode"), none.cast("double").alias("distance_km"))
    found, side = None, first_side(stations)
    while True:
        around = stations.select(_cubes(side, 0), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), "gare_citycode")
        distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
        nearest = (waiting.select("*", _cubes(side, 1)).join(around, "cube").groupBy("citycode")
                   .agg(F.min(F.struct(distance.alias("distance_km"), "gare_citycode")).alias("best")))
        tried = store(waiting.join(nearest, "citycode", "left"), "nearest-stations")
        near = F.coalesce(F.col("best.distance_km") < EARTH_RADIUS_KM * side * 0.999, F.lit(False)) | F.lit(side >= LAST_SIDE)
        part = tried.where(near).select("citycode", "best.gare_citycode", "best.distance_km")
        found = part if found is None else found.unionByName(part)
        waiting = tried.where(~near).select("citycode", "lat", "lon")
        if waiting.isEmpty():
            return found
        side *= 4


# --- the same in plain SQL, comparing every two communes, for checking ---

NEAREST_STATION_SQL = """WITH located AS (
  SELECT citycode, radians(lat_insee) AS lat, radians(lon_insee) AS lon, coalesce(has_gare, false) AS has_gare
  FROM communes WHERE NOT isnan(lat_insee) AND NOT isnan(lon_insee)),
pairs AS (
  SELECT a.citycode, b.citycode AS gare_citycode, 2 * 6371 * asin(least(1, sqrt(
           pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM located a LEFT JOIN located b ON b.has_gare WHERE NOT a.has_gare)
SELECT citycode, arg_min(gare_citycode, (distance_km, gare_citycode)) AS gare_citycode, min(distance_km) AS distance_km
FROM pairs GROUP BY citycode"""
