"""Journeys over one day's timetable: how early and how fast trains get somewhere.

Trips meet only where a connection can help. Of the trips on a link, one that
leaves earlier and arrives later than another is never needed, so each link keeps
one trip per departure time at most, whatever the number of repeated trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window, functions as F

from ferrolens.operators.joins import bounded_broadcast
from ferrolens.operators.reach import reach
from ferrolens.operators.timetable import clock, runs_on, seconds
from ferrolens.sources import sql_views as views

CHANGE_MINUTES = 10

Store = Callable[[DataFrame, str], DataFrame]


def day_trips(trips: DataFrame, day: dt.date | str) -> DataFrame:
    """Trips of a day between two communes: mode, dep, arr, leaves and arrives (seconds), emissions_co2."""
    return (trips.where(runs_on(day) & (F.col("departure_citycode") != F.col("arrival_citycode")))
            .select("mode", F.col("departure_citycode").alias("dep"), F.col("arrival_citycode").alias("arr"),
                    seconds("departure_time").alias("leaves"), seconds("arrival_time").alias("arrives"), "emissions_co2")
            .where(F.col("arrives") >= F.col("leaves")))


def without_needless(rides: DataFrame) -> DataFrame:
    """Rides between two communes without those that leave no later and arrive no earlier than another of them."""
    later = Window.partitionBy("dep", "arr").orderBy(F.desc("leaves")).rowsBetween(Window.unboundedPreceding, -1)
    return (rides.withColumn("best_later", F.min("arrives").over(later))
            .where(F.col("best_later").isNull() | (F.col("arrives") < F.col("best_later"))).drop("best_later"))


def useful_trains(running: DataFrame) -> DataFrame:
    """The day's trains without those that another train of the link makes needless."""
    return without_needless(running.where(F.col("mode") == "train").groupBy("dep", "arr", "leaves")
                            .agg(F.min("arrives").alias("arrives")))


def earliest_arrivals(trips: DataFrame, start: str | None, day: dt.date | str, store: Store, leave: str = "06:00:00",
                      change_minutes: int = CHANGE_MINUTES) -> DataFrame:
    """Earliest arrival by train in every commune that can be reached from ``start``, and the fewest trips for it.

    Round n finds the earliest arrival with n trips at most, from the communes
    that the round before improved. A train is looked at once a round and only
    one candidate per commune leaves a task, so no hub gathers its trains.
    ``store`` writes a table under a label and reads it back: the day's trains
    once, and the communes reached after each round.

    Returns ``citycode, heure_arrivee, nb_trajets`` without the start; times go
    on past 24:00. An unknown start reaches nothing.
    """
    spark = trips.sparkSession
    trains = store(useful_trains(day_trips(trips, day)), "day-trains")
    hours, minutes, rest = map(int, leave.split(":"))
    wait = 60 * change_minutes
    # Nobody changes trains at the start, so the change time is taken off in advance.
    reached = spark.createDataFrame([(start, hours * 3600 + minutes * 60 + rest - wait, 0)] if start else [],
                                    "dep string, reached int, nb int")
    rounds = 0
    while not (improved := reached.where(F.col("nb") == rounds)).isEmpty():
        rounds += 1
        next_stops = (trains.join(bounded_broadcast(improved), "dep").where(F.col("leaves") >= F.col("reached") + wait)
                      .groupBy(F.col("arr").alias("dep")).agg(F.min("arrives").alias("reached"))
                      .withColumn("nb", F.lit(rounds)))
        best = F.min(F.struct("reached", "nb")).alias("best")  # an equal arrival with more trips is no gain
        reached = store(reached.unionByName(next_stops).groupBy("dep").agg(best).select("dep", "best.*"), "reached")
    return reached.where(F.col("nb") > 0).select(
        F.col("dep").alias("citycode"), clock("reached").alias("heure_arrivee"), F.col("nb").alias("nb_trajets"))


def quickest_changes(trains: DataFrame, pairs: DataFrame, change_minutes: int = CHANGE_MINUTES) -> DataFrame:
    """For pairs of communes the shortest journey with exactly one change, in seconds.

    First and second trains are put in one order of time per place of change and
    destination, and each first train takes the earliest arrival among the second
    trains behind it. So no two trains are paired to be compared.

    trains: :func:`useful_trains`; pairs: dep, arr. Returns ``dep, arr, duration``
    for the pairs that have such a journey.
    """
    onward = trains.join(pairs.select("arr").distinct(), "arr", "left_semi")
    connected = onward.select(F.col("dep").alias("via"), "arr").distinct()
    first = (trains.select("dep", F.col("arr").alias("via"), "leaves", "arrives").join(pairs, "dep")
             .join(connected, ["via", "arr"], "left_semi")
             .select("via", "arr", "dep", "leaves", (F.col("arrives") + 60 * change_minutes).alias("ready"),
                     F.lit(None).cast("int").alias("arrives")))
    second = onward.select(F.col("dep").alias("via"), "arr", F.lit(None).cast("string").alias("dep"),
                           F.lit(None).cast("int").alias("leaves"), F.col("leaves").alias("ready"), "arrives")
    behind = (Window.partitionBy("via", "arr").orderBy(F.desc("ready"), F.asc_nulls_first("dep"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (first.unionByName(second).withColumn("end", F.min("arrives").over(behind))
            .where(F.col("dep").isNotNull() & F.col("end").isNotNull())
            .groupBy("dep", "arr").agg(F.min(F.col("end") - F.col("leaves")).alias("duration")))


def flights_with_rail_alternative(trips: DataFrame, day: dt.date | str, store: Store,
                                  change_minutes: int = CHANGE_MINUTES) -> DataFrame:
    """Every link flown on a day with its quickest flight, its emissions, and the quickest rail journey.

    Rail journeys have one change at most; the direct train wins a tie. Both
    rail columns are NULL where there is no such journey. ``store`` writes a
    table under a label and reads it back.
    """
    running = store(day_trips(trips, day), "day-trips")
    duration = F.col("arrives") - F.col("leaves")
    flights = running.where(F.col("mode") == "flight").groupBy("dep", "arr").agg(
        F.count(F.lit(1)).alias("nb_vols"), (F.min(duration) / 60).alias("duree_vol_min"),
        (F.coalesce(F.sum(F.nanvl("emissions_co2", F.lit(None))), F.lit(0.0)) / 1000).alias("emissions_vols_kg"))
    trains = store(useful_trains(running), "day-trains")
    journeys = (trains.join(flights.select("dep", "arr"), ["dep", "arr"], "left_semi")
                .select("dep", "arr", duration.alias("duration"), F.lit(0).alias("changes"))
                .unionByName(quickest_changes(trains, flights.select("dep", "arr"), change_minutes)
                             .withColumn("changes", F.lit(1))))
    quickest = journeys.groupBy("dep", "arr").agg(F.min(F.struct("duration", "changes")).alias("rail"))
    return flights.join(quickest, ["dep", "arr"], "left").select(
        F.col("dep").alias("dep_citycode"), F.col("arr").alias("arr_citycode"), "nb_vols", "duree_vol_min",
        "emissions_vols_kg", (F.col("rail.duration") / 60).alias("duree_train_min"),
        F.col("rail.changes").alias("nb_changements"))


def population_within_reach(trips: DataFrame, villes: DataFrame, day: dt.date | str, store: Store,
                            limit_minutes: int = 120, change_minutes: int = CHANGE_MINUTES) -> DataFrame:
    """For each commune that trains leave, how many others and how many people are within the limit of a journey.

    A journey may start at any time and have any number of changes.

    Returns ``citycode, nb_communes, population``. ``store`` writes a table under
    a label and reads it back: the day's trains.
    """
    limit, wait = 60 * limit_minutes, 60 * change_minutes
    trains = store(useful_trains(day_trips(trips, day)), "day-trains")
    people = villes.groupBy(F.col("citycode").alias("arr")).agg(
        F.max(F.nanvl(F.col("population_insee").cast("double"), F.lit(None))).alias("people"))
    in_time = (trains.where(F.col("arrives") - F.col("leaves") <= limit).join(bounded_broadcast(people), "arr", "left")
               .withColumn("people", F.coalesce("people", F.lit(0.0))))
    return trains.select("dep").distinct().join(reach(in_time, limit, wait), "dep", "left").select(
        F.col("dep").alias("citycode"), F.coalesce("nb", F.lit(0)).cast("long").alias("nb_communes"),
        F.coalesce("people", F.lit(0.0)).alias("population"))


# --- the same in plain SQL over the raw tables, comparing every two trains, for checking ---

_SECONDS = ("CASE WHEN regexp_full_match({0}, '[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]') THEN "
            "CAST({0}[1:2] AS INTEGER) * 3600 + CAST({0}[4:5] AS INTEGER) * 60 + CAST({0}[7:8] AS INTEGER) END")

FLIGHTS_WITH_RAIL_ALTERNATIVE_SQL = views.RESOLVED + f""", running AS (
  SELECT *, {_SECONDS.format('departure_time')} AS leaves, {_SECONDS.format('arrival_time')} AS arrives
  FROM resolved
  WHERE service_start_date <= DATE '2026-06-15' AND service_end_date >= DATE '2026-06-15'
    AND (days_of_week IS NULL OR days_of_week = ''
         OR substr(days_of_week, isodow(DATE '2026-06-15'), 1) = '1')
    AND departure_citycode <> arrival_citycode),
usable AS (SELECT mode, departure_citycode AS dep, arrival_citycode AS arr, leaves, arrives, emissions_co2
           FROM running WHERE arrives >= leaves),
trains AS (SELECT DISTINCT dep, arr, leaves, arrives FROM usable WHERE mode = 'train'),
flights AS (
  SELECT dep, arr, count(*) AS nb_vols, min(arrives - leaves) / 60.0 AS duree_vol_min,
         coalesce(sum(emissions_co2) FILTER (WHERE NOT isnan(emissions_co2)), 0) / 1000 AS emissions_vols_kg
  FROM usable WHERE mode = 'flight' GROUP BY dep, arr),
journeys AS (
  SELECT dep, arr, arrives - leaves AS duration, 0 AS changes FROM trains
  UNION ALL
  SELECT a.dep, b.arr, b.arrives - a.leaves, 1 FROM trains a JOIN trains b
  ON a.arr = b.dep AND b.leaves >= a.arrives + 600),
quickest AS (SELECT dep, arr, min((duration, changes)) AS rail FROM journeys GROUP BY dep, arr)
SELECT f.dep AS dep_citycode, f.arr AS arr_citycode, nb_vols, CAST(duree_vol_min AS DOUBLE) AS duree_vol_min,
       emissions_vols_kg, rail[1] / 60.0::DOUBLE AS duree_train_min, rail[2] AS nb_changements
FROM flights f LEFT JOIN quickest q ON f.dep = q.dep AND f.arr = q.arr"""
