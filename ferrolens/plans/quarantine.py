"""Checking delivered trips: sound ones are stored, faulty ones set aside with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrolens.functions.text import strip_blank
from ferrolens.operators.resolve import SIDES
from ferrolens.operators.timetable import seconds
from ferrolens.plans.store import TableStore, new_version
from ferrolens.session import new_work_folder
from ferrolens.sources.ingest import CLEANED_COLUMNS, POSITION, clean_trips, number_trips, read_trip_file
from ferrolens.sources.schemas import TRIP_FEED
from ferrolens.sources.sql_views import FEED_CTE
from ferrolens.sources.tables import table_path


def first_of_equal_rows(delivered: DataFrame) -> DataFrame:
    """Positioned trips without those that equal an earlier one in every column; NULL equals NULL."""
    return delivered.groupBy(*[c for c in delivered.columns if c != POSITION]).agg(F.min(POSITION).alias(POSITION))


def trip_faults(delivered: DataFrame) -> DataFrame:
    """Why positioned trips are faulty: ``id`` (place in the delivery, from 1) and ``motif``, a row per reason.

    ``doublon``: equal to an earlier row. ``gare_manquante``: neither station nor
    city on one side. ``horaire_invalide``: a time that is missing or unreadable,
    or an arrival before the departure. Copies are found by what is left after
    one row of each text, so a row repeated without end is never gathered.
    """
    leaves, arrives = seconds("departure_time"), seconds("arrival_time")
    nowhere = [F.coalesce(*(strip_blank(f"{side}_{part}") for part in ("station", "city"))).isNull() for side in SIDES]
    reasons = F.array_compact(F.array(
        F.when(nowhere[0] | nowhere[1], F.lit("gare_manquante")),
        F.when(leaves.isNull() | arrives.isNull() | (arrives < leaves), F.lit("horaire_invalide"))))
    copies = (delivered.select(POSITION).join(first_of_equal_rows(delivered).select(POSITION), POSITION, "left_anti")
              .withColumn("motif", F.lit("doublon")))
    return (delivered.select(POSITION, F.explode(reasons).alias("motif")).unionByName(copies)
            .select((F.col(POSITION) + 1).alias("id"), "motif"))


def quarantine_trips(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store the sound trips of a delivery in ``trajets`` and the others, as delivered, in ``trajets_quarantaine``.

    Both tables of the store at ``target`` are replaced in one commit, so every
    delivered row is in exactly one of them, under its place in the delivery as
    id. Returns ``id, motif`` from the stored quarantine, a row per reason.
    """
    store = TableStore(spark, target or new_work_folder(spark, "quarantine"))
    run = new_version()
    delivered = read_trip_file(spark, table_path(source, "trip_feed"), required=CLEANED_COLUMNS)
    faults = new_work_folder(spark, "trip-faults")
    trip_faults(delivered).groupBy("id").agg(F.sort_array(F.collect_list("motif")).alias("motifs")).write.parquet(faults)
    reasons = spark.read.parquet(faults)
    sound = delivered.join(reasons.select((F.col("id") - 1).alias(POSITION)), POSITION, "left_anti")
    faulty = delivered.withColumn("id", F.col(POSITION) + 1).drop(POSITION).join(reasons, "id")
    store.commit([("table", name, *store.write("table", name, rows, run)) for name, rows in
                  (("trajets", number_trips(clean_trips(sound))), ("trajets_quarantaine", faulty))], run)
    return store.read("table", "trajets_quarantaine").select("id", F.explode("motifs").alias("motif"))


# --- the same in plain SQL over the raw table, for checking ---

_TIME = "regexp_full_match(coalesce({0}, ''), '[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]')"
_BLANK = r"regexp_full_match(coalesce({0}, ''), '[\s\x0B\x1C-\x1F\x85\p{{Z}}]*')"

QUARANTINE_TRIPS_SQL = f"""WITH {FEED_CTE}
SELECT id, 'doublon' AS motif FROM (
  SELECT id, row_number() OVER (PARTITION BY {', '.join(TRIP_FEED.fieldNames())} ORDER BY id) AS copy FROM feed) WHERE copy > 1
UNION ALL
SELECT id, 'gare_manquante' FROM feed
WHERE {_BLANK.format('departure_station')} AND {_BLANK.format('departure_city')}
   OR {_BLANK.format('arrival_station')} AND {_BLANK.format('arrival_city')}
UNION ALL
SELECT id, 'horaire_invalide' FROM feed
WHERE NOT {_TIME.format('departure_time')} OR NOT {_TIME.format('arrival_time')} OR arrival_time < departure_time"""
