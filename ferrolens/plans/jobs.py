"""Single-table jobs that write: trip appends, cluster export loads, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrolens.operators import scoring
from ferrolens.plans.loaded import villes_table
from ferrolens.plans.reports import fragility_model
from ferrolens.session import new_work_folder
from ferrolens.sources.ingest import (CLEANED_COLUMNS, append_trips, clean_trips, conform_types,
                                      read_csv_text, read_trip_file, type_clusters)
from ferrolens.sources.schemas import VILLES
from ferrolens.sources.tables import read_table, table_path

INGESTED_CLUSTER_COLUMNS = ("row_id", "city_name", "citycode", "lat_insee", "lon_insee",
                            "cluster", "cluster_nom", "niveau_fragilite", "has_gare",
                            "accessibilite_ord", "nb_trajets_total", "population")


def append_trip_batch(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the folder's trip file, cleaned, to the trip table at ``table``.

    Ids continue from the table's stored maximum (1 for a new table).
    Returns ``id, trip_id, departure_citycode, arrival_citycode`` of the
    appended rows.
    """
    table = table or f"{new_work_folder(spark, 'trips')}/trajets"
    batch = clean_trips(read_trip_file(spark, table_path(folder, "trip_feed"),
                                       required=CLEANED_COLUMNS))
    return append_trips(spark, batch, table).select(
        "id", "trip_id", "departure_citycode", "arrival_citycode")


def ingest_cluster_export(spark: SparkSession, folder: str,
                          table: str | None = None) -> DataFrame:
    """Type the cluster export by name and write it as the clusters table.

    Fails on any value that cannot be typed. Returns the stored rows.
    """
    table = table or f"{new_work_folder(spark, 'clusters')}/clusters"
    type_clusters(read_table(spark, folder, "commune_clusters")).write.parquet(table)
    return spark.read.parquet(table).select(*INGESTED_CLUSTER_COLUMNS)


def load_csv_files(spark: SparkSession, communes: str, clusters: str, target: str | None = None) -> DataFrame:
    """Load the CSV exports of communes and clusters into typed tables below ``target``.

    Columns bind by name in any order: unknown ones are ignored and absent ones
    NULL. Quoted fields may hold line breaks, commas and doubled quotes. A number
    or date that can't be read fails the job and leaves its table unwritten.
    Writes ``communes`` and ``clusters`` as Parquet and returns the stored communes.
    """
    target = target or new_work_folder(spark, "csv-load")
    type_clusters(read_csv_text(spark, clusters)).write.parquet(table_path(target, "clusters"))
    conform_types(read_csv_text(spark, communes), VILLES).write.parquet(table_path(target, "communes"))
    return read_table(spark, target, "communes")


def score_communes_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Score every commune with the folder's model and write the scored table.

    The model is checked first: a centroid whose length differs from the
    feature list is rejected. Returns the stored scored rows.
    """
    model = fragility_model(spark, folder)
    table = table or f"{new_work_folder(spark, 'scores')}/scored_communes"
    scoring.score_communes(villes_table(spark, folder), model).write.parquet(table)
    return spark.read.parquet(table)
