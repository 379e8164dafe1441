"""The observatory's loaded tables, built lazily from a folder of inputs.

``villes`` are the communes as given; ``clusters`` the cluster export typed
and attached to communes by coordinates; ``trajets`` the trip file bound by
name, cleaned, numbered in file order and attached to communes by name. Each
is one lazy plan: nothing is computed until an indicator runs over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrolens.operators.resolve import resolve_by_coordinates, resolve_trip_cities
from ferrolens.sources.ingest import (CLEANED_COLUMNS, clean_trips, ingest_trips, number_trips, read_trip_file,
                                      type_clusters)
from ferrolens.sources.schemas import VILLES
from ferrolens.sources.tables import read_table, table_path


def villes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Communes bound by name to the commune schema."""
    raw = read_table(spark, folder, "communes")
    present = set(raw.columns)
    return raw.select(*[(F.col(f.name).cast(f.dataType) if f.name in present
                         else F.lit(None).cast(f.dataType)).alias(f.name)
                        for f in VILLES.fields])


def clusters_table(spark: SparkSession, folder: str, resolve: bool = True,
                   villes: DataFrame | None = None) -> DataFrame:
    """Typed cluster rows, attached to communes by coordinates unless ``resolve`` is off."""
    typed = type_clusters(read_table(spark, folder, "commune_clusters"))
    if not resolve:
        return typed
    return resolve_by_coordinates(typed, villes if villes is not None
                                  else villes_table(spark, folder))


def trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips without ids or commune codes, for indicators needing neither."""
    return clean_trips(ingest_trips(spark, table_path(folder, "trip_feed"),
                                    required=CLEANED_COLUMNS))


def numbered_trips(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Cleaned trips with their surrogate ids and empty commune codes."""
    return number_trips(clean_trips(read_trip_file(spark, table_path(folder, "trip_feed"), limit,
                                                   required=CLEANED_COLUMNS)))


def trips_table(spark: SparkSession, folder: str, villes: DataFrame | None = None,
                limit: int | None = None) -> DataFrame:
    """The full trip table: cleaned, numbered and attached to communes."""
    return resolve_trip_cities(numbered_trips(spark, folder, limit),
                               villes if villes is not None else villes_table(spark, folder))


def resolved_trips(spark: SparkSession, folder: str, villes: DataFrame | None = None) -> DataFrame:
    """Cleaned trips attached to communes, without ids (for aggregates over
    trips, which need no file positions)."""
    return resolve_trip_cities(trip_rows(spark, folder),
                               villes if villes is not None else villes_table(spark, folder))
