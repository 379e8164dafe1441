"""Reading the observatory's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Input tables, one Parquet file or folder each, named after the table.
INPUT_TABLES = ("trip_feed", "communes", "commune_clusters", "request_events",
                "api_log_lines", "scrape_up", "model_centroids", "model_features")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder \
        else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
