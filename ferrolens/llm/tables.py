"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ferrolens.session import new_work_folder

#: Python functions hand on their results in batches of so many texts, so that few are held at once.
BATCH_ROWS = 128
#: Codec for intermediate tables that hold whole texts: they take about a quarter less disk than with Spark's default.
TEXT_CODEC = "zstd"


def stored(df: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no earlier step, and gives
    Spark the table's true size when it chooses between joins. The files stay
    as long as results may still read them; clear the folder by age. codec: how
    Parquet compresses them, by default as the session says.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
