"""Builders of small typed tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrolens.sources.schemas import CLUSTERS, REQUEST_EVENTS, TRAJETS, VILLES


def _frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    for row in rows:
        unknown = set(row) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Loaded trips; unspecified columns are NULL, ids follow the list order."""
    rows = [{"id": i + 1, **r} for i, r in enumerate(rows)]
    return _frame(spark, TRAJETS, rows)


def villes(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, VILLES, rows)


def clusters(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, CLUSTERS, rows)


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, REQUEST_EVENTS, rows)
