"""Typing and loading of raw inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ferrolens.sources.ingest import (append_trips, clean_trips, conform_types, ingest_trips,
                                      read_csv_text, read_trip_file, type_clusters)
from ferrolens.sources.schemas import CLUSTERS, TRIP_FEED


def _text(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def test_conform_types_lenient_rules(spark):
    text = _text(spark, [("01004", " 3.0 ", "1.0", "", "2.5", "Faible"),
                         ("7", "-2.9", "VRAI", "non", " ", "  "),
                         ("8", "", "", "yes", "1e3", None)],
                 ["row_id", "cluster", "has_gare", "accessibilite_ord", "part_65plus",
                  "niveau_fragilite"])
    got = conform_types(text.withColumnRenamed("accessibilite_ord", "accessibilite_ord"),
                        CLUSTERS).select("row_id", "cluster", "has_gare", "part_65plus",
                                         "niveau_fragilite").collect()
    assert [tuple(r) for r in got] == [
        (1004, 3, True, 2.5, "Faible"),
        (7, -2, True, None, None),
        (8, None, None, 1000.0, None)]


def test_conform_types_booleans_and_unknown_columns(spark):
    text = _text(spark, [("1", "t", "x"), ("2", "False", "y"), ("3", "maybe", "z")],
                 ["row_id", "has_gare", "not_in_schema"])
    out = conform_types(text, CLUSTERS)
    assert "not_in_schema" not in out.columns
    assert [r.has_gare for r in out.orderBy("row_id").collect()] == [True, False, False]
    assert out.where(F.col("citycode").isNotNull()).count() == 0


def test_conform_types_fails_on_unreadable_number(spark):
    text = _text(spark, [("1", "abc")], ["row_id", "cluster"])
    with pytest.raises(Exception, match="unreadable integer in cluster"):
        conform_types(text, CLUSTERS).collect()


def test_clean_trips_rules(spark):
    rows = [("20241215", "2024-12-15", "True", "11111\u000011"),
            ("20240230", "junk", "TRUE", None),
            ("", "20250101", "1", ""),
            (None, "2025010", " true", "0000011"),
            ("20240101", "20240102", None, "1000000")]
    df = _text(spark, rows, ["service_start_date", "service_end_date", "is_night_train",
                             "days_of_week"])
    got = [tuple(r) for r in clean_trips(df).collect()]
    assert got == [(dt.date(2024, 12, 15), None, True, "1111111"),
                   (None, None, True, None),
                   (None, dt.date(2025, 1, 1), False, ""),
                   (None, None, False, "0000011"),
                   (dt.date(2024, 1, 1), dt.date(2024, 1, 2), None, "1000000")]


def test_clean_trips_requires_columns(spark):
    df = _text(spark, [("20241215",)], ["service_start_date"])
    with pytest.raises(ValueError, match="service_end_date"):
        clean_trips(df)


def _write_trip_file(spark, folder, rows, extra=None):
    cols = ["trip_id", "mode", "service_start_date", "service_end_date", "is_night_train",
            "days_of_week"] + (extra or [])
    path = os.path.join(folder, "trips.parquet")
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)) \
        .coalesce(1).write.parquet(path)
    return path


def test_ingest_trips_binds_by_name_and_limits_in_file_order(spark, scratch):
    rows = [(f"T{i}", "train", "20250101", "20250201", "False", "1111111") for i in range(10)]
    rows.append(rows[0])  # a repeated row is kept
    path = _write_trip_file(spark, scratch, rows)
    full = ingest_trips(spark, path)
    assert full.columns == TRIP_FEED.fieldNames()
    assert full.count() == 11
    assert full.where(F.col("distance_km").isNotNull()).count() == 0
    first = [r.trip_id for r in ingest_trips(spark, path, limit=3).collect()]
    assert first == ["T0", "T1", "T2"]
    assert ingest_trips(spark, path, limit=0).count() == 11


def test_ingest_trips_rejects_unknown_columns(spark, scratch):
    path = _write_trip_file(spark, scratch, [("T", "train", "", "", "", "", "x")],
                            extra=["surprise_column"])
    with pytest.raises(ValueError, match="surprise_column"):
        ingest_trips(spark, path)


def test_append_trips_continues_ids(spark, scratch):
    rows = [(f"T{i}", "train", "20250101", "20250201", "False", "1111111") for i in range(5)]
    rows.append(rows[1])
    src = _write_trip_file(spark, scratch, rows)
    table = os.path.join(scratch, "trajets")
    batch = clean_trips(read_trip_file(spark, src))
    first = append_trips(spark, batch, table).orderBy("id").collect()
    assert [r.id for r in first] == [1, 2, 3, 4, 5, 6]
    assert [r.trip_id for r in first] == ["T0", "T1", "T2", "T3", "T4", "T1"]
    assert first[0].departure_citycode is None
    second = append_trips(spark, batch, table).orderBy("id").collect()
    assert [r.id for r in second] == [7, 8, 9, 10, 11, 12]
    assert spark.read.parquet(table).count() == 12


def test_cluster_csv_export(spark, scratch):
    path = os.path.join(scratch, "clusters.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("row_id,city_name,cluster,cluster_nom,has_gare,nb_trajets_total,extra\n")
        f.write('1,Évry,3.0,"c3 - Sans gare, rural",1.0, 12.0 ,zz\n')
        f.write("2,Lyon,0,c0,False,,zz\n")
    typed = type_clusters(read_csv_text(spark, path)).orderBy("row_id").collect()
    assert [(r.row_id, r.city_name, r.cluster, r.cluster_nom, r.has_gare, r.nb_trajets_total)
            for r in typed] == [(1, "Évry", 3, "c3 - Sans gare, rural", True, 12.0),
                                (2, "Lyon", 0, "c0", False, None)]
    assert all(r.citycode is None for r in typed)


def test_cluster_text_is_typed_by_generated_code(spark, scratch):
    text = spark.createDataFrame([[f" {i} "] * len(CLUSTERS) for i in range(3)], CLUSTERS.fieldNames())
    text.write.parquet(f"{scratch}/clusters")
    fallback = "spark.sql.codegen.fallback"
    before = spark.conf.get(fallback)
    spark.conf.set(fallback, "false")  # code that is too large then fails instead of running slowly
    try:
        rows = conform_types(spark.read.parquet(f"{scratch}/clusters"), CLUSTERS).collect()
    finally:
        spark.conf.set(fallback, before)
    assert sorted((r.row_id, r.city_name, r.population, r.has_gare) for r in rows) == [
        (i, str(i), float(i), i == 1) for i in range(3)]
