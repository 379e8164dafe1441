"""Loads that would break the store fail, and odd input lines lose nothing."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ferrolens.plans import jobs, model_fit, observatory, quarantine, reports
from ferrolens.plans.store import TableStore
from ferrolens.sources.ingest import conform_types, in_file_order, read_trip_file
from tests.rows import trips


def test_a_repeated_addition_is_refused(spark, data_root, scratch):
    source, store = f"{data_root}/sf0.001", f"{scratch}/store"
    counts = observatory.load_observatory(spark, source, store, skip_resolve=True, refresh=False).collect()
    with pytest.raises(ValueError, match="primary_key"):
        observatory.load_observatory(spark, source, store, force=True, no_truncate=True, refresh=False)
    assert observatory.load_observatory(spark, source, store).collect() == counts
    assert TableStore(spark, store).read("table", "trajets").where("departure_citycode IS NOT NULL").isEmpty()
    before = TableStore(spark, store).read("table", "trajets").drop("departure_citycode", "arrival_citycode")
    codes = observatory.resolve_stored(spark, store).collect()
    assert sum(r.nb for r in codes if r.colonne == "arrival_citycode") == before.count()
    assert TableStore(spark, store).read("table", "trajets").drop("departure_citycode", "arrival_citycode").exceptAll(before).isEmpty()
    assert sorted(map(str, observatory.resolve_stored(spark, store).collect())) == sorted(map(str, codes))
    served = observatory.read_summary(spark, store, "overview_kpis").first()  # renewed together with the codes
    assert str(served) == str(reports.overview_kpis(spark, source).first()) and served.nb_villes_desservies > 0
    stored = TableStore(spark, store).read("table", "trajets").select("id", "departure_citycode", "arrival_citycode")
    expected = reports.resolve_trip_cities(spark, source)
    assert stored.exceptAll(expected).isEmpty() and not stored.where("departure_citycode IS NOT NULL").isEmpty()


def test_a_trip_file_without_a_needed_column_is_refused(spark, data_root, scratch):
    trips = spark.read.parquet(f"{data_root}/sf0.001/trip_feed.parquet")
    trips.drop("is_night_train").write.parquet(f"{scratch}/trip_feed.parquet")
    with pytest.raises(ValueError, match="is_night_train"):
        reports.clean_trips_view(spark, scratch)


def test_trips_come_in_file_order(spark, data_root, scratch):
    feed = spark.read.parquet(f"{data_root}/sf0.001/trip_feed.parquet")
    for part, rows in (("z", 400), ("a", 5)):  # the larger file is read first and sorted last
        trips = feed.limit(rows).withColumn("trip_id", F.concat(F.lit(f"{part}-"), F.monotonically_increasing_id()))
        trips.coalesce(1).write.parquet(f"{scratch}/trip_feed.parquet/part={part}")
    folder = f"{scratch}/flat/trip_feed.parquet"
    os.makedirs(folder)
    for part in "za":
        file, = glob.glob(f"{scratch}/trip_feed.parquet/part={part}/*.parquet")
        shutil.copy(file, f"{folder}/{part}.parquet")
    got = [r.trip_id for r in reports.ingest_trips_view(spark, f"{scratch}/flat").collect()]
    assert got == [f"a-{i}" for i in range(5)] + [f"z-{i}" for i in range(400)]


def test_small_strata_get_centroids(spark, data_root, scratch):
    communes = spark.read.parquet(f"{data_root}/sf0.01/communes.parquet")
    few = communes.where("has_gare").unionByName(communes.where("NOT has_gare").limit(3))
    few.coalesce(1).write.parquet(f"{scratch}/communes.parquet")
    spark.read.parquet(f"{data_root}/sf0.01/model_features.parquet").write.parquet(f"{scratch}/model_features.parquet")
    found = model_fit.fit_fragility_model(spark, scratch).groupBy("has_gare").count().collect()
    sizes = {r.has_gare: r["count"] for r in found}
    assert sizes[True] == 4 and 1 <= sizes[False] <= 3


def test_csv_exports_become_typed_tables(spark, scratch):
    files = {"communes": 'citycode,city_name,lat_insee,has_gare\n01004,"Ambérieu\nen Bugey",45.96,True\n2A004,Ajaccio,,\n',
             "clusters": 'row_id,city_name,cluster\n1,"Ambérieu\nen Bugey",3.0\n'}
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    rows = jobs.load_csv_files(spark, f"{scratch}/communes.csv", f"{scratch}/clusters.csv", f"{scratch}/in").orderBy("citycode").collect()
    assert [(r.citycode, r.city_name, r.lat_insee, r.has_gare) for r in rows] == \
        [("01004", "Ambérieu\nen Bugey", 45.96, True), ("2A004", "Ajaccio", None, None)]
    found, = spark.read.parquet(f"{scratch}/in/clusters.parquet").collect()
    assert (found.row_id, found.city_name, found.cluster) == (1, "Ambérieu\nen Bugey", 3)
    with open(f"{scratch}/bad.csv", "w", encoding="utf-8") as file:
        file.write("unknown,lat_insee,citycode\nx,12d,1\n")
    with pytest.raises(Exception, match="unreadable number in lat_insee: 12d"):
        jobs.load_csv_files(spark, f"{scratch}/bad.csv", f"{scratch}/clusters.csv", f"{scratch}/other")


def test_numbers_are_read_as_decimals(spark):
    schema = T.StructType([T.StructField("whole", T.LongType()), T.StructField("part", T.DoubleType())])
    texts = [("9007199254740993", "1e3"), (" 3.0 ", ".5"), ("-2.9", "-1."), ("1e2", None), ("", " ")]
    found = conform_types(spark.createDataFrame(texts, "whole string, part string"), schema).collect()
    assert list(map(tuple, found)) == [(9007199254740993, 1000.0), (3, 0.5), (-2, -1.0), (100, None), (None, None)]
    for text in ("12d", "12f", "0x1p3", "1 2", "e5", "1,5"):
        for column in ("whole", "part"):
            table = spark.createDataFrame([(text,)], f"{column} string")
            with pytest.raises(Exception, match="unreadable"):
                conform_types(table, schema).collect()


def test_a_refused_load_reports_the_broken_rules_and_changes_nothing(spark, data_root, scratch):
    source, store = f"{data_root}/sf0.001", f"{scratch}/store"
    first = observatory.guarded_load(spark, source, store).collect()
    assert all(r.publie and r.nb == 0 and r.nb_lignes > 0 for r in first) and len(first) == 7
    catalog = sorted(map(str, TableStore(spark, store).catalog().collect()))
    second = {(r.source_table, r.rule): r for r in observatory.guarded_load(spark, source, store, no_truncate=True).collect()}
    assert not any(r.publie for r in second.values())
    assert second["villes", "primary_key"].nb > 0 and second["clusters", "primary_key"].nb > 0
    assert [r.nb_lignes for r in second.values()] == [r.nb_lignes for r in first]
    assert sorted(map(str, TableStore(spark, store).catalog().collect())) == catalog


def test_the_dashboard_reads_summaries_only(spark, data_root, scratch):
    source, store = f"{data_root}/sf0.001", f"{scratch}/store"
    observatory.load_observatory(spark, source, store)
    found = observatory.dashboard_indicators(spark, store)
    assert not any("/table/" in path for path in found.inputFiles())
    rows = {(r.indicateur, r.cle, r.mesure): r.valeur for r in found.collect()}
    assert {name for name, _, _ in rows} == set(observatory.INDICATORS)
    for r in reports.day_night_split(spark, source).collect():
        assert rows["day_night_split", r.segment, "nb_trajets"] == r.nb_trajets
        assert rows["day_night_split", r.segment, "part"] == r.part
    bins = reports.distance_histogram(spark, source).collect()
    assert [rows["distance_histogram", str(int(r.min_km)), "count_jour"] for r in bins] == [r.count_jour for r in bins]
    kpis = reports.overview_kpis(spark, source).first()
    assert rows["overview_kpis", "", "total_trajets"] == kpis.total_trajets and len(rows) == found.count()


def test_a_feed_is_replaced_and_all_others_stay(spark, data_root, scratch):
    folder, store = os.path.join(data_root, "odd"), os.path.join(scratch, "store")
    observatory.load_observatory(spark, folder, store, trajets_limit=400)
    stored = TableStore(spark, store)
    before = {r.id: r for r in stored.read("table", "trajets").collect()}
    feed = min(r.source for r in before.values() if r.source)
    delivery = quarantine.first_of_equal_rows(read_trip_file(spark, os.path.join(folder, "trip_feed.parquet"), 400).where(F.col("source") == feed))
    in_file_order(delivery).write.parquet(os.path.join(scratch, "delivery"))
    given = [r.trip_id for r in delivery.orderBy("file_position").collect()]

    found = {r.id: r for r in observatory.replace_feed(spark, store, feed, os.path.join(scratch, "delivery")).collect()}
    assert {str(r) for r in found.values() if r.source != feed} == {str(r) for r in before.values() if r.source != feed}
    new = sorted(i for i, r in found.items() if r.source == feed)
    assert new == list(range(max(before) + 1, max(before) + 1 + len(given))) and [found[i].trip_id for i in new] == given
    assert {str(found[i][1:]) for i in new} == {str(r[1:]) for r in before.values() if r.source == feed}  # codes included
    summary = {r.cle: r.nb for r in observatory.read_summary(spark, store, "volume_by_source").collect()}
    assert summary[feed] == len(given)

    codes = {(r.source_table, r.ligne, r.colonne): r.citycode for r in observatory.stored_codes(spark, store).collect()}
    assert {k[1:]: v for k, v in codes.items() if k[0] == "trajets"} == {
        (i, c): r[c] for i, r in found.items() for c in ("departure_citycode", "arrival_citycode")}

    with pytest.raises(ValueError, match="not of the feed"):
        observatory.replace_feed(spark, store, "another", os.path.join(scratch, "delivery"))
    delivery.drop("file_position").limit(0).write.parquet(os.path.join(scratch, "nothing"))
    assert observatory.replace_feed(spark, store, feed, os.path.join(scratch, "nothing")).count() == len(found)


def test_every_delivered_trip_is_stored_or_set_aside(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    faulty = {r.id for r in quarantine.quarantine_trips(spark, folder, scratch).collect()}
    store = TableStore(spark, scratch)
    sound = {r.id for r in store.read("table", "trajets").select("id").collect()}
    aside = store.read("table", "trajets_quarantaine")
    assert faulty == {r.id for r in aside.select("id").collect()} and not faulty & sound
    given = spark.read.parquet(os.path.join(folder, "trip_feed.parquet"))
    assert faulty | sound == set(range(1, given.count() + 1))
    assert aside.select(given.columns).exceptAll(given).isEmpty()
