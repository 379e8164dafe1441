"""The observatory's load and refresh jobs.

``load_observatory`` reads the input folder, cleans, numbers and resolves the
trips in one lazy plan per table, writes each table once, refreshes the
summaries from what was written and commits everything last, so an
interrupted load is redone by the next run. ``refresh_summaries`` recomputes
any of the eleven summaries over the committed tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ferrolens.operators import carbon, explorer, overview, quality
from ferrolens.operators.resolve import resolve_by_coordinates, resolve_trip_cities
from ferrolens.plans.loaded import villes_table
from ferrolens.plans.store import TableStore, new_version
from ferrolens.session import new_work_folder
from ferrolens.sources.ingest import (CLEANED_COLUMNS, clean_trips, number_trips, read_trip_file,
                                      type_clusters)
from ferrolens.sources.schemas import TRAJETS
from ferrolens.sources.tables import read_table, table_path

TABLES = ("villes", "clusters", "trajets")

Tables = dict[str, DataFrame]

# The stored summaries and how each is computed from the loaded tables.
SUMMARIES: dict[str, Callable[[Tables], DataFrame]] = {
    "overview_kpis": lambda t: overview.overview_kpis(t["trajets"]),
    "operator_volumes": lambda t: overview.operator_volumes(t["trajets"]),
    "departures_by_commune": lambda t: overview.departures_by_commune(t["trajets"], t["villes"]),
    "od_links": lambda t: explorer.od_links(t["trajets"], t["villes"]),
    "distance_bins": lambda t: explorer.distance_bins(t["trajets"]),
    "co2_by_distance_band": lambda t: carbon.co2_by_distance_band(t["trajets"]),
    "carbon_density": lambda t: carbon.carbon_density(t["trajets"]),
    "co2_distribution": lambda t: carbon.co2_distribution(t["trajets"]),
    "completeness": lambda t: quality.completeness(t),
    "anomalies": lambda t: quality.anomalies(t["trajets"], t["villes"], t["clusters"]),
    "volume_by_source": lambda t: quality.volume_by_source(t["trajets"]),
}


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(counts.get(t, 0))) for t in TABLES],
                                 "source_table string, nb_lignes bigint")


def _empty_trips(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TRAJETS)


def load_observatory(spark: SparkSession, source: str, target: str | None = None,
                     force: bool = False, **options) -> DataFrame:
    """Load communes, clusters and trips from ``source`` into the store at ``target``.

    Does nothing when the store already holds rows, unless ``force``. Takes the
    options of :func:`guarded_load`. A load that breaks a constraint fails and
    leaves the store as it was. Returns the rows per table after the run.
    """
    target = target or new_work_folder(spark, "observatory")
    store = TableStore(spark, target)
    counts = {name: n for name, (_, n) in store.latest("table").items()}
    if force or "load" not in store.latest("run") or not any(counts.values()):
        quality.assert_publishable(guarded_load(spark, source, target, **options))
        counts = {name: n for name, (_, n) in store.latest("table").items()}
    return _counts_frame(spark, counts)


def guarded_load(spark: SparkSession, source: str, target: str, trajets_limit: int | None = None,
                 skip_trajets: bool = False, skip_resolve: bool = False, no_truncate: bool = False,
                 refresh: bool = True) -> DataFrame:
    """Load ``source`` into the store at ``target`` only if the tables then break no constraint.

    A load starts the three tables empty (new versions); with ``no_truncate``
    the new rows are added to the committed ones, trip ids continue from the
    stored maximum and all rows are attached to communes anew. Constraints are
    counted over the tables as they would stand. If one is broken nothing
    becomes visible: tables and summaries stay as they were.

    Returns one row per constraint: ``source_table, rule, nb``, whether the load
    was published (``publie``), and the rows readable afterwards (``nb_lignes``).
    """
    store = TableStore(spark, target)
    committed = store.latest("table")
    run = new_version()
    previous = {name: spark.read.parquet(path) for name, (path, _) in committed.items()} \
        if no_truncate else {}

    villes = villes_table(spark, source)
    if "villes" in previous:
        villes = previous["villes"].unionByName(villes)
    villes_path, villes_n = store.write("table", "villes", villes, run)
    stored_villes = spark.read.parquet(villes_path)

    clusters = type_clusters(read_table(spark, source, "commune_clusters"))
    if "clusters" in previous:
        clusters = previous["clusters"].unionByName(clusters)
    if not skip_resolve:
        clusters = resolve_by_coordinates(clusters, stored_villes)
    clusters_path, clusters_n = store.write("table", "clusters", clusters, run)

    if skip_trajets:
        trips = previous.get("trajets", _empty_trips(spark))
    else:
        after = 0
        if "trajets" in previous:
            after = int(previous["trajets"].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
        batch = number_trips(clean_trips(read_trip_file(spark, table_path(source, "trip_feed"),
                                                        trajets_limit,
                                                        required=CLEANED_COLUMNS)), after)
        trips = previous["trajets"].unionByName(batch) if "trajets" in previous else batch
        if not skip_resolve:
            trips = resolve_trip_cities(trips, stored_villes)
    trips_path, trips_n = store.write("table", "trajets", trips, run)

    entries = [("table", "villes", villes_path, villes_n),
               ("table", "clusters", clusters_path, clusters_n),
               ("table", "trajets", trips_path, trips_n)]
    tables = {"trajets": spark.read.parquet(trips_path), "villes": stored_villes,
              "clusters": spark.read.parquet(clusters_path)}
    rules = quality.constraint_violations(**tables).collect()
    published = not any(rule.nb for rule in rules)
    if published:
        if refresh:
            entries += _write_summaries(store, tables, list(SUMMARIES), run)
        entries.append(("run", "load", target, trips_n))
        store.commit(entries, run)
    readable = {name: n for name, (_, n) in store.latest("table").items()}
    return spark.createDataFrame(
        [(r.source_table, r.rule, r.nb, published, readable.get(r.source_table, 0)) for r in rules],
        "source_table string, rule string, nb bigint, publie boolean, nb_lignes bigint")


# Summaries are independent Spark jobs; this many are submitted at once so
# their small final stages overlap instead of leaving cores idle.
CONCURRENT_SUMMARIES = 4


def _write_summaries(store: TableStore, tables: Tables, names: Sequence[str],
                     run: str) -> list[tuple[str, str, str, int]]:
    def one(name: str) -> tuple[str, str, str, int]:
        path, n = store.write("summary", name, SUMMARIES[name](tables), run)
        return ("summary", name, path, n)
    with ThreadPoolExecutor(max_workers=CONCURRENT_SUMMARIES) as pool:
        return list(pool.map(one, names))


def committed_tables(store: TableStore) -> Tables:
    """The latest committed villes, clusters and trajets."""
    return {name: store.read("table", name) for name in TABLES}


def _recoded(trips: DataFrame, villes: DataFrame) -> DataFrame:
    """Trips attached to communes by name; an endpoint without a match keeps its code."""
    sides = ("departure_citycode", "arrival_citycode")
    found = resolve_trip_cities(trips.withColumns({f"_{c}": F.col(c) for c in sides}), villes)
    return found.withColumns({c: F.coalesce(c, f"_{c}") for c in sides}).select(trips.columns)


def resolve_stored(spark: SparkSession, target: str) -> DataFrame:
    """Attach the stored clusters and trips to the stored communes and renew the summaries.

    For tables loaded with ``skip_resolve``, or after the communes have changed.
    Rows without a match keep the code they have, and nothing else changes.
    Tables and summaries become visible together, so no reader sees summaries of
    the old codes. Returns how many rows hold each code:
    ``source_table, colonne, citycode, nb``, where NULL is a code like any other.
    """
    store, run = TableStore(spark, target), new_version()
    tables = committed_tables(store)
    entries = []
    for name, resolve in (("clusters", resolve_by_coordinates), ("trajets", _recoded)):
        entries.append(("table", name, *store.write("table", name, resolve(tables[name], tables["villes"]), run)))
        tables[name] = spark.read.parquet(entries[-1][2])
    store.commit(entries + _write_summaries(store, tables, list(SUMMARIES), run), run)
    codes = [tables[table].groupBy(F.col(column).alias("citycode")).agg(F.count(F.lit(1)).alias("nb"))
             .select(F.lit(table).alias("source_table"), F.lit(column).alias("colonne"), "citycode", "nb")
             for table, column in (("clusters", "citycode"), ("trajets", "departure_citycode"),
                                   ("trajets", "arrival_citycode"))]
    return codes[0].unionByName(codes[1]).unionByName(codes[2])


def stored_codes(spark: SparkSession, target: str) -> DataFrame:
    """The commune code in every row of the stored tables: ``source_table, ligne, colonne, citycode``.

    ``ligne`` is the row's id. A trip has two rows, one for each of its ends.
    """
    tables = committed_tables(TableStore(spark, target))

    def codes(table: str, key: str, *columns: str) -> DataFrame:
        ends = F.array(*[F.struct(F.lit(c).alias("colonne"), F.col(c).alias("citycode")) for c in columns])
        return tables[table].select(F.lit(table).alias("source_table"), F.col(key).cast("long").alias("ligne"), F.inline(ends))
    return codes("clusters", "row_id", "citycode").unionByName(codes("trajets", "id", "departure_citycode", "arrival_citycode"))


def replace_feed(spark: SparkSession, target: str, source: str, delivery: str) -> DataFrame:
    """Put the trips in the file ``delivery`` in place of all stored trips of the feed ``source``.

    Trips of other feeds, and those without one, keep their ids and values; the
    new ones are numbered on from the largest stored id and attached to
    communes. Trips and summaries become visible together. An empty delivery
    changes nothing. One that holds trips of another feed, or that would break a
    constraint, fails and leaves the store as it was. Returns the stored trips.
    """
    store, run = TableStore(spark, target), new_version()
    tables = committed_tables(store)
    delivered = read_trip_file(spark, delivery, required=CLEANED_COLUMNS)
    own = F.col("source").eqNullSafe(F.lit(source))
    found = delivered.agg(F.count(F.lit(1)).alias("rows"), F.count_if(own).alias("own")).first()
    if found["own"] < found["rows"]:
        raise ValueError(f"{found['rows'] - found['own']} delivered trip(s) are not of the feed {source}")
    if found["rows"]:
        last = tables["trajets"].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        fresh = resolve_trip_cities(number_trips(clean_trips(delivered), last), tables["villes"])
        entry = ("table", "trajets", *store.write("table", "trajets", tables["trajets"].where(~own).unionByName(fresh), run))
        tables["trajets"] = spark.read.parquet(entry[2])
        quality.assert_publishable(quality.constraint_violations(**tables))
        store.commit([entry, *_write_summaries(store, tables, list(SUMMARIES), run)], run)
    return tables["trajets"]


def refresh_summaries(spark: SparkSession, source: str, target: str | None = None,
                      names: Sequence[str] | None = None) -> DataFrame:
    """Recompute the named summaries (all by default) over the committed tables.

    Each summary is written as a new version and committed as soon as it is
    complete. When the store at ``target`` holds no committed load, the
    tables are first loaded from ``source``. Returns ``summary, nb_lignes``.
    """
    chosen = list(SUMMARIES) if names is None else list(names)
    unknown = [n for n in chosen if n not in SUMMARIES]
    if unknown:
        raise ValueError(f"unknown summary name(s): {', '.join(unknown)}")
    target = target or new_work_folder(spark, "observatory")
    store = TableStore(spark, target)
    if not store.latest("table"):
        load_observatory(spark, source, target, refresh=False)
    tables = committed_tables(store)
    run = new_version()

    def refresh_one(name: str) -> tuple[str, int]:
        entry = _write_summaries(store, tables, [name], run)
        store.commit(entry, run)
        return name, entry[0][3]
    with ThreadPoolExecutor(max_workers=CONCURRENT_SUMMARIES) as pool:
        done = list(pool.map(refresh_one, chosen))
    return spark.createDataFrame(done, "summary string, nb_lignes bigint")


def read_summary(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The latest committed version of one summary."""
    return TableStore(spark, target).read("summary", name)


# Each dashboard indicator: how it is shaped from the stored summaries, and its key columns.
INDICATORS: dict[str, tuple[Callable[[Callable[[str], DataFrame]], DataFrame], tuple[str, ...]]] = {
    "overview_kpis": (lambda stored: stored("overview_kpis"), ()),
    "day_night_split": (lambda stored: overview.split_by_night(stored("overview_kpis").select(
        F.col("total_trajets").alias("n"), F.round(F.col("total_trajets") * F.coalesce("part_nuit", F.lit(0.0)))
        .cast("long").alias("nuit"))), ("segment",)),
    "top_operators": (lambda stored: overview.top_operators(stored("operator_volumes")), ("agency_name",)),
    "departures_by_commune": (lambda stored: stored("departures_by_commune"), ("citycode",)),
    "top_links": (lambda stored: explorer.top_links(stored("od_links")), ("dep_citycode", "arr_citycode")),
    "distance_histogram": (lambda stored: explorer.distance_histogram(stored("distance_bins")), ("min_km",)),
    "co2_avoided": (lambda stored: carbon.co2_avoided(stored("co2_by_distance_band")), ("min_km",)),
    "carbon_density": (lambda stored: stored("carbon_density"), ("mode", "x_km", "y_co2_pkm")),
    "co2_distribution": (lambda stored: stored("co2_distribution"), ("mode",)),
    "completeness": (lambda stored: stored("completeness"), ("source_table", "colonne")),
    "anomalies": (lambda stored: stored("anomalies"), ("type",)),
    "volume_by_source": (lambda stored: stored("volume_by_source"), ("cle",)),
}


def _key_text(rows: DataFrame, column: str) -> Column:
    """A key value as text; whole numbers have no decimals."""
    text = F.col(column).cast("string")
    if isinstance(rows.schema[column].dataType, T.DoubleType):
        text = F.when(F.col(column) == F.floor(column), F.floor(column).cast("string")).otherwise(text)
    return F.coalesce(text, F.lit(""))


def dashboard_indicators(spark: SparkSession, target: str) -> DataFrame:
    """Every number of the dashboard, from the summaries that the store at ``target`` holds.

    No trips are read, so trips added later show up only after the next refresh.
    Returns ``indicateur, cle, mesure, valeur``: one row per row of an indicator
    and numeric column outside its key; ``cle`` joins the key values by '|'.
    """
    store = TableStore(spark, target)
    paths = {name: path for name, (path, _) in store.latest("summary").items()}

    def long_form(name: str) -> DataFrame:
        shape, key = INDICATORS[name]
        rows = shape(lambda summary: spark.read.parquet(paths[summary]))
        measures = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in key]
        return rows.select(
            F.lit(name).alias("indicateur"), F.concat_ws("|", *(_key_text(rows, c) for c in key)).alias("cle"),
            F.inline(F.array(*[F.struct(F.lit(m).alias("mesure"), F.col(m).cast("double").alias("valeur")) for m in measures])))

    return reduce(DataFrame.unionByName, map(long_form, INDICATORS))


# --- the jobs' reports in plain SQL over the raw tables, for checking ---

LOAD_OBSERVATORY_SQL = """
SELECT 'villes' AS source_table, (SELECT count(*) FROM communes) AS nb_lignes
UNION ALL SELECT 'clusters', (SELECT count(*) FROM commune_clusters)
UNION ALL SELECT 'trajets', (SELECT count(*) FROM trip_feed)"""

# Each summary's statement, whose row count the refresh reports.
SUMMARY_SQL = {
    "overview_kpis": overview.OVERVIEW_KPIS_SQL,
    "operator_volumes": overview.OPERATOR_VOLUMES_SQL,
    "departures_by_commune": overview.DEPARTURES_BY_COMMUNE_SQL,
    "od_links": explorer.OD_LINKS_SQL,
    "distance_bins": explorer.DISTANCE_BINS_SQL,
    "co2_by_distance_band": carbon.CO2_BY_DISTANCE_BAND_SQL,
    "carbon_density": carbon.CARBON_DENSITY_SQL,
    "co2_distribution": carbon.CO2_DISTRIBUTION_SQL,
    "completeness": quality.COMPLETENESS_SQL,
    "anomalies": quality.ANOMALIES_SQL,
    "volume_by_source": quality.VOLUME_BY_SOURCE_SQL,
}

REFRESH_SUMMARIES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS summary, (SELECT count(*) FROM ({sql.strip()})) AS nb_lignes"
    for name, sql in SUMMARY_SQL.items())
