"""Indicator jobs: each reads the input tables of a folder and returns one
result DataFrame. Parameters default to the observatory's usual values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrolens.functions.text import norm
from ferrolens.operators import (carbon, explorer, fragility, journeys, monitoring, network, outages, overview, proximity,
                                 quality, resolve, scenarios, scoring, territory, timetable)
from ferrolens.plans.loaded import (clusters_table, numbered_trips, resolved_trips, trip_rows,
                                    trips_table, villes_table)
from ferrolens.session import new_work_folder
from ferrolens.sources.logs import ingest_logs
from ferrolens.sources.ingest import conform_types, in_file_order, read_trip_file
from ferrolens.sources.schemas import CLUSTERS
from ferrolens.sources.tables import read_table, table_path


# --- carbon -----------------------------------------------------------------

def co2_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Train passenger-km and emitted grams per 50 km band."""
    return carbon.co2_by_distance_band(trip_rows(spark, folder))


def co2_avoided(spark: SparkSession, folder: str, factor: float | None = None) -> DataFrame:
    """Tonnes of CO2 trains avoid against flying, per band and in total."""
    return carbon.co2_avoided(carbon.co2_by_distance_band(trip_rows(spark, folder)), factor)


def link_carbon_avoided(spark: SparkSession, folder: str,
                        factor: float | None = None) -> DataFrame:
    """Tonnes of CO2 trains avoid against flying, per origin-destination link."""
    villes = villes_table(spark, folder)
    return carbon.link_carbon_avoided(resolved_trips(spark, folder, villes), villes, factor)


def carbon_density(spark: SparkSession, folder: str) -> DataFrame:
    """Distance against carbon intensity histogram for trains and flights."""
    return carbon.carbon_density(trip_rows(spark, folder))


def co2_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot summary of carbon intensity per mode."""
    return carbon.co2_distribution(trip_rows(spark, folder))


def approx_co2_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based carbon intensity quartiles per mode."""
    return carbon.approx_co2_quartiles(trip_rows(spark, folder))


# --- overview ---------------------------------------------------------------

def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline indicators over all trips."""
    return overview.overview_kpis(resolved_trips(spark, folder))


def day_night_split(spark: SparkSession, folder: str) -> DataFrame:
    """Day and night trip counts and shares."""
    return overview.day_night_split(trip_rows(spark, folder))


def operator_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and night trips per operator."""
    return overview.operator_volumes(trip_rows(spark, folder))


def top_operators(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k busiest operators."""
    return overview.top_operators(overview.operator_volumes(trip_rows(spark, folder)), k)


def served_communes(spark: SparkSession, folder: str) -> DataFrame:
    """Communes reached by at least one trip."""
    return overview.served_communes(resolved_trips(spark, folder))


def served_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries reached by at least one trip."""
    return overview.served_countries(trip_rows(spark, folder))


def departures_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per located departure commune."""
    villes = villes_table(spark, folder)
    return overview.departures_by_commune(resolved_trips(spark, folder, villes), villes)


def arrivals_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per located arrival commune."""
    villes = villes_table(spark, folder)
    return overview.arrivals_by_commune(resolved_trips(spark, folder, villes), villes)


def approx_distance_median(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median trip distance."""
    return overview.approx_distance_median(trip_rows(spark, folder))


def approx_served_communes(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of served communes."""
    return overview.approx_served_communes(resolved_trips(spark, folder))


def cross_border_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per ordered pair of different countries."""
    return overview.cross_border_trips(trip_rows(spark, folder))


def operator_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-operator volume, routes, night share, distance, intensity, emissions."""
    return overview.operator_scorecard(trip_rows(spark, folder))


def operator_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Operator scorecard measures rescaled and ranked across operators."""
    return overview.operator_profiles(overview.operator_scorecard(trip_rows(spark, folder)))


def operator_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Trip counts per mode and operator with subtotals."""
    return overview.operator_hierarchy(trip_rows(spark, folder))


def flow_links(spark: SparkSession, folder: str) -> DataFrame:
    """Country-to-mode and mode-to-country flow links."""
    return overview.flow_links(trip_rows(spark, folder))


# --- explorer ---------------------------------------------------------------

def filter_trips(spark: SparkSession, folder: str, **criteria) -> DataFrame:
    """Ids of the trips meeting the criteria (all trips without criteria)."""
    return explorer.filter_trips(numbered_trips(spark, folder), **criteria) \
        .select("id", "trip_id")


def page_trips(spark: SparkSession, folder: str, sort: str | None = "-distance_km",
               page: int = 1, page_size: int = 50, **criteria) -> DataFrame:
    """One sorted page of trips with the total and page count."""
    return explorer.page_trips(numbered_trips(spark, folder), sort, page, page_size, **criteria)


TRIP_DETAIL_COLUMNS = ("id", "trip_id", "mode", "agency_name", "departure_city", "arrival_city",
                       "service_start_date", "service_end_date", "is_night_train",
                       "distance_km", "emissions_co2", "departure_citycode",
                       "arrival_citycode")


def trip_detail(spark: SparkSession, folder: str,
                ids: Sequence[int] | DataFrame | None = None) -> DataFrame:
    """Stored columns of the given trips; by default every stored id."""
    trips = trips_table(spark, folder)
    found = trips if ids is None else explorer.trip_detail(trips, ids)
    return found.select(*TRIP_DETAIL_COLUMNS)


def od_links(spark: SparkSession, folder: str) -> DataFrame:
    """Train origin-destination links between located communes."""
    villes = villes_table(spark, folder)
    return explorer.od_links(resolved_trips(spark, folder, villes), villes)


def classify_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links labelled day or night with their midpoint."""
    return explorer.classify_links(od_links(spark, folder))


def night_links(spark: SparkSession, folder: str) -> DataFrame:
    """Train links run mostly at night."""
    return explorer.night_links(od_links(spark, folder))


def top_links(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k busiest train links."""
    return explorer.top_links(od_links(spark, folder), k)


def distance_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Train trips per 25 km bin, day and night."""
    return explorer.distance_bins(trip_rows(spark, folder))


def distance_histogram(spark: SparkSession, folder: str, bin_km: int = 100) -> DataFrame:
    """Train distance histogram at the requested width."""
    return explorer.distance_histogram(explorer.distance_bins(trip_rows(spark, folder)), bin_km)


def night_share_by_distance(spark: SparkSession, folder: str,
                            width_km: float = 100.0) -> DataFrame:
    """Night-train share per distance band."""
    return explorer.night_share_by_distance(trip_rows(spark, folder), width_km)


def day_night_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Day and night train profiles side by side."""
    return explorer.day_night_comparison(trip_rows(spark, folder))


# --- timetable --------------------------------------------------------------

def departures_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per mode and departure hour."""
    return timetable.departures_by_hour(trip_rows(spark, folder))


def arrivals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per mode and arrival hour."""
    return timetable.arrivals_by_hour(trip_rows(spark, folder))


def departures_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per mode and weekday of the service mask."""
    return timetable.departures_by_weekday(trip_rows(spark, folder))


def service_period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose service period covers each month."""
    return timetable.service_period_coverage(trip_rows(spark, folder))


def monthly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, kilometres and carbon of each mode in each month, counting every day that a trip runs."""
    return timetable.monthly_traffic(trip_rows(spark, folder))


def trips_active_on_date(spark: SparkSession, folder: str,
                         day: dt.date | str = dt.date(2026, 6, 15)) -> DataFrame:
    """Trips running on the given day."""
    return timetable.trips_active_on_date(numbered_trips(spark, folder), day)


def _written(table: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared work folder and read it back."""
    path = new_work_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def commune_service_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stops, lines, spans and days of rail service per commune, from the timetable."""
    return timetable.commune_service_metrics(resolved_trips(spark, folder))


# --- journeys ---------------------------------------------------------------

def earliest_arrivals(spark: SparkSession, folder: str, start: str = "paris",
                      day: dt.date | str = dt.date(2026, 6, 15), leave: str = "06:00:00",
                      change_minutes: int = journeys.CHANGE_MINUTES) -> DataFrame:
    """How early trains get to every commune from the one named ``start``, with any number of changes."""
    villes = villes_table(spark, folder)
    code = (resolve.commune_name_lookup(villes).where(F.col("name_norm") == norm(F.lit(start)))
            .select("citycode").first())
    return journeys.earliest_arrivals(resolved_trips(spark, folder, villes), code and code["citycode"], day,
                                      _written, leave, change_minutes)


def flights_with_rail_alternative(spark: SparkSession, folder: str, day: dt.date | str = dt.date(2026, 6, 15),
                                  change_minutes: int = journeys.CHANGE_MINUTES) -> DataFrame:
    """Links flown on a day, with the quickest rail journey beside the quickest flight."""
    return journeys.flights_with_rail_alternative(resolved_trips(spark, folder), day, _written, change_minutes)


def population_within_reach(spark: SparkSession, folder: str, day: dt.date | str = dt.date(2026, 6, 15),
                            limit_minutes: int = 120, change_minutes: int = journeys.CHANGE_MINUTES) -> DataFrame:
    """How many communes and people trains reach within two hours from each commune on a day."""
    villes = villes_table(spark, folder)
    return journeys.population_within_reach(resolved_trips(spark, folder, villes), villes, day, _written, limit_minutes,
                                            change_minutes)


def critical_links(spark: SparkSession, folder: str) -> DataFrame:
    """Rail links whose closure cuts communes off from their network."""
    villes = villes_table(spark, folder)
    return network.critical_links(resolved_trips(spark, folder, villes), villes, _written)


def night_train_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Which communes would fall into another fragility cluster if night trains stopped."""
    villes = villes_table(spark, folder)
    trips = _written(resolved_trips(spark, folder, villes).where("mode = 'train'"), "trains")
    return scenarios.night_train_withdrawal(trips, villes, fragility_model(spark, folder), _written)


def suggest_communes(spark: SparkSession, folder: str) -> DataFrame:
    """Communes proposed for the names of French trip ends that resolution left without a code."""
    villes = villes_table(spark, folder)
    return resolve.suggest_communes(resolved_trips(spark, folder, villes), villes)


def nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest commune with a station for every commune without one."""
    return proximity.nearest_station(villes_table(spark, folder), _written)


# --- resolution -------------------------------------------------------------

def commune_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One commune per normalised name."""
    return resolve.commune_name_lookup(villes_table(spark, folder))


def resolve_by_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clusters table with the commune code of each row by rounded coordinates."""
    return _written(clusters_table(spark, folder), "clusters").select("row_id", "citycode")


def resolve_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Commune codes of trip ends by exact normalised name."""
    return resolve.resolve_by_name(numbered_trips(spark, folder), villes_table(spark, folder)) \
        .select("id", "departure_citycode", "arrival_citycode")


def resolve_by_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ends resolved by the big-city alias pass."""
    return resolve.resolve_by_alias(numbered_trips(spark, folder), villes_table(spark, folder))


def resolve_trip_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trips table with the commune codes of both ends of every trip."""
    return _written(trips_table(spark, folder), "trajets") \
        .select("id", "departure_citycode", "arrival_citycode")


def resolution_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How many clusters and trip ends were attached to communes."""
    villes = villes_table(spark, folder)
    return resolve.resolution_stats(clusters_table(spark, folder, villes=villes),
                                    resolved_trips(spark, folder, villes))


# --- territory --------------------------------------------------------------

def commune_points(spark: SparkSession, folder: str, dimension: str = "nb_trajets_total",
                   code_dept: str | None = None, code_region: str | None = None,
                   has_gare: bool | None = None) -> DataFrame:
    """Located communes with one measure."""
    return territory.commune_points(villes_table(spark, folder), dimension, code_dept,
                                    code_region, has_gare)


def coverage_by_area(spark: SparkSession, folder: str, by: str = "code_dept",
                     limit: int | None = None) -> DataFrame:
    """Station coverage per area."""
    return territory.coverage_by_area(villes_table(spark, folder), by, limit)


def service_span_histogram(spark: SparkSession, folder: str, bin_h: float = 1.0) -> DataFrame:
    """Communes per service-span band."""
    return territory.service_span_histogram(villes_table(spark, folder), bin_h)


def after_midnight_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of communes with a departure after midnight."""
    return territory.after_midnight_share(villes_table(spark, folder))


def commune_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every commune with its cluster and trip counts."""
    villes = villes_table(spark, folder)
    return territory.commune_detail(villes, clusters_table(spark, folder, villes=villes),
                                    resolved_trips(spark, folder, villes))


# --- fragility --------------------------------------------------------------

def conform_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster export typed by the clusters schema."""
    typed = conform_types(read_table(spark, folder, "commune_clusters"), CLUSTERS)
    return typed.select("row_id", "cluster", "has_gare", "accessibilite_ord", "dist_gare_min_m",
                        "nb_lignes_total", "part_65plus", "cluster_nom", "niveau_fragilite")


def cluster_points(spark: SparkSession, folder: str, has_gare: bool | None = None,
                   code_dept: str | None = None, code_region: str | None = None) -> DataFrame:
    """Located cluster rows for the fragility map."""
    villes = villes_table(spark, folder)
    return fragility.cluster_points(clusters_table(spark, folder, villes=villes), villes,
                                    has_gare, code_dept, code_region)


def fragility_by_area(spark: SparkSession, folder: str, by: str = "code_region") -> DataFrame:
    """Cluster rows per area and level."""
    villes = villes_table(spark, folder)
    return fragility.fragility_by_area(clusters_table(spark, folder, villes=villes), villes, by)


def fragility_matrix(spark: SparkSession, folder: str, by: str = "code_region") -> DataFrame:
    """Area-by-level fragility counts."""
    return fragility.fragility_matrix(fragility_by_area(spark, folder, by))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cluster size, name and level."""
    return fragility.cluster_summary(clusters_table(spark, folder, resolve=False))


def cluster_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cluster means of the profiled features."""
    return fragility.cluster_feature_means(clusters_table(spark, folder, resolve=False))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster means rescaled across clusters."""
    return fragility.cluster_profiles(cluster_feature_means(spark, folder))


# --- scoring ----------------------------------------------------------------

def fragility_model(spark: SparkSession, folder: str) -> scoring.FragilityModel:
    """The fragility model stored in the folder's model tables."""
    return scoring.read_model(read_table(spark, folder, "model_features"),
                              read_table(spark, folder, "model_centroids"))


def fragility_features(spark: SparkSession, folder: str) -> DataFrame:
    """The nine model features of every commune."""
    model = fragility_model(spark, folder)
    return scoring.fragility_features(scoring.scoring_input(villes_table(spark, folder)),
                                      model.medians)


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped and log-scaled feature vectors of every commune."""
    model = fragility_model(spark, folder)
    feats = scoring.fragility_features(scoring.scoring_input(villes_table(spark, folder)),
                                       model.medians)
    return scoring.scale_features(feats, model)


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest fragility centroid of every commune."""
    model = fragility_model(spark, folder)
    feats = scoring.fragility_features(scoring.scoring_input(villes_table(spark, folder)),
                                       model.medians)
    return scoring.assign_clusters(scoring.scale_features(feats, model), model)


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the scorer with the stored cluster partition."""
    villes = villes_table(spark, folder)
    scored = scoring.score_communes(villes, fragility_model(spark, folder))
    return scoring.model_agreement(clusters_table(spark, folder, villes=villes), scored)


def fit_impute_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact medians of the raw model inputs."""
    return scoring.fit_impute_medians(villes_table(spark, folder))


def fit_winsor_bounds(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Interquartile clipping bounds of the model features."""
    return scoring.fit_winsor_bounds(fragility_features(spark, folder), k)


# --- quality ----------------------------------------------------------------

def loaded_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three loaded tables, lazily: trajets, villes, clusters."""
    villes = villes_table(spark, folder)
    return {"trajets": trips_table(spark, folder, villes), "villes": villes,
            "clusters": clusters_table(spark, folder, villes=villes)}


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every column of the loaded tables."""
    return quality.completeness(loaded_tables(spark, folder))


def duplicate_trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids shared by several rows."""
    return quality.duplicate_trip_ids(trip_rows(spark, folder))


def anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The six data-quality anomaly counts."""
    villes = villes_table(spark, folder)
    return quality.anomalies(resolved_trips(spark, folder, villes), villes,
                             clusters_table(spark, folder, villes=villes))


def volume_by_source(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Trips per feed source."""
    return quality.volume_by_source(trip_rows(spark, folder), limit)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the loaded tables' constraints."""
    villes = villes_table(spark, folder)
    return quality.constraint_violations(numbered_trips(spark, folder), villes,
                                         clusters_table(spark, folder, villes=villes))


# --- ingest views -----------------------------------------------------------

def ingest_trips_view(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """The trip file as bound text, in file order."""
    return in_file_order(read_trip_file(spark, table_path(folder, "trip_feed"), limit))


CLEANED_VIEW_COLUMNS = ("trip_id", "service_start_date", "service_end_date", "is_night_train",
                        "days_of_week")


def clean_trips_view(spark: SparkSession, folder: str) -> DataFrame:
    """The typed columns of the trip rows, with the trip id."""
    return trip_rows(spark, folder).select(*CLEANED_VIEW_COLUMNS)


# --- monitoring -------------------------------------------------------------

def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_events")


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Structured log records of the raw log lines."""
    return ingest_logs(read_table(spark, folder, "api_log_lines"))


def classify_requests(spark: SparkSession, folder: str, threshold: str = "INFO") -> DataFrame:
    """Requests with their implied log level at or above the threshold."""
    return monitoring.classify_requests(_events(spark, folder), threshold)


def request_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per second over sliding minutes."""
    return monitoring.request_rate(_events(spark, folder))


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Server-error percentage over sliding five minutes."""
    return monitoring.error_rate(_events(spark, folder))


def latency_quantiles(spark: SparkSession, folder: str,
                      bounds: Sequence[float] = monitoring.DEFAULT_BUCKETS) -> DataFrame:
    """Bucketed p50 and p95 latency over sliding five minutes."""
    return monitoring.latency_quantiles(_events(spark, folder), bounds)


def late_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late request events per hour."""
    return monitoring.late_events_report(_events(spark, folder))


def service_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Latest availability of each monitored job."""
    return monitoring.service_availability(read_table(spark, folder, "scrape_up"))


def recent_logs(spark: SparkSession, folder: str, pattern: str = ".+",
                at: dt.datetime | None = None) -> DataFrame:
    """Log records of the last thirty minutes (up to the latest arrival by default)."""
    return monitoring.recent_logs(log_records(spark, folder), pattern, at)


def log_volume_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines per container, stream, level and hour."""
    return monitoring.log_volume_by_level(log_records(spark, folder))


def error_log_events(spark: SparkSession, folder: str) -> DataFrame:
    """Warning and error records per container, logger and code."""
    return monitoring.error_log_events(read_table(spark, folder, "api_log_lines"))


def service_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Outages of the monitored services and the requests that failed meanwhile."""
    return outages.service_outages(read_table(spark, folder, "scrape_up"), read_table(spark, folder, "request_events"))
