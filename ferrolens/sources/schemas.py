"""Declared schemas of the observatory's tables. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(),
          "STRING": T.StringType(), "BOOLEAN": T.BooleanType(), "DATE": T.DateType(),
          "TIMESTAMP": T.TimestampType()}


def _struct(columns: str) -> T.StructType:
    """A schema from ``name TYPE`` pairs separated by commas (all nullable)."""
    fields = []
    for item in columns.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# The trip table as stored: surrogate id, the feed's columns typed, and the
# two resolved commune codes.
TRAJETS = _struct(
    "id BIGINT, source STRING, trip_id STRING, mode STRING, destination STRING, "
    "trip_short_name STRING, agency_name STRING, agency_timezone STRING, service_id STRING, "
    "route_id STRING, route_type STRING, route_short_name STRING, route_long_name STRING, "
    "departure_station STRING, departure_city STRING, departure_country STRING, "
    "departure_time STRING, departure_parent_station STRING, arrival_station STRING, "
    "arrival_city STRING, arrival_country STRING, arrival_time STRING, "
    "arrival_parent_station STRING, service_start_date DATE, service_end_date DATE, "
    "days_of_week STRING, is_night_train BOOLEAN, distance_km DOUBLE, co2_per_pkm DOUBLE, "
    "emissions_co2 DOUBLE, departure_citycode STRING, arrival_citycode STRING")

# The raw trip file: the same columns before typing, id and commune codes.
TRIP_FEED = _struct(
    "source STRING, trip_id STRING, mode STRING, destination STRING, trip_short_name STRING, "
    "agency_name STRING, agency_timezone STRING, service_id STRING, route_id STRING, "
    "route_type STRING, route_short_name STRING, route_long_name STRING, "
    "departure_station STRING, departure_city STRING, departure_country STRING, "
    "departure_time STRING, departure_parent_station STRING, arrival_station STRING, "
    "arrival_city STRING, arrival_country STRING, arrival_time STRING, "
    "arrival_parent_station STRING, service_start_date STRING, service_end_date STRING, "
    "days_of_week STRING, is_night_train STRING, distance_km DOUBLE, co2_per_pkm DOUBLE, "
    "emissions_co2 DOUBLE")

# One commune with its precomputed station service metrics.
VILLES = _struct(
    "citycode STRING, city_name STRING, nom_insee STRING, lat_insee DOUBLE, lon_insee DOUBLE, "
    "code_dept STRING, code_region STRING, population_insee DOUBLE, surface_km2 DOUBLE, "
    "densite_pop_km2 DOUBLE, revenu_median_uc DOUBLE, taux_sans_voiture DOUBLE, "
    "voitures_par_menage DOUBLE, part_65plus DOUBLE, distance_dom_trav_med_km DOUBLE, "
    "nb_gares INT, nb_trajets_total INT, nb_trajets_moy_arret DOUBLE, nb_trajets_max_arret INT, "
    "nb_lignes_total INT, premier_depart_matin STRING, dernier_depart_ville STRING, "
    "amplitude_moy_h DOUBLE, amplitude_max_h DOUBLE, amplitude_min_h DOUBLE, "
    "service_weekend BOOLEAN, service_7j_sur_7 BOOLEAN, dist_gare_min_m DOUBLE, "
    "has_gare BOOLEAN, accessibilite_ord INT, dernier_depart_apres_minuit BOOLEAN")

# One clustered place with its fragility labels and features.
CLUSTERS = _struct(
    "row_id BIGINT, city_name STRING, citycode STRING, lat_insee DOUBLE, lon_insee DOUBLE, "
    "cluster INT, cluster_nom STRING, niveau_fragilite STRING, has_gare BOOLEAN, "
    "accessibilite_ord INT, dist_gare_min_m DOUBLE, nb_trajets_total DOUBLE, "
    "nb_lignes_total DOUBLE, amplitude_moy_h DOUBLE, revenu_median_uc DOUBLE, "
    "voitures_par_menage DOUBLE, taux_sans_voiture DOUBLE, part_65plus DOUBLE, "
    "distance_dom_trav_med_km DOUBLE, population DOUBLE, densite_pop_km2 DOUBLE")

# Fields of one structured API log record.
LOG_RECORD = _struct(
    "ts STRING, level STRING, logger STRING, msg STRING, method STRING, path STRING, "
    "status INT, duration_ms DOUBLE, code STRING, exc STRING")

# API request events as delivered, at least once.
REQUEST_EVENTS = _struct(
    "event_id BIGINT, ts TIMESTAMP, ingest_ts TIMESTAMP, container STRING, method STRING, "
    "path STRING, status INT, duration_ms DOUBLE")

# Raw container log lines.
LOG_LINES = _struct("received_ts TIMESTAMP, container STRING, stream STRING, line STRING")

# Health samples, one per scrape.
SCRAPE_UP = _struct("ts TIMESTAMP, job STRING, instance STRING, up DOUBLE")

# Columns the load adds to the raw trips.
TRIP_ADDED_COLUMNS = ("id", "departure_citycode", "arrival_citycode")
