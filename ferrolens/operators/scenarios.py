"""What a change of the timetable does to the fragility of communes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from ferrolens.operators.proximity import nearest_station
from ferrolens.operators.scoring import FragilityModel, score_communes
from ferrolens.operators.timetable import commune_service_metrics

Store = Callable[[DataFrame, str], DataFrame]

# What the timetable decides among the inputs of the fragility model, beside the distance to a station.
SERVICE_INPUTS = ("nb_lignes_total", "nb_trajets_moy_arret", "amplitude_moy_h")


def served_communes(villes: DataFrame, trips: DataFrame, store: Store) -> DataFrame:
    """Communes with the rail service that the trips give them in place of their recorded one.

    A commune has a station if a train leaves it; others get the distance to the
    nearest that has one. ``nb_trains`` is the number of trains that leave.
    """
    service = commune_service_metrics(trips).select(
        "citycode", *SERVICE_INPUTS, F.col("nb_trajets_total").alias("nb_trains"), F.lit(True).alias("has_gare"))
    served = store(villes.drop(*SERVICE_INPUTS, "has_gare", "dist_gare_min_m").join(service, "citycode", "left")
                   .withColumns({"has_gare": F.coalesce("has_gare", F.lit(False)),
                                 "nb_trains": F.coalesce("nb_trains", F.lit(0)).cast("long")}), "served-communes")
    away = nearest_station(served, store).select("citycode", (1000 * F.col("distance_km")).alias("dist_gare_min_m"))
    return served.join(away, "citycode", "left")


def night_train_withdrawal(trips: DataFrame, villes: DataFrame, model: FragilityModel, store: Store) -> DataFrame:
    """Each commune's trains and fragility cluster with all trips, and without those marked as night trains.

    Returns ``citycode`` and, for each of ``avant`` and ``apres``, ``nb_trains``,
    ``cluster`` and ``niveau``. ``store`` writes a table under a label and reads it
    back.
    """
    runs = {"avant": trips, "apres": trips.where(~F.coalesce("is_night_train", F.lit(False)))}
    scored = []
    for name, kept in runs.items():
        communes = store(served_communes(villes, kept, store), "communes")
        scored.append(communes.select("citycode", F.col("nb_trains").alias(f"nb_trains_{name}")).join(
            score_communes(communes, model).select("citycode", F.col("cluster").alias(f"cluster_{name}"),
                                                   F.col("niveau_fragilite").alias(f"niveau_{name}")), "citycode"))
    return scored[0].join(scored[1], "citycode").select(
        "citycode", "nb_trains_avant", "nb_trains_apres", "cluster_avant", "niveau_avant", "cluster_apres", "niveau_apres")
