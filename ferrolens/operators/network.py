"""Which links the rail network cannot lose.

Each commune gets one way to it from the first commune of its network, over as
few links as possible. These ways use just enough links to hold the network
together. Any other link closes a ring with the ways to its two ends, and no link
of a ring is critical. What is on a way and on no ring is critical.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from ferrolens.operators.joins import bounded_broadcast

Store = Callable[[DataFrame, str], DataFrame]


def rail_links(trips: DataFrame) -> DataFrame:
    """Pairs of communes joined by a train in either direction: a and b, the smaller code first, and nb trips."""
    ends = ("departure_citycode", "arrival_citycode")
    return (trips.where((F.col("mode") == "train") & (F.col(ends[0]) != F.col(ends[1])))
            .groupBy(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).agg(F.count(F.lit(1)).alias("nb")))


def ways_from_root(links: DataFrame, store: Store) -> DataFrame:
    """One row per commune: its code and the communes on the way to it from the smallest code of its network.

    Every commune starts with a way of its own. In each round those whose way
    has changed offer it to their neighbours, who keep the best one: the
    smallest first code, then the fewest links, then the smallest codes. So
    there are about as many rounds as links on the longest way.
    """
    steps = store(links.select(F.col("a").alias("code"), F.col("b").alias("next"))
                  .unionByName(links.select(F.col("b").alias("code"), F.col("a").alias("next"))), "neighbours")
    alone = F.struct(F.col("code").alias("root"), F.lit(1).alias("size"), F.array("code").alias("path"))
    ways = store(steps.select("code").distinct().select("code", alone.alias("way"), F.lit(True).alias("changed")), "ways")
    while not (changed := ways.where("changed")).isEmpty():
        longer = F.struct(F.col("way.root").alias("root"), (F.col("way.size") + 1).alias("size"),
                          F.concat("way.path", F.array("next")).alias("path"))
        offers = (steps.join(bounded_broadcast(changed), "code").select(F.col("next").alias("code"), longer.alias("offer"))
                  .groupBy("code").agg(F.min("offer").alias("offer")))
        better = F.coalesce(F.col("offer") < F.col("way"), F.lit(False))
        ways = store(ways.drop("changed").join(offers, "code", "left").select(
            "code", F.when(better, F.col("offer")).otherwise(F.col("way")).alias("way"), better.alias("changed")), "ways")
    return ways.select("code", "way.path")


def critical_links(trips: DataFrame, villes: DataFrame, store: Store) -> DataFrame:
    """Links without which their network falls apart, with the communes and people on the smaller side.

    Returns ``citycode_a, citycode_b, nb_trajets, citycode_coupe, nb_communes,
    population``; ``citycode_coupe`` is the end of the link on the side cut off,
    which is that of ``citycode_b`` if both have equally many communes. Missing
    populations count as 0. ``store`` writes a table under a label and reads it
    back.
    """
    links = store(rail_links(trips), "rail-links")
    ways = ways_from_root(links, store)
    ends = (links.join(bounded_broadcast(ways.select(F.col("code").alias("a"), F.col("path").alias("to_a"))), "a")
            .join(bounded_broadcast(ways.select(F.col("code").alias("b"), F.col("path").alias("to_b"))), "b"))
    last_of_a = F.try_element_at("to_a", F.lit(-2)) == F.col("b")
    last_of_b = F.try_element_at("to_b", F.lit(-2)) == F.col("a")
    far_end = F.when(last_of_a, F.col("a")).when(last_of_b, F.col("b"))
    ends = ends.select("a", "b", "nb", "to_a", "to_b", far_end.alias("far"))
    on_rings = (ends.where("far IS NULL").select(F.explode(F.concat(F.array_except("to_a", "to_b"), F.array_except("to_b", "to_a")))
                                                 .alias("far")).distinct())

    people = villes.groupBy(F.col("citycode").alias("code")).agg(
        F.max(F.nanvl(F.col("population_insee").cast("double"), F.lit(None))).alias("people"))
    behind = store(ways.join(people, "code", "left").select(F.explode("path").alias("far"), "people").groupBy("far").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("people"), F.lit(0.0)).alias("people")), "behind")
    network = behind.select(F.col("far").alias("root"), F.col("n").alias("all_n"), F.col("people").alias("all_people"))
    sides = (ends.where("far IS NOT NULL").join(on_rings, "far", "left_anti")
             .withColumn("root", F.element_at("to_a", 1)).join(behind, "far").join(network, "root"))
    rest = F.col("all_n") - F.col("n")
    far_is_cut = (F.col("n") < rest) | ((F.col("n") == rest) & (F.col("far") == F.col("b")))
    near_end = F.when(F.col("far") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    return sides.select(
        F.col("a").alias("citycode_a"), F.col("b").alias("citycode_b"), F.col("nb").alias("nb_trajets"),
        F.when(far_is_cut, F.col("far")).otherwise(near_end).alias("citycode_coupe"),
        F.when(far_is_cut, F.col("n")).otherwise(rest).alias("nb_communes"),
        F.when(far_is_cut, F.col("people")).otherwise(F.col("all_people") - F.col("people")).alias("population"))
