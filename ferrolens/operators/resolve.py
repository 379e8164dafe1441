"""Entity resolution: attach trips and clusters to communes.

All lookups are reduced to one commune per key before joining, so a join
never adds rows. The lookups are dimension-sized and broadcast behind a size
check. Names are looked up once each, and trips are never shuffled for resolution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ferrolens.functions.numeric import safe_ratio
from ferrolens.functions.text import first_word, norm
from ferrolens.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, side_by_side

# Big cities whose stations are named after the city plus a suffix
# ("Paris 09 Opera"); an unresolved French endpoint whose first word is one of
# them takes that city's commune.
ALIAS_CITIES = ("paris", "lyon", "marseille")

# Country code of endpoints that are resolved against the commune table.
HOME_COUNTRY = "FR"

SIDES = ("departure", "arrival")


def _preference_key() -> Column:
    """Sort key among communes competing for one key, smallest first: a
    station first, then the larger population (NULL last in both), then the
    smallest code."""
    station = (F.when(F.col("has_gare"), 0).when(~F.col("has_gare"), 1).otherwise(2))
    return F.struct(station.alias("s"), F.col("population_insee").isNull().alias("p_null"),
                    (-F.col("population_insee")).alias("p"), F.col("citycode").alias("c"))


def _first_per_key(villes: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """One commune per key, chosen by :func:`_preference_key`.

    An aggregation rather than a window: each task keeps one candidate per
    key before the shuffle, so a name shared by many communes never lands
    whole in one task.
    """
    ranked = villes.select(*[c.alias(k) for k, c in keys.items()],
                           _preference_key().alias("_pref"))
    present = None
    for k in keys:
        test = F.col(k).isNotNull()
        present = test if present is None else present & test
    return (ranked.where(present).groupBy(*keys).agg(F.min("_pref").alias("_best"))
            .select(*keys, F.col("_best.c").alias("citycode")))


def commune_name_lookup(villes: DataFrame) -> DataFrame:
    """One commune per normalised name: ``name_norm, citycode``."""
    return _first_per_key(villes, {"name_norm": norm(F.col("city_name"))})


def coordinate_key(c: Column) -> Column:
    """A coordinate rounded half away from zero to 4 places, on its decimal value."""
    return F.round(c.cast("decimal(38,18)"), 4)


def commune_point_lookup(villes: DataFrame) -> DataFrame:
    """One commune per rounded point: ``lat_key, lon_key, citycode``."""
    return _first_per_key(villes, {"lat_key": coordinate_key(F.col("lat_insee")),
                                   "lon_key": coordinate_key(F.col("lon_insee"))})


def resolve_by_coordinates(clusters: DataFrame, villes: DataFrame,
                           broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Set each cluster row's citycode to the commune at the same rounded point.

    Rows that match nothing keep their code; the row count never changes.
    """
    points = bounded_broadcast(commune_point_lookup(villes)
                               .withColumnRenamed("citycode", "_matched"), broadcast_rows)
    keyed = clusters.withColumns({"lat_key": coordinate_key(F.col("lat_insee")),
                                  "lon_key": coordinate_key(F.col("lon_insee"))})
    joined = keyed.join(points, ["lat_key", "lon_key"], "left")
    return (joined.withColumn("citycode", F.coalesce(F.col("_matched"), F.col("citycode")))
            .select(*clusters.columns))


def _name_resolver(villes: DataFrame, broadcast_rows: int) -> tuple[DataFrame, dict]:
    """The exact-name lookup ready to join, and the alias cities' codes.

    One small job over the lookup returns its size, which decides whether it
    is broadcast, and the codes of the alias cities: at most one row per
    alias city, a proven bound, so they are applied as literals rather than
    joined. Both trip ends probe the same lookup plan, so its broadcast is
    built once.
    """
    names = commune_name_lookup(villes)
    alias_row = F.when(F.col("name_norm").isin(*ALIAS_CITIES), F.struct("name_norm", "citycode"))
    facts = names.agg(F.count(F.lit(1)).alias("n"),
                      F.collect_list(alias_row).alias("aliases")).first()
    exact = F.broadcast(names) if facts["n"] <= broadcast_rows else names
    return exact, {r["name_norm"]: r["citycode"] for r in facts["aliases"]}


def _home(side: str, value: Column) -> Column:
    """``value`` for endpoints in the home country, else NULL."""
    return F.when(F.col(f"{side}_country") == F.lit(HOME_COUNTRY), value)


def _coded_names(trips: DataFrame, villes: DataFrame, broadcast_rows: int) -> DataFrame:
    """The commune codes of each different name among French endpoints: ``ville, exact, alias``.

    A name is folded and looked up once, however many trips have it. Names
    without any code are left out.
    """
    exact, codes = _name_resolver(villes, broadcast_rows)
    ends = F.array(*[F.struct(_home(side).alias("ville")) for side in SIDES])
    names = trips.select(F.inline(ends)).where("ville IS NOT NULL").distinct().withColumn("name_norm", norm("ville"))
    alias = F.lit(None).cast("string")
    for name, citycode in sorted(codes.items()):
        alias = F.when(first_word("name_norm") == F.lit(name), F.lit(citycode)).otherwise(alias)
    found = (names.join(exact, "name_norm", "left")
             .select("ville", F.col("citycode").alias("exact"), alias.alias("alias"))
             .where("exact IS NOT NULL OR alias IS NOT NULL"))
    return bounded_broadcast(found, broadcast_rows)


def _home(side: str) -> Column:
    """The city of endpoints in the home country, else NULL."""
    return F.when(F.col(f"{side}_country") == F.lit(HOME_COUNTRY), F.col(f"{side}_city"))


def _with_codes(trips: DataFrame, names: DataFrame, code: Column) -> DataFrame:
    """The trips with both commune codes set to ``code`` of their cities' names."""
    base = [c for c in trips.columns if c not in ("departure_citycode", "arrival_citycode")]
    coded = trips.select(*base)
    for side in SIDES:
        coded = (coded.withColumn("ville", _home(side)).join(names, "ville", "left")
                 .withColumn(f"{side}_citycode", code).drop("ville", "exact", "alias"))
    return coded


def resolve_by_name(trips: DataFrame, villes: DataFrame,
                    broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """First pass: French endpoints whose normalised name is a commune's.

    Returns the trips with both commune codes set by exact name only.
    """
    return _with_codes(trips, _coded_names(trips, villes, broadcast_rows), F.col("exact"))


def resolve_trip_cities(trips: DataFrame, villes: DataFrame,
                        broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Both commune codes of every trip: exact name first, then big-city alias.

    Only endpoints whose country is exactly ``FR`` are resolved; all others
    get NULL. The trips are read once for their different names and once to
    give them the codes, probing one broadcast lookup per end.
    """
    return _with_codes(trips, _coded_names(trips, villes, broadcast_rows), F.coalesce("exact", "alias"))


def resolve_by_alias(trips: DataFrame, villes: DataFrame,
                     broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Second pass alone: ``id, side, citycode`` for every French endpoint left
    unresolved by name whose first word is an alias city with a commune."""
    names = _coded_names(trips, villes, broadcast_rows).where("exact IS NULL")
    parts = [trips.select("id", _home(side).alias("ville")).join(names, "ville")
             .select("id", F.lit(side).alias("side"), F.col("alias").alias("citycode")) for side in SIDES]
    return parts[0].unionByName(parts[1])


def name_words(c: Column) -> Column:
    """The runs of letters and digits in a normalised name."""
    return F.filter(F.split(norm(c), r"[^\p{L}\p{Nd}]+"), lambda word: word != "")


def suggest_communes(trips: DataFrame, villes: DataFrame) -> DataFrame:
    """A commune for each name of a French endpoint that has no code: ``ville, nb, citycode``.

    A commune fits when its words begin the name, as "Lille" does "Lille -
    Flandres"; the one with the most words is proposed, and communes of the same
    words are chosen between as for an exact name. Trips keep their codes. Names
    are counted first, so a common one is looked up once.
    """
    ends = F.array(*[F.struct(F.col(f"{s}_city").alias("ville"), F.col(f"{s}_country").alias("country"),
                              F.col(f"{s}_citycode").alias("code")) for s in SIDES])
    names = (trips.select(F.inline(ends))
             .where((F.col("country") == HOME_COUNTRY) & F.col("ville").isNotNull() & F.col("code").isNull())
             .groupBy("ville").agg(F.count(F.lit(1)).alias("nb")))
    communes = _first_per_key(villes, {"words": F.nullif(F.concat_ws(" ", name_words(F.col("city_name"))), F.lit(""))})
    longest = communes.agg(F.max(F.size(F.split("words", " ")))).first()[0] or 1
    words = F.slice(name_words(F.col("ville")), 1, longest)
    beginnings = F.transform(words, lambda _, i: F.concat_ws(" ", F.slice(words, F.lit(1), i + 1)))
    fitting = F.when(F.col("citycode").isNotNull(), F.struct("place", "citycode"))
    return (names.select("ville", "nb", F.posexplode_outer(beginnings).alias("place", "words"))
            .join(bounded_broadcast(communes), "words", "left")
            .groupBy("ville").agg(F.max("nb").alias("nb"), F.max(fitting).alias("best"))
            .select("ville", "nb", "best.citycode"))


def resolution_stats(clusters: DataFrame, trips: DataFrame) -> DataFrame:
    """How many clusters and trip endpoints were attached to a commune."""
    c = clusters.agg(F.count(F.lit(1)).alias("clusters_total"),
                     F.count("citycode").alias("clusters_resolus"))
    t = trips.agg(F.count(F.lit(1)).alias("trajets_total"),
                  F.count("departure_citycode").alias("depart_resolus"),
                  F.count("arrival_citycode").alias("arrivee_resolus"))
    return side_by_side(c, t).select(
        "clusters_total", "clusters_resolus", "trajets_total", "depart_resolus",
        "arrivee_resolus",
        (F.lit(100.0) * safe_ratio("depart_resolus", "trajets_total")).alias("taux_depart"),
        (F.lit(100.0) * safe_ratio("arrivee_resolus", "trajets_total")).alias("taux_arrivee"))
