"""Outages of monitored services and the requests that came in meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ferrolens.operators.joins import bounded_broadcast

SERIES = ("job", "instance")
HOUR_S = 3600


def outages(samples: DataFrame) -> DataFrame:
    """Longest runs of samples at 0, per job and instance: ``job, instance, debut, fin, nb_echantillons``.

    Missing samples are skipped, and of several at one instant the smallest
    counts. ``fin`` is the first sample after the run, NULL if none follows.

    Samples are first joined into runs within each day, so that a long series
    is spread over tasks; only the runs of its days meet again.
    """
    once = (samples.where(F.col("up").isNotNull() & ~F.isnan("up")).groupBy(*SERIES, "ts")
            .agg((F.min("up") == 0).alias("down")).withColumn("day", F.to_date("ts")))

    def runs(parts: DataFrame, by: tuple[str, ...], start: str, number) -> DataFrame:
        """Join neighbouring rows of the same state."""
        order = Window.partitionBy(*by).orderBy(start)
        turn = F.when(F.col("down") == F.lag("down").over(order), 0).otherwise(1)
        return (parts.withColumn("turn", turn).withColumn("run", F.sum("turn").over(order))
                .groupBy(*by, "run").agg(F.first("down").alias("down"), F.min(start).alias("debut"), F.sum(number).alias("nb")))

    daily = runs(once, (*SERIES, "day"), "ts", F.lit(1))
    whole = runs(daily, SERIES, "debut", "nb")
    following = F.lead("debut").over(Window.partitionBy(*SERIES).orderBy("debut"))
    return (whole.withColumn("fin", following).where("down")
            .select(*SERIES, "debut", "fin", F.col("nb").alias("nb_echantillons")))


def service_outages(samples: DataFrame, events: DataFrame) -> DataFrame:
    """Every outage with its length and the different requests, and server errors among them, that it lasted for.

    Outages are cut into hours that requests are matched with, so a request is
    only compared with the outages of its hour. It counts in each outage that it
    falls in, and once however often it was delivered.
    """
    found = outages(samples)
    last = events.agg(F.max("ts").alias("last")).first()["last"]
    hour = F.floor(F.unix_seconds("ts") / HOUR_S)
    hours = F.sequence(F.floor(F.unix_seconds("debut") / HOUR_S),
                       F.floor(F.unix_seconds(F.coalesce("fin", F.lit(last))) / HOUR_S))
    lasting = found.where(F.col("debut") <= F.lit(last)).select(*SERIES, "debut", "fin", F.explode(hours).alias("hour"))
    failed = F.col("status").between(500, 599)
    requests = (events.select("event_id", "ts", "status", hour.alias("hour")).join(bounded_broadcast(lasting), "hour")
                .where((F.col("ts") >= F.col("debut")) & (F.col("fin").isNull() | (F.col("ts") < F.col("fin"))))
                .groupBy(*SERIES, "debut", "event_id").agg(F.max(F.coalesce(failed, F.lit(False))).alias("failed"))
                .groupBy(*SERIES, "debut").agg(F.count(F.lit(1)).alias("nb_requetes"), F.count_if("failed").alias("nb_5xx")))
    return found.join(requests, [*SERIES, "debut"], "left").select(
        *SERIES, "debut", "fin", ((F.unix_micros("fin") - F.unix_micros("debut")) / F.lit(1e6)).alias("duree_s"),
        "nb_echantillons", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("nb_requetes", "nb_5xx")))


# --- the same in plain SQL, for checking ---

SERVICE_OUTAGES_SQL = """WITH samples AS (
  SELECT job, instance, CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, min(up) = 0 AS down
  FROM scrape_up WHERE NOT isnan(up) GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY job, instance ORDER BY ts)
            - row_number() OVER (PARTITION BY job, instance, down ORDER BY ts) AS island,
         lead(ts) OVER (PARTITION BY job, instance ORDER BY ts) AS following
  FROM samples),
outages AS (
  SELECT job, instance, min(ts) AS debut, arg_max(struct_pack(f := following), ts).f AS fin, count(*) AS nb_echantillons
  FROM numbered WHERE down GROUP BY job, instance, island)
SELECT o.job, o.instance, debut, fin, date_diff('microsecond', debut, fin) / 1e6 AS duree_s, nb_echantillons,
       count(DISTINCT e.event_id) AS nb_requetes,
       count(DISTINCT e.event_id) FILTER (WHERE e.status BETWEEN 500 AND 599) AS nb_5xx
FROM outages o LEFT JOIN request_events e
  ON CAST(e.ts AT TIME ZONE 'UTC' AS TIMESTAMP) >= debut
 AND (fin IS NULL OR CAST(e.ts AT TIME ZONE 'UTC' AS TIMESTAMP) < fin)
GROUP BY ALL"""
