"""Streaming request metrics and exactly-once request events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrolens.operators.monitoring import dedup_request_events as fold_first_copies
from ferrolens.operators.monitoring import first_copies, sliding_sums
from ferrolens.plans.store import new_version
from ferrolens.session import new_work_folder
from ferrolens.sources.schemas import REQUEST_EVENTS
from ferrolens.streaming.sources import table_stream

# Window lengths maintained by the metrics stream, in seconds.
METRIC_WINDOWS = (60, 300)
LATENESS = "2 minutes"


def _window_counts(events: DataFrame) -> DataFrame:
    """Request and server-error counts per window; each event counts once."""
    is_5xx = F.coalesce(F.col("status").between(500, 599).cast("long"), F.lit(0))
    events = first_copies(events, ["ts", "status"])
    parts = []
    for length in METRIC_WINDOWS:
        w = sliding_sums(events, "ts", length, {"nb_5xx": is_5xx})
        parts.append(w.select(F.lit(length).cast("int").alias("length_s"), "window_start",
                              "window_end", F.col("_rows").cast("long").alias("nb"),
                              F.col("nb_5xx").cast("long").alias("nb_5xx")))
    return parts[0].unionByName(parts[1])


def start_request_metrics(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the metrics stream: the events on time under a 2-minute watermark,
    once each, with the columns that the counts need.

    Deduplication state is keyed by event_id and dropped once the watermark
    has passed, so state stays bounded; events later than the watermark are
    dropped. Every batch writes its own partition by batch id with overwrite,
    so a replay after a restart rewrites rather than adds.
    """
    events = table_stream(spark, folder, "request_events", REQUEST_EVENTS,
                          max_files_per_trigger)
    unique = events.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["event_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("event_id", "ts", "ingest_ts", "status").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    writer = unique.writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="15 seconds")
    return writer.start()


def read_request_metrics(spark: SparkSession, sink: str) -> DataFrame:
    """Current window counts, one row per window."""
    return _window_counts(spark.read.parquet(sink))


def stream_request_metrics(spark: SparkSession, folder: str,
                           work: str | None = None) -> DataFrame:
    """Run the metrics stream over everything available and write the table of windows."""
    work = work or new_work_folder(spark, "request-metrics")
    start_request_metrics(spark, folder, f"{work}/on-time", f"{work}/checkpoint") \
        .awaitTermination()
    return _published(read_request_metrics(spark, f"{work}/on-time"), f"{work}/windows")


def _published(table: DataFrame, folder: str) -> DataFrame:
    """Write a new version of a table below ``folder`` and read it back."""
    path = f"{folder}/{new_version()}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def start_event_dedup(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the dedup stream: each micro-batch writes the first copy that it
    holds of each event, under its batch id.

    No streaming state is kept, no batch reads what earlier ones have written
    and no arriving row is discarded as late. A replayed batch overwrites its
    own partition. Copies in different batches meet in :func:`read_unique_events`.
    """
    events = table_stream(spark, folder, "request_events", REQUEST_EVENTS,
                          max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (fold_first_copies(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation",
                                                                 checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="15 seconds")
    return writer.start()


def read_unique_events(spark: SparkSession, sink: str) -> DataFrame:
    """One row per event: the copy delivered first, whichever batch had it."""
    return fold_first_copies(spark.read.parquet(sink).drop("batch_id"))


def dedup_request_events(spark: SparkSession, folder: str,
                         work: str | None = None) -> DataFrame:
    """Run the dedup stream over everything available and write the event table, one row per event."""
    work = work or new_work_folder(spark, "request-events")
    start_event_dedup(spark, folder, f"{work}/batches", f"{work}/checkpoint").awaitTermination()
    return _published(read_unique_events(spark, f"{work}/batches"), f"{work}/events")
