"""Streaming service availability from health samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrolens.operators.monitoring import service_availability
from ferrolens.session import new_work_folder
from ferrolens.sources.schemas import SCRAPE_UP
from ferrolens.streaming.sources import table_stream


def start_availability(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the latest non-missing sample per job as streaming state.

    The aggregate holds one row per job; each micro-batch writes the full
    current state under its batch id, and readers take the newest batch.
    """
    samples = table_stream(spark, folder, "scrape_up", SCRAPE_UP)
    state = service_availability(samples)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{sink}/batch_id={batch_id}")

    writer = (state.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="15 seconds")
    return writer.start()


def read_availability(spark: SparkSession, sink: str) -> DataFrame:
    """The newest state snapshot written by the availability stream."""
    snapshots = spark.read.parquet(sink)
    newest = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == newest).select("job", "ts", "up", "statut")


def stream_service_availability(spark: SparkSession, folder: str,
                                work: str | None = None) -> DataFrame:
    """Run the availability stream over everything available and read its state."""
    work = work or new_work_folder(spark, "availability")
    start_availability(spark, folder, f"{work}/state", f"{work}/checkpoint").awaitTermination()
    return read_availability(spark, f"{work}/state")
