"""Random shards of equal row counts by a two-pass external shuffle.

The first pass scatters the rows evenly over buckets that fit in memory, by a
seeded hash. The second shuffles each bucket in memory (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and writes it. The buckets one after another are then one
random order of all rows, which is dealt to the shards in turn.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrolens.llm.tables import read_table, stored

SHARDS = 16
BUCKET_BYTES = 32 << 20
SEED = 11
#: Up to so many buckets their offsets (24 bytes each) are broadcast; beyond, they are joined by a shuffle.
BROADCAST_BUCKETS = 2_000_000


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, text_col: str = "text", seed: int = SEED,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows with their ``shard`` (0 to shards - 1) and their place ``slot`` in it, from 0 without gaps.

    Shards differ by one row at most. The hash takes the row's number besides the
    seed, so repeated rows and null ids scatter like any others; the same files
    read alike give the same shards. All columns stay as they are, except that
    ``shard`` and ``slot`` replace columns of those names. An empty table gives
    an empty one. To have a folder per shard, write with ``partitionBy("shard")``.
    """
    rows = docs.drop("shard", "slot")
    size = rows.agg(F.sum(F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 64)).first()[0] or 0
    buckets = max(1, math.ceil(size / bucket_bytes))
    scattered = (rows.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
                 .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(buckets)))
                 .repartition(min(buckets, 100_000), "bucket"))
    mixed = stored(
        scattered.groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("number", "row"))).alias("rows"))
        .select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "held"))
        .select("bucket", "place", "held.row"), "shuffled-buckets")
    sizes = mixed.groupBy("bucket").agg(F.count("*").alias("held"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    if buckets <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    place = F.col("offset") + F.col("place")
    return mixed.join(offsets, "bucket").select(
        "row.*", F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
        F.floor(place / shards).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents of a folder to shards; returns each document's size, checksum and place."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
