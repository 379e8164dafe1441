"""Exact duplicates through an extendible-hash index on shared files.

A directory of hash prefixes says which bucket owns a text; it doubles until no
bucket is overfull. Buckets are ranges of the hash. Each range is sent to one
task, which compares the texts of its buckets byte by byte and writes an entry
for each different one. Different texts that share a hash are links of one chain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrolens.llm.tables import read_table, stored

BLANKS = r"[\x20\x09-\x0D]+"
BUCKET_ENTRIES = 4096
#: Added to a length times this, an id of 64 bits never reaches the next length.
ID_SPAN = str(2 ** 64)
LAST_ID = 2 ** 63 - 1
#: Hashes with more than one in so many rows are combined before their texts are sent to the owner.
HOT_SHARE = 1000
#: At most 2 to this power tasks own the buckets; with more buckets, each owns several.
OWNER_BITS = 16


def without_blanks(text: Column) -> Column:
    """The text with ASCII white space deleted; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def hash_prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash, in the order of its ranges."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(keys: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Map each hash prefix (``pointer``) to the bucket that owns it.

    keys has each different hash once, as ``key``. The directory starts about as
    large as they need and doubles while a pointer holds more than ``capacity``
    of them; as they differ, doubling ends. Pointers that fit together share a
    bucket of smaller depth, as they would before a split. The depth is in every
    row, and so is ``start``, which no bucket's depth is less than.
    """
    start = depth = max(0, math.ceil(math.log2(max(1, keys.count()) / capacity)))
    while True:
        cells = keys.groupBy(hash_prefix(F.col("key"), depth).alias("pointer")).agg(F.count("*").alias("held"))
        if depth >= 60 or (cells.agg(F.max("held")).first()[0] or 0) <= capacity:
            break
        depth += 1
    start = max(0, start - 1)
    levels = cells.select(
        "pointer", "held", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("bits"))
    levels = levels.withColumn("bucket", F.expr(f"shiftright(pointer, {depth} - bits)"))
    fitting = levels.groupBy("bits", "bucket").agg(F.sum("held").alias("held")).where(
        (F.col("held") <= capacity) | (F.col("bits") == depth))
    return (levels.select("pointer", "bits", "bucket").join(fitting.select("bits", "bucket"), ["bits", "bucket"])
            .groupBy("pointer").agg(F.min("bits").alias("bits"))
            .select("pointer", F.expr(f"shiftleft(shiftright(pointer, {depth} - bits), {depth} - bits)").alias("bucket"),
                    F.lit(depth).alias("depth"), F.lit(start).alias("start")))


def hashed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, normalised text (``bytes``), its ``key``, ``length`` and ``rank``.

    The row of a group with the largest ``rank`` stays: the longest, then the one with the smallest id.
    """
    length = F.char_length(F.coalesce(F.col(text_col), F.lit(""))).cast("decimal(12,0)")
    number = F.col(id_col).cast("long")
    order = F.coalesce(number, F.lit(LAST_ID)).cast("decimal(20,0)")
    rows = docs.select(number.alias("doc_id"), without_blanks(F.col(text_col)).alias("bytes"), length.alias("length"),
                       (length * F.lit(ID_SPAN).cast("decimal(20,0)") - order).alias("rank"))
    return rows.select("*", F.xxhash64("bytes").alias("key"))


def text_index(rows: DataFrame, hashes: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of the different texts among hashed rows and return it.

    hashes: the ``key`` of every row, stored without the texts.

    An entry has its ``bucket``, ``key``, ``text_sha256``, its place ``link`` in
    the chain of its key, ``group_size`` and ``keep_id``. Rows of a frequent
    hash are combined where they are read, so that their owner gets few.
    """
    keys = stored(hashes.groupBy("key").agg(F.count("*").alias("rows")), "hashes")
    pointers = stored(directory(keys, capacity), "directory")
    depth, start = pointers.agg(F.max("depth"), F.max("start")).first()
    depth, bits = depth or 0, min(start or 0, OWNER_BITS)
    hot = F.broadcast(keys.where(F.col("rows") > hashes.count() / HOT_SHARE).select("key"))  # fewer than HOT_SHARE
    texts = rows.select("key", "bytes", "length", "rank", F.lit(1).cast("long").alias("copies"))
    largest = [F.max("length").alias("length"), F.max("rank").alias("rank"), F.sum("copies").alias("copies")]
    combined = texts.join(hot, "key", "left_semi").groupBy("key", "bytes").agg(*largest)
    owner = hash_prefix(F.col("key"), bits).cast("int")
    owned = (texts.join(hot, "key", "left_anti").unionByName(combined.select(texts.columns))
             .withColumn("owner", owner).repartitionById(2 ** bits, "owner"))
    span = F.lit(ID_SPAN).cast("decimal(20,0)")
    entries = (owned.groupBy("owner", "key", "bytes").agg(*largest)
               .select("owner", "key", F.sha2("bytes", 256).alias("text_sha256"), F.col("copies").alias("group_size"),
                       F.nullif((F.col("length") * span - F.col("rank")).cast("long"), F.lit(LAST_ID)).alias("keep_id")))
    chain = Window.partitionBy("owner", "key").orderBy("text_sha256")
    linked = stored(entries.withColumn("link", F.row_number().over(chain)), "chains")
    return (linked.withColumn("pointer", hash_prefix(F.col("key"), depth))
            .join(pointers.select("pointer", "bucket"), "pointer").drop("pointer", "owner"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Attach to every row the group of texts equal to its own up to white space.

    The row with the most characters stays, of those the one with the smallest
    id; a null id comes last. Null texts are empty, and empty texts are copies
    of each other. Repeated rows each keep their row; if the row that stays is
    repeated, ``kept`` holds for each repetition. An empty table gives an empty one.
    Texts are read again for the index rather than written a second time, so
    store documents first that are costly to compute.
    """
    rows = hashed_texts(docs, id_col, text_col)
    hashes = stored(rows.select("doc_id", "key", F.sha2("bytes", 256).alias("text_sha256")), "hashes-of-texts")
    return (hashes.join(text_index(rows, hashes, capacity), ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256", "bucket", "link"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among the documents of a folder, one row per document."""
    return find_copies(read_table(spark, folder, "documents"))
