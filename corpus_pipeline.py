"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder), where folder holds the input tables, and
works on all that the stage before it kept. ``run`` writes each stage's documents
below the session's checkpoint folder, so a failed run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolens.llm import bpe, exact_dedup, mixing, quality, simhash
from ferrolens.llm.tables import TEXT_CODEC, read_table, stored


def numbered(docs: DataFrame) -> DataFrame:
    """Write the documents with a number of their own for each row, ``_row``, and return them.

    Numbers rise with the id, and a null id comes last. Rows with the same id, or
    without one, still spread over tasks.
    """
    placed = docs.withColumn("_row", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_row")
    return stored(placed.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents", TEXT_CODEC)


def without_copies(docs: DataFrame, rows: DataFrame, stays: Column) -> DataFrame:
    """Drop the numbered documents whose row doesn't stay; rows has the numbers as ``doc_id``."""
    dropped = rows.where(~stays).select(F.col("doc_id").alias("_row"))
    return docs.join(dropped, "_row", "left_anti").drop("_row")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely poor than good."""
    scored = quality.score_quality(docs, read_table(spark, folder, "labels"))
    return scored.where(scored.quality_score >= quality.MIN_QUALITY).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, ignoring white space."""
    rows = numbered(docs)
    return without_copies(rows, exact_dedup.find_copies(rows, "_row"), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    rows = numbered(docs)
    return without_copies(rows, simhash.near_duplicates(rows, "_row"), F.col("doc_id") == F.col("component_id"))


def sample_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target weights."""
    mixed = mixing.mix(docs)
    return mixed.where(mixed.sampled).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the texts by their token ids."""
    return bpe.encode_texts(docs, bpe.default_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("mixing to target weights", sample_to_targets),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last stage's table."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus", TEXT_CODEC)
    return docs
