"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two fingerprints that differ in at most ``d`` bits share at least ``8 - d`` of
their eight bytes, position by position. The index lists fingerprints under
every choice of that many positions with their bytes, so a pair meets in a list
exactly if its count of shared bytes reaches that minimum. Each list is then
checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolens.llm.components import connected_components
from ferrolens.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PIECE_BYTES = 1 << 20
#: Row: a byte's value; column: its bits, lowest first.
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def word_pieces(data: bytes, words: int, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size; each list repeats the last ``words - 1`` before it."""
    before: list[bytes] = []
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and not data[end:end + 1].isspace():
            end += 1
        new = data[start:end].split()
        if new:
            before = before + new
            yield before
            before = before[max(0, len(before) - words + 1):]
        start = end


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half the hashes of the text's shingles."""
    counts, total = np.zeros((8, 256), np.int64), 0
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    few: list[bytes] = []
    for piece in word_pieces(data, words):
        if len(piece) < words:
            few = piece
            continue
        shingles = map(b" ".join, zip(*(piece[i:] for i in range(words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(piece) - words + 1)
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8, dtype=np.uint16) * 256
        counts += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(few), SEED) if few else 0
    return int(np.packbits(2 * (counts @ BITS_OF_BYTE) > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the column ``simhash``: the fingerprint of each whole text as a signed long."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("simhash", of_texts(F.col(text_col)))


def linked_in_list(members: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """For each of the sorted fingerprints of a list, the smallest that links of the list lead to.

    flips: every pattern of the bits in which two linked members may differ.
    """
    near = members[:, None] ^ flips[None, :]
    at = np.minimum(np.searchsorted(members, near), len(members) - 1)
    at = np.where(members[at] == near, at, np.arange(len(members))[:, None])
    lowest = np.arange(len(members))
    while True:
        lower = lowest[at].min(axis=1)
        if (lower == lowest).all():
            return members[lowest]
        lowest = lower


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` bits of each other.

    prints: different fingerprints in the column ``simhash``. A list holds
    fingerprints that are equal in all but ``max_bits`` bytes, so it has at most
    256 ** max_bits members however large the corpus. Of a list come links from
    each member to the smallest it reaches, never all pairs.
    """
    open_bytes = list(combinations(range(8), max_bits))
    full = (1 << 64) - 1
    masks = [full & ~sum(255 << 8 * p for p in free) for free in open_bytes]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    flips = [np.array(sorted({sum(1 << b for b in bits) for n in range(max_bits + 1)
                              for bits in combinations([8 * p + i for p in free for i in range(8)], n)}), np.uint64)
             for free in open_bytes]
    listed = prints.select("simhash", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("simhash").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(signed)])).alias("list"))
    lists = (listed.groupBy("list.choice", "list.bytes").agg(F.collect_list("simhash").alias("members"))
             .where(F.size("members") > 1).select("choice", "members"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for choice, members in zip(batch["choice"], batch["members"]):
                members = np.sort(np.asarray(members, np.int64).view(np.uint64))
                lowest = linked_in_list(members, flips[choice])
                pairs = np.stack([members, lowest], axis=1)[members != lowest]
                found.append(pairs.view(np.int64))
            yield pd.DataFrame(np.concatenate(found), columns=["left", "right"])

    return lists.mapInPandas(links, "left long, right long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of the group, for every row; repeated rows are in one group. Null
    and blank texts have fingerprint zero and link like any other. A null id
    never names a group unless the group has no other. ``max_bits`` is 1 to 3.
    """
    rows = stored(fingerprints(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                           F.col(text_col).alias("text")), "text", words)
                  .select("doc_id", "simhash"), "fingerprints")
    prints = stored(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "different-fingerprints")
    components = connected_components(fingerprint_links(prints.select("simhash"), max_bits), "left", "right")
    placed = (prints.join(components.withColumnRenamed("node", "simhash"), "simhash", "left")
              .withColumn("component", F.coalesce("component", "simhash")))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(placed.join(names, "component").select("simhash", "component_id"), "groups")
    return rows.join(groups, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among the documents of a folder, one row per document."""
    return near_duplicates(read_table(spark, folder, "documents"))
