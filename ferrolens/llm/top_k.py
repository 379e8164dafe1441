"""The rows with the largest inner products, exactly, for many queries at once.

Queries are packed into tiles and all vectors into shards. Each task multiplies
its shards by one tile after another, keeps the best few of each product, and the
short lists of a tile are merged in a tree. Components are rounded down to steps
of 1/256, so that scores are whole numbers and equal scores really tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolens.llm.tables import read_table

STEPS = 256
TILE_QUERIES = 512
#: A shard has at most so many vectors and components, so that products fit into a task's memory.
SHARD_ROWS = 8192
SHARD_VALUES = 1 << 20
#: So many lists of a tile are merged at a time.
MERGED_LISTS = 16
BLOCKS = "width int, shard long, tile long, ids binary, vectors binary"
LISTS = "width int, tile long, shard long, queries binary, ids binary, scores binary"
#: Marks places in a list for which there is no vector.
NONE = np.iinfo(np.int64).min


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids with vectors in double precision, leaving out nulls and vectors with a null or non-finite component."""
    numbers = F.col(vector_col).cast("array<double>")
    return vectors.where(
        F.col(id_col).isNotNull() & F.forall(numbers, lambda x: F.abs(x * STEPS) < float("inf"))
    ).select(F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("width"), numbers.alias("vector"))


def packed(vectors: DataFrame, shard: Column, tile: Column) -> DataFrame:
    """One row for the vectors of each shard or tile, by rising id, as whole numbers of steps."""
    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id").combine_chunks()
        values = np.floor(rows["vector"].combine_chunks().flatten().to_numpy() * STEPS)
        width, shard_number, tile_number = (k.as_py() for k in key)
        return pa.table({"width": pa.array([width], pa.int32()), "shard": pa.array([shard_number], pa.int64()),
                         "tile": pa.array([tile_number], pa.int64()), "ids": [rows["id"].to_numpy().tobytes()],
                         "vectors": [values.tobytes()]})

    return (vectors.select("id", "width", "vector", shard.cast("long").alias("shard"), tile.cast("long").alias("tile"))
            .groupBy("width", "shard", "tile").applyInArrow(pack, BLOCKS))


def whole_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers as integers; those beyond 2^63 - 1 either way count as that."""
    lengths = np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(vectors, axis=1)
    exact = lengths < 2.0 ** 52  # every partial sum is then a whole number that a double holds
    with np.errstate(over="ignore", invalid="ignore"):
        found = np.where(exact, queries @ vectors.T, 0).astype(np.int64)
    for i, j in np.argwhere(~exact):
        score = sum(int(a) * int(b) for a, b in zip(queries[i], vectors[j]))
        found[i, j] = min(max(score, NONE + 1), np.iinfo(np.int64).max)
    return found


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """The columns of the k highest scores of each row, ties to the left."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(scores >= least)
    order = np.lexsort((columns, ~scores[rows, columns], rows))
    first = np.searchsorted(rows, np.arange(len(scores)))
    return columns[order[first[:, None] + np.arange(k)]]


def top_products(blocks: DataFrame, k: int) -> DataFrame:
    """The best k vectors of each shard for every query of the tiles that came to it."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, vectors = None, None, None
        for batch in batches:
            for width, shard, tile, block_ids, block in zip(*(column.to_pylist() for column in batch.columns)):
                own_ids = np.frombuffer(block_ids, np.int64)
                own = np.frombuffer(block).reshape(len(own_ids), width)
                if tile is None:
                    held, ids, vectors = (width, shard), own_ids, own
                if tile is None or held != (width, shard):  # some widths have no vectors in some shards
                    continue
                scores = whole_products(own, vectors)
                scores[own_ids[:, None] == ids] = NONE
                columns = best(scores, k)
                yield pa.RecordBatch.from_pylist([{
                    "width": width, "tile": tile, "shard": shard, "queries": block_ids, "ids": ids[columns].tobytes(),
                    "scores": np.take_along_axis(scores, columns, 1).tobytes()}], pa.schema([
                        ("width", pa.int32()), ("tile", pa.int64()), ("shard", pa.int64()), ("queries", pa.binary()),
                        ("ids", pa.binary()), ("scores", pa.binary())]))

    # A shard's own vectors sort before its tiles, so a task holds one shard and one tile at a time.
    return (blocks.repartition("width", "shard").sortWithinPartitions("width", "shard", F.asc_nulls_first("tile"))
            .mapInArrow(multiply, LISTS))


def merged(lists: DataFrame, k: int) -> DataFrame:
    """Merge the lists of each tile that now share a shard number."""
    def merge(rows: pa.Table) -> pa.Table:
        queries = rows["queries"][0].as_py()
        number = len(queries) // 8
        ids, scores = (np.hstack([np.frombuffer(b, np.int64).reshape(number, -1) for b in rows[name].to_pylist()])
                       for name in ("ids", "scores"))
        order = np.lexsort((ids, ~scores))[:, :k]
        ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        return pa.table([*(rows[c][:1] for c in ("width", "tile", "shard", "queries")), [ids.tobytes()], [scores.tobytes()]],
                        rows.column_names)

    return lists.groupBy("width", "tile", "shard").applyInArrow(merge, LISTS)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """For each query the k vectors with the highest scores, best first, ties to the smaller id.

    Both tables have whole-number ids and vectors; other columns are ignored. The
    score is the inner product of the components in whole steps of 1/256. Rows
    with a query's own id are no candidates for it. Rows without an id or vector,
    or with a null or non-finite component, take no part; vectors only meet
    others with as many components. Repeated rows count each time. Fewer
    candidates than k give shorter lists, and empty tables an empty result.

    Returns query_id, rank from 1, the id under its own name, and score.
    """
    rows, searched = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    number, width = rows.agg(F.count("*"), F.max("width")).first()
    shards = -(-number // max(1, min(SHARD_ROWS, SHARD_VALUES // max(1, width or 1)))) or 1
    tiles = -(-searched.count() // TILE_QUERIES) or 1
    place = F.xxhash64("id", "vector")
    blocks = packed(rows, F.pmod(place, F.lit(shards)), F.lit(None)).unionByName(
        packed(searched, F.lit(None), F.pmod(place, F.lit(tiles)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))))
    lists = top_products(blocks, k)
    while shards > 1:
        shards = -(-shards // MERGED_LISTS)
        lists = merged(lists.withColumn("shard", F.floor(F.col("shard") / MERGED_LISTS)), k)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, ids, scores in zip(*(batch[c].to_pylist() for c in ("queries", "ids", "scores"))):
                asked, ids, scores = (np.frombuffer(b, np.int64) for b in (asked, ids, scores))
                length = len(ids) // len(asked)
                held = scores != NONE
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column[held]) for column in (np.repeat(asked, length), np.tile(np.arange(
                        1, length + 1, dtype=np.int32), len(asked)), ids, scores)], ["query_id", "rank", id_col, "score"])

    return lists.mapInArrow(listed, f"query_id long, rank int, `{id_col}` long, score long")


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best other vectors for every fiftieth embedding of a folder."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
