"""Approximate nearest neighbours by largest inner product, on a neighbour graph.

NN-descent builds the graph: neighbours of a node are likely neighbours of each
other, so each round joins the graph with itself and keeps every node's nearest
of what it meets. Queries walk the graph from node to nearer node.

Long vectors have the larger products, while the graph would join short ones to
short ones. So vectors of like length form a band with a graph of its own, and a
query walks each band. Within a band, one more component gives vectors the same
length. It leaves inner products with queries as they are, and makes nearness in
the graph agree with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrolens.llm.tables import read_table, stored

NEIGHBOURS = 48
#: Neighbours that meet at a node in a round.
MEETING = 96
PIVOTS = 192
#: The longest vector of a band is at most so many times as long as the shortest; the last band has all shorter ones.
BAND_RATIO = 1.15
BANDS = 12
#: Orders of the nodes by their nearest pivots, whose stretches give the first neighbours.
ORDERS = 3
STRETCH = 256
#: A round that renews less than this share of the graph is the last.
RENEWED = 0.05
MAX_ROUNDS = 12
#: Nodes that a query keeps in view, and those that it leaves at once.
BEAM = 24
STRIDE = 8
#: Lists of neighbours that are compared at once.
LISTS = 500


@dataclass
class GraphIndex:
    """Tables: ``nodes`` (node, band, point, embedding), one for each different vector; ``members`` (node, vec_id);
    ``links`` (node, near). ``pivots``: nodes, bands and points of a bounded sample, where searches may start."""

    nodes: DataFrame
    members: DataFrame
    links: DataFrame
    pivots: tuple[np.ndarray, np.ndarray, np.ndarray]


def packed(rows: np.ndarray) -> pd.Series:
    """Rows as bytes: a scale and a byte for each component, enough to tell near from far."""
    scale = np.abs(rows).max(axis=1, keepdims=True).astype("<f4") / 127
    data = np.hstack([scale.view(np.int8), np.round(rows / scale).astype(np.int8)])
    return pd.Series([row.tobytes() for row in data], dtype=object)


def matrix(points: pa.Array | pd.Series) -> np.ndarray:
    """The rows of packed points."""
    values = points.to_pylist() if isinstance(points, pa.Array) else points
    if not len(values):
        return np.zeros((0, 1), np.float32)
    data = np.frombuffer(b"".join(values), np.int8).reshape(len(values), -1)
    return data[:, 4:] * data[:, :4].copy().view("<f4")


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors in double precision, without null, zero or non-finite ones; repeated rows count once."""
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.where(F.col(id_col).isNotNull() & finite & F.exists(numbers, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("vec_id"), numbers.alias("embedding")).distinct())


def nearest_of(rows: DataFrame, of: str, number: int, *order) -> DataFrame:
    """The first ``number`` rows for each ``of``; tasks drop the others before the shuffle."""
    return (rows.withColumn("_rank", F.row_number().over(Window.partitionBy(of).orderBy(*order)))
            .where(F.col("_rank") <= number).drop("_rank"))


def points_of(vectors: DataFrame, longest: float) -> DataFrame:
    """Add ``band`` and ``point``: the vector with the component that brings it to the length 1, in lengths of its band."""
    @F.pandas_udf("binary")
    def point(values: pd.Series, bands: pd.Series) -> pd.Series:
        if not len(values):
            return pd.Series([], dtype=object)
        rows = np.vstack(values) / longest * BAND_RATIO ** bands.to_numpy()[:, None]
        return packed(np.hstack([rows, np.sqrt(np.maximum(0, 1 - np.square(rows).sum(1, keepdims=True)))]))

    band = F.least(F.floor(F.log(F.lit(longest) / length_of("embedding")) / F.log(F.lit(BAND_RATIO))), F.lit(BANDS - 1))
    return vectors.withColumn("band", band.cast("int")).withColumn("point", point("embedding", "band"))


def length_of(vector: str):
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def first_neighbours(nodes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Neighbours within stretches of nodes that have their nearest pivots in common."""
    sets = np.array_split(np.arange(len(pivots)), min(ORDERS, len(pivots)))

    @F.pandas_udf("array<int>")
    def places(points: pd.Series) -> pd.Series:
        scores, found = matrix(points) @ pivots.T, []
        for own in sets:
            best = np.argsort(-scores[:, own], axis=1)[:, :3]
            found.append(best @ (len(pivots) ** np.arange(best.shape[1])[::-1]))
        return pd.Series(list(np.stack(found, axis=1).astype(np.int32)))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bands, points = batch["node"].to_numpy(), batch["band"].to_numpy(), matrix(batch["point"])
            found = [scored_pairs(ids[i:i + STRETCH], bands[i:i + STRETCH], points[i:i + STRETCH])
                     for i in range(0, len(ids), STRETCH)]
            yield pair_batch(found)

    ordered = (nodes.select("node", "band", "point", F.posexplode(places("point")).alias("order", "place"))
               .repartitionByRange("band", "order", "place", "node").sortWithinPartitions("band", "order", "place", "node"))
    return ordered.select("node", "band", "point").mapInArrow(near, "node long, near long, score float")


def scored_pairs(ids: np.ndarray, bands: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's nearest among the others of its band."""
    scores = points @ points.T
    scores[bands[:, None] != bands] = -np.inf
    scores[ids[:, None] == ids] = -np.inf
    best = np.argpartition(-scores, min(NEIGHBOURS, len(ids) - 1), axis=1)[:, :NEIGHBOURS]
    rows = np.repeat(np.arange(len(ids)), best.shape[1])
    values = scores[rows, best.ravel()]
    there = values > -np.inf
    return ids[rows][there], ids[best.ravel()][there], values[there]


def pair_batch(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))
    node, near, score = (np.concatenate(x) for x in zip(empty, *found))
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(near), pa.array(score.astype(np.float32))],
                                      ["node", "near", "score"])


def both_ways(graph: DataFrame) -> DataFrame:
    """Links with their reverse, once each."""
    back = graph.select(F.col("near").alias("node"), F.col("node").alias("near"), "score", "fresh")
    return graph.unionByName(back).groupBy("node", "near").agg(F.max("score").alias("score"), F.max("fresh").alias("fresh"))


def descend(nodes: DataFrame, graph: DataFrame, number: int) -> DataFrame:
    """One round: the neighbours that meet at a node and are nearer to each other than those they have.

    Pairs that met in an earlier round don't meet again.
    """
    farthest = graph.groupBy("node").agg(F.min("score").alias("farthest"), F.count("*").alias("held"))
    known = nodes.select("node", "point").join(farthest, "node").select(
        F.col("node").alias("near"), "point",
        F.when(F.col("held") < NEIGHBOURS, F.lit(-2.0)).otherwise(F.col("farthest")).cast("float").alias("farthest"))
    chosen = nearest_of(both_ways(graph), "node", MEETING, F.desc("fresh"), F.xxhash64(F.lit(number), "node", "near"))
    meetings = (chosen.join(known, "near").groupBy("node")
                .agg(F.collect_list(F.struct("near", "fresh", "farthest", "point")).alias("met"), F.max("fresh").alias("fresh"))
                .where("fresh").select("met"))

    def nearer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LISTS):
                met = batch["met"].slice(start, LISTS)
                ends = np.cumsum([0] + pa.compute.list_value_length(met).to_pylist())
                near, fresh, farthest, points = met.flatten().flatten()
                near, fresh, farthest = (x.to_numpy(zero_copy_only=False) for x in (near, fresh, farthest))
                points, found = matrix(points), []
                for a, b in zip(ends[:-1], ends[1:]):
                    scores = points[a:b] @ points[a:b].T
                    better = (scores > farthest[a:b, None]) & (fresh[a:b, None] | fresh[a:b])
                    np.fill_diagonal(better, False)
                    one, other = np.nonzero(better)
                    found.append((near[a:b][one], near[a:b][other], scores[one, other]))
                yield pair_batch(found)

    return meetings.mapInArrow(nearer, "node long, near long, score float")


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> GraphIndex | None:
    """Index every usable vector; None if there is none.

    Equal vectors share a node, so however many copies there are, they don't
    crowd out other neighbours. All vectors have the same number of components.
    """
    rows = stored(usable_vectors(vectors, id_col, vector_col), "vectors")
    longest = rows.agg(F.max(length_of("embedding"))).first()[0]
    if longest is None:
        return None
    distinct = rows.groupBy("embedding").agg(F.min("vec_id").alias("first_id"))
    nodes = stored(points_of(distinct, longest * (1 + 1e-9)).select(
        F.monotonically_increasing_id().alias("node"), "band", "embedding", "point"), "nodes")
    members = stored(rows.join(nodes.select("node", "embedding"), "embedding").select("node", "vec_id"), "members")
    mark = F.xxhash64("node")
    sample = nearest_of(nodes.select("node", "band", "point"), "band", PIVOTS, mark).orderBy(mark).toPandas()
    pivots = matrix(sample["point"])

    def kept(pairs: DataFrame) -> DataFrame:
        once = pairs.groupBy("node", "near").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
        return stored(nearest_of(once, "node", NEIGHBOURS, F.desc("score"), "near"), "graph")

    graph = kept(first_neighbours(nodes, pivots[:PIVOTS]).withColumn("fresh", F.lit(True)))
    for number in range(MAX_ROUNDS):
        found = descend(nodes, graph, number).withColumn("fresh", F.lit(True))
        graph = kept(graph.withColumn("fresh", F.lit(False)).unionByName(found))
        renewed, total = graph.agg(F.count_if("fresh"), F.count("*")).first()
        if renewed <= RENEWED * total:
            break
    links = stored(nearest_of(both_ways(graph), "node", NEIGHBOURS, F.desc("score"), "near").select("node", "near"), "links")
    return GraphIndex(nodes, members, links, (sample["node"].to_numpy(), sample["band"].to_numpy(), pivots))


def inner_products(one: str, other: str, kind: str):
    """A column with the inner products of two columns of vectors: points (float) or embeddings (double)."""
    @F.pandas_udf(kind)
    def products(left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype=float)
        a, b = (matrix(x) if kind == "float" else np.vstack(x) for x in (left, right))
        return pd.Series(np.einsum("ij,ij->i", a, b))

    return products(one, other)


def search(index: GraphIndex, queries: DataFrame, number: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``number`` nearest found of each query: query_id, rank, vec_id, score.

    Walks each band on its own, from the nearest pivots and, for a query that is
    indexed itself, from its own node. Each round leaves the nearest nodes in view for their neighbours
    and keeps the ``BEAM`` nearest, until none is left to leave. Scores are exact
    inner products; ties go to the smaller id. A query never finds its own id.
    Queries that are null, zero or not finite find nothing.
    """
    wanted = usable_vectors(queries, id_col, vector_col).withColumnRenamed("vec_id", "query_id")
    ids, bands, pivots = index.pivots

    @F.pandas_udf("binary")
    def direction(values: pd.Series) -> pd.Series:
        if not len(values):
            return pd.Series([], dtype=object)
        rows = np.vstack(values)
        return packed(np.hstack([rows / np.linalg.norm(rows, axis=1, keepdims=True), np.zeros((len(rows), 1))]))

    @F.pandas_udf("array<long>")
    def nearest_pivots(points: pd.Series, own: pd.Series) -> pd.Series:
        scores = np.where(own.to_numpy()[:, None] == bands, matrix(points) @ pivots.T, -np.inf)
        best = np.argsort(-scores, axis=1)[:, :4]
        return pd.Series([ids[row[scores[i, row] > -np.inf]] for i, row in enumerate(best)], dtype=object)

    walked = F.array(*[F.lit(int(band)) for band in np.unique(bands)])
    wanted = stored(wanted.select(F.monotonically_increasing_id().alias("row"), "query_id", "embedding",
                                  direction("embedding").alias("point")), "queries")
    rows, wanted = wanted, (wanted.select("*", F.explode(walked).alias("band"))
                            .withColumn("query", F.col("row") * BANDS + F.col("band")))
    asked, there = wanted.select("query", F.col("point").alias("asked")), index.nodes.select("node", "point")

    def scored(reached: DataFrame) -> DataFrame:
        return (reached.join(there, "node").join(asked, "query")
                .select("query", "node", inner_products("asked", "point", "float").alias("score"), F.lit(True).alias("open")))

    own = (rows.join(index.members, F.col("query_id") == F.col("vec_id")).join(index.nodes.select("node", "band"), "node")
           .select((F.col("row") * BANDS + F.col("band")).alias("query"), "node"))
    seen = stored(scored(wanted.select("query", F.explode(nearest_pivots("point", "band")).alias("node")).union(own).distinct()), "seen")
    while True:
        view = nearest_of(seen, "query", BEAM, F.desc("score"), "node")
        left = stored(nearest_of(view.where("open"), "query", STRIDE, F.desc("score"), "node").select("query", "node"), "left")
        if left.isEmpty():
            break
        reached = (left.join(index.links, "node").select("query", F.col("near").alias("node")).distinct()
                   .join(seen, ["query", "node"], "left_anti"))
        before = (seen.join(left.withColumn("gone", F.lit(True)), ["query", "node"], "left")
                  .select("query", "node", "score", (F.col("open") & F.col("gone").isNull()).alias("open")))
        seen = stored(before.unionByName(scored(reached)), "seen")
    copies = nearest_of(index.members, "node", number + 1, "vec_id")
    view = nearest_of(seen, "query", 2 * BEAM, F.desc("score"), "node")
    exact = (view.select("query", "node").join(index.nodes.select("node", F.col("embedding").alias("found")), "node")
             .withColumn("row", F.floor(F.col("query") / BANDS)).join(rows.select("row", "query_id", "embedding"), "row")
             .select("row", "query_id", "node", inner_products("embedding", "found", "double").alias("score")))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (exact.join(copies, "node").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others of a folder."""
    vectors = read_table(spark, folder, "embeddings")
    index = build_index(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return search(index, vectors.where("vec_id % 20 = 0"))
