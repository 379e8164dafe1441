"""Sampling documents so that sources, languages and topics get target weights.

Documents are counted in cells of one source, language and topic. Iterative
proportional fitting scales the cells' tokens to the targets of one dimension
after another until all hold, and the scales become sampling probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolens.llm.profiles import GRAM_CLASSES, gram_profile
from ferrolens.llm.sums import SUMS, VectorSums, summed
from ferrolens.llm.tables import TEXT_CODEC, read_table, stored

DIMENSIONS = ("source", "lang", "topic")
TOPICS = 8
#: Documents among which the topic centres start.
STARTING_SAMPLE = 3000
#: Languages with a smaller share of the documents are measured against the mean of all.
LANGUAGE_SHARE = 0.01
#: Centres move with all documents until none moves farther than this, or for so many passes.
TOPIC_SHIFT = 1e-3
TOPIC_PASSES = 10
#: Target shares are the present ones to this power: large groups shrink, small ones grow.
FLATTEN = 0.7
#: Share of all tokens to sample.
SHARE = 0.5
TOLERANCE = 1e-3
MAX_ROUNDS = 25
SEED = 17


def profile_rows(profiles: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(profiles), np.float32).reshape(-1, GRAM_CLASSES)


def without_language(rows: np.ndarray, langs: pd.Series, means: dict[str | None, np.ndarray]) -> np.ndarray:
    """Profiles less the mean profile of their language."""
    return rows - np.vstack([means.get(g, means[None]) for g in langs])


def language_means(profiles: DataFrame) -> dict[str | None, np.ndarray]:
    """Mean profile of each frequent language, a hundred at most, and under None that of all documents."""
    counts = profiles.groupBy("lang").count()
    least = LANGUAGE_SHARE * (counts.agg(F.sum("count")).first()[0] or 0)
    frequent = {row["lang"] for row in counts.where(F.col("lang").isNotNull() & (F.col("count") >= least)).collect()}

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = VectorSums()
        for batch in batches:
            rows, langs = profile_rows(batch["profile"]), batch["lang"].to_numpy(object)
            for lang in frequent.intersection(langs):
                own = rows[langs == lang]
                found.add(lang, own.sum(0, dtype=float), len(own))
            other = rows[[g not in frequent for g in langs]]
            found.add(None, other.sum(0, dtype=float), len(other))
        yield found.table()

    found = summed(profiles.select("lang", "profile").mapInPandas(sums, SUMS))
    total, number = (sum(x) for x in zip((np.zeros(GRAM_CLASSES), 0), *found.values()))
    return {g: (t / n).astype(np.float32) for g, (t, n) in found.items() if g is not None} | {
        None: (total / max(1, number)).astype(np.float32)}


def centred(profiles: DataFrame, means: dict[str | None, np.ndarray], centres: np.ndarray) -> np.ndarray:
    """One step of k-means over all documents: the mean of those nearest to each centre."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = VectorSums()
        for batch in batches:
            rows = without_language(profile_rows(batch["profile"]), batch["lang"], means) if len(batch) else []
            nearest = nearest_centres(rows, centres) if len(batch) else []
            for k in set(nearest):
                own = rows[nearest == k]
                found.add(str(k), own.sum(0, dtype=float), len(own))
        yield found.table()

    found = summed(profiles.select("lang", "profile").mapInPandas(sums, SUMS))
    return np.vstack([found[str(k)][0] / found[str(k)][1] if str(k) in found else c for k, c in enumerate(centres)])


def learn_topics(profiles: DataFrame, topics: int = TOPICS) -> tuple[dict[str | None, np.ndarray], np.ndarray]:
    """Mean profile of each language, and topic centres of what is left without it (k-means).

    profiles: mark, lang and profile. Both are means over all documents; a
    sample, chosen by the mark, only says where the centres start.
    """
    means = language_means(profiles)
    chosen = profiles.select("mark").orderBy("mark").limit(STARTING_SAMPLE).distinct()
    sample = (profiles.join(F.broadcast(chosen), "mark").limit(2 * STARTING_SAMPLE).select("mark", "lang", "profile").toPandas()
              .sort_values("mark", kind="stable"))
    if sample.empty:
        return means, np.zeros((1, GRAM_CLASSES))
    rows = without_language(profile_rows(sample["profile"]), sample["lang"], means)
    random = np.random.default_rng(SEED)
    centres = rows[random.choice(len(rows), min(topics, len(rows)), replace=False)]
    for _ in range(25):
        nearest = nearest_centres(rows, centres)
        centres = np.vstack([rows[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    for _ in range(TOPIC_PASSES):
        before, centres = centres, centred(profiles, means, centres)
        if np.linalg.norm(centres - before, axis=1).max() <= TOPIC_SHIFT:
            break
    return means, centres


def nearest_centres(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centres).sum(1) - 2 * rows @ centres.T, axis=1)


def profiled(docs: DataFrame, kept: list[str]) -> DataFrame:
    """Read each text once: its profile and tokens, beside the columns to keep as the struct ``doc``; stored."""
    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([gram_profile(t).tobytes() for t in texts], dtype=object)

    tokens = F.greatest(F.lit(1), F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+"))).cast("long")
    return stored(docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc"), F.xxhash64("doc_id", "text").alias("mark"),
                              "doc_id", "source", "lang", tokens.alias("tokens"), profile("text").alias("profile")), "profiles", TEXT_CODEC)


def with_topics(profiles: DataFrame) -> DataFrame:
    """Replace the profiles by ``topic``: the nearest of the documents' topic centres."""
    means, centres = learn_topics(profiles)

    @F.pandas_udf("int")
    def topic(rows: pd.Series, langs: pd.Series) -> pd.Series:
        found = np.zeros(len(rows), np.int32)
        for start in range(0, len(rows), 500):
            part = slice(start, start + 500)
            found[part] = nearest_centres(without_language(profile_rows(rows[part]), langs[part], means), centres)
        return pd.Series(found)

    return profiles.withColumn("topic", topic("profile", "lang")).drop("profile", "mark")


def flattened_targets(cells: DataFrame, dimension: str, power: float = FLATTEN) -> DataFrame:
    """Target shares of a dimension: its present shares of tokens to a power."""
    shares = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    total = shares.agg(F.sum("target")).first()[0] or 1.0
    return shares.withColumn("target", F.col("target") / total)


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Add ``weight``: each cell's share of the mix, whose sums over each dimension are the targets.

    cells: the dimensions and ``tokens``, all positive. targets: for each
    dimension, its values with their ``target`` shares, which sum to 1; cells
    without a target get none. Stops when all sums are within ``TOLERANCE`` of
    their targets, relatively, or after ``MAX_ROUNDS`` if targets contradict
    each other; then the last dimension holds exactly.
    """
    own = cells.columns
    for dimension, target in targets.items():
        target = target.select(F.col(dimension).alias("value"), F.col("target").alias(f"{dimension}_target"))
        cells = cells.join(target, F.col(dimension).eqNullSafe(F.col("value"))).drop("value")
    columns, cells = cells.columns, stored(cells.withColumn("weight", F.col("tokens").cast("double")), "cells-with-targets")
    for _ in range(MAX_ROUNDS):
        cells = cells.withColumn("off", F.lit(0.0))
        for dimension in targets:
            sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("weight").alias("sum"))
            scale = F.col(f"{dimension}_target") / F.col("sum")
            scaled = cells.join(sums, F.col(dimension).eqNullSafe(F.col("value"))).select(
                *columns, (F.col("weight") * scale).alias("weight"), F.greatest("off", F.abs(scale - 1)).alias("off"))
            cells = stored(scaled, "raked-cells")  # each step reads its cells twice, so unstored steps would double the plan
        if (cells.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
    return cells.select(*own, "weight")


def probabilities(cells: DataFrame, share: float = SHARE) -> DataFrame:
    """Add ``probability`` to raked cells, so that ``share`` of all tokens is expected.

    Cells in more demand than they have tokens are taken whole, and the others
    fill up the sample in proportion to their weights.
    """
    cells = cells.withColumn("demand", F.col("weight") / F.col("tokens"))
    whole, scale = None, 0.0
    while True:
        taken = F.col("demand") * scale >= 1
        tokens, full, rest, number = cells.agg(
            F.sum("tokens"), F.sum(F.when(taken, F.col("tokens")).otherwise(0)),
            F.sum(F.when(taken, 0.0).otherwise(F.col("weight"))), F.count_if(taken)).first()
        if number == whole or not rest:
            return cells.withColumn("probability", F.least(F.lit(1.0), F.col("demand") * scale)).drop("demand")
        whole, scale = number, max(scale, (share * tokens - full) / rest)


def mix(docs: DataFrame, power: float = FLATTEN, share: float = SHARE, keep: list[str] | None = None) -> DataFrame:
    """Add the topic, the token count, the sampling ``probability`` and whether the row is ``sampled``.

    docs has doc_id, text, source and lang. The expected tokens of the sample
    meet the targets of all three dimensions as far as there are documents. A
    null source or language is a value of its own. Tokens are runs of characters
    other than white space, one at least, so empty texts take part. The id's
    hash decides, so rows that repeat an id, or lack one, share its fate. An
    empty table gives an empty one. keep: the columns to return, all by default.
    """
    own = [c for c in keep or docs.columns if c not in ("topic", "tokens", "probability", "sampled")]
    counted = with_topics(profiled(docs, own))
    cells = stored(counted.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    raked = rake(cells, {d: flattened_targets(cells, d, power) for d in DIMENSIONS})
    chances = stored(probabilities(raked, share).select(*DIMENSIONS, "probability"), "chances").alias("chances")
    same_cell = [F.col(f"counted.{d}").eqNullSafe(F.col(f"chances.{d}")) for d in DIMENSIONS]
    draw = F.pmod(F.xxhash64(F.lit(SEED), "counted.doc_id"), F.lit(2 ** 40)) / F.lit(2 ** 40)
    return counted.alias("counted").join(chances, same_cell).select(
        "counted.doc.*", "counted.topic", "counted.tokens", "probability", (draw < F.col("probability")).alias("sampled"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling probability and the draw of every document of a folder."""
    return mix(read_table(spark, folder, "documents"), keep=["doc_id", "source", "lang"]).select(
        "doc_id", *DIMENSIONS, "tokens", "probability", "sampled")
