"""Document quality by co-training on two views of a page.

One classifier sees the text's content (runs of bytes), the other only the
page's metadata (source, language, length and layout). Each round, both
label those of all other documents that they are surest of, and each learns from
what the other labelled, summed over the corpus. Held-back labels calibrate both
views before they are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolens.llm.profiles import GRAM_CLASSES, LAYOUT_VALUES, gram_profile, layout_profile
from ferrolens.llm.sums import SUMS, VectorSums, summed
from ferrolens.llm.tables import read_table

#: At most so many labelled documents are learnt from; the others all take part without their labels.
LABELLED_ROWS = 3000
#: How sure a view must be of a document to label it, round by round.
SURE = (0.99, 0.97, 0.95)
#: What all documents that the other view labelled weigh together, beside 1 for the given labels.
TAUGHT_WEIGHT = 0.25
#: Keeps a classifier near to where it was before a round.
DAMPING = 0.1
SLICE = 500
MIN_QUALITY = 0.5
ORIGIN_CLASSES = 32


def metadata_profile(text: str | None, source: str | None, lang: str | None) -> np.ndarray:
    """Layout of the page with its source and language as hashed indicators."""
    origin = np.zeros(2 * ORIGIN_CLASSES, np.float32)
    for place, value in enumerate((source, lang)):
        origin[place * ORIGIN_CLASSES + zlib.crc32((value or "").encode()) % ORIGIN_CLASSES] = 1
    return np.concatenate([layout_profile(text), origin])


def views_of(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> list[np.ndarray]:
    """The content and the metadata of some documents, a row for each."""
    return [np.vstack([gram_profile(t) for t in texts]), np.vstack([metadata_profile(*r) for r in zip(texts, sources, langs)])]


class Classifier:
    """Logistic regression on standardised columns; columns that never vary among the given rows don't count."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 120) -> None:
        spread = rows.std(0)
        self.mean, self.scale = rows.mean(0), np.where(spread > 1e-6, spread, np.inf).astype(np.float32)
        self.weights = np.zeros(rows.shape[1] + 1, np.float32)
        self.penalty = penalty
        self.learn(rows, labels, steps=steps)

    def standardised(self, rows: np.ndarray) -> np.ndarray:
        x = np.ones((len(rows), rows.shape[1] + 1), np.float32)
        x[:, :-1] = np.clip((rows - self.mean) / self.scale, -10, 10)
        return x

    def slope(self, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The slope of the loss at the present weights, summed over the rows."""
        x = self.standardised(rows)
        return x.T @ (sigmoid(x @ self.weights) - labels)

    def learn(self, rows: np.ndarray, labels: np.ndarray, taught: np.ndarray | None = None, steps: int = 120) -> None:
        """Fit the given rows. taught: the mean slope over documents elsewhere, which are taken to curve alike."""
        x, before, speed = self.standardised(rows), self.weights, np.zeros_like(self.weights)
        weight, damping, pull = 1.0, 0.0, 0.0
        if taught is not None:
            weight, damping = 1 + TAUGHT_WEIGHT, DAMPING
            pull = TAUGHT_WEIGHT * (taught - self.slope(rows, labels) / len(rows))
        rate = 4 / (weight * np.einsum("ij,ij->", x, x) / len(x) + 1)
        for _ in range(steps):
            slope = weight * (x.T @ (sigmoid(x @ self.weights) - labels)) / len(x) + pull
            speed = 0.9 * speed - rate * (slope + self.penalty * self.weights + damping * (self.weights - before))
            self.weights = (self.weights + speed).astype(np.float32)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return self.standardised(rows) @ self.weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Combined:
    """Both classifiers with their calibration on rows that neither learnt from."""

    def __init__(self, models: list[Classifier], views: list[np.ndarray], labels: np.ndarray, prior: float) -> None:
        self.models, self.prior = models, np.clip(prior, 1e-3, 1 - 1e-3)
        self.scales = [Classifier(m.margins(view)[:, None], labels, steps=400) for m, view in zip(models, views)]

    def chances(self, views: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality: the calibrated evidence of both views beside the base rate."""
        prior = np.log(self.prior / (1 - self.prior))
        odds = [s.margins(m.margins(view)[:, None]) for s, m, view in zip(self.scales, self.models, views)]
        return sigmoid(sum(odds) - prior)


def taught_slopes(docs: DataFrame, models: list[Classifier], sure: float, known: np.ndarray) -> list[np.ndarray | None]:
    """For each view its mean slope over all documents that the other view is sure of, but for the known ids."""
    def slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = VectorSums()
        for batch in batches:
            batch = batch[~batch["doc_id"].isin(known)]
            for start in range(0, len(batch), SLICE):
                part = batch[start:start + SLICE]
                views = views_of(part["text"], part["source"], part["lang"])
                chances = [sigmoid(m.margins(view)) for m, view in zip(models, views)]
                for name, model, view, other in zip("cm", models, views, reversed(chances)):
                    rows = np.maximum(other, 1 - other) >= sure
                    found.add(name, model.slope(view[rows], other[rows] > 0.5), int(rows.sum()))
        yield found.table()

    found = summed(docs.select("doc_id", "text", "source", "lang").mapInPandas(slopes, SUMS))
    return [found[name][0] / found[name][1] if name in found and found[name][1] else None for name in "cm"]


def labelled_sample(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """The views and labels of at most ``LABELLED_ROWS`` documents, chosen and ordered by hashes."""
    order = F.xxhash64("doc_id")
    given = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .select("doc_id", F.col("quality").cast("double").alias("label")).orderBy(order, "label").limit(LABELLED_ROWS))

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, m, y, gram_profile(t).tobytes(), metadata_profile(t, s, g).tobytes()) for i, m, y, t, s, g in
                    batch.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=["doc_id", "mark", "label", "content", "metadata"])

    mark = F.xxhash64("doc_id", "text", "source", "lang").alias("mark")
    sample = (docs.select("doc_id", "text", "source", "lang").join(F.broadcast(given), "doc_id")
              .select("doc_id", mark, "label", "text", "source", "lang")
              .mapInPandas(profiles, "doc_id long, mark long, label double, content binary, metadata binary"))
    return sample.orderBy("mark", "label").limit(LABELLED_ROWS).toPandas()


def fit_quality(docs: DataFrame, labels: DataFrame) -> Combined | None:
    """Learn from a bounded sample of labelled documents and from all others, read once a round.

    docs: doc_id, text, source, lang; labels: doc_id, quality (1 good, 0 poor).
    A quarter of the sample only calibrates. None if the labels don't hold both classes.
    """
    sample = labelled_sample(docs, labels)
    given = sample["label"].to_numpy()
    if len(set(given)) < 2:
        return None
    views = [np.frombuffer(b"".join(sample[name]), np.float32).reshape(-1, width)
             for name, width in (("content", GRAM_CLASSES), ("metadata", LAYOUT_VALUES + 2 * ORIGIN_CLASSES))]
    learnt = max(1, len(given) * 3 // 4)
    models = [Classifier(view[:learnt], given[:learnt]) for view in views]
    for sure in SURE:
        slopes = taught_slopes(docs, models, sure, sample["doc_id"].to_numpy())
        for model, view, taught in zip(models, views, slopes):
            if taught is not None:
                model.learn(view[:learnt], given[:learnt], taught)
    held = slice(learnt if len(set(given[learnt:])) > 1 else 0, None)
    return Combined(models, [view[held] for view in views], given[held], given.mean())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality_score``, the probability that a document is good, to every row.

    docs has doc_id, text, source and lang, each of which may be null; a null or
    empty text is scored by its metadata and an empty content. Without labels of
    both classes every document scores 1. Repeated rows score alike.
    """
    model = fit_quality(docs, labels)
    if model is None:
        return docs.withColumn("quality_score", F.lit(1.0))

    @F.pandas_udf("double")
    def score(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.Series:
        found = np.zeros(len(texts))
        for start in range(0, len(texts), SLICE):
            part = slice(start, start + SLICE)
            found[part] = model.chances(views_of(texts[part], sources[part], langs[part]))
        return pd.Series(found)

    return docs.withColumn("quality_score", score("text", "source", "lang"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder and say which are good enough to keep."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= MIN_QUALITY).alias("kept"))
