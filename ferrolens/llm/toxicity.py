"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are the first letters of words, which joins inflected forms. Those that
tell toxic from other examples make the vectors; how rare they are is counted
over all documents. An inverted index with the largest weight of each term in
each block of examples finds the exact nearest ones and skips blocks that can't
hold any. Their votes, weighted by similarity, are calibrated together with the
number of telling terms and the length of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolens.llm.quality import Classifier, sigmoid
from ferrolens.llm.tables import read_table, stored

#: At most so many labelled documents are examples.
EXAMPLES = 20_000
TERM_LETTERS = 5
MAX_TERMS = 4096
#: A term must be this many times as frequent in toxic examples, and hardly so by chance.
LIFT = 3.0
CHI_SQUARE = 25.0
NEAREST = 25
BLOCK = 512
#: Neighbours of so many different sets of terms are kept at hand.
REMEMBERED = 20_000
TOXIC = 0.7
WORD = re.compile(r"[^\W\d_]+")
PIECE_CHARS = 1 << 20


def text_terms(text: str | None) -> Iterator[str]:
    """The terms of a whole text, one for each word."""
    text, start = text or "", 0
    while start < len(text):
        end = start + PIECE_CHARS
        while end < len(text) and text[end].isalpha():
            end += 1
        for word in WORD.findall(text[start:end].lower()):
            yield word[:TERM_LETTERS]
        start = end


class BlockMaxIndex:
    """Postings of sparse unit vectors, by term and block of examples."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, examples: int, terms: int) -> None:
        self.blocks = -(-examples // BLOCK)
        cell = term * self.blocks + example // BLOCK
        order = np.lexsort((example, cell))
        self.example, self.weight = example[order], weight[order]
        self.starts = np.searchsorted(cell[order], np.arange(terms * self.blocks + 1))
        self.most = np.zeros(terms * self.blocks)
        np.maximum.at(self.most, cell, weight)
        self.most = self.most.reshape(terms, self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, number: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the largest cosines above zero and these, largest first; any of equal ones may be left out."""
        bounds = weights @ self.most[terms]
        found, scores, least = np.zeros(0, int), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or bounds[block] <= least + 1e-12:
                break
            own = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                cell = term * self.blocks + block
                a, b = self.starts[cell], self.starts[cell + 1]
                own[self.example[a:b] - block * BLOCK] += weight * self.weight[a:b]
            there = np.flatnonzero(own)
            found, scores = np.append(found, there + block * BLOCK), np.append(scores, own[there])
            best = np.lexsort((found, -np.round(scores, 12)))[:number]
            found, scores = found[best], scores[best]
            least = scores[-1] if len(scores) == number else 0.0
        return found, scores


class ToxicityModel:
    """The labelled examples, their index and the calibration of their votes."""

    def __init__(self, terms: list[str], rarity: np.ndarray, ids: np.ndarray, labels: np.ndarray,
                 words: np.ndarray, example: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
        """example, term, count: how often a term is in an example, both by number; ids, labels and words are by example."""
        self.number_of, self.rarity = {t: i for i, t in enumerate(terms)}, rarity
        self.met: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        weight = (1 + np.log(count)) * rarity[term]
        # Examples with the same heaviest term are neighbours in the index, so blocks differ in what they can hold.
        heaviest = np.full(len(ids), len(terms))
        rising = np.argsort(weight, kind="stable")
        heaviest[example[rising]] = term[rising]
        order = np.argsort(heaviest, kind="stable")
        self.ids, self.labels, words = ids[order], labels[order], words[order]
        example, labels = np.argsort(order)[example], self.labels
        length = np.sqrt(np.bincount(example, np.square(weight), minlength=len(ids)))
        self.index = BlockMaxIndex(example, term, weight / length[example], len(ids), len(terms))
        self.base = (labels.sum() + 1) / (len(labels) + 2)
        order = np.argsort(example, kind="stable")
        rows = np.split(order, np.cumsum(np.bincount(example, minlength=len(ids)))[:-1])
        found = [self.evidence(*self.neighbours(term[r], count[r], leave=i), count[r].sum(), words[i])
                 for i, r in enumerate(rows)]
        self.scale = Classifier(np.array(found), labels, penalty=1e-5, steps=3000)
        self.met.clear()

    def neighbours(self, terms: np.ndarray, counts: np.ndarray, leave: int = -1) -> tuple[np.ndarray, np.ndarray]:
        if not len(terms):
            return np.zeros(0, int), np.zeros(0)
        order = np.argsort(terms)
        terms, counts = terms[order], counts[order]
        key = terms.tobytes() + counts.tobytes()
        if key not in self.met:
            if len(self.met) >= REMEMBERED:
                self.met.clear()
            weights = (1 + np.log(counts)) * self.rarity[terms]
            self.met[key] = self.index.nearest(terms, weights / np.sqrt(np.square(weights).sum()), NEAREST + 1)
        found, scores = self.met[key]
        others = found != leave
        return found[others][:NEAREST], scores[others][:NEAREST]

    def evidence(self, found: np.ndarray, scores: np.ndarray, telling: float, words: int) -> list[float]:
        """Log-odds of the votes, each worth its similarity, all similarity, telling terms and length."""
        share = (scores @ self.labels[found] + self.base) / (scores.sum() + 1)
        return [np.log(share / (1 - share)), np.log1p(scores.sum()), np.log1p(telling), np.log(50 + words)]

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """The probability that a text is toxic, and the toxic examples nearest to it."""
        number_of = self.number_of
        terms = list(text_terms(text))
        counts = Counter(number_of[t] for t in terms if t in number_of)
        found, scores = self.neighbours(np.fromiter(counts, int, len(counts)),
                                        np.fromiter(counts.values(), float, len(counts)))
        evidence = self.evidence(found, scores, sum(counts.values()), len(terms))
        chance = sigmoid(self.scale.margins(np.array([evidence])))[0]
        return float(chance), [int(i) for i in self.ids[found[self.labels[found] == 1][:3]]]


def telling_terms(counts: DataFrame, toxic: int, others: int) -> list[str]:
    """Terms far more frequent in toxic examples than in others; counts: example, label, term."""
    both = counts.groupBy("term").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    a, b, total = F.col("a"), F.col("b"), toxic + others
    lift = (a / toxic) / ((b + 0.5) / others)
    chi_square = total * F.pow(a * (others - b) - b * (toxic - a), 2) / ((a + b) * (total - a - b) * toxic * others)
    rows = (both.where((a >= 3) & (a + b < total)).where((lift >= LIFT) & (chi_square >= CHI_SQUARE))
            .orderBy(chi_square.desc(), "term").limit(MAX_TERMS).collect())
    return [r.term for r in rows]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from a bounded sample of the labelled documents, chosen by a hash of the id.

    docs: doc_id, text; labels: doc_id, toxic (1 or 0). None if the sample lacks
    a class or no term tells them apart.
    """
    given = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id")).limit(EXAMPLES))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, y, text in zip(batch["doc_id"], batch["label"], batch["text"]):
                found = Counter(text_terms(text))
                found[""] = found.total()  # the length, also of an example without words
                yield pd.DataFrame({"doc_id": i, "label": y, "term": list(found), "count": list(found.values())})

    counts = stored(docs.select("doc_id", "text").join(F.broadcast(given), "doc_id").select("doc_id", "label", "text")
                    .mapInPandas(counted, "doc_id long, label double, term string, count long")
                    .groupBy("doc_id", "label", "term").agg(F.max("count").alias("count")), "example-terms")
    examples = counts.where("term = ''").select("doc_id", "label", "count").toPandas().sort_values("doc_id")
    toxic = int(examples["label"].sum())
    terms = telling_terms(counts.where("term != ''"), toxic, len(examples) - toxic) if 0 < toxic < len(examples) else []
    if not terms:
        return None
    number_of = {t: i for i, t in enumerate(terms)}

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                held[list({number_of[t] for t in text_terms(text) if t in number_of})] += 1
            total += len(batch)
        yield pd.DataFrame({"term": np.append(np.arange(len(terms)), -1), "held": np.append(held, total)})

    held = (docs.select("text").mapInPandas(frequencies, "term int, held long")
            .groupBy("term").agg(F.sum("held").alias("held")).toPandas().set_index("term")["held"])
    rarity = np.log(1 + held[-1] / np.maximum(1, held.reindex(range(len(terms))).to_numpy(float)))
    chosen = docs.sparkSession.createDataFrame([(t, i) for t, i in number_of.items()], "term string, number int")
    postings = counts.join(F.broadcast(chosen), "term").select("doc_id", "number", "count").toPandas()
    place = np.searchsorted(examples["doc_id"].to_numpy(), postings["doc_id"].to_numpy())
    return ToxicityModel(terms, rarity, examples["doc_id"].to_numpy(), examples["label"].to_numpy(float),
                         examples["count"].to_numpy(), place, postings["number"].to_numpy(np.int64), postings["count"].to_numpy(float))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity``, the probability that the text is toxic, and ``evidence``, ids of the nearest toxic examples.

    Only texts are scored, whole; null and empty ones get the rate of examples
    without telling terms. Repeated rows score alike. If the labels can't teach
    anything, every row scores 0 without evidence.
    """
    model = fit_toxicity(docs, labels)
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0)).withColumn("evidence", F.array().cast("array<long>"))

    @F.pandas_udf("toxicity double, evidence array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["toxicity", "evidence"])

    return (docs.withColumn("_scored", score("text")).withColumn("toxicity", F.col("_scored.toxicity"))
            .withColumn("evidence", F.col("_scored.evidence")).drop("_scored"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder; a third of the labels, by checksum of the id, is held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "evidence")
