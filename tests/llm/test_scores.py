"""The trained scores are right on documents that they haven't learnt from."""

from __future__ import annotations

import random

import numpy as np

from ferrolens.llm import mixing, quality, toxicity
from ferrolens.llm.profiles import gram_profile
from tests.llm.texts import ODD, documents

LABELS = "doc_id long, quality int, toxic int"


def made_up_documents(number=600):
    """Sentences of plain words; a third are shouted junk, another third (overlapping) holds insults made up for the test."""
    random.seed(1)
    rows, labels = [], []
    for i in range(number):
        words = random.choices("river stone light garden window paper morning bread quiet letter".split(), k=60)
        bad, toxic = i % 3 == 0, i % 4 == 1
        if toxic:
            for place in random.sample(range(60), 6):
                words[place] = random.choice(["grubling", "snorkface", "mudwit"])
        text = " ".join(words)
        rows.append((1000 + i, text.upper().replace(" ", "!! ") if bad else text, "en", f"s{i % 5}"))
        labels.append((1000 + i, int(not bad), int(toxic)))
    return rows, labels


def test_quality_and_toxicity_of_held_out_documents(spark):
    rows, labels = made_up_documents()
    docs = documents(spark, rows + ODD)
    known = spark.createDataFrame([x for x in labels if x[0] % 2] + [(1, None, None), (None, 1, 1)], LABELS)
    truth = {i: (good, toxic) for i, good, toxic in labels if i % 2 == 0}
    scored = quality.score_quality(docs, known).collect()
    assert len(scored) == len(rows) + len(ODD) and all(0 <= r.quality_score <= 1 for r in scored)
    right = [(r.quality_score >= 0.5) == truth[r.doc_id][0] for r in scored if r.doc_id in truth]
    assert np.mean(right) > 0.97
    scored = toxicity.score_toxicity(docs, known).collect()
    assert len(scored) == len(rows) + len(ODD) and all(0 <= r.toxicity <= 1 for r in scored)
    right = [(r.toxicity >= 0.7) == truth[r.doc_id][1] for r in scored if r.doc_id in truth]
    assert np.mean(right) > 0.97
    assert all(r.evidence for r in scored if r.toxicity >= 0.7)


def test_without_labels_documents_are_good_and_not_toxic(spark):
    none = spark.createDataFrame([], LABELS)
    assert {r.quality_score for r in quality.score_quality(documents(spark), none).collect()} == {1.0}
    assert {r.toxicity for r in toxicity.score_toxicity(documents(spark), none).collect()} == {0.0}


def test_the_index_finds_the_nearest_examples():
    random = np.random.default_rng(2)
    weights = random.random((500, 30)) * (random.random((500, 30)) < 0.1)
    weights[7] = weights[3]
    weights /= np.maximum(1e-9, np.linalg.norm(weights, axis=1, keepdims=True))
    example, term = np.nonzero(weights)
    index = toxicity.BlockMaxIndex(example, term, weights[example, term], 500, 30)
    for query in (*weights[:40], random.random(30)):
        terms = np.flatnonzero(query)
        scores = weights @ query
        best = np.sort(scores[scores > 0])[::-1][:25]
        found, cosines = index.nearest(terms, query[terms])
        assert len(set(found)) == len(best) and np.allclose(cosines, best) and np.allclose(cosines, scores[found])


def test_raked_weights_meet_all_targets(spark):
    cells = spark.createDataFrame([("a", "en", 900), ("a", "fr", 50), ("b", "en", 40), (None, "fr", 10), ("b", "fr", 5)],
                                  "source string, lang string, tokens long")
    targets = {d: mixing.flattened_targets(cells, d) for d in ("source", "lang")}
    raked = mixing.rake(cells, targets)
    for dimension, target in targets.items():
        sums = {r[0]: r[1] for r in raked.groupBy(dimension).agg({"weight": "sum"}).collect()}
        assert all(abs(sums[r[0]] - r.target) < 2e-3 for r in target.collect())
    chances = mixing.probabilities(raked, 0.5).collect()
    assert all(0 < r.probability <= 1 for r in chances)
    assert abs(sum(r.probability * r.tokens for r in chances) / 1005 - 0.5) < 1e-6


def test_each_step_of_raking_joins_only_its_own_sums(spark, monkeypatch):
    joins, store = [], mixing.stored

    def counted(df, label):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return store(df, label)

    cells = spark.createDataFrame([("a", "en", 900), ("a", "fr", 50), ("b", "en", 40)], "source string, lang string, tokens long")
    targets = {d: mixing.flattened_targets(cells, d) for d in ("source", "lang")}
    monkeypatch.setattr(mixing, "stored", counted)
    mixing.rake(cells, targets)
    assert joins[0] == len(targets) and set(joins[1:]) == {1}


def test_mixing_keeps_every_row_and_samples_half_of_the_tokens(spark):
    rows, _ = made_up_documents()
    found = mixing.mix(documents(spark, rows + ODD[:5])).collect()
    assert len(found) == len(rows) + 5
    tokens = sum(r.tokens for r in found)
    assert abs(sum(r.tokens for r in found if r.sampled) / tokens - 0.5) < 0.1
    assert mixing.mix(documents(spark, [])).collect() == []


def test_many_languages_and_columns_of_any_name(spark):
    rows = [(i, t, "en" if i % 2 else f"rare {i}", s) for i, t, _, s in made_up_documents(300)[0]]
    names = ["_lang", "_source", "_topic", "profile", "mark", "doc", "counted"]
    docs = documents(spark, rows)
    found = mixing.mix(docs.select("*", *(docs.doc_id.alias(name) for name in names)))
    assert all(row[name] == row.doc_id for row in found.collect() for name in names)
    assert set(mixing.language_means(mixing.profiled(docs, ["doc_id"]))) == {None, "en"}


def test_topics_are_means_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STARTING_SAMPLE", 12)
    rows = [(i, text, f"l{i % 40}", source) for i, text, _, source in made_up_documents(200)[0]]
    means, centres = mixing.learn_topics(mixing.profiled(documents(spark, rows), ["doc_id"]), 3)
    profiles = np.vstack([gram_profile(r[1]) for r in rows])
    langs = np.array([r[2] for r in rows])
    assert set(means) == {None, *langs}
    assert all(np.allclose(means[g], profiles[langs == g].mean(0), atol=1e-6) for g in set(langs))
    left = profiles - np.vstack([means[g] for g in langs])
    nearest = mixing.nearest_centres(left, centres)
    assert all(np.linalg.norm(left[nearest == k].mean(0) - centres[k]) < 0.01 for k in set(nearest))
