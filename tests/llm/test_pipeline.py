"""The whole way from documents to token ids."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline
from ferrolens.session import checkpoint_root
from tests.llm.test_scores import LABELS, made_up_documents
from tests.llm.texts import ODD, documents


def test_stages_keep_their_columns_and_drop_what_they_decide(spark, scratch):
    rows, labels = made_up_documents(300)
    copies = [(5000 + i, text + " ", lang, source) for i, (_, text, lang, source) in enumerate(rows[1:40:3])]
    docs = documents(spark, rows + copies + ODD)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{scratch}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        kept[name] = {r.doc_id for r in docs.collect()}
        assert name == "byte-pair encoding" or docs.columns == before.columns
    good = {i for i, quality, _ in labels if quality}
    assert len(kept["quality classifier"] & good) > 0.97 * len(good)
    assert len(kept["quality classifier"] & {i for i, quality, _ in labels if not quality}) < 10
    assert not kept["exact dedup"] & {i for i, *_ in rows[1:40:3]}  # the longer copy stays
    assert 0 < len(kept["mixing to target weights"]) < len(kept["simhash near-dedup"])
    assert kept["byte-pair encoding"] == kept["mixing to target weights"]
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()


def test_repeated_rows_and_rows_without_an_id_are_copies_too(spark, scratch):
    # Made-up documents for the test.
    rows = [(8, "a b c d", "en", "a")] * 3 + [(5, "a b c d", "en", "a")] * 2 + [(None, "a b c d", "en", "a")]
    rows += [(None, "e f g h", "en", "a")] * 3 + [(7, "i j k l", "en", "a")] * 2
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, documents(spark, rows).repartition(4), scratch).collect()
        assert sorted((r.text, r.doc_id) for r in kept) == [("a b c d", 5), ("e f g h", None), ("i j k l", 7)]


def test_stages_write_few_copies_of_the_texts(spark, scratch):
    random.seed(5)
    # Made-up documents for the test, of random digits.
    rows = [(i, " ".join(random.randbytes(8).hex() for _ in range(2000)), "en", "a") for i in range(120)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")

    def size(folder):
        return sum(p.stat().st_size for p in Path(folder).rglob("*.parquet") if p.is_file())

    shared = checkpoint_root(spark).removeprefix("file:")
    before = size(shared)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.sample_to_targets):
        assert stage(spark, docs, scratch).count()
    assert size(shared) - before < 2.5 * size(f"{scratch}/documents.parquet")
