"""Aligned tokens against both tokenizers and a search through all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ferrolens.llm import alignment
from tests.llm.texts import ODD, documents

# Made-up texts that the vocabularies cut differently, or don't give back.
TEXTS = [None, "", " ", "a▁b", "\x00", "<|endoftext|> <s>", "naïve   façade\n\n\tx", "漢字かな🙂🙃", "don't  12345", "ﬁ    é",
         "unhappiness unhappily", "a" * 500, " lead and trail ", "The quick brown fox. " * 40]


@pytest.fixture(scope="module")
def expected():
    """For each text the ids of both tokenizers, groups and overlapping tokens, by comparing all of them."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_VOCABULARY))
    byte_of = first_bytes()

    def spans(tokens):
        ends, found = 0, []
        for i, token in tokens:
            found.append((ends, ends := ends + len(token), i))
        return found

    def align(text):
        if not text:
            return [], [], [], []
        found = first.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in token)) for i, token in zip(found.ids, found.tokens)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            return [], [], [], []
        a, b = spans(a), spans(b)
        groups, start = [], 0
        for end in sorted({x[1] for x in a} & {x[1] for x in b}):
            groups.append("|".join(",".join(str(i) for _, e, i in side if start < e <= end) for side in (a, b)))
            start = end
        return a, b, groups, [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]

    return align


def first_bytes():
    """The byte that each character of the byte vocabulary stands for."""
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    rest = iter(range(0x100, 0x200))
    return {chr(b) if b in plain else chr(next(rest)): b for b in range(256)}


def test_counts_groups_and_links_equal_those_of_all_token_pairs(spark, data_root, expected, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("n_chars < 1500").select("doc_id", "text").collect()
    texts = dict(enumerate([*(row.text for row in rows), *TEXTS, *TEXTS]))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {i: expected(text) for i, text in texts.items()}
    counts, highest = Counter(), Counter()
    for _, _, _, links in found.values():
        counts.update(links)
    for (_, second), n in counts.items():
        highest[second] = max(highest[second], n)
    table = {row.doc_id: tuple(row) for row in alignment.document_alignment(spark, scratch).collect()}
    assert table == {i: (i, len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
                         sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                     for i, (a, b, groups, links) in found.items()}


def test_odd_texts_and_columns(spark, expected, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_CHARS", 100)
    monkeypatch.setattr(alignment, "RUN_CHARS", 600)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]
    docs = spark.createDataFrame([(i, t, 7, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_links int, second string")
    for row in alignment.align_tokens(docs, *files).collect():
        a, b, groups, links = expected(TEXTS[row.doc_id])
        assert (row.n_first, row.n_second, row.n_groups, row.n_links, row.groups, row.second) == (
            len(a), len(b), len(groups), len(links), ";".join(groups), "kept")
        assert {p.pair: p.links for p in row.pairs} == {i * alignment.PAIR + j: n for (i, j), n in Counter(links).items()}
    assert alignment.align_tokens(documents(spark), *files).count() == len(ODD)
    assert alignment.align_tokens(docs.limit(0), *files).collect() == []
