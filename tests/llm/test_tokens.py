"""Token ids equal those of the tokenizer, wherever long texts are cut."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferrolens.llm import bpe
from tests.llm.texts import ODD, documents


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(bpe.default_vocabulary())
    found.no_truncation()
    found.no_padding()
    return found


def test_ids_and_decoded_texts_equal_the_tokenizers(spark, tokenizer):
    vocabulary = bpe.default_vocabulary()
    encoded = bpe.encode_texts(documents(spark), vocabulary, piece_chars=500)
    found = bpe.decode_ids(encoded, vocabulary).collect()
    expected = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in ODD]
    assert sorted(str((r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded)) for r in found) == \
        sorted(str((i, ids, tokenizer.decode(ids, skip_special_tokens=False))) for i, ids in expected)


def test_cuts_anywhere_leave_the_ids_as_they_are(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 30)
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        encoder = bpe.TextEncoder(file.read(), piece_chars=7, window_chars=2)
    random.seed(5)
    parts = ["the", "ing", "'", "'re", "!!", " ", "\n", "é", "é", "漢", "🙂", "12", "Un", "\x1d", "<|endoftext|>", "İ", ".", ",'", "s", ")", "_", "\x7f"]
    for _ in range(1500):
        text = "".join(random.choices(parts, k=random.randint(0, 30)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
