"""Byte-pair token ids of whole texts, and the texts of token ids.

For vocabularies that drop white space and mark the end of a word. Texts longer
than ``PIECE_CHARS`` are cut in halves, and those again, wherever the cuts fall.
The pieces are encoded in parallel, then neighbours are joined up the tree: a
window of text around the cut is encoded anew, and grows until it holds a token
of the left piece and one of the right exactly. Whether a sequence of tokens is
the encoding of its text depends on neighbouring tokens alone, so the joined ids
are those of the uncut text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferrolens.llm.tables import BATCH_ROWS, read_table

PIECE_CHARS = 16384
WINDOW_CHARS = 48
REMEMBERED_WORDS = 100_000
WORD_END = "</w>"
VOCABULARY = "word_bpe_49k.json"
#: str.split() takes these for white space, the vocabulary doesn't.
CONTROLS = re.compile("[\x1c-\x1f]")
#: Marks at the end of a word.
LAST_MARKS = re.compile(r"(?<=[0-9a-z])[!-/:-@\[-`{-~]+(?=\s|\Z)")
WHITE_SPACE = re.compile("[^\\S\x1c-\x1f]+")


def halves(start: int, end: int, longest: int) -> list[tuple[int, int]]:
    """The leaves of a tree of halves, each ``longest`` at most."""
    if end - start <= longest:
        return [(start, end)]
    middle = (start + end) // 2
    return halves(start, middle, longest) + halves(middle, end, longest)


class TextEncoder:
    """Exact ids of texts; the ids of words met before are kept at hand."""

    def __init__(self, definition: str, piece_chars: int = PIECE_CHARS, window_chars: int = WINDOW_CHARS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
        self.piece_chars, self.window_chars = piece_chars, window_chars
        self.parts = parts = json.loads(definition)
        no_words = {"type": "BPE", "vocab": {}, "merges": []}
        self.normalizer = Tokenizer.from_str(json.dumps(parts | {"model": no_words, "added_tokens": []})).normalizer
        self.special = {t["content"]: np.array([t["id"]], "<u4") for t in parts["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        #: Ids of words met lately, and of those met before these; each holds up to REMEMBERED_WORDS.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @cached_property
    def marks_apart(self) -> bool:
        """Whether the vocabulary parts words from the marks behind them, so that a blank between changes nothing."""
        together, apart = (self.normal_text.encode(f"a{blank}.) 1{blank}?'", add_special_tokens=False).ids for blank in ("", " "))
        return together == apart

    @cached_property
    def normal_text(self) -> Tokenizer:
        """The vocabulary for normalised text without special tokens."""
        return Tokenizer.from_str(json.dumps(self.parts | {"normalizer": None, "added_tokens": []}))

    def normalised(self, text: str) -> str:
        """The text as the vocabulary sees it, except that runs of white space may stay."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.normalizer.normalize_str(text)
        return text.lower()  # all that normalising does in this range

    def sections(self, text: str) -> list[str]:
        """Normalised stretches of text, with the special tokens between them at odd places."""
        if not self.special:
            return [self.normalised(text)]
        return [part if i % 2 else self.normalised(part) for i, part in enumerate(self.at_special.split(text))]

    def encode_piece(self, text: str) -> np.ndarray:
        """The ids of a normalised text without special tokens."""
        if self.marks_apart:
            text = LAST_MARKS.sub(r" \g<0>", text)  # so that a word is the same before a comma or a full stop
        words = list(filter(None, WHITE_SPACE.split(text))) if CONTROLS.search(text) else text.split()
        try:
            return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
        except KeyError:
            new = {w for w in words if w not in self.known}
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.older, self.known, new = self.known, {}, set(words)
        again = {word: self.older[word] for word in new if word in self.older}
        self.known.update(again)
        new -= again.keys()
        found = self.normal_text.encode_batch_fast(batch := list(new), add_special_tokens=False)
        self.known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(batch, found))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")

    def placed(self, text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int, int] | None]]:
        """The ids of a stretch, and each token with its place; None for tokens that are a part of a character."""
        found = self.normal_text.encode(text[start:end], add_special_tokens=False)
        whole = (len(t.removesuffix(WORD_END)) == len(text[start + a:start + b].encode())
                 for t, (a, b) in zip(found.tokens, found.offsets))
        return found.ids, [(start + a, start + b, i) if w else None
                           for i, (a, b), w in zip(found.ids, found.offsets, whole)]

    def join(self, text: str, start: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of text[start:end] from those of its parts before and after ``cut``."""
        width = self.window_chars
        while True:
            a, b = max(start, cut - width), min(end, cut + width)
            ids, window = self.placed(text, a, b)
            first, kept = (0, 0) if a == start else self.last_shared(window, text, a, cut, left)
            last, rest = (len(ids), len(right)) if b == end else self.first_shared(window, text, cut, b, right)
            if first is not None and last is not None and first <= last:
                return np.concatenate([left[:kept], np.array(ids[first:last], "<u4"), right[rest:]])
            width *= 2

    def last_shared(self, window, text, start, cut, left):
        """The last token that the window and the left piece share: its number in each."""
        ids, tokens = self.placed(text, start, cut)
        at = {}
        for back in range(1, min(len(ids), len(left)) + 1):
            if ids[-back] != left[-back]:
                break
            at[tokens[-back]] = len(left) - back
        return next(((i, at[t]) for i, t in reversed(list(enumerate(window))) if t and t in at), (None, None))

    def first_shared(self, window, text, cut, end, right):
        """The first token that the window and the right piece share: its number in each."""
        ids, tokens = self.placed(text, cut, end)
        at = {}
        for i in range(min(len(ids), len(right))):
            if ids[i] != right[i]:
                break
            at[tokens[i]] = i
        return next(((i, at[t]) for i, t in enumerate(window) if t and t in at), (None, None))

    def join_tree(self, pieces: list[str], ids: list[np.ndarray]) -> np.ndarray:
        """Join neighbouring pieces two by two until one is left."""
        text, ends = "".join(pieces), np.cumsum([0] + [len(p) for p in pieces]).tolist()
        while len(ids) > 1:
            pairs = range(0, len(ids) - 1, 2)
            joined = [self.join(text, ends[i], ends[i + 1], ends[i + 2], ids[i], ids[i + 1]) for i in pairs]
            ids, ends = joined + ids[2 * len(joined):], ends[::2] + ends[-1:] * (len(ids) % 2)
        return ids[0]

    def encode(self, text: str) -> np.ndarray:
        """The ids of any text, in one process."""
        found = []
        for i, section in enumerate(self.sections(text)):
            if i % 2:
                found.append(self.special[section])
            else:
                pieces = [section[a:b] for a, b in halves(0, len(section), self.piece_chars)]
                found.append(self.join_tree(pieces, [self.encode_piece(p) for p in pieces]))
        return np.concatenate(found)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, piece_chars: int) -> TextEncoder:
    """One encoder for all tasks of a process, which so share the words met before."""
    return TextEncoder(definition, piece_chars)


def in_batches(values: pd.Series, result: Callable) -> Iterator[pd.Series]:
    """The results of a batch in smaller batches, so that few are held at once."""
    for start in range(0, len(values), BATCH_ROWS):
        yield pd.Series([result(v) for v in values[start:start + BATCH_ROWS]], dtype=object)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text",
                 piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Replace the text by ``token_ids``: its ids as little-endian unsigned 32-bit integers.

    Rows stay one for one, repeated rows too. Null and empty texts have no ids.
    Special tokens written out in a text become those tokens, none are added.
    vocabulary: a tokenizer file that the driver can read. Pieces of long texts
    are dealt over all tasks and meet again by row; other texts are not moved.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "token_ids")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("others"), text.alias("text"))

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(definition.value, piece_chars)
        for texts in batches:
            yield from in_batches(texts, lambda text: encoder.encode(text).tobytes())

    @F.pandas_udf("array<struct<section:int,text:string>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(definition.value, piece_chars)
        for texts in batches:
            yield from in_batches(texts, lambda text: [
                {"section": i, "text": s[a:b]} for i, s in enumerate(encoder.sections(text))
                for a, b in ([(0, len(s))] if i % 2 else halves(0, len(s), piece_chars))])

    @F.pandas_udf("binary")
    def encoded_pieces(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        encoder = shared_encoder(definition.value, piece_chars)
        for sections, texts in batches:
            yield from in_batches(pd.Series(list(zip(sections, texts)), dtype=object), lambda piece: (
                encoder.special[piece[1]] if piece[0] % 2 else encoder.encode_piece(piece[1])).tobytes())

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(definition.value, piece_chars)
        for documents in batches:
            yield from in_batches(documents, lambda parts: join_sections(encoder, parts))

    # Spark repeats deterministic functions for each use of their result.
    encoded, joined = encoded.asNondeterministic(), joined.asNondeterministic()
    short = rows.where(F.length("text") <= piece_chars).select("others", encoded("text").alias("token_ids"))
    long = (rows.where(F.length("text") > piece_chars)
            .withColumn("row", F.monotonically_increasing_id())
            .select("row", "others", F.posexplode(pieces("text")))
            .repartition("row", "pos")
            .withColumn("ids", encoded_pieces("col.section", "col.text"))
            .groupBy("row").agg(F.first("others").alias("others"), F.sort_array(F.collect_list(
                F.struct("pos", "col.section", "col.text", "ids"))).alias("parts"))
            .select("others", joined("parts").alias("token_ids")))
    return short.union(long).select("others.*", "token_ids").drop("_")


def join_sections(encoder: TextEncoder, parts: list[dict]) -> bytes:
    """The ids of a text from those of its pieces, in order."""
    sections: dict[int, list[dict]] = {}
    for part in parts:
        sections.setdefault(part["section"], []).append(part)
    return b"".join(encoder.join_tree([p["text"] for p in own], [np.frombuffer(p["ids"], "<u4") for p in own]).tobytes()
                    for own in sections.values())


def decode_ids(tokens: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the text that the vocabulary gives for the ids, special tokens included; null ids give null."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = tokens.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text_of = text_of_ids(definition.value)
        for ids in batches:
            yield from in_batches(ids, lambda i: None if i is None else text_of(np.frombuffer(i, "<u4")))

    return tokens.withColumn("decoded", decoded(F.col(ids_col)))


@lru_cache(maxsize=1)
def text_of_ids(definition: str) -> Callable[[np.ndarray], str]:
    """The vocabulary's way from ids to text; without a decoder it is the tokens with blanks between them."""
    parts = json.loads(definition)
    if parts.get("decoder") is not None:
        tokenizer = Tokenizer.from_str(definition)
        return lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    names = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
    name_of = np.full(max(names.values()) + 1, None, object)
    name_of[list(names.values())] = list(names)
    return lambda ids: " ".join(name_of[ids].tolist())


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; returns counts and digests of ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = default_vocabulary()
    return decode_ids(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
