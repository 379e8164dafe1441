"""How the tokens of two vocabularies cover the same texts.

A byte-level vocabulary and a piece vocabulary cut each text at different bytes.
Where both cut, a group of tokens ends; where the bytes of two tokens overlap, the
tokens are linked. Each task works on Arrow columns: tokens of many texts are one
flat column, running sums of their bytes give their ends, and a join of both
columns on those ends gives cuts and links. Spark adds up the counts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolens.llm.tables import read_table, stored
from ferrolens.operators.joins import bounded_broadcast

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: The byte vocabulary joins characters within these stretches of a text only.
STRETCHES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that stand for themselves in the byte vocabulary; the others follow from U+0100 on, in order.
PRINTED = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
SPACE = "▁"
#: Texts are worked on in runs of about so many characters.
RUN_CHARS = 1 << 20
#: The ids of words met before are kept until the words have so many characters.
REMEMBERED_CHARS = 1 << 21
#: A link's pair of ids as one number: the first id times this, plus the second.
PAIR = 1 << 32
COLUMNS = "n_first long, n_second long, n_groups long, n_links long, groups string, pairs array<struct<pair:long,links:long>>"


class Vocabulary:
    """Token ids of texts, and the bytes and the decimal number of each id."""

    def __init__(self, token_bytes: list[bytes]) -> None:
        self.bytes = pa.array(token_bytes, pa.large_binary())
        self.lengths = pc.binary_length(self.bytes)
        self.numbers = pa.array(map(str, range(len(token_bytes))), pa.large_string())

    def whole(self, ids: pa.LargeListArray, texts: pa.Array) -> pa.Array:
        """Whether the bytes of a text's tokens are those of the text."""
        tokens = pa.LargeListArray.from_arrays(ids.offsets, self.bytes.take(ids.values))
        return pc.equal(pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())), texts)


class ByteVocabulary(Vocabulary):
    """A tokenizer file of byte-level pairs whose ids follow the order of its merges."""

    def __init__(self, definition: bytes) -> None:
        parts = json.loads(definition)
        ids, special = parts["model"]["vocab"], {t["content"] for t in parts["added_tokens"]}
        others = [b for b in range(256) if b not in PRINTED]
        byte_of = {chr(b): b for b in PRINTED} | {chr(0x100 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in special}
        names = [b""] * (max(ids.values()) + 1)
        for token, i in ranks.items():
            names[i] = token
        super().__init__(names)
        self.encoding = tiktoken.Encoding("bytes", pat_str=STRETCHES, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(" " + text), np.uint32)


class PieceVocabulary(Vocabulary):
    """A piece model with byte fallback that puts a space before the text."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = list(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        super().__init__([bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()
                          for i, piece in enumerate(pieces)])
        # If no piece has a space behind another character, words are encoded each on its own.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = re.compile(f"[ {SPACE}]+[^ {SPACE}]*" if apart else "(?s:.+)")
        self.space = self.model.piece_to_id(SPACE)  # a last space alone has no text to encode
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def ids(self, text: str) -> np.ndarray:
        words = self.words.findall(" " + text)
        new = [word for word in set(words) if word not in self.known]
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars, new = {}, 0, list(set(words))
        self.known_chars += sum(map(len, new))
        self.known.update((word, np.array(ids or [self.space], np.uint32).tobytes())
                          for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1)))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)


@lru_cache(maxsize=1)
def vocabularies(definition: bytes, model: bytes) -> tuple[ByteVocabulary, PieceVocabulary]:
    """Both vocabularies, made once for all tasks of a process."""
    return ByteVocabulary(definition), PieceVocabulary(model)


def token_lists(vocabulary: Vocabulary, texts: list[str]) -> pa.LargeListArray:
    found = [vocabulary.ids(text) for text in texts]
    offsets = np.cumsum([0, *map(len, found)])
    return pa.LargeListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int64))


def token_ends(vocabulary: Vocabulary, lists: pa.LargeListArray, name: str) -> pa.Table:
    """The flat tokens with their text, the byte of it where they end, their id and their place."""
    tokens, text = lists.values, pc.list_parent_indices(lists)
    total = np.cumsum(vocabulary.lengths.take(tokens).to_numpy())
    before = np.concatenate([[0], total])[lists.offsets.to_numpy()]  # running sums start anew with each text
    return pa.table({"text": text, "end": total - before[text.to_numpy()], name: tokens,
                     f"{name}_at": np.arange(1, len(tokens) + 1)})


def joined_numbers(vocabulary: Vocabulary, ids: pa.Array, cuts: np.ndarray) -> pa.Array:
    """The decimal ids between each two cuts, with commas."""
    groups = pa.LargeListArray.from_arrays(np.concatenate([[0], cuts]), vocabulary.numbers.take(ids))
    return pc.binary_join(groups, pa.scalar(",", pa.large_string()))


def align_run(texts: list[str | None], first: ByteVocabulary, second: PieceVocabulary) -> pa.StructArray:
    """The columns of ``COLUMNS`` for a few texts."""
    spaced = pa.array([(" " + t).encode() if t else b"" for t in texts], pa.large_binary())
    lists = [token_lists(v, [t or "" for t in texts]) for v in (first, second)]
    usable = pc.and_(pc.not_equal(spaced, pa.scalar(b"", pa.large_binary())),
                     pc.and_(*(v.whole(ids, spaced) for v, ids in zip((first, second), lists))))
    if not pc.all(usable).as_py():
        lists = [pa.LargeListArray.from_arrays(
            np.concatenate([[0], np.cumsum(pc.if_else(usable, pc.list_value_length(ids), 0))]),
            ids.filter(usable).flatten()) for ids in lists]
    number = len(texts)
    links = (token_ends(first, lists[0], "first")
             .join(token_ends(second, lists[1], "second"), ["text", "end"], join_type="full outer", use_threads=False)
             .sort_by([("text", "ascending"), ("end", "ascending")]).combine_chunks())
    both = links.filter(pc.and_(pc.is_valid(links["first"]), pc.is_valid(links["second"])))
    groups = pc.binary_join_element_wise(*(joined_numbers(v, ids.values, both[name].to_numpy()) for v, ids, name in (
        (first, lists[0], "first_at"), (second, lists[1], "second_at"))), pa.scalar("|", pa.large_string()))
    group_ends = np.searchsorted(both["text"].to_numpy(), np.arange(number + 1))
    # A link ends where either of its tokens does; the other token is the next one to end.
    first_id, second_id = (pc.fill_null_backward(links[c]).to_numpy() for c in ("first", "second"))
    counts = (pa.table({"text": links["text"], "pair": first_id * PAIR + second_id})
              .group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text").combine_chunks())
    pair_ends = np.searchsorted(counts["text"].to_numpy(), np.arange(number + 1))
    pairs = pa.StructArray.from_arrays([counts["pair"].combine_chunks(), counts["count_all"].combine_chunks()], ["pair", "links"])
    return pa.StructArray.from_arrays([
        *(pc.list_value_length(ids) for ids in lists), pa.array(np.diff(group_ends)),
        pa.array(np.bincount(links["text"].to_numpy(), minlength=number)),
        pc.binary_join(pa.LargeListArray.from_arrays(group_ends, groups), pa.scalar(";", pa.large_string())).cast(pa.string()),
        pa.ListArray.from_arrays(pair_ends.astype(np.int32), pairs)],
        ["n_first", "n_second", "n_groups", "n_links", "groups", "pairs"])


def runs(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in runs of bounded length."""
    run, length = [], 0
    for text in texts:
        run.append(text)
        length += len(text or "")
        if length >= RUN_CHARS:
            yield run
            run, length = [], 0
    if run:
        yield run


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, text_col: str = "text") -> DataFrame:
    """Tokens of both vocabularies over each text, in one row per document.

    The vocabularies are files that the driver can read: a byte-level tokenizer
    and a piece model. Both see the text with a space before it, and special
    tokens written out in it are plain text. Other columns stay, except for the
    text and those with the names that are added: n_first and n_second (tokens),
    n_groups, n_links, groups (ids between common cuts, ``1,2|3;4|5,6``), and
    pairs: each linked pair of ids, as first * 2^32 + second, with its links.

    Null and empty texts have no tokens, nor has a text that a vocabulary's
    tokens don't give back byte for byte. Repeated rows stay.
    """
    files = []
    for path in (byte_vocabulary, piece_vocabulary):
        with open(path, "rb") as file:
            files.append(file.read())
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(files))

    @F.arrow_udf(f"struct<{COLUMNS}>")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both = vocabularies(*shipped.value)
        for texts in batches:
            for run in runs(texts.to_pylist()):
                yield align_run(run, *both)

    added = [part.split()[0] for part in COLUMNS.split(", ")]
    others = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *added)))
    # Spark repeats deterministic functions for each use of their result.
    return (docs.select(others.alias("others"), aligned.asNondeterministic()(F.col(text_col).cast("string")).alias("aligned"))
            .select("others.*", "aligned.*").drop("_"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each pair of ids in all texts, and whether no first id has more with the same second."""
    counts = stored(aligned.select(F.explode("pairs").alias("linked")).groupBy("linked.pair")
                    .agg(F.sum("linked.links").alias("count")), "pair-counts").withColumn("second", F.col("pair") % PAIR)
    highest = counts.groupBy("second").agg(F.max("count").alias("highest"))
    return counts.join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, groups and links of every document of a folder, with what the links count in the whole corpus."""
    vocabulary_folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = stored(
        align_tokens(docs, *(os.path.join(vocabulary_folder, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)))
        .withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
        .withColumn("row", F.monotonically_increasing_id()).drop("groups"), "aligned")
    counts = bounded_broadcast(pair_counts(aligned))
    sums = (aligned.select("row", F.inline("pairs")).join(counts, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("links") * F.col("count")).alias("count_sum")))
    return aligned.join(sums, "row", "left").select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups_sha256")
