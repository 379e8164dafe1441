"""Groups of words that differ by one letter, with the common spelling of each.

Words are paths in two tries, one read forwards and one backwards, whose nodes are
numbered. Leaving out a letter cuts a word into a forward node and a backward node,
and so does any place between two letters. Words that are one replaced letter apart
leave the same two nodes when they skip it; a word with a letter more leaves, without
it, the nodes between which the shorter word is cut. So each pair of near words meets
at exactly one pair of numbers, and only as many words meet there as there are letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolens.llm.tables import stored

MIN_LETTERS = 7
MIN_OCCURRENCES = 2
#: A form is at least so many times as frequent as the word.
TIMES_AS_OFTEN = 10
#: Letters are Latin ones up to U+00FF; of upper-case letters only A to Z become lower-case.
WORDS = re.compile("[a-zÀ-ÿ]{%d,}" % MIN_LETTERS)
#: The first letters of a path are their own number, a byte each; words that share them are numbered in one task.
HEAD = 7
#: Tasks hand on their counts when they hold so many words, and paths when they have so many letters.
COUNTED_WORDS = 100_000
PATH_LETTERS = 1 << 18


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Frequent long words of whole texts with their occurrences ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(WORDS.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_arrays([list(counts), list(counts.values())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_OCCURRENCES))


def numbered_nodes(paths: DataFrame, name: str) -> DataFrame:
    """Add the trie nodes on each path, from the root to its end, by depth.

    paths: number and path. A node's number tells it from all others of its
    depth: the letters themselves near the root, below that the number of the
    first path in order that leads through the node.
    """
    def number_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, nodes = "", [0]
        for batch in batches:
            numbers, found, letters = [], [], 0
            for number, path in zip(batch["number"].to_pylist(), batch["path"].to_pylist()):
                shared = len(commonprefix([before, path]))
                if shared < HEAD:
                    head = path[:HEAD].encode("latin-1")
                    nodes, shared = [int.from_bytes(head[:i]) for i in range(len(head) + 1)], len(head)
                before, nodes = path, nodes[:shared + 1] + [number] * (len(path) - shared)
                numbers.append(number)
                found.append(nodes)
                letters += len(path)
                if letters > PATH_LETTERS:
                    yield pa.RecordBatch.from_arrays([numbers, found], ["number", name])
                    numbers, found, letters = [], [], 0
            if numbers:
                yield pa.RecordBatch.from_arrays([numbers, found], ["number", name])

    return (paths.repartition(F.substring("path", 1, HEAD)).sortWithinPartitions("path")
            .mapInArrow(number_nodes, f"number long, {name} array<long>"))


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has any: the number of near words and the most frequent of them.

    words: number (in the order of the words), word, its letters and n. Returns number,
    n_near, and best: a struct of n and the negative number of that word.
    """
    forwards = numbered_nodes(words.select("number", F.col("word").alias("path")), "starts")
    backwards = numbered_nodes(words.select("number", F.reverse("word").alias("path")), "ends")
    length = F.size("letters")

    def cut(before, after, skips, first):
        """The nodes on both sides of a cut; the backward node is found by the number of letters after it."""
        return F.struct(before.alias("before"), F.get("starts", before).alias("start"), after.alias("after"),
                        F.get("ends", after).alias("end"), skips.alias("skips"), first.alias("first"))

    # Of equal letters in a row only the first counts as the one too many, or a pair would meet several times.
    skipped = F.transform(F.sequence(F.lit(0), length - 1), lambda i: cut(
        i, length - i - 1, F.lit(True), (i == 0) | (F.get("letters", i) != F.get("letters", i - 1))))
    between = F.transform(F.sequence(F.lit(0), length), lambda i: cut(i, length - i, F.lit(False), F.lit(False)))
    met = (words.join(forwards, "number").join(backwards, "number")
           .select("number", "n", F.inline(F.concat(skipped, between)))
           .groupBy("before", "start", "after", "end")
           .agg(F.collect_list(F.struct("n", (-F.col("number")).alias("order"), "skips", "first")).alias("words"))
           .where(F.size("words") > 1))

    def near(word, other):
        return F.when(word.skips & other.skips, word.order != other.order).otherwise(
            (word.first & ~other.skips) | (other.first & ~word.skips))

    own = F.transform("words", lambda word: F.struct((-word.order).alias("number"), F.filter(
        "words", lambda other: near(word, other)).alias("near")))
    return (met.select(F.inline(own)).where(F.size("near") > 0)
            .select("number", F.size("near").alias("near"),
                    F.array_max(F.transform("near", lambda w: F.struct(w.n.alias("n"), w.order.alias("order")))).alias("best"))
            .groupBy("number").agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def last_forms(forms: DataFrame, most: int) -> DataFrame:
    """Follow each word's form to the last; forms: number, form. Every step at least halves the way left.

    most: the largest number of occurrences, which bounds the length of the way.
    """
    roots = stored(forms.select("number", F.col("form").alias("root")), "forms")
    steps = 0
    while most >= TIMES_AS_OFTEN:
        most, steps = most // TIMES_AS_OFTEN, steps + 1
    for _ in range(steps.bit_length()):
        farther = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(farther, "root", "left").select("number", F.coalesce("next", "root").alias("root")), "forms")
    return roots


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every word of at least 7 letters and 2 occurrences, with the spelling that it is a variant of.

    Two words are near if one letter inserted, deleted or replaced makes them
    equal. A word's ``form`` is the most frequent near word (ties: the first in
    code-point order) if it occurs at least ten times as often, else null;
    ``root`` is the last form of forms, or the word itself. Also returns the
    occurrences ``n``, the number of near words ``n_near`` and the form's
    occurrences ``form_n``. Null and empty texts have no words; other columns
    are ignored, and repeated rows count each time.
    """
    # The words' numbers follow their order, so that the smaller number wins a tie.
    words = stored(count_words(docs, text_col).orderBy("word").select(
        F.monotonically_increasing_id().alias("number"), "word", F.split("word", "").alias("letters"), "n"), "words")
    near = stored(near_words(words), "near-words")
    forms = (words.join(near, "number").where(F.col("best.n") >= TIMES_AS_OFTEN * F.col("n"))
             .select("number", (-F.col("best.order")).alias("form"), F.col("best.n").alias("form_n")))
    roots = last_forms(forms, words.agg(F.max("n")).first()[0] or 0)
    named = words.select(F.col("number").alias("form"), F.col("word").alias("form_word"))
    spelt = (forms.join(roots, "number").join(named, "form")
             .join(named.select(F.col("form").alias("root"), F.col("form_word").alias("root_word")), "root")
             .select("number", "form_word", "root_word", "form_n"))
    return (words.join(near.select("number", "n_near"), "number", "left").join(spelt, "number", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
