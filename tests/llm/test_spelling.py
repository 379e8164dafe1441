"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from ferrolens.llm import spelling
from tests.llm.texts import documents


def one_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts if text
                     for run in re.findall("[A-Za-zÀ-ÿ]+", text))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        if others:
            top = min(others, key=lambda v: (-words[v], v))
            if words[top] >= 10 * words[word]:
                form[word] = top

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def variants(spark, texts):
    return sorted(map(tuple, spelling.spelling_variants(documents(spark, [(1, t, "en", "a") for t in texts])).collect()))


def test_words_near_each_other_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 50)
    monkeypatch.setattr(spelling, "PATH_LETTERS", 40)
    random.seed(11)
    # Made-up words with few letters, so that many are near, share starts and ends, or repeat letters.
    words = ["".join(random.choices("aabÉé×", k=random.randint(6, 9))) for _ in range(500)]
    words += ["station", "stations", "statiom", "stationss", "Station", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa"]
    texts = [" ".join(random.choices(words, k=400)) for _ in range(12)]
    texts += ["stationss " * 2 + "stations, " * 25 + "station; " * 300 + "Statiom " * 3, "aaaaaaaa " * 200, None, "", "1 - 2"]
    assert variants(spark, texts) == brute_force(texts)


def test_chains_of_forms_are_followed_to_the_last(spark):
    texts = ["abcdefghijk " * 2 + "abcdefghij " * 20 + "abcdefghi " * 200 + "abcdefgh " * 2000 + "abcdefg " * 20000]
    found = variants(spark, texts)
    assert found == brute_force(texts)
    assert {row[2] for row in found} == {"abcdefg"}


def test_very_long_words_and_no_words(spark):
    long = "ab" * 20_000
    assert variants(spark, [long, long, long + "a " + long + "a"]) == [
        (long, None, long, 2, 1, None), (long + "a", None, long + "a", 2, 1, None)]
    assert variants(spark, [None, "", "short words"]) == []
    assert variants(spark, []) == []
