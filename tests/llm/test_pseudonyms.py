"""Pseudonyms keep their format and validity, and equal values stay equal."""

from __future__ import annotations

import re
import time

from ferrolens.llm import pseudonyms
from tests.llm.texts import ODD, documents

KEY = b"a key made up for the tests"


def test_permutations_hit_every_value_once_and_can_be_undone():
    for size in (1, 2, 7, 100, 1009):
        images = [pseudonyms.permuted(i, size, KEY, "kind") for i in range(size)]
        assert sorted(images) == list(range(size))
        assert [pseudonyms.permuted(i, size, KEY, "kind", back=True) for i in images] == list(range(size))


def test_valid_values_change_within_their_format():
    # Made-up personal data for the test.
    for value in ("4111 1111 1111 1111", "5500000000000004", "+1 (217) 555-7713", "GB82 WEST 1234 5698 7654 32",
                  "123-45-6789", "1980-02-28", "31/12/1999", "97.51.17.173", "jo.34@mail.example.com"):
        text, count = pseudonyms.with_pseudonyms(f"x {value}, {value}!", KEY)
        first, second = re.fullmatch("x (.*), (.*)!", text).groups()
        assert count == 2 and first == second != value
        assert pseudonyms.with_pseudonyms(first, KEY)[1] == 1  # the pseudonym is valid too


def test_other_numbers_stay():
    for text in ("4111111111111112", "1980-02-30", "999.1.1.1", "666-12-1234", "GB83 WEST 1234 5698 7654 32", "3.14", "a@b"):
        assert pseudonyms.with_pseudonyms(text, KEY) == (text, 0)


def test_a_phone_number_has_one_pseudonym_however_it_is_written():
    # Made-up numbers for the test.
    for same in (["+33612345678", "+33 612345678", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "+336-1234-5678"],
                 ["+1 (217) 555-7713", "+12175557713", "+1 217 555 7713"]):
        new = [pseudonyms.with_pseudonyms(text, KEY) for text in same]
        assert len({re.sub(r"\(0\)|\D", "", text) for text, _ in new}) == 1 and all(n == 1 for _, n in new)
        assert [re.sub("[1-9]", "0", text) for text, _ in new] == [re.sub("[1-9]", "0", text) for text in same]


def test_different_dates_never_get_one_pseudonym():
    written = [f"{a:02}/{b:02}/{year}" for year in (1900, 1901, 2003) for a in range(1, 32) for b in range(1, 32)]
    new = {text: pseudonyms.other_date(text, KEY) for text in written}
    changed = [text for text in new.values() if text]
    assert len(changed) > 1000 and len(set(changed)) == len(changed)
    assert new["07/15/1901"].split("/")[::-1] == [*new["15/07/1901"].split("/")[2:], *new["15/07/1901"].split("/")[:2]]


def test_very_long_addresses_and_runs_of_letters():
    for length in (64, 115, 5000):
        text, count = pseudonyms.with_pseudonyms("a" * length + "@mail.example.com", KEY)
        assert count == 1 and text.endswith("@mail.example.com") and not text.startswith("aa")
    start = time.perf_counter()
    text = "a" * 400_000 + " @ " + "b-" * 200_000 + "@c"
    assert pseudonyms.with_pseudonyms(text, KEY) == (text, 0)
    assert time.perf_counter() - start < 5


def test_columns_of_any_name_stay(spark):
    docs = documents(spark, [(1, "on 1980-02-28", "en", "a")])
    row, = pseudonyms.pseudonymise(docs.select("*", *(docs.doc_id.alias(c) for c in ("_new", "new", "own", "a.b"))), "key").collect()
    assert (row["_new"], row["new"], row["own"], row["a.b"], row["replaced"]) == (1, 1, 1, 1, 1)
    assert pseudonyms.pseudonymise(documents(spark, []), "key").collect() == []


def test_texts_without_personal_values_stay(spark):
    found = pseudonyms.pseudonymise(documents(spark), "key").collect()
    assert sorted(str((r.doc_id, r.text, 0)) for r in found) == sorted(str((i, t, 0)) for i, t, *_ in ODD)
