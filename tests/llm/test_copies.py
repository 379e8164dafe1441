"""Exact copies and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash

from ferrolens.llm import exact_dedup, simhash
from ferrolens.llm.components import connected_components
from tests.llm.texts import ODD, documents


def test_copies_match_a_plain_grouping(spark):
    found = exact_dedup.find_copies(documents(spark), capacity=2).collect()
    groups: dict[str, list] = {}
    for i, text, *_ in ODD:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i is None, i))
    expected = []
    for i, text, *_ in ODD:
        plain = re.sub("[\x20\x09-\x0d]", "", text or "")
        keep = min(groups[plain])[2]
        expected.append((i, keep, len(groups[plain]), i == keep, hashlib.sha256(plain.encode()).hexdigest()))
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)[:5]) for r in found)


def test_directory_splits_overfull_buckets_only(spark):
    keys = [(k << 61) + i for k, n in ((0, 40), (1, 1), (2, 1), (3, 1)) for i in range(n)]
    entries = spark.createDataFrame([(k if k < 2 ** 63 else k - 2 ** 64,) for k in keys], "key long")
    cells = exact_dedup.directory(entries, 45).collect()
    assert len({c.bucket for c in cells}) == 1
    entries = spark.createDataFrame([(i << 58,) for i in range(32)], "key long")
    cells = exact_dedup.directory(entries, 4).collect()
    assert len({c.bucket for c in cells}) == 8


def test_no_documents_have_no_copies(spark):
    assert exact_dedup.find_copies(documents(spark, [])).collect() == []
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark):
    random.seed(3)
    rows = list(ODD)
    for i in range(100, 160, 3):  # texts with one and with many words changed
        words = random.choices(["ba", "Ce", "di", "fo", "gu"], k=300)
        rows += [(i, " ".join(words), "en", "a"), (i + 1, " ".join(words[:-1] + ["x"]), "en", "a"),
                 (i + 2, " ".join(words[:150]), "en", "a")]
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = [plain_fingerprint(r[1]) for r in rows]
    assert sorted((str(r[0]), f"{p:016x}") for r, p in zip(rows, prints)) == \
        sorted((str(r.doc_id), r.fingerprint) for r in found)
    lowest = {p: min((r[0] for r, q in zip(rows, prints) if q == p and r[0] is not None), default=2 ** 63) for p in prints}
    while True:
        lower = {p: min(lowest[q] for q in lowest if (p ^ q).bit_count() <= 2) for p in lowest}
        if lower == lowest:
            break
        lowest = lower
    assert {r.fingerprint: r.component_id for r in found} == {
        f"{p:016x}": None if c == 2 ** 63 else c for p, c in lowest.items()}


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (None, 3), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(links, "a", "b").collect()))
    assert all(found[i] == 0 for i in range(1, 201)) and found[501] == 500
