"""Archives give back what was written, and filters are applied to headers."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from ferrolens.llm import warc

PAGE = "<p>é</p>" * 300


def archived(spark, scratch):
    rows = [(1, "http://a/1", PAGE), (2, "http://a/\n2", PAGE), (3, None, PAGE), (4, "http://a/4", "<p>"), (5, "http://a/5", "<p>"),
            (6, "http://a/6", None), (6, "http://a/6", None), (None, "http://a/7", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.archive_pages(pages, f"{scratch}/archive")
    return spark.read.format("warc").load(f"{scratch}/archive")


def test_equal_pages_are_stored_once(spark, scratch):
    records = {(r.record_id, r.target_uri): r for r in archived(spark, scratch).where("record_type != 'warcinfo'").collect()}
    assert len(records) == 7  # page 6 twice
    kinds = {i[9:]: (r.record_type, r.refers_to, r.payload_bytes) for (i, _), r in records.items()}
    size = len(PAGE.encode())
    assert kinds == {"1": ("revisit", "urn:page:3", size), "2": ("revisit", "urn:page:3", size), "3": ("response", None, size),
                     "4": ("response", None, 3), "5": ("response", None, 3), "6": ("response", None, 0),
                     "": ("revisit", "urn:page:3", size)}
    assert records["urn:page:3", None].payload.decode() == PAGE and ("urn:page:2", "http://a/\n2") in records


def test_filters_reach_the_headers(spark, scratch):
    chosen = archived(spark, scratch).where((F.col("record_type") == "response") & (F.col("target_uri") == "http://a/4"))
    assert [r.record_id for r in chosen.collect()] == ["urn:page:4"]
    reader = warc.WarcReader(f"{scratch}/archive", payloads=True)
    size = EqualTo(("payload_bytes",), 3)
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), size])) == [size]
    rows = [r for p in reader.partitions() for batch in reader.read(p) for r in batch.to_pylist()]
    assert {r["record_type"] for r in rows} == {"revisit"}


def test_archives_of_others_can_be_read(spark, scratch):
    folder = os.path.join(scratch, "others")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.warc.gz"), "wb") as file:
        for i in range(3):
            body = b"x" * (10 ** 6 * i)
            file.write(gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n"
                                     % (i, len(body)) + body + b"\r\n\r\n"))
    warc.use_archives(spark)
    records = spark.read.format("warc").load(folder).collect()
    assert [(r.record_id, r.payload_bytes, len(r.payload)) for r in records] == [("urn:0", 0, 0), ("urn:1", 10 ** 6, 10 ** 6),
                                                                              ("urn:2", 2 * 10 ** 6, 2 * 10 ** 6)]


def plain_record(number, body, length=None):
    return (b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n"
            % (number, len(body) if length is None else length)) + body + b"\r\n\r\n"


def read_file(folder, name, data, wanted=None, payloads=True):
    """The records of an archive with these bytes, read without Spark."""
    path = os.path.join(folder, name)
    with open(path, "wb") as file:
        file.write(data)
    reader = warc.WarcReader(folder, payloads)
    if wanted:
        assert list(reader.pushFilters([EqualTo(("record_id",), wanted)])) == []
    return [r for p in reader.partitions() if p.value == path for batch in reader.read(p) for r in batch.to_pylist()]


def test_plain_archives_and_members_of_several_records(scratch):
    bodies = [b"a" * 5000, b"", b"WARC/1.0\r\n\r\nwithin", b"b" * 3_000_000, b"\r\n\r\n"]
    records = [plain_record(i, body) for i, body in enumerate(bodies)]
    for name, data in (("a.warc", b"".join(records)), ("b.warc.gz", gzip.compress(b"".join(records))),
                       ("c.warc.gz", gzip.compress(b"".join(records[:2])) + gzip.compress(b"".join(records[2:])))):
        assert [r["payload"] for r in read_file(scratch, name, data)] == bodies
        assert [r["payload"] for r in read_file(scratch, name, data, "urn:4")] == bodies[4:]
        assert [r["payload_bytes"] for r in read_file(scratch, name, data, payloads=False)] == [len(b) for b in bodies]
    assert read_file(scratch, "d.warc", b"") == []


def test_broken_archives_are_refused(scratch):
    short = plain_record(1, b"abc", 5000)
    for number, data in enumerate((short, b"no records at all", plain_record(1, b"abc")[:20])):
        with pytest.raises(ValueError, match="the archive"):
            read_file(scratch, f"{number}.warc", data)
        with pytest.raises(ValueError, match="the archive"):
            read_file(scratch, f"{number}.warc.gz", gzip.compress(data))
    with pytest.raises(ValueError, match="within a gzip member"):
        read_file(scratch, "cut.warc.gz", gzip.compress(plain_record(1, os.urandom(9000)))[:4000])


def test_payloads_of_many_pages_are_stored_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "HOT_SHARE", 4)
    rows = [(i, f"http://a/{i}", PAGE if i % 2 else f"{PAGE}{i // 10}") for i in range(40)]
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive")
    found = {r.record_id: r.refers_to for r in spark.read.format("warc").load(f"{scratch}/archive").collect()}
    last = {html: i for i, _, html in rows}
    assert all(found[f"urn:page:{i}"] == (None if last[h] == i else f"urn:page:{last[h]}") for i, _, h in rows)
