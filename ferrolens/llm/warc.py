"""Web archives (WARC) as a Spark data source, and archiving pages without their repetitions.

``read`` plans one partition for each archive file. It parses a record's headers
first; records that the pushed filters don't want are skipped without decoding
their payload, by the lengths that the writer leaves in each gzip member. Other
archives can be read too, plain or compressed.
"""

from __future__ import annotations

import base64
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from ferrolens.llm.tables import read_table, stored
from ferrolens.session import new_work_folder

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]
HEADER_OF = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
             "refers_to": "warc-refers-to"}
#: Smaller payloads are stored again each time.
LEAST_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
PACKED_BYTES = 1 << 14
#: Without payloads, so much of a page is decoded to find its HTTP headers.
HTTP_HEAD_BYTES = 1 << 16
#: Payloads with more than one in so many pages are matched without moving their pages to one task.
HOT_SHARE = 1000
BATCH_BYTES = 16 << 20
FIXED = struct.Struct("<4sIBBHccHII")


def member(data: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its own and the original length, so that readers can skip it."""
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    packed = packer.compress(data) + packer.flush()
    length = FIXED.size + len(packed) + 8
    head = FIXED.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"s", b"l", 8, length & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def one_line(value: str) -> str:
    return value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def many_lines(value: str) -> str:
    return value.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def record(fields: dict, date: str) -> bytes:
    """The bytes of a record. A revisit has the HTTP headers of its page, without the payload."""
    payload, revisit = fields["payload"] or b"", fields["record_type"] == "revisit"
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {fields['payload_bytes']}"
             "\r\n\r\n").encode() + (b"" if revisit else payload)
    digest = base64.b32encode(bytes.fromhex(fields["payload_digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {fields['record_type']}", f"WARC-Record-ID: <{one_line(fields['record_id'])}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if fields["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {one_line(fields['target_uri'])}")
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{one_line(fields['refers_to'])}>"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    """The file that a task has written, if it had any records."""

    file: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes a file for each task under a hidden name, and shows the files once all tasks have ended well."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder, recursive=True)
        name, date = f"{uuid.uuid4().hex}.warc.gz", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with system.open_output_stream(f"{folder}/.{name}", compression=None) as out:
            out.write(member(f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\n"
                             f"WARC-Date: {date}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode()))
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(member(record(batch.slice(i, 1).to_pylist()[0], date)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            system.move(f"{folder}/.{message.file}", f"{folder}/{message.file}")


class Records:
    """The records of an archive one after another, each decoded only as far as it is asked for.

    The file may be plain or compressed, with one record or several in a gzip
    member. Whatever ends before its stated length is refused with an error.
    """

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self.file, self.name = io.BufferedReader(file, READ_BYTES), name
        self.plain = self.file.peek(2)[:2] != b"\x1f\x8b"
        self.start, self.length, self.unpacker, self.held = 0, None, None, b""

    def unpacked(self, number: int) -> bytes:
        """Up to ``number`` more bytes of the plain file or of the gzip member; none at its end."""
        if self.plain:
            return self.file.read(number)
        while self.unpacker and not self.unpacker.eof:
            packed = self.unpacker.unconsumed_tail or self.file.read(PACKED_BYTES)
            if not packed:
                raise self.broken("ends within a gzip member")
            if found := self.unpacker.decompress(packed, number):
                return found
        return b""

    def broken(self, how: str) -> ValueError:
        return ValueError(f"the archive {self.name} {how}")

    def next_member(self) -> bool:
        """Go to the next gzip member; False at the end of the file."""
        if self.plain:
            return False
        if self.length is not None:
            self.start += self.length
        elif self.unpacker:
            self.start = self.file.tell() - len(self.unpacker.unused_data)
        self.file.seek(self.start)
        fixed = self.file.read(FIXED.size)
        self.file.seek(self.start)
        known = len(fixed) == FIXED.size and fixed[3] == 4 and fixed[12:16] == b"sl\x08\x00"
        self.length = FIXED.unpack(fixed)[8] if known else None
        self.unpacker, self.held = zlib.decompressobj(31), b""
        return bool(fixed)

    def head(self) -> bytes | None:
        """The header lines of the next record; None after the last."""
        while True:
            self.held = self.held.lstrip(b"\r\n")
            while b"\r\n\r\n" not in self.held and (more := self.unpacked(4096)):
                self.held = (self.held + more).lstrip(b"\r\n")
                if len(self.held) > READ_BYTES:
                    raise self.broken("has a record whose headers don't end")
            if self.held:
                break
            if not self.next_member():
                return None
        head, end, self.held = self.held.partition(b"\r\n\r\n")
        if not end or not head.startswith(b"WARC/"):
            raise self.broken("holds something else than records")
        return head

    def take(self, number: int) -> bytes:
        """The next ``number`` bytes."""
        parts, there = [self.held], len(self.held)
        while there < number:
            parts.append(self.unpacked(min(READ_BYTES, number - there)))
            there += len(parts[-1])
            if not parts[-1]:
                raise self.broken("has a record that is shorter than its Content-Length")
        data = b"".join(parts)
        self.held = data[number:]
        return data[:number]

    def skip(self, number: int) -> None:
        """Pass over the rest of a record, without decoding it if the member's length is known."""
        if self.length is not None:
            self.unpacker, self.held = None, b""
            return
        while number > 0:
            number -= len(self.take(min(READ_BYTES, number)))


def parsed(head: bytes) -> dict[str, str]:
    """Header names in lower case with their values."""
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def hex_digest(value: str | None) -> str | None:
    """SHA-1 in hexadecimal digits, which archives give in base 32 or 16."""
    kind, _, digest = (value or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return digest.lower() if len(digest) == 40 else base64.b32decode(digest.upper()).hex()


class WarcReader(DataSourceReader):
    """Reads the archives of a folder; equality filters on header columns are applied before payloads are decoded."""

    def __init__(self, path: str, payloads: bool) -> None:
        self.path, self.payloads = path, payloads
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            values = {one.value} if isinstance(one, EqualTo) else set(one.value) if isinstance(one, In) else None
            if values is None or len(one.attribute) != 1 or one.attribute[0] not in HEADER_OF:
                yield one
            else:
                name = one.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        system, folder = fs.FileSystem.from_uri(self.path)
        files = system.get_file_info(fs.FileSelector(folder, recursive=True))
        names = sorted(f.path for f in files if f.is_file and f.base_name.endswith((".warc.gz", ".warc"))
                       and not f.base_name.startswith("."))
        return [InputPartition(name) for name in names] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with system.open_input_file(partition.value) as file:
            records = Records(file, partition.value)
            while (head := records.head()) is not None:
                if row := self.row(parsed(head), records):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                if held > BATCH_BYTES:
                    yield self.batch(rows)
                    rows, held = [], 0
        yield self.batch(rows)

    def batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], k) for c, k in zip(COLUMNS, kinds)], COLUMNS)

    def row(self, headers: dict[str, str], records: Records) -> dict | None:
        """The record's columns, or None if its headers don't fit the filters."""
        row = {column: headers.get(name) for column, name in HEADER_OF.items()}
        row |= {c: many_lines(v.strip("<>") if c != "target_uri" else v) for c, v in row.items() if v is not None}
        size = length = int(headers.get("content-length", 0))
        if any(row[column] not in values for column, values in self.wanted.items()):
            records.skip(length)
            return None
        http = headers.get("content-type", "").startswith("application/http")
        block = records.take(length if self.payloads else min(length, HTTP_HEAD_BYTES) if http else 0)
        records.skip(length - len(block))
        payload = block
        if http:
            head, _, payload = block.partition(b"\r\n\r\n")
            size = int(parsed(head).get("content-length", length - len(head) - 4))
        there = self.payloads and row["record_type"] != "revisit"
        return row | {"payload_digest": hex_digest(headers.get("warc-payload-digest")), "payload_bytes": size,
                      "payload": payload if there else None}


class WarcSource(DataSource):
    """``spark.read.format("warc")``; option ``payloads``: "false" leaves them undecoded and null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def use_archives(spark: SparkSession) -> None:
    """Register the format ``warc`` in a session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str, least: int = LEAST_REVISIT_BYTES) -> None:
    """Write a record for each row of page_id, url and html.

    Of equal payloads of ``least`` bytes or more only the page with the largest
    id is stored, as a response; the others are revisits that refer to it. A null
    page is an empty one. Rows that repeat the largest id are responses each. A
    null id comes before all others; such a page has the record id ``urn:page:``.
    """
    use_archives(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload")).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long"))
    large = F.col("payload_bytes") >= least
    repeated = stored(rows.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("last"), F.count("*").alias("pages"))
                      .where("pages > 1"), "repeated-payloads")
    hot = F.col("pages") > pages.count() / HOT_SHARE  # fewer than HOT_SHARE payloads
    common = repeated.where(hot).select("payload_digest", F.struct("last").alias("common"))
    others = repeated.where(~hot).select(F.col("payload_digest").alias("key"), F.struct("last").alias("other"))
    rows = rows.join(F.broadcast(common), "payload_digest", "left")
    alone = F.xxhash64("page_id", "url").cast("string")  # matches nothing, and spreads over the tasks
    rows = rows.withColumn("key", F.when(large & F.col("common").isNull(), F.col("payload_digest")).otherwise(alone))
    rows = rows.join(others, "key", "left").withColumn("group", F.coalesce("common", "other"))
    record_id = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    last = F.col("group.last")
    revisit = F.col("group").isNotNull() & ~F.col("page_id").eqNullSafe(last)
    (rows.select(
        record_id(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, record_id(last)).alias("refers_to"), "payload_digest",
        "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder, and tell from the archives what each page's record holds."""
    path = new_work_folder(spark, "archive")
    archive_pages(read_table(spark, folder, "pages"), path)
    records = spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit"))
    page = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return records.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
