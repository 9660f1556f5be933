"""Web archives (WARC 1.1) as a Spark data source.

Register :class:`WarcSource` and use ``df.write.format("warc").save(path)``
and ``spark.read.format("warc").load(path)``.

Every record is a gzip member of its own.  Its gzip header carries the
member's length in the ``sl`` field, so a reader inflates the record's
headers, and only if the record is wanted and its payload is asked for
inflates the rest.  Archives without that field, and plain ``.warc`` files,
are read as well.

Tasks write under names that readers ignore; the files get their final names
when the whole write has succeeded, so a repeated task leaves nothing behind
that is read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs as files
from pyspark.sql import Column, DataFrame
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECORDS = (
    "record_id string, record_type string, target_uri string, date string,"
    " payload_digest string, payload_bytes long, refers_to string, payload binary"
)
HEADERS = RECORDS.rpartition(", payload binary")[0]
"""Schema of a read that leaves payloads alone."""

FILE_BYTES = 256 << 20
"""An archive file is closed once it is larger than this."""

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(text: str) -> str:
    """Text for one header line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", text)


def record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record: a response, or a revisit (its headers only) if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_line(record_id)}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {_line(uri)}"] if uri is not None else []),
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([f"WARC-Refers-To: <{_line(refers_to)}>", f"WARC-Profile: {SAME_PAYLOAD}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """``data`` as a gzip member whose header tells its compressed and full length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    total = 10 + 2 + 12 + len(body) + 8
    field = b"sl" + struct.pack("<HII", 8, total & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(field)) + field
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _parse_headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class _Member:
    """The record at ``at`` of an open file, inflated as far as it is looked at."""

    AHEAD = 4096

    def __init__(self, file: pa.NativeFile, at: int):
        file.seek(at)
        self.file, self.at, self.data = file, at, b""
        head = file.read(self.AHEAD)
        self.packed = head[:2] == b"\x1f\x8b"
        self.length, self.inflate = None, None
        if self.packed:
            extra = head[12 : 12 + struct.unpack("<H", head[10:12])[0]] if head[3] & 4 else b""
            if extra[:2] == b"sl":
                self.length = struct.unpack("<I", extra[4:8])[0]
            self.inflate = zlib.decompressobj(31)
            head = self.inflate.decompress(head)
        self.data = head

    def more(self) -> bool:
        part = self.file.read(64 * self.AHEAD) if not (self.inflate and self.inflate.eof) else b""
        self.data += self.inflate.decompress(part) if self.packed and part else part
        return bool(part)

    def up_to(self, mark: bytes, start: int = 0) -> int:
        """Place of ``mark``, or the end of the record."""
        while (found := self.data.find(mark, start)) < 0:
            if not self.more():
                return len(self.data)
        return found

    def bytes(self, start: int, end: int) -> bytes:
        while len(self.data) < end and self.more():
            pass
        return self.data[start:end]

    def next(self, end: int) -> int:
        """Where the next record begins; ``end`` is this one's last byte, inflated."""
        if not self.packed:
            return self.at + end
        if self.length is None:
            while self.more():
                pass
            return self.file.tell() - len(self.inflate.unused_data)
        return self.at + self.length


def records(file: pa.NativeFile, size: int, wanted=lambda row: True, payloads: bool = True) -> Iterator[dict]:
    """The records of one archive whose headers are ``wanted``."""
    at = 0
    while at < size:
        now = _Member(file, at)
        head = now.up_to(b"\r\n\r\n")
        fields = _parse_headers(now.data[:head])
        start, length = head + 4, int(fields.get("content-length", 0))
        digest_of = fields.get("warc-payload-digest")
        row = {
            "record_id": fields.get("warc-record-id", "").strip("<>"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "payload_digest": digest_of and digest_of.rpartition(":")[2],
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        }
        if wanted(row):
            body = start
            row["payload_bytes"] = length
            if fields.get("content-type", "").startswith("application/http"):
                body = min(now.up_to(b"\r\n\r\n", start) + 4, start + length)
                http = _parse_headers(now.data[start:body])
                row["payload_bytes"] = int(http.get("content-length", start + length - body))
            if payloads:
                row["payload"] = None if row["record_type"] == "revisit" else now.bytes(body, start + length)
            yield row
        at = now.next(start + length + 4)


@dataclass
class ArchiveFile(ds.InputPartition):
    path: str
    size: int


class WarcReader(ds.DataSourceReader):
    """One partition per archive file, the largest first."""

    HEADER_COLUMNS = {"record_id", "record_type", "target_uri", "date", "payload_digest", "refers_to"}

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.tests = path, schema, []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Take equality, membership and prefix tests on header columns."""
        for test in filters:
            column = getattr(test, "attribute", (None,))
            known = isinstance(test, (ds.EqualTo, ds.In, ds.StringStartsWith)) and column[0] in self.HEADER_COLUMNS
            if known and len(column) == 1:
                self.tests.append((type(test).__name__, column[0], test.value))
            else:
                yield test

    def wanted(self, row: dict) -> bool:
        for kind, column, value in self.tests:
            held = row[column]
            if held is None:
                return False
            if not {"EqualTo": lambda: held == value, "In": lambda: held in value}.get(
                kind, lambda: held.startswith(value)
            )():
                return False
        return True

    def partitions(self) -> list[ArchiveFile]:
        store, path = files.FileSystem.from_uri(self.path)
        found = store.get_file_info(files.FileSelector(path, recursive=True))
        archives = [f for f in found if re.search(r"/[^/._][^/]*\.warc(\.gz)?$", f.path)]
        return [ArchiveFile(f.path, f.size) for f in sorted(archives, key=lambda f: (-f.size, f.path))]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        names = self.schema.fieldNames()
        store, _ = files.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as file:
            for row in records(file, partition.size, self.wanted, "payload" in names):
                yield tuple(row.get(name) for name in names)


@dataclass
class Written(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Archives of the columns ``record_id``, ``target_uri``, ``payload``, ``refers_to``."""

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = files.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        paths, file, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None:
                    paths.append(f"{folder}/_{uuid.uuid4().hex}.warc.gz")
                    file, size = store.open_output_stream(paths[-1], compression=None), 0
                size += file.write(
                    member(record(row["record_id"], row["target_uri"], self.date, row["payload"] or b"", row["refers_to"]))
                )
                if size > FILE_BYTES:
                    file = file.close()
        if file is not None:
            file.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = files.FileSystem.from_uri(self.path)
        for path in (path for message in messages if message for path in message.paths):
            folder, _, name = path.rpartition("/")
            store.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        """Unfinished files keep their ignored names."""


class WarcSource(ds.DataSource):
    """``format("warc")``; read :data:`HEADERS` to leave payloads packed."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write to a new one instead")
        return WarcWriter(self.options["path"])


def use_warc(spark) -> None:
    """Register the source and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, repeated: DataFrame) -> DataFrame:
    """Records of ``pages``: the first page with a payload holds it, later ones refer to it.

    ``repeated`` comes from :func:`repeated_payloads`.  A null page is an
    empty payload.
    """
    def name(page: Column) -> Column:
        return F.concat(F.lit("urn:page:"), page.cast("string"))

    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    bodies = pages.select("page_id", "url", body.alias("payload")).withColumn("sha", F.sha1("payload"))
    later = F.col("first_id") < F.col("page_id")
    return bodies.join(repeated, "sha", "left").select(
        name(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"),
        "payload",
        F.when(later, name(F.col("first_id"))).alias("refers_to"),
    )


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """``sha`` and ``first_id`` of payloads that more than one page has."""
    sha = F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    shas = pages.select("page_id", sha.alias("sha")).groupBy("sha")
    return shas.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
