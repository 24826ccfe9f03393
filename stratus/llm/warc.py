"""Web archives (WARC files) as a Spark data source, for writing and reading.

``spark.read.format("warc")`` plans one task per stretch of a file, takes over
filters on the record type and on headers, and reads the headers of a record
first: payloads of records that a filter drops, or of any record when the
``payload`` column isn't asked for, are skipped without being unpacked.

Records are gzip members. Each names its own length in an extra field, which
other readers ignore; members without it, and files that aren't packed, are
read too, at the price of reading through every record.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from stratus.llm.tables import settle

#: Columns that come from headers, and the header that holds each.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes bigint, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Packed bytes that one reading task covers at least, and bytes read at once to see a record's headers.
SPLIT_BYTES = 32 << 20
HEAD_BYTES = 2048
BATCH_BYTES = 8 << 20
LENGTH_FIELD = b"SL"
_GZIP_HEAD = struct.Struct("<4s4sBBH2sHQ")


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, which may be local or any that Arrow knows, and the path there."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


def gzip_member(data: bytes, level: int = 4) -> bytes:
    """``data`` as one gzip member that says how long it is."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush() + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    return _GZIP_HEAD.pack(b"\x1f\x8b\x08\x04", b"\0" * 4, 0, 255, 12, LENGTH_FIELD, 8, _GZIP_HEAD.size + len(body)) + body


def _header_value(value: str) -> str:
    """A header value on one line: line ends become their percent codes."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(row: dict) -> bytes:
    """One record of an HTTP response; a revisit holds the HTTP headers only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    head = ["WARC/1.1", *(f"{name}: {_header_value(row[c])}" for c, name in HEADERS.items() if row[c] is not None)]
    if row["record_type"] == "revisit":
        head.append(f"WARC-Profile: {REVISIT_PROFILE}")
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


@dataclass
class WrittenFile(WriterCommitMessage):
    """A finished file with the places where reading may start."""

    name: str
    size: int
    starts: list[int]


class WarcWriter(DataSourceArrowWriter):
    """Writes a file per task; a listing, added when all tasks are done, says which files count."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = _folder(self.path)
        store.create_dir(folder, recursive=True)
        name, position, starts = f"part-{uuid.uuid4().hex}.warc.gz", 0, [0]
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for i in range(len(batch)):
                    member = gzip_member(record_bytes({c: batch[c][i].as_py() for c in batch.schema.names}))
                    if position - starts[-1] >= SPLIT_BYTES:
                        starts.append(position)
                    out.write(member)
                    position += len(member)
        return WrittenFile(name, position, starts)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, folder = _folder(self.path)
        files = [{"name": m.name, "size": m.size, "starts": m.starts} for m in messages if m]
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/files-{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps(files).encode())


class _Record:
    """The bytes of one record, unpacked only as far as they are asked for."""

    def __init__(self, source: pa.NativeFile, start: int):
        self.source, self.start, self.position, self.data = source, start, start, b""
        first = self._next(HEAD_BYTES)
        self.packed = first[:2] == b"\x1f\x8b"
        self.length = None
        if self.packed:
            if len(first) >= _GZIP_HEAD.size and first[3] & 4 and first[12:14] == LENGTH_FIELD:
                self.length = _GZIP_HEAD.unpack_from(first)[-1]
            self.unpacker = zlib.decompressobj(31)
            first = self.unpacker.decompress(first)
        self.data = first

    def _next(self, n: int) -> bytes:
        chunk = self.source.read_at(n, self.position)
        self.position += len(chunk)
        return chunk

    def _more(self, n: int) -> bool:
        """Read on by about ``n`` bytes; False at the end of the record or file."""
        if self.packed and self.unpacker.eof:
            return False
        chunk = self._next(max(n, HEAD_BYTES))
        self.data += self.unpacker.decompress(chunk) if self.packed else chunk
        return bool(chunk)

    def until(self, mark: bytes, start: int = 0) -> int:
        """Where the first ``mark`` from ``start`` on ends; the end of the record if there is none."""
        while (at := self.data.find(mark, start)) < 0:
            if not self._more(HEAD_BYTES):
                return len(self.data)
        return at + len(mark)

    def part(self, start: int, end: int) -> bytes:
        """Bytes ``start`` to ``end`` of the unpacked record."""
        parts, have = [self.data], len(self.data)
        while have < end and not (self.packed and self.unpacker.eof):
            left = self.length - (self.position - self.start) if self.length else end - have
            chunk = self._next(min(max(left, HEAD_BYTES), BATCH_BYTES))
            if not chunk:
                break
            parts.append(self.unpacker.decompress(chunk) if self.packed else chunk)
            have += len(parts[-1])
        self.data = b"".join(parts)
        return self.data[start:end]

    def next_start(self, end: int) -> int:
        """Where the next record starts, given where this one's block ends when unpacked."""
        if self.length:
            return self.start + self.length
        if not self.packed:
            return self.start + end + 4
        while not self.unpacker.eof:
            chunk = self._next(BATCH_BYTES)
            if not chunk:
                return self.position
            self.unpacker.decompress(chunk)
        return self.position - len(self.unpacker.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    """Header lines as a table with lower-case names."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def _number(text: str | None) -> int:
    return int(text) if text and text.isdigit() else 0


def read_records(source: pa.NativeFile, start: int, end: int, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[dict]:
    """The records between two places of a file whose headers are ``wanted``."""
    while start < end:
        record = _Record(source, start)
        body = record.until(b"\r\n\r\n")
        fields = _fields(record.data[:body])
        block_end = body + _number(fields.get("content-length"))
        row = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
        if wanted(row):
            payload_start = body
            if fields.get("content-type", "").startswith("application/http"):
                payload_start = min(record.until(b"\r\n\r\n", body), block_end)
            row["payload_bytes"] = block_end - payload_start
            if row["record_type"] == "revisit":
                row["payload_bytes"] = _number(_fields(record.data[body:payload_start]).get("content-length"))
            if with_payload:
                row["payload"] = None if row["record_type"] == "revisit" else record.part(payload_start, block_end)
            yield row
        start = record.next_start(block_end)


@dataclass
class FilePart(InputPartition):
    """A stretch of one file."""

    name: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    """Reads the committed files of a folder, or all archives in a folder without a listing."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.filters = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        """Whether a record's headers pass every filter that was taken over; an absent header passes none."""
        for f in self.filters:
            value = row[f.attribute[0]]
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def partitions(self) -> Sequence[FilePart]:
        store, folder = _folder(self.path)
        found = store.get_file_info(fs.FileSelector(folder))
        listings = [i.path for i in found if i.base_name.startswith("files-") and i.base_name.endswith(".json")]
        if not listings:
            files = [i for i in found if i.base_name.endswith((".warc", ".warc.gz"))]
            return [FilePart(i.path, 0, i.size) for i in files]
        parts = []
        for listing in listings:
            with store.open_input_stream(listing, compression=None) as f:
                for file in json.loads(f.read()):
                    ends = [*file["starts"][1:], file["size"]]
                    parts += [FilePart(f"{folder}/{file['name']}", s, e) for s, e in zip(file["starts"], ends, strict=True) if e > s]
        return parts

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        types = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])
        store, _ = _folder(self.path)
        rows, held = [], 0
        with store.open_input_file(partition.name) as source:
            for row in read_records(source, partition.start, partition.end, self.wanted, "payload" in self.columns):
                rows.append({c: row[c] for c in self.columns})
                held += 500 + len(row.get("payload") or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """The ``warc`` format: ``path`` is a folder; a schema with fewer columns reads less."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let it take over filters."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def read_warc(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The records of the archives in ``path``; naming ``columns`` without ``payload`` leaves payloads packed."""
    register_warc(spark)
    fields = [c for c in SCHEMA.split(", ") if columns is None or c.split()[0] in columns]
    return spark.read.format("warc").schema(", ".join(fields)).load(path)


def page_records(pages: DataFrame, min_repeat: int = 100, date: str | None = None) -> DataFrame:
    """Pages as archive records, each long payload kept once.

    Of pages with equal payloads of at least ``min_repeat`` bytes the one with
    the smallest ``page_id`` is a response; the others are revisits that refer
    to it. Rows that repeat that smallest id are responses too. A null html is
    an empty payload, a null url gives no target, and a page without an id is
    always a response. ``date`` defaults to the time of writing.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    digests = settle(digests.where((F.col("size") >= min_repeat) & F.col("page_id").isNotNull()), "payload-digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    # Only revisits, written first: Spark then knows their size and moves the pages only if they are many.
    revisits = settle(digests.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct(), "revisits")
    revisits = revisits.select(F.col("page_id").alias("again"), F.col("digest").alias("known"), "first")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows = rows.join(revisits, (F.col("page_id") == F.col("again")) & (F.col("digest") == F.col("known")), "left")
    is_revisit, name = F.col("first").isNotNull(), lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    return rows.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        name("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        (F.lit(date) if date else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")).alias("warc_date"),
        F.when(is_revisit, name("first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Add ``records``, in the columns of :data:`SCHEMA`, to the archives in ``path``."""
    register_warc(records.sparkSession)
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives hold about each page: size and digest of its payload, and the page it repeats.

    Responses are unpacked and measured; of revisits only the headers are read.
    """
    page_id = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")
    responses = read_warc(spark, path).where("record_type = 'response'").select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")
    revisits = read_warc(spark, path, [*HEADERS, "payload_bytes"]).where("record_type = 'revisit'").select(
        "record_id", "payload_bytes", F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"), "record_type", "refers_to")
    return responses.unionByName(revisits).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"))
