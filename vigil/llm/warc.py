"""Web archives (WARC) as a Spark data source, for reading and writing.

``spark.read.format("warc")`` reads ``.warc`` and ``.warc.gz`` files below a
folder.  Files are packed into partitions of about equal size.  A record's
headers are parsed first, and a payload that no column of the requested schema
needs is skipped without being decoded.  ``read_warc`` also takes conditions on
the record's type and other headers, which are tested before the payload is
looked at.  Other filters stay with Spark: it keeps the filters that a Python
source takes over for all later queries on the same DataFrame, so only those
that the DataFrame itself carries may be taken over.

``df.write.format("warc")`` writes one record per row.  Every record is a gzip
member of its own that states its packed length in the field ``sl``, so that a
reader can jump over it.  Tasks write under names that readers ignore; files
get their final names only when the whole job has succeeded, so a lost or
repeated task leaves no record twice.

Register the source once per session with ``register_warc``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from vigil.llm.token_records import open_store
from vigil.streaming.scratch import ensure_checkpoint_dir

#: The header that each column holds.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "record_date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", headers map<string,string>, payload_bytes bigint, payload binary"
ARROW = {"headers": pa.map_(pa.string(), pa.string()), "payload_bytes": pa.int64(), "payload": pa.binary()}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "application/http; msgtype=response"
BREAK = b"\r\n\r\n"

Headers = dict[str, str]
Record = tuple[Headers, Callable[[], bytes]]


def parse_headers(lines: bytes) -> Headers:
    """Header values by lower-case name; a line that starts with a blank goes on with the one before."""
    text = re.sub(r"\r\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    pairs = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def plain_records(file: io.BufferedIOBase) -> Iterator[Record]:
    """Headers of every record, with a function that reads its block; a block not asked for is skipped."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
        lines = [line]
        while (line := file.readline()).strip():
            lines.append(line)
        headers = parse_headers(b"".join(lines))
        length = int(headers["content-length"])
        end = file.tell() + length
        yield headers, lambda length=length: file.read(length)
        file.seek(end)


def packed_records(file: io.BufferedIOBase) -> Iterator[Record]:
    """The same for gzip members; those that state their length are jumped over."""
    at = 0
    while start := file.read(24):
        if len(start) < 24 or start[3] != 4 or start[12:16] != b"sl\x08\x00":
            file.seek(at)
            yield from plain_records(io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 16))
            return
        size = int.from_bytes(start[16:20], "little")
        inflate, text, left = zlib.decompressobj(31), b"", size - 24
        text = inflate.decompress(start)
        while BREAK not in text:
            if left <= 0:
                raise ValueError(f"damaged record at byte {at}")
            text += inflate.decompress(file.read(min(left, 4096)))
            left -= 4096
        head, _, block = text.partition(BREAK)
        headers = parse_headers(head)

        def whole(inflate=inflate, block=block, left=left, length=int(headers["content-length"])) -> bytes:
            return (block + inflate.decompress(file.read(max(left, 0))))[:length]

        yield headers, whole
        file.seek(at := at + size)


def payload_of(headers: Headers, block: bytes) -> tuple[int, bytes | None]:
    """Length of the full payload and, but for revisits, the payload, checked against its digest."""
    http = Headers()
    if headers.get("content-type", "").replace(" ", "").startswith("application/http"):
        head, _, block = block.partition(BREAK)
        http = parse_headers(head)
    if headers.get("warc-type") == "revisit":
        return int(http.get("content-length", len(block))), None
    digest = headers.get("warc-payload-digest", "")
    if digest.startswith("sha1:") and digest != sha1_digest(block):
        raise ValueError(f"payload of {headers.get('warc-record-id')} does not match its digest")
    return len(block), block


def sha1_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Files(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    """Files of one task that wait for their final names."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], partition_bytes: int, wanted: dict[str, list[str]]):
        self.path, self.columns, self.partition_bytes, self.wanted = path, columns, partition_bytes, wanted
        self.filters: dict[str, frozenset[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over the filters that every query on this read has; the rest stays with Spark."""
        for given in filters:
            match given:
                case EqualTo(attribute=(column,), value=value):
                    values = [value]
                case In(attribute=(column,), value=values):
                    pass
                case _:
                    column, values = None, []
            if column in self.wanted and set(values) == set(self.wanted[column]):
                self.filters[HEADERS[column].lower()] = frozenset(values)
            else:
                yield given

    def partitions(self) -> list[Files]:
        """Files in name order, as many to a partition as fit its size."""
        store, root = open_store(self.path)
        info = store.get_file_info(root)
        found = [info] if info.type == fs.FileType.File else store.get_file_info(fs.FileSelector(root, recursive=True))
        base = self.path[: len(self.path) - len(root)] if self.path.endswith(root) else ""
        packs, size = [], 0
        for file in sorted(found, key=lambda f: f.path):
            inner = file.path[len(root) :].split("/")
            if file.type != fs.FileType.File or any(p.startswith(("_", ".")) for p in inner) or not re.search(r"\.warc(\.gz)?$", file.path):
                continue
            if not packs or size + file.size > self.partition_bytes:
                packs.append([])
                size = 0
            packs[-1].append(base + file.path)
            size += file.size
        return [Files(p) for p in packs] or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, ARROW.get(c, pa.string())) for c in self.columns])
        needs_block = {"payload", "payload_bytes"} & set(self.columns)
        rows, size = [], 0
        for path in partition.paths:
            store, inner = open_store(path)
            with store.open_input_file(inner) as raw:
                file = io.BufferedReader(raw, 1 << 18)
                for headers, block in (packed_records if path.endswith(".gz") else plain_records)(file):
                    if any(headers.get(name) not in values for name, values in self.filters.items()):
                        continue
                    length, payload = payload_of(headers, block()) if needs_block else (None, None)
                    row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                    rows.append(row | {"headers": list(headers.items()), "payload_bytes": length, "payload": payload})
                    size += len(payload or b"") if "payload" in self.columns else 500
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def packed(record: bytes) -> bytes:
    """A gzip member that states its packed and full length in the field ``sl``."""
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    data = deflate.compress(record) + deflate.flush()
    size = len(data) + 32
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    return head + data + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_of(row: dict) -> bytes:
    """One record; a revisit keeps the response's HTTP headers and leaves its payload out."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {row.get('content_type') or 'text/html; charset=utf-8'}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    headers = {HEADERS[c]: row.get(c) for c in ("record_type", "record_id", "record_date", "target_uri", "refers_to")}
    headers |= {"WARC-Profile": PROFILE if revisit else None, "WARC-Payload-Digest": sha1_digest(payload), "Content-Type": HTTP, "Content-Length": len(block)}
    lines = [f"{name}: {re.sub(r'[\r\n]+', ' ', str(value))}\r\n" for name, value in headers.items() if value is not None]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + BREAK


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = open_store(self.path)
        paths, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or out.tell() > self.file_bytes:
                    if out:
                        out.close()
                    else:
                        store.create_dir(f"{root}/_writing", recursive=True)
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/_writing/{paths[-1]}", compression=None)
                out.write(packed(record_of(batch.slice(i, 1).to_pylist()[0])))
        if out:
            out.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda p: store.move(f"{root}/_writing/{p}", f"{root}/{p}"), [p for m in messages if m for p in m.paths]))

    def abort(self, messages: list[Written | None]) -> None:
        store, root = open_store(self.path)
        for path in [p for m in messages if m for p in m.paths]:
            store.delete_file(f"{root}/_writing/{path}")


class WarcDataSource(DataSource):
    """Options: ``path``; ``partitionBytes`` for reading (32 MB, mostly packed); ``fileBytes`` for writing (1 GB)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        if unknown := set(schema.names) - {*HEADERS, *ARROW}:
            raise ValueError(f"archives have no columns {sorted(unknown)}")
        return WarcReader(self.options["path"], schema.names, int(self.options.get("partitionBytes", 32 << 20)), json.loads(self.options.get("wanted", "{}")))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write to a new folder")
        if missing := {"record_id", "record_type", "record_date", "payload"} - set(schema.names):
            raise ValueError(f"archives need columns {sorted(missing)}")
        return WarcWriter(self.options["path"], int(self.options.get("fileBytes", 1 << 30)))


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, filters included."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(spark: SparkSession, path: str, columns: str = SCHEMA, **wanted: str | list[str]) -> DataFrame:
    """The records below a folder whose headers have one of the wanted values, such as ``record_type="response"``.

    ``columns`` says which columns to read, the conditions' among them.  A
    record without a header meets no condition on it.
    """
    register_warc(spark)
    values = {c: [v] if isinstance(v, str) else list(v) for c, v in wanted.items()}
    if unknown := set(values) - set(HEADERS):
        raise ValueError(f"no header columns: {sorted(unknown)}")
    records = spark.read.format("warc").schema(columns).option("wanted", json.dumps(values)).load(path)
    for column, some in values.items():
        records = records.where(F.col(column).isin(some))
    return records


def page_records(
    pages: DataFrame, date: str, *, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """The records to write for a table of pages: one per page, equal payloads stored once.

    Of pages with equal payloads of ``least_bytes`` and more, the one with the
    largest id is the response and the others revisit it.  Text is stored as
    UTF-8 and a null payload as an empty one.  ``date`` is the time of capture,
    such as ``2024-05-01T00:00:00Z``.  Rows that repeat id and payload are all
    responses, if none with a larger id has the payload.  Rows without an id are
    left out, as nothing could refer to them.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(pages[f"`{payload_col}`"].cast("binary"), F.lit(b""))
    rows = pages.select(pages[f"`{id_col}`"].alias("id"), pages[f"`{uri_col}`"].cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.where("id is not null").withColumn("digest", F.sha1("payload"))
    # Rows meet on the digest, which one payload may hold a third of, without their payloads; those move by page.
    thin = rows.where(F.length("payload") >= least_bytes).select("id", "digest").checkpoint()
    first = thin.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    again = thin.join(first, "digest").where("id < first").select("id", "first").distinct()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return rows.join(again, "id", "left").select(
        name("id").alias("record_id"), F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.lit(date).alias("record_date"), "target_uri", name("first").alias("refers_to"), "payload",
    )
