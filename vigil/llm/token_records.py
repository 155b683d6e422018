r"""Token ids in length-delimited binary files with an offset index.

A data file is a run of records, one per document in ascending id order:

====================  =====================================================
8 bytes               payload length, little-endian
4 bytes               masked CRC-32 of those 8 bytes
payload               the document id (8 bytes, signed), then its token ids
4 bytes               masked CRC-32 of the payload
====================  =====================================================

Ids take two bytes each when the vocabulary allows it, else four.  A checksum
is masked (rotated right by 15 bits, plus 0xA282EAD8) so that a record holding
other records' checksums is still told from random bytes.  The index file
beside it holds each record's 8-byte offset, so a reader can fetch records in
any order.

A write returns a manifest with one row per data file.  Only files of tasks
that succeeded are in it; what a lost task wrote has another name and is never
read.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.unit_cache import UnitCache
from vigil.llm.words import portions, utf8
from vigil.streaming.scratch import ensure_checkpoint_dir

HEAD = 12
MANIFEST = "path string, width int, first_id long, records long, tokens long"

_encoders: dict[tuple[str, bool], UnitCache] = {}


def mask(crc: int) -> int:
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around a payload."""
    length = len(payload).to_bytes(8, "little")
    return length + mask(zlib.crc32(length)).to_bytes(4, "little") + payload + mask(zlib.crc32(payload)).to_bytes(4, "little")


def payload_at(data: memoryview, at: int) -> memoryview:
    """The payload of the record at an offset; damaged records raise ValueError."""
    length = data[at : at + 8]
    if mask(zlib.crc32(length)) != int.from_bytes(data[at + 8 : at + HEAD], "little"):
        raise ValueError(f"damaged record length at byte {at}")
    end = at + HEAD + int.from_bytes(length, "little")
    payload = data[at + HEAD : end]
    if mask(zlib.crc32(payload)) != int.from_bytes(data[end : end + 4], "little"):
        raise ValueError(f"damaged record at byte {at}")
    return payload


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places where no token of a byte-level vocabulary can reach across.

    That is before a blank that follows a printable character.  Characters
    that may be wide or no-break blanks count as blanks here, by their first
    bytes; this only makes some units longer.
    """
    blank = np.isin(data, np.frombuffer(b" \t\r\n", np.uint8))
    at = np.flatnonzero(blank[3:]) + 3
    one, two, three = data[at - 1], data[at - 2], data[at - 3]
    wide = (one >= 0x80) & ((two == 0xC2) | (two >= 0x80) & (three >= 0xE1) & (three <= 0xE3))
    return at[(one > 32) & (one != 127) & ~wide]


def _encoder(tokenizer_file: str, special_tokens: bool) -> UnitCache:
    key = tokenizer_file, special_tokens
    if key not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = not special_tokens
        _encoders[key] = UnitCache(
            lambda units: (e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False))
        )
    return _encoders[key]


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int, vocabulary: int = 1 << 16, special_tokens: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode every text, add ``end_id`` and write the ids under ``folder``; returns the manifest.

    The tokenizer must be a byte-level one, whose tokens start at blanks and
    never reach over one from before it.  A special token's name inside a text
    is ordinary text, or that token if ``special_tokens`` is set.  A null or empty text is a record
    with the end id alone.  Repeated ids give a record each.  Rows with a null
    id are left out, as a record cannot name them.  No rows give an empty
    manifest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    width = 2 if vocabulary <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, special_tokens)
        store, root = open_store(folder)
        name = f"{root}/{uuid.uuid4().hex}"
        offsets, at, tokens, first, out = [], 0, 0, None, None
        for batch in portions(batches, 1, 2 << 20):
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(root, recursive=True)
                out, first = store.open_output_stream(f"{name}.records"), batch.column(0)[0].as_py()
            data, borders = utf8(batch.column(1))
            all_ids, bounds = encoder(data, borders, word_starts(data))
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:], strict=True):
                ids = np.append(all_ids[a:b], end_id).astype(f"<u{width}")
                record = frame(doc.to_bytes(8, "little", signed=True) + ids.tobytes())
                out.write(record)
                offsets.append(at)
                at += len(record)
                tokens += len(ids)
        if out is not None:
            out.close()
            with store.open_output_stream(f"{name}.index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            row = {"path": f"{folder}/{os.path.basename(name)}", "width": width, "first_id": first, "records": len(offsets), "tokens": tokens}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("path", pa.string()), ("width", pa.int32()), *((c, pa.int64()) for c in ("first_id", "records", "tokens"))]))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return ordered.mapInArrow(write, MANIFEST).checkpoint()


def read_token_records(manifest: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """One row per record: its id, ``start`` (token ids in all records before it) and ``token_ids``.

    Checksums are verified; a damaged file fails the job.
    """
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                with store.open_input_file(f"{path}.index") as index:
                    offsets = np.frombuffer(index.read(), "<u8").tolist()
                start = row["start"]
                with store.open_input_file(f"{path}.records") as data:
                    ends = [*offsets[1:], data.size()]
                    for i in range(0, len(offsets), 500):
                        ids, starts, tokens = [], [], []
                        data.seek(offsets[i])
                        part = memoryview(data.read(ends[min(i + 500, len(offsets)) - 1] - offsets[i]))
                        for at in offsets[i : i + 500]:
                            payload = payload_at(part, at - offsets[i])
                            ids.append(int.from_bytes(payload[:8], "little", signed=True))
                            tokens.append(np.frombuffer(payload[8:], f"<u{row['width']}").astype(np.int32))
                            starts.append(start)
                            start += len(tokens[-1])
                        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.list_(pa.int32()))], [id_col, "start", "token_ids"])

    # With a number, so that adaptive execution does not put the few small rows, and all reading, in one task.
    spread = files.select("path", "width", "start").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, f"`{id_col}` long, start long, token_ids array<int>")
