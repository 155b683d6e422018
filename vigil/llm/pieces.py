"""SentencePiece encoding that keeps every piece's place in the original text.

A SentencePiece model first normalises a text: at every position the longest
prefix found in its compiled character map is replaced, blanks are escaped and
a leading blank may be added.  Here that step is done with a record of which
original byte each normalised byte came from.  The pieces' lengths then give
their places in the normalised text, and the record gives their byte spans in
the original.

The compiled map is a double-array trie followed by its replacements, each
ended by a zero byte; it is unfolded once per process into a dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from vigil.llm.columns import extended
from vigil.llm.unit_cache import UnitCache
from vigil.llm.words import portions, utf8

SPACE = "▁"  # stands for a blank in normalised text
SPACE_BYTES = np.frombuffer(SPACE.encode(), np.uint8)


def character_map(compiled: bytes) -> dict[str, str]:
    """The prefixes of a compiled character map and their replacements."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    trie = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
    texts = compiled[4 + size :]
    child = lambda at: at ^ ((trie[at] >> 10) << ((trie[at] & 512) >> 6))
    found, labels = {}, np.arange(1, 256)
    nodes, keys = np.array([0]), [b""]
    while len(nodes):
        base = child(nodes)
        for at in np.flatnonzero((trie[nodes] >> 8 & 1).astype(bool) & (nodes > 0)):
            start = int(trie[base[at]] & 0x7FFFFFFF)
            found[keys[at].decode()] = texts[start : texts.index(b"\0", start)].decode()
        next_ = base[:, None] ^ labels
        real = (next_ < len(trie)) & ((trie[np.minimum(next_, len(trie) - 1)] & 0x800000FF) == labels)
        rows, columns = np.nonzero(real)
        nodes, keys = next_[rows, columns], [keys[r] + bytes([c + 1]) for r, c in zip(rows, columns, strict=True)]
    return found


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def utf8_sizes(text: str) -> np.ndarray:
    """How many UTF-8 bytes each character takes."""
    code = codes(text)
    return 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF).astype(np.int64)


@dataclass
class Normalizer:
    """A model's normalisation, with the source of every byte."""

    rules: dict[str, str]
    dummy_prefix: bool = True
    trim: bool = False
    escape: bool = True
    suffix: bool = False

    def __post_init__(self):
        self.longest = max(map(len, self.rules), default=0)
        starts = "".join(map(re.escape, sorted({k[0] for k in self.rules})))
        self.starts = re.compile(f"[{starts}]") if starts else None

    def mapped(self, text: str) -> tuple[str, np.ndarray]:
        """The text with its prefixes replaced, and each new character's place in the old text."""
        if not self.starts or not self.starts.search(text):
            return text, np.arange(len(text) + 1)
        parts, places, done = [], [], 0
        for match in self.starts.finditer(text):
            at = match.start()
            if at < done:
                continue
            for size in range(min(self.longest, len(text) - at), 0, -1):
                if (new := self.rules.get(text[at : at + size])) is not None:
                    parts += text[done:at], new
                    places += np.arange(done, at), np.full(len(new), at)
                    done = at + size
                    break
        return "".join([*parts, text[done:]]), np.concatenate([*places, np.arange(done, len(text) + 1)])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, and for each of its bytes (and its end) a byte offset in ``text``."""
        new, place = self.mapped(text)
        if self.trim:  # blanks at the ends go, runs of blanks become one
            kept = [i for m in re.finditer(r"[^ ]+", new) for i in ([m.start() - 1] if m.start() and new[: m.start()].strip(" ") else []) + list(range(*m.span()))]
            end = place[kept[-1] + 1] if kept else len(text)
            new, place = "".join(new[i] for i in kept), np.append(place[kept], end).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(utf8_sizes(text))])
        if self.dummy_prefix and new:
            new = f"{new} " if self.suffix else f" {new}"
            place = np.append(place, place[-1]) if self.suffix else np.append(place[0], place)
        if self.escape:
            new = new.replace(" ", SPACE)
        sizes = utf8_sizes(new)
        byte = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        unchanged = codes(new) == np.append(codes(text), 0)[place[:-1]]
        return new, np.append(offsets[np.repeat(place[:-1], sizes)] + byte * np.repeat(unchanged, sizes), offsets[place[-1]])


class PieceEncoder:
    """Encodes with a byte-pair SentencePiece model, keeping spans, and decodes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.normalizer = Normalizer(
            character_map(spec.precompiled_charsmap), spec.add_dummy_prefix, spec.remove_extra_whitespaces,
            spec.escape_whitespaces, proto.trainer_spec.treat_whitespace_as_suffix,
        )
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = self.whole.eos_id()
        names = [p.piece for p in proto.pieces]
        byte = proto.ModelProto.SentencePiece.BYTE if hasattr(proto, "ModelProto") else 6
        self.sizes = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces])
        #: Merges stay within words unless some piece has a blank after other text.
        self.splits = not any(re.search(f"[^{SPACE}]{SPACE}", n) for n in names)
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.model_type != 2:
            raise ValueError("spans need a byte-pair model with byte fallback")
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.cache = UnitCache(lambda units: plain.encode(units, num_threads=1))

    def normalized(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalised bytes of all texts, the texts' borders in them, and each byte's source in its text."""
        rule = self.normalizer
        if rule.rules or rule.trim or rule.suffix or not (rule.dummy_prefix and rule.escape):
            found = [rule(t or "") for t in texts.to_pylist()]
            data = np.frombuffer("".join(n for n, _ in found).encode(), np.uint8)
            return data, np.cumsum([0, *(len(s) - 1 for _, s in found)]), np.concatenate([np.zeros(0, np.int64), *(s[:-1] for _, s in found)])
        # Only blanks change: each becomes three bytes, and each text gets one in front.
        data, offsets = utf8(texts)
        filled = offsets[:-1][np.diff(offsets) > 0]
        spaced = np.insert(data, filled, 32)
        within = np.insert(np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets)), filled, 0)
        wide = spaced == 32
        sizes = np.where(wide, 3, 1)
        ends = np.append(0, np.cumsum(sizes))
        new = np.repeat(spaced, sizes)
        new[ends[:-1][wide][:, None] + np.arange(3)] = SPACE_BYTES
        borders = offsets + np.append(0, np.cumsum(np.diff(offsets) > 0))
        return new, ends[borders], np.repeat(within, sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids with end ids, the first and past-the-end byte of each, and where each text's ids begin."""
        lengths = np.diff(utf8(texts)[1])
        data, offsets, source = self.normalized(texts)
        space = np.zeros(len(data) + 3, bool)
        space[: max(len(data) - 2, 0)] = (data[:-2] == SPACE_BYTES[0]) & (data[1:-1] == SPACE_BYTES[1]) & (data[2:] == SPACE_BYTES[2])
        starts = np.flatnonzero(space[3:] & ~space[:-3]) + 3 if self.splits else np.zeros(0, np.int64)
        ids, bounds = self.cache(data, offsets, starts)
        ends = np.cumsum(self.sizes[ids])
        text = np.repeat(np.arange(len(lengths)), np.diff(bounds))
        begin = source[ends - self.sizes[ids]]
        end = np.where(ends == offsets[text + 1], lengths[text], np.append(source, 0)[ends])
        return np.insert(ids, bounds[1:], self.end_id), np.insert(begin, bounds[1:], lengths), np.insert(end, bounds[1:], lengths), bounds + np.arange(len(bounds))

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.whole.decode(ids, num_threads=1)


_encoders: dict[bytes, PieceEncoder] = {}


def encode_pieces(docs: DataFrame, model_file: str, *, text_col: str = "text", decoded: bool = False, spans: bool = True, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``piece_ids``, ``piece_starts`` and ``piece_ends`` of every whole text.

    Ids end with the model's end id.  Starts and ends are byte offsets in the
    text's UTF-8 form; a piece of a replaced prefix starts where the prefix does.
    They are left out without ``spans``.  ``decoded`` adds ``decoded_text``, what
    the ids decode to.  A null or empty text has the end id alone.  Columns of
    ``docs`` with these names are replaced; everything else is passed on
    unchanged, the text only if ``keep_text`` is set.
    """
    with open(model_file, "rb") as file:
        model = file.read()  # about half a megabyte, sent with the tasks
    lists = ["piece_ids", "piece_starts", "piece_ends"][: 3 if spans else 1]
    added = dict.fromkeys(lists, "array<int>") | ({"decoded_text": "string"} if decoded else {})
    kept = [c for c in docs.columns if c not in added and (keep_text or c != text_col)]
    row = F.struct(*[docs[f"`{c}`"] for c in kept]) if kept else F.struct(F.lit(None).alias("none"))
    rows = docs.select(row.alias("row"), docs[f"`{text_col}`"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _encoders:
            _encoders[model] = PieceEncoder(model)
        encoder = _encoders[model]
        for batch in portions(batches, 1, 1 << 20):
            *parts, bounds = encoder.encode(batch.column(1))
            found = [pa.ListArray.from_arrays(bounds.astype(np.int32), part.astype(np.int32)) for part in parts[: len(lists)]]
            texts = [pa.array(encoder.decode(found[0].to_pylist()) if batch.num_rows else [], pa.string())] if decoded else []
            yield pa.RecordBatch.from_arrays([batch.column(0), *found, *texts], ["row", *added])

    schema = extended(rows.select("row").schema, ", ".join(f"{name} {kind}" for name, kind in added.items()))
    return rows.mapInArrow(run, schema).select(*[F.col("row")[c].alias(c) for c in kept], *added)
