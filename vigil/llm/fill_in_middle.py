"""Texts rearranged for fill-in-the-middle training, as piece tables.

A piece table describes a text without copying it: a list of pieces, each a
stretch of a buffer that never changes.  Here the buffers are the text itself
and the sentinels.  Cutting a text into prefix, middle and suffix splits
pieces, and a training form puts the parts in another order, each after its
sentinel.  The text of a form is only written once, when it leaves; digests are
taken piece by piece.

A form is undone the same way: its text is a buffer, the sentinels found in it
delimit the pieces, and the inverse order gives the text it was made from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.columns import extended
from vigil.llm.words import portions

#: Sentinels before the prefix, the middle and the suffix.
SENTINELS = ("<P>", "<M>", "<S>")
#: The parts of a text (0 prefix, 1 middle, 2 suffix) in the order of each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
COLUMNS = {"units": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "output": "string", "output_sha256": "string", "restored_sha256": "string"}


@dataclass(frozen=True)
class Piece:
    """A stretch of a buffer."""

    buffer: bytes
    start: int
    end: int

    def __len__(self) -> int:
        return self.end - self.start

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.end]


Pieces = tuple[Piece, ...]


def whole(buffer: bytes) -> Pieces:
    return (Piece(buffer, 0, len(buffer)),)


def cut(pieces: Pieces, at: int) -> tuple[Pieces, Pieces]:
    """The pieces before and after a place, which may lie inside one of them."""
    left, right = [], []
    for piece in pieces:
        middle = piece.start + min(max(at, 0), len(piece))
        left += [Piece(piece.buffer, piece.start, middle)] if middle > piece.start else []
        right += [Piece(piece.buffer, middle, piece.end)] if middle < piece.end else []
        at -= len(piece)
    return tuple(left), tuple(right)


def write(pieces: Pieces) -> bytes:
    return b"".join(p.view() for p in pieces)


def sha256(pieces: Pieces) -> str:
    """Digest of the text that the pieces describe, which is not put together for it."""
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece.view())
    return found.hexdigest()


def chars(pieces: Pieces) -> int:
    """Code points; in UTF-8 all but the first byte of one are 0x80 to 0xBF."""
    return sum(int(np.count_nonzero((np.frombuffer(p.view(), np.uint8) & 0xC0) != 0x80)) for p in pieces)


def arranged(parts: list[Pieces], form: str, sentinels: tuple[bytes, ...]) -> Pieces:
    """Prefix, middle and suffix in the order of a form, each after its sentinel."""
    return sum(((*whole(sentinels[i]), *parts[i]) for i in ORDERS[form]), ())


def restored(output: bytes, form: str, sentinels: tuple[bytes, ...]) -> Pieces:
    """The text that a form was made from, as pieces of the form's text."""
    if form == "plain":
        return whole(output)
    order, pieces, parts = ORDERS[form], whole(output), {}
    found = [output.index(sentinels[i]) for i in order]
    for i, start, end in zip(order, found, [*found[1:], len(output)], strict=True):
        parts[i] = cut(cut(pieces, end)[0], start + len(sentinels[i]))[1]
    return parts[0] + parts[1] + parts[2]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends; a last line without a line feed counts too."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def choices(seed: int, key: object) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but a row's key."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def rearranged(text: bytes, key: object, seed: int, percent: int, spm_percent: int, sentinels: tuple[bytes, ...]) -> tuple[int, str, list[Pieces], Pieces]:
    """Number of lines, form, the three parts (none if plain) and the pieces of a text's training form."""
    ends = np.append(0, line_ends(text))
    units, (one, two, three, four) = len(ends) - 1, choices(seed, key)
    if not text or any(s in text for s in sentinels) or three % 100 >= percent:
        return units, "plain", [], whole(text)
    first, second = sorted((one % (units + 1), two % (units + 1)))
    prefix, rest = cut(whole(text), int(ends[first]))
    middle, suffix = cut(rest, int(ends[second] - ends[first]))
    form = "spm" if four % 100 < spm_percent else "psm"
    return units, form, [prefix, middle, suffix], arranged([prefix, middle, suffix], form, sentinels)


def fill_in_middle(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 0, percent: int = 100, spm_percent: int = 50,
    sentinels: tuple[str, str, str] = SENTINELS, digests_only: bool = False,
) -> DataFrame:
    """``docs`` with the training form of every whole text.

    Texts are cut between lines at two places that seed and id decide.  New
    columns: ``units`` (lines), ``form``, ``prefix_chars`` and ``middle_chars``
    (code points), ``output`` (the form's text), and the SHA-256 of that text
    and of the text restored from it.  ``psm`` puts prefix, suffix, middle in
    this order, ``spm`` suffix, prefix, middle; of the texts with a form,
    ``spm_percent`` of 100 get the latter.  Texts stay as they are (``plain``,
    lengths null) if they are empty or hold a sentinel, and in 100 minus
    ``percent`` of 100 cases.

    A null text counts as empty.  Rows that repeat an id are cut alike; a null
    id is a key like any other.  ``digests_only`` leaves out ``output`` and the
    text.  Columns of ``docs`` with the new names are replaced; all others are
    passed on unchanged.
    """
    marks = tuple(s.encode() for s in sentinels)
    if not all(marks) or any(a[0] in b[1:] for a in marks for b in marks) or len(set(marks)) < 3:
        raise ValueError("sentinels must differ, and none may start with a character found later in one of them")
    added = {c: t for c, t in COLUMNS.items() if c != "output" or not digests_only}
    gone = {*added, *([text_col] if digests_only else [])}
    carried = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in gone]) if set(docs.columns) - gone else F.struct(F.lit(None).alias("none"))
    rows = docs.select(carried.alias("row"), docs[f"`{id_col}`"].cast("string").alias("key"), docs[f"`{text_col}`"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2, 4 << 20):
            out = {c: [] for c in added}
            for key, text in zip(batch.column(1).to_pylist(), batch.column(2).cast(pa.large_binary()), strict=True):
                units, form, parts, pieces = rearranged(text.as_py() or b"", key, seed, percent, spm_percent, marks)
                output = write(pieces)
                made = {
                    "units": units, "form": form, "prefix_chars": chars(parts[0]) if parts else None, "middle_chars": chars(parts[1]) if parts else None,
                    "output": output, "output_sha256": sha256(pieces), "restored_sha256": sha256(restored(output, form, marks)),
                }
                for c, values in out.items():
                    values.append(made[c])
            arrays = [pa.array(values, pa.int64() if added[c] == "bigint" else pa.binary() if c == "output" else pa.string()) for c, values in out.items()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(a.cast(pa.string()) if a.type == pa.binary() else a for a in arrays)], ["row", *added])

    schema = extended(rows.select("row").schema, ", ".join(f"{c} {t}" for c, t in added.items()))
    found = rows.mapInArrow(run, schema)
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in gone], *added)


def restore_texts(forms: DataFrame, *, output_col: str = "output", form_col: str = "form", text_col: str = "text", sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``forms`` with the texts that training forms were made from, in ``text_col``."""
    marks = tuple(s.encode() for s in sentinels)

    @F.pandas_udf("string")
    def text_of(output, form):
        return output.combine(form, lambda o, f: None if o is None else write(restored(o.encode(), f, marks)).decode())

    return forms.withColumn(text_col, text_of(F.col(output_col), F.col(form_col)))
