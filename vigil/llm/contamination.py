"""Benchmark items that occur in documents, small edits included.

An item may differ from the document's passage by one edit per 20 characters.
Cut the item into one piece more than it may have edits: by the pigeonhole
principle one piece is then free of edits.  All pieces are looked up in a
document at once, and only around a piece that is found is the item compared,
with Myers' bit-parallel edit distance.

Both sides are compared as lower-case words with one blank between them, so
case, punctuation and line breaks never count as edits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.columns import extended
from vigil.llm.words import portions

WORD = re.compile(r"\w+")


def plain(text: str | None) -> str:
    """Lower-case words between single blanks, with one at either end; empty if there is no word."""
    words = " ".join(WORD.findall((text or "").lower()))
    return f" {words} " if words else ""


def passage_distance(item: str, text: str, enough: int) -> int:
    """The fewest edits that turn the item into some passage of the text; stops at ``enough``."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    best = now
    for c in text:
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        now += bool(right & last) - bool(left & last)
        if now < best:
            best = now
            if best <= enough:
                break
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(same | down | right) & full, right & (same | down)
    return best


class ItemFinder:
    """Finds which of some benchmark items occur in a text."""

    def __init__(self, items: list[tuple[int, str]], edits_per_character: float):
        self.items = [(key, item, int(len(item) * edits_per_character)) for key, text in items if (item := plain(text))]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, item, edits) in enumerate(self.items):
            edges = [len(item) * j // (edits + 1) for j in range(edits + 2)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                pieces[item[a:b]].append((i, a))
        self.pieces = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def __call__(self, text: str | None) -> list[int]:
        """Ids of the items that occur, ascending."""
        text = plain(text)
        if not text or not self.items:
            return []
        found, tried = set(), set()
        for end, (size, where) in self.pieces.iter(text):
            for i, offset in where:
                start = end + 1 - size - offset
                if i in found or (i, start) in tried:
                    continue
                tried.add((i, start))
                _, item, edits = self.items[i]
                if passage_distance(item, text[max(0, start - edits) : max(0, start + len(item) + edits)], edits) <= edits:
                    found.add(i)
        return sorted({self.items[i][0] for i in found})


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    found_col: str = "benchmark_items", edits_per_character: float = 0.05, block_bytes: int = 2 << 20,
) -> DataFrame:
    """``docs`` with the ids of the benchmark items that occur in each whole text, ascending.

    The benchmark goes to the workers in blocks of about ``block_bytes``; each
    block adds a pass over the texts within the same job.  Items without a
    word and null texts never match; items with a null id are left out;
    repeated items count once.  A column named ``found_col`` is replaced.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("string").alias("text")).where("id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    kept = docs.drop(found_col)
    rows = kept.select(F.struct(*[kept[f"`{c}`"] for c in kept.columns]).alias("row"), kept[f"`{text_col}`"].cast("string").alias("text"), F.array().cast("array<long>").alias("found"))
    schema = extended(rows.select("row").schema, "text string, found array<long>")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        rows = rows.mapInArrow(_pass([(r["id"], r["text"]) for r in part.toLocalIterator()], edits_per_character), schema)
    return rows.select("row.*", F.array_sort(F.array_distinct("found")).alias(found_col))


def _pass(items: list[tuple[int, str]], edits_per_character: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, edits_per_character)
        for batch in portions(batches, 1):
            found = [old + finder(text) for text, old in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["row", "text", "found"])

    return run
