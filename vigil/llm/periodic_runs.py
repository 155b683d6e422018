"""Passages that repeat themselves, found with enhanced suffix arrays.

A run is a stretch of words in which words ``q`` apart are identical, for the
smallest such ``q``, and which no neighbouring word extends.  Whoever writes
the same line, phrase or word over and over makes one.

The words of a batch of texts share one suffix array, built by prefix doubling;
words of different texts count as different, so no repeat crosses a border.
Where two neighbours of the array part after ``d`` words, an interval of
suffixes with ``d`` common words splits in two sides.  A suffix ``i`` of the
smaller side and the suffix ``i + d`` or ``i - d`` in the other side are a
square: ``d`` words written twice, that cannot be moved to the right.  Both
are looked up in the inverse array, so no tree is built and every suffix is
looked at a logarithmic number of times at most.  Each square is then moved to
the left as far as it stays one, and squares that cover the same stretch are
one run, whose period is the smallest of theirs.

Words are compared as 64-bit hashes; two different ones share a hash with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.columns import extended
from vigil.llm.words import BASE, BLANK, mix, portions, run_hashes, utf8

RUN = "struct<start: bigint, length: bigint, period: bigint>"
#: Bytes of text that share a suffix array; a longer text has one of its own.
PORTION = 1 << 19
#: Most suffixes that are looked up at once.
LOOKUPS = 1 << 20


class SuffixArray:
    """Suffixes of several sequences in sorted order, with ranks for every power of two of elements.

    ``values`` holds all sequences, each followed by one element that occurs
    nowhere else.  ``order`` lists the suffixes, ``shared[i]`` says how many
    elements suffix ``i - 1`` and suffix ``i`` of that list have in common, and
    ``ranks[k]`` is equal for two places exactly if their next ``2**k`` elements
    are.  The last of the ranks is the inverse of ``order``.
    """

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values)
        sorted_ = values[self.order]
        slots = np.arange(len(values))
        fresh = np.append(True, sorted_[1:] != sorted_[:-1])
        rank = np.empty(len(values), np.int32)
        rank[self.order] = np.maximum.accumulate(np.where(fresh, slots, 0))
        self.ranks, parted = [rank], []
        while True:
            twin = ~fresh  # suffixes that are not told apart yet: those of groups of two and more
            twin[:-1] |= ~fresh[1:]
            slots = slots[twin]
            if not len(slots):
                break
            open_ = self.order[slots]
            before = rank[open_].astype(np.int64)
            keys = before << 32 | rank[open_ + (1 << (len(self.ranks) - 1))]
            turn = np.argsort(keys)
            keys, open_ = keys[turn], open_[turn]
            self.order[slots] = open_
            fresh = np.append(True, keys[1:] != keys[:-1])
            parted.append(slots[fresh & np.append(False, before[1:] == before[:-1])])
            rank = rank.copy()
            rank[open_] = np.maximum.accumulate(np.where(fresh, slots, 0))
            self.ranks.append(rank)
        self.shared = np.zeros(len(values) + 1, np.int32)
        at = common = np.zeros(0, np.int64)
        for k in reversed(range(len(parted))):
            same = self.ranks[k][self.order[at - 1] + common] == self.ranks[k][self.order[at] + common]
            at, common = np.append(at, parted[k]), np.append(common + (same << k), np.full(len(parted[k]), 1 << k))
        self.shared[at] = common

    def reaches(self, at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many entries of ``shared`` from ``at`` on, in direction ``step``, are at least ``least``."""
        lows, reach, todo = [self.shared], np.zeros(len(at), np.int64), np.arange(len(at))

        def goes_on(some: np.ndarray, k: int) -> np.ndarray:
            first = at[some] + step * reach[some] - (0 if step > 0 else (1 << k) - 1)
            inside = (first >= 0) & (first < len(lows[k]))
            return inside & (lows[k][np.where(inside, first, 0)] >= least[some])

        stopped = []
        while len(todo):
            k = len(stopped)
            if k == len(lows):
                lows.append(np.minimum(lows[-1][: -(1 << (k - 1))], lows[-1][1 << (k - 1) :]))
            more = goes_on(todo, k)
            stopped.append(todo[~more])
            todo = todo[more]
            reach[todo] += 1 << k
        for k in reversed(range(len(stopped) - 1)):
            todo = np.append(todo, stopped[k + 1])
            reach[todo[goes_on(todo, k)]] += 1 << k
        return reach

    def moved_left(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many elements before the places ``one`` and ``two`` agree."""
        moved = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.ranks))):
            a, b = one - moved - (1 << k), two - moved - (1 << k)
            moved += ((a >= 0) & (self.ranks[k][np.maximum(a, 0)] == self.ranks[k][np.maximum(b, 0)])) << k
        return moved


def squares(array: SuffixArray, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and half lengths of the rightmost squares of all runs with at least ``periods`` periods.

    Such a run's last square but one, two and so on start in the same side as
    the last, so a side of fewer than ``periods - 1`` suffixes holds none.
    """
    shared, place, few = array.shared, array.ranks[-1], max(periods - 1, 1)
    at = np.flatnonzero(shared)
    depth = shared[at].astype(np.int64)
    left, right = (array.reaches(at + step, depth + (step > 0), step) + 1 for step in (-1, 1))
    useful = np.maximum(left, right) >= few
    at, depth, left, right = at[useful], depth[useful], left[useful], right[useful]
    fewer = left <= right
    start, size = np.where(fewer, at - left, at), np.where(fewer, left, right)
    other, other_size = np.where(fewer, at, at - left), np.where(fewer, right, left)
    ends, done, found = np.cumsum(size), 0, [(np.zeros(0, np.int64),) * 2]
    while done < len(size):
        before = ends[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(ends, before + LOOKUPS, "right")))
        some, sizes = slice(done, stop), size[done:stop]
        suffix = array.order[np.arange(ends[stop - 1] - before) + np.repeat(start[some] - (ends[some] - sizes - before), sizes)]
        d, low, width = (np.repeat(x[some], sizes) for x in (depth, other, other_size))
        for first, second in ((suffix, suffix + d), (suffix - d, suffix - d)):
            hit = (first >= 0) & (place[np.maximum(second, 0)] >= low) & (place[np.maximum(second, 0)] < low + width)
            found.append((first[hit], d[hit]))
        done = stop
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_runs(words: np.ndarray, bounds: np.ndarray, periods: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and period of all runs, in that order.

    ``words[bounds[i]:bounds[i + 1]]`` are the hashes of text ``i``.
    """
    texts = len(bounds) - 1
    salt = mix(np.arange(1, 2 * texts + 1, dtype=np.uint64) * BASE)
    values = np.insert(words ^ np.repeat(salt[:texts], np.diff(bounds)), bounds[1:], salt[texts:])
    array = SuffixArray(values)
    start, period = squares(array, periods)
    moved = array.moved_left(start, start + period)
    start, length = start - moved, 2 * period + moved
    long_ = length >= np.maximum(least, periods * period)
    start, length, period = start[long_], length[long_], period[long_]
    turn = np.lexsort((period, length, start))
    start, length, period = start[turn], length[turn], period[turn]
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[first], length[first], period[first]
    begins = bounds[:-1] + np.arange(texts)
    text = np.searchsorted(begins, start, "right") - 1
    start = start - begins[text]
    turn = np.lexsort((period, start, text))
    return text[turn], start[turn], length[turn], period[turn]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and borders of all texts, each ended by a blank, and where each word starts and ends."""
    nothing, blank = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, blank)
    data, offsets = utf8(ended)
    blank = BLANK[data]
    turns = np.flatnonzero(np.diff(blank, prepend=True))
    return data, offsets, turns[::2], turns[1::2]


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single blanks."""
    starts, ends = starts[kept], ends[kept]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends + 1] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    bounds = np.searchsorted(starts, offsets)
    taken[ends[bounds[1:][np.diff(bounds) > 0] - 1]] = False
    sizes = np.append(0, np.cumsum(taken))[offsets].astype(np.int32)
    out = np.where(BLANK[data], np.uint8(32), data)[taken]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes), pa.py_buffer(out))


def find_periodic_runs(
    docs: DataFrame, *, text_col: str = "text", min_periods: int = 4, min_words: int = 6,
    runs_col: str = "periodic_runs", collapsed_col: str = "collapsed_text", keep_text: bool = True,
) -> DataFrame:
    """``docs`` with the runs of every whole text, and the text with each run cut to its first period.

    Runs have at least ``min_words`` words and ``min_periods`` periods (two or
    more).  They are listed by first word (counted from 0), then period.
    Words are separated by ASCII blanks and compared as written.  The collapsed
    text joins the words that are left by single blanks.

    A null, empty or blank text has no words: an empty list and an empty
    collapsed text.  Repeated rows are treated alike.  Columns of ``docs`` with
    the two new names are replaced; all others are passed on unchanged, the text
    only if ``keep_text`` is set.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")
    kept = [c for c in docs.columns if c not in (runs_col, collapsed_col) and (keep_text or c != text_col)]
    row = F.struct(*[docs[f"`{c}`"] for c in kept]) if kept else F.struct(F.lit(None).alias("none"))
    rows = docs.select(row.alias("row"), docs[f"`{text_col}`"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1, PORTION):
            data, offsets, starts, ends = _words(batch.column(1))
            bounds = np.searchsorted(starts, offsets)
            text, first, length, period = find_runs(run_hashes(data, starts, ends), bounds, min_periods, min_words)
            begin = bounds[text] + first
            edges = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edges, begin + period, 1)
            np.add.at(edges, begin + length, -1)
            items = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (first, length, period)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32), items)
            collapsed = _collapsed(data, offsets, starts, ends, np.cumsum(edges[:-1]) == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, collapsed], ["row", runs_col, collapsed_col])

    schema = extended(rows.select("row").schema, f"`{runs_col}` array<{RUN}>, `{collapsed_col}` string")
    return rows.mapInArrow(run, schema).select(*[F.col("row")[c].alias(c) for c in kept], f"`{runs_col}`", f"`{collapsed_col}`")
