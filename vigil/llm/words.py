"""Words of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  Hashing works on the UTF-8
buffer of an Arrow column with numpy, a bounded piece of it at a time, so one
very long text needs no more working memory than many short ones.

Two different words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_powers: list[np.ndarray] = []


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and each text's offsets; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below n."""
    if not _powers or len(_powers[0]) < n:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)]) for b in (BASE, inverse)]
    return _powers[0], _powers[1]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each of the ascending, disjoint runs ``data[start:end]``."""
    hashes, done = [np.zeros(0, np.uint64)], 0
    while done < len(starts):
        a = int(starts[done])
        stop = max(done + 1, int(np.searchsorted(ends, a + PIECE_BYTES, "right")))
        b = int(ends[stop - 1])
        first, last = starts[done:stop] - a, ends[done:stop] - a
        power, inverse = _base_powers(max(b - a, PIECE_BYTES) + 1)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((data[a:b].astype(np.uint64) + np.uint64(1)) * power[: b - a], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)))
        done = stop
    return np.concatenate(hashes)


def pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that cut no word of any text in two."""
    start = 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        if end < len(data):
            border = int(offsets[np.searchsorted(offsets, end)])
            while end < border and not (blank := BLANK[data[end : min(end + PIECE_BYTES, border)]]).any():
                end = min(end + PIECE_BYTES, border)
            if end < border:
                end += int(blank.argmax())
        yield start, end
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words in order: their hashes, and where each text's words begin.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    data, offsets = utf8(texts)
    hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(offsets), np.int64)
    for a, b in pieces(data, offsets):
        part = LOWER[data[a:b]]
        word = ~BLANK[part]
        borders = offsets[(offsets > a) & (offsets < b)] - a
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[borders] = word[borders]
        last[borders - 1] = word[borders - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(run_hashes(part, starts, ends))
        counts += np.searchsorted(starts + a, offsets)
    return np.concatenate(hashes), counts


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct runs of ``size`` words; fewer words make one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(31) + words[i : len(words) - size + 1 + i])
    return np.unique(runs)


def portions(batches: Iterator[pa.RecordBatch], column: int, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``size`` bytes; one long text stays whole.

    Working on a text with numpy takes some twenty times its bytes.
    """
    for batch in batches:
        if not batch.num_rows:
            yield batch
            continue
        ends = utf8(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end
