"""Remembered encodings of short pieces of text.

Byte-pair merges never reach across the start of a word, so a text's ids are
the ids of its words one after the other.  Most words of a corpus are repeats;
only words not met lately go to the tokenizer.  Words are found and looked up
as 64-bit hashes of their bytes, for all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from vigil.llm.words import run_hashes


class UnitCache:
    """Ids of units (a word with the blanks before it), by the hash of their bytes."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], limit: int = 700_000):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.keys, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        found = [np.array(ids, np.int32) for ids in self.encode(units)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.keys, keys)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate([self.ids, *found])

    def __call__(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin.

        ``data`` holds the texts' bytes, ``offsets`` their borders, ``starts``
        the places inside texts where a unit begins.
        """
        begins = np.zeros(len(data) + 1, bool)
        begins[starts] = begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins[:-1])
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        if len(self.keys) > self.limit:
            self.forget()
        keys, first, which = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            raw = data.tobytes()
            self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
        entry = np.searchsorted(self.keys, keys)[which]
        sizes = self.sizes[entry]
        ends_of_ids = np.cumsum(sizes)
        shift = self.begins[entry] - (ends_of_ids - sizes)
        ids = self.ids[np.repeat(shift, sizes) + np.arange(ends_of_ids[-1])]
        return ids, np.append(0, ends_of_ids)[np.searchsorted(starts, offsets)]
