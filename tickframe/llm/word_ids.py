"""Ids of words, worked out once for each distinct word that a Python worker meets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tickframe.llm.arrays import gathered

#: Distinct words a worker remembers, about 40 bytes each; beyond that it starts afresh, which
#: costs time only.
MOST_WORDS = 1 << 22


class WordIds:
    """Turns runs of bytes into ids with ``encode``, a function from distinct words to their ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most_words: int = MOST_WORDS) -> None:
        self.encode, self.most_words = encode, most_words
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes in ascending order
        self.place = np.zeros(0, np.int64)  # of the word's run of ids
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def of(
        self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``data[start[i]:end[i]]``, joined, and the bounds of each word's."""
        distinct, first, inverse = np.unique(hashed, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            if len(self.known) + new.sum() > self.most_words and len(self.known):
                self._clear()
                return self.of(data, start, end, hashed)
            words = [data[start[i] : end[i]].tobytes().decode() for i in first[new]]
            ids = self.encode(words)
            self.known = np.insert(self.known, at[new], distinct[new])
            self.place = np.insert(self.place, at[new], len(self.bounds) - 1 + np.arange(len(words)))
            lengths = np.array([len(x) for x in ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], np.int32)])
            at = np.searchsorted(self.known, distinct)
        return gathered(self.ids, self.bounds, self.place[at][inverse])
