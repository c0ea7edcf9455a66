"""What a task remembers of the words that it has encoded."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from .textarrays import ragged, release_memory

#: Words kept in memory by one Python worker before it starts afresh.
REMEMBERED_WORDS = 300_000


class WordMemory:
    """Token ids of words, found again by the words' hashes.

    Words recur all the time, so each is encoded once.  The memory is bounded, and
    tasks forget it when they end: idle Python workers would keep it otherwise.
    """

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.known, self.entry = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts, self.counts, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)
        release_memory()

    def entries(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The entry of each word, given by distinct hashes.

        ``encode`` gets the places of the words that aren't known yet, and returns
        all their ids and how many each has.
        """
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        new = np.ones(len(order), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[order][inside]
        if new.any():
            ids, counts = encode(order[new])
            base, total = len(self.starts), len(self.ids)
            self.starts = np.r_[self.starts, total + np.cumsum(counts) - counts]
            self.counts, self.ids = np.r_[self.counts, counts], np.r_[self.ids, ids.astype(np.int32)]
            self.entry = np.insert(self.entry, at[new], base + np.arange(int(new.sum())))
            self.known = np.insert(self.known, at[new], hashes[order[new]])
            at = np.searchsorted(self.known, hashes[order])
        entry = np.empty(len(order), np.int64)
        entry[order] = self.entry[at]
        return entry

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words with these entries, and how many each word has."""
        counts = self.counts[entries]
        return self.ids[ragged(self.starts[entries], counts)], counts
