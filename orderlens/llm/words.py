"""Hashes of a text's words and of its runs of words, in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

from orderlens.llm.store import worker_memory

REMEMBERED_WORDS = 300_000


class WordHashes(dict):
    """64-bit hashes of words; a worker remembers those it has met."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def worker_hashes() -> WordHashes:
    """The hashes of this worker process, kept from task to task."""
    return worker_memory(WordHashes)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring values, in order."""
    count = len(hashes) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(total)
