"""Words and word runs as 64-bit hashes, computed on whole texts inside a task."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes | None, lower: bool = False) -> np.ndarray:
    """One hash per word of a UTF-8 text; words are parted by ASCII white space, ``lower`` folds A-Z only."""
    words = ((text or b"").lower() if lower else (text or b"")).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words; none when there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = words[:n].copy()
    for i in range(1, length):
        mixed *= MIX
        mixed ^= mixed >> np.uint64(29)
        mixed += words[i : i + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX
    return mixed ^ (mixed >> np.uint64(29))
