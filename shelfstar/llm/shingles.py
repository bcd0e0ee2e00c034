"""Sets of word shingles and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
COORDINATES = 64

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_STEPS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)],
                  dtype=np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words; A-Z are lower-cased.

    Words are runs of characters other than ASCII white space. Fewer than five words count as one
    shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [],
                        dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - SHINGLE_WORDS + 1
    mixed = hashes[:n] * _STEPS[0]
    for k in range(1, SHINGLE_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _STEPS[k] + hashes[k:k + n]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least of each coordinate's 32-bit hashes over all shingles of a set that has some."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 512):  # a table that stays in the processor's cache
        table = shingles[start:start + 512, None] * _FACTORS
        np.minimum(least, table.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets share at least ``percent`` hundredths of their union."""
    least, most = sorted((len(a), len(b)))
    if 100 * least < percent * most:
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
