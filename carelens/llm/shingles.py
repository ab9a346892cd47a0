"""Word shingles of a text as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9)]


def words(text: str | None) -> list[bytes]:
    """The words of a text: A-Z lower-cased, split at blanks, tabs and line ends."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct hashes of all runs of ``width`` words, sorted.

    A text with fewer words is one shingle, its whole sequence; a text without words has none.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    width = min(width, len(hashes))
    runs = len(hashes) - width + 1
    with np.errstate(over="ignore"):
        mixed = np.full(runs, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ hashes[i:i + runs]) * _MIX[0]
            mixed ^= mixed >> np.uint64(32)
        mixed = mixed * _MIX[1]
        mixed ^= mixed >> np.uint64(29)
        mixed = mixed * _MIX[2]
    return np.unique(mixed)


def digest(shingles: np.ndarray) -> tuple[int, int]:
    """A 128-bit fingerprint of a whole set, as two signed longs."""
    raw = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
    first, second = np.frombuffer(raw, np.int64)
    return int(first), int(second)
