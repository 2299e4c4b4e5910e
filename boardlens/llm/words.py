"""Words of texts as 64-bit digests, for operators that compare word sequences."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

PRIME = np.uint64(0x9E3779B97F4A7C15)


def word_digests(text: str | None, lower: bool = False) -> np.ndarray:
    """A digest of each word; words are runs of anything but ASCII blanks.  lower: A-Z count as a-z."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = (data.lower() if lower else data).split()  # both know ASCII only when they work on bytes
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a digest over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_digests(words: np.ndarray, size: int) -> np.ndarray:
    """A digest of each run of size words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * PRIME + words[i:i + len(out)]
    return mix(out)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct runs of size words, A-Z lower-cased; a shorter text's whole sequence is its only one."""
    words = word_digests(text, lower=True)
    return np.unique(window_digests(words, min(size, len(words)))) if len(words) else words


def in_pieces(values: Iterable, size: int):
    """Slices of a sequence, so that batches of long texts need little memory."""
    for at in range(0, len(values), size):
        yield values[at:at + size]
