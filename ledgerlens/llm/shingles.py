"""Words and word-shingle sets of whole texts, as 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text's set holds its distinct five-word shingles; a shorter text has
its whole word sequence as its only shingle, and a text without words an
empty set.
"""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MORE = np.uint64(0xBF58476D1CE4E5B9)


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A pseudo-random permutation of 64-bit values, another one for each seed."""
    x = (x + np.uint64(seed)) * _ODD
    x = (x ^ (x >> np.uint64(30))) * _MORE
    return x ^ (x >> np.uint64(27))


def sequence(tokens: list[bytes], width: int = WIDTH) -> np.ndarray:
    """Hash of the shingle at each word position, in text order."""
    if not tokens:
        return np.empty(0, np.uint64)
    width = min(width, len(tokens))
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = len(tokens) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = mix(out ^ each[i:i + n], i)
    return out


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(sequence(words(text), width))
