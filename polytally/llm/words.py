"""Words and word hashes of UTF-8 texts.

Texts are handled as bytes, whose ``split``, ``strip`` and ``lower`` know only
ASCII: words are separated by space and U+0009 to U+000D, and only A to Z are
lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

SPACES = frozenset(b" \t\n\v\f\r")
SLICE_BYTES = 1 << 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
OTHER_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def slices(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes, cut where a space stands, so
    that the word list of a very long text is never held whole."""
    at = 0
    while len(text) - at > size:
        end = at + size
        while end < len(text) and text[end] not in SPACES:
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    parts = []
    for part in slices(text or b""):
        words = part.split()
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def window_hashes(hashes: np.ndarray, width: int, multiplier: np.uint64 = MULTIPLIER) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of every window of ``width`` words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, width):
        out *= multiplier
        out += hashes[j : j + n]
    return out


def covered(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that begins where ``starts`` is true."""
    edge = np.zeros(n_words + 1, np.int64)
    at = np.nonzero(starts)[0]
    edge[at] += 1
    edge[at + width] -= 1
    return np.cumsum(edge[:-1]) > 0
