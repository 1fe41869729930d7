"""Hashes of words, shingles and substrings of a text, computed with numpy for whole texts.

A text's bytes are mapped to random 64-bit numbers and summed up, weighted with the powers of
an odd number. The hash of any substring then follows from two of the running sums, so all
words or windows of a text are hashed in a few vector operations. Memory is proportional to
the longest text.
"""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on each other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers = {n: np.ones(1, np.uint64) for n in ("up", "down")}

#: Bytes A-Z to a-z; all others stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _power(name: str, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        base = _ODD if name == "up" else pow(_ODD, -1, 1 << 64)
        values = np.full(max(n, 1 << 16), base, np.uint64)
        values[0] = 1
        _powers[name] = np.multiply.accumulate(values)
    return _powers[name]


class Text:
    """Running hash sums over the bytes of one text."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _power("up", len(data))[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, end): equal exactly for equal bytes, up to chance."""
        h = (self.sums[ends] - self.sums[starts]) * _power("down", len(self.data) + 1)[starts]
        return mix(h + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def word_bytes(separators: bytes) -> np.ndarray:
    """Lookup table that is True for bytes that belong to words."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    return is_word


#: Words between white space.
SPACED = word_bytes(b" \t\n\x0b\f\r")


def words(text: str | None, is_word: np.ndarray = SPACED) -> tuple[Text, np.ndarray, np.ndarray]:
    """The text with A-Z in lower case, and the starts and ends of its words in bytes."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return Text(data), edges[::2], edges[1::2]


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` words; empty if there are fewer words."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += word_hashes[k : k + n] * np.uint64((_ODD * (2 * k + 3)) & _MASK | 1)
    return mix(total)
