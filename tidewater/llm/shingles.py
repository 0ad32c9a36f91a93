"""Word and shingle hashes of one text, vectorised in numpy.

Words are the maximal runs of bytes other than space and the control characters 0x09-0x0D, with
A-Z lower-cased. Every word gets a 64-bit hash from prefix sums of a polynomial over its bytes, so a
text costs a fixed number of array operations whatever its number of words.
"""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)


class _Powers:
    """Powers of the polynomial's base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def grow(self, size: int) -> None:
        if size > len(self.up):
            size = 1 << size.bit_length()
            self.up = self._series(_BASE, size)
            self.down = self._series(_INVERSE, size)

    @staticmethod
    def _series(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of a common 64-bit hash)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class PrefixSums:
    """Polynomial hashes of any substrings of ``text``, from prefix sums."""

    def __init__(self, text: bytes, values: np.ndarray = np.arange(1, 257, dtype=np.uint64)) -> None:
        data = np.frombuffer(text, dtype=np.uint8)
        _POWERS.grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * _POWERS.up[:len(data)], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * _POWERS.down[starts]


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of ``text`` (UTF-8), in order."""
    data = np.frombuffer(text, dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    edge = np.diff(np.concatenate(([True], _IS_SPACE[data], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    return mix(PrefixSums(text, _LOWER).between(starts, ends))


def shingle_run(text: bytes, width: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Hashes of the runs of ``width`` words, in order and with repeats; a shorter text is one shingle,
    and a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    rolled = words[:count].copy()
    for step in range(1, width):
        rolled *= np.uint64(_BASE)
        rolled += words[step:step + count]
    return mix(rolled)


def shingle_hashes(text: bytes, width: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """The text's shingle set: the sorted distinct hashes of ``shingle_run``."""
    return np.unique(shingle_run(text, width))


def jaccard_counts(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted distinct arrays."""
    if len(left) > len(right):
        left, right = right, left
    if not len(left):
        return 0, len(right)
    at = np.searchsorted(right, left)
    at[at == len(right)] = 0
    common = int(np.count_nonzero(right[at] == left))
    return common, len(left) + len(right) - common
