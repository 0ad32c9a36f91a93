"""MinHash signatures of shingle sets, vectorised in numpy."""

from __future__ import annotations

import numpy as np

_CHUNK = 1024


class MinHash:
    """``size`` universal hash permutations h -> high half of (a * h + b), the same for every run with
    the same seed."""

    def __init__(self, size: int, seed: int = 0) -> None:
        draw = np.random.Generator(np.random.PCG64(seed))
        self.a = draw.integers(0, 1 << 63, size, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self.b = draw.integers(0, 1 << 63, size, dtype=np.uint64)[:, None]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """The least 32-bit value of each permutation; all ones for an empty set."""
        least = np.full(len(self.a), np.iinfo(np.uint64).max, dtype=np.uint64)
        for at in range(0, len(hashes), _CHUNK):
            values = self.a * hashes[None, at:at + _CHUNK]
            values += self.b
            np.minimum(least, values.min(axis=1), out=least)
        return (least >> np.uint64(32)).astype(np.uint32)
