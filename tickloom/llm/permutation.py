"""A keyed permutation of 0..size-1 that any task can evaluate without a lookup table."""

import hashlib
from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network over the smallest even bit width that covers `size` values.

    An out-of-range output is re-encrypted until it falls in range. This cycle-walking keeps the
    mapping bijective (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002) and takes
    at most four iterations on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices, np.int64).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"numbers must lie in 0..{self.size - 1}")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
