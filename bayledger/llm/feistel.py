"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate without a lookup table.

A Feistel network permutes the range up to the next power of four, and cycle walking re-encrypts
out-of-range values until they fall in range (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002). This takes fewer than four iterations on average. The permutation is suitable for
shuffling but is not cryptographically secure.
"""

import hashlib
from collections.abc import Callable

import numpy as np

from bayledger.llm.arrays import splitmix64


class FeistelPermutation:
    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._encipher)

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._decipher)

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"only numbers from 0 and below {self._size} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & self._mask)
        return left << self._half_bits | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._round_keys[::-1]:
            left, right = right ^ (splitmix64(left ^ key) & self._mask), left
        return left << self._half_bits | right
