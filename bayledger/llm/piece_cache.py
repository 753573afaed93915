"""Token id cache for short text pieces, built to look up millions of pieces at a time.

A Python dict lookup would cost more per piece than copying its ids, so this uses an array-backed
open-addressing hash table with vectorised probing.
"""

from collections.abc import Callable
from itertools import chain

import numpy as np
import xxhash

from bayledger.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges

# Pieces up to this many bytes are stored inline in the key with their length. Longer ones are hashed.
_KEY_BYTES = 15
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASHED_KEY_FLAG = np.uint64(1 << 63)


class PieceCache:
    """Hash table with ``2 ** slot_bits`` 24-byte slots, cleared when the load factor exceeds 2/3."""

    def __init__(self, dtype: np.dtype, slot_bits: int = 21):
        self._dtype = dtype
        self._slot_bits = slot_bits
        self._n_slots = 1 << slot_bits
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros((self._n_slots, 2), np.uint64)
        # The (offset, count) of each slot's ids in the pool. Offset 0 is reserved for empty slots.
        self._spans = np.zeros((self._n_slots, 2), np.int32)
        self._pool = np.zeros(1, self._dtype)
        self._n_pieces = 0

    def ids_of(
        self,
        content: bytes,
        offsets: np.ndarray,
        encode: Callable[[list[str]], list[list[int]]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of the pieces delimited by ``offsets``, and the count per piece.

        ``encode`` is called only with pieces that miss the cache.
        """
        content += bytes(16)
        results = [(self._pool[:0], self._spans[:0, 1])]
        batch_size = self._n_slots // 16
        for start in range(0, len(offsets) - 1, batch_size):
            if (
                3 * self._n_pieces > 2 * self._n_slots
                or len(self._pool) > 4 * self._n_slots
            ):
                self._clear()
            batch_offsets = offsets[start : start + batch_size + 1]
            slots = self._claim(_compute_cache_keys(content, batch_offsets))
            spans = self._spans.take(slots, axis=0)
            misses = np.flatnonzero(spans[:, 0] == 0)
            new_slots, first_indices = np.unique(slots[misses], return_index=True)
            texts = [
                piece.decode()
                for piece in _slice_pieces(
                    content, batch_offsets, misses[first_indices]
                )
            ]
            self._store(new_slots, encode(texts))
            spans[misses] = self._spans[slots[misses]]
            results.append(
                (self._pool.take(concat_ranges(spans[:, 0], spans[:, 1])), spans[:, 1])
            )
        ids, counts = map(np.concatenate, zip(*results))
        return ids, counts

    def _claim(self, keys: np.ndarray) -> np.ndarray:
        """Find or allocate a slot for each key, resolving collisions by linear probing."""
        hashes = splitmix64(keys[:, 0] ^ splitmix64(keys[:, 1]))
        slots = (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        pending = np.flatnonzero(_keys_differ(self._keys.take(slots, axis=0), keys))
        while len(pending):
            probed_slots = slots[pending]
            pending_keys = keys[pending]
            is_free = self._keys[probed_slots, 1] == 0
            self._keys[probed_slots[is_free]] = pending_keys[is_free]
            pending = pending[_keys_differ(self._keys[probed_slots], pending_keys)]
            slots[pending] = (slots[pending] + 1) % self._n_slots
        return slots

    def _store(self, slots: np.ndarray, encoded: list[list[int]]) -> None:
        counts = np.fromiter(map(len, encoded), np.int64)
        self._spans[slots] = np.column_stack(
            [len(self._pool) + lengths_to_offsets(counts)[:-1], counts]
        )
        self._pool = np.append(
            self._pool, np.fromiter(chain.from_iterable(encoded), self._dtype)
        )
        self._n_pieces += len(slots)


def _keys_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, 0] != right[:, 0]) | (left[:, 1] != right[:, 1])


def _slice_pieces(
    content: bytes, offsets: np.ndarray, indices: np.ndarray
) -> list[bytes]:
    return [
        content[start:end]
        for start, end in zip(offsets[indices].tolist(), offsets[indices + 1].tolist())
    ]


def _compute_cache_keys(content: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a key of two 64-bit words per piece. The second word is never 0."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    word_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    keys = np.empty((len(starts), 2), np.uint64)
    keys[:, 0] = word_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    keys[:, 1] = word_view[starts + 8] & _PREFIX_MASKS.take(lengths - 8, mode="clip")
    keys[:, 1] |= lengths.view(np.uint64) << np.uint64(56)
    long_indices = np.flatnonzero(lengths > _KEY_BYTES)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, _slice_pieces(content, offsets, long_indices))
    )
    keys[long_indices] = (
        np.frombuffer(digests, np.uint64).reshape(-1, 2) | _HASHED_KEY_FLAG
    )
    return keys
