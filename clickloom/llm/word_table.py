"""Array-backed cache of token ids per word, for vectorized lookup of a batch of words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from clickloom.llm.batches import BoundedCache

# A key packs a word's bytes and length into two 64-bit integers. Longer words fall back to a `BoundedCache`.
KEY_BYTES, MEMO_WORDS = 15, 100_000

# The table uses 24 bytes per slot and is cleared when the token id pool exceeds its size limit.
SLOT_BITS, POOL_BYTES = 21, 2**26

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WordTable:
    """Direct-mapped cache for `encode`, which converts a word to 32-bit token ids.

    Each word hashes to one slot and evicts any existing entry. Full keys are compared, so a hash
    collision only causes a cache miss.
    """

    def __init__(
        self,
        encode: Callable[[bytes], bytes],
        slot_bits: int = SLOT_BITS,
        pool_bytes: int = POOL_BYTES,
    ):
        self.memo = BoundedCache(encode, MEMO_WORDS)
        self.shift = 64 - slot_bits
        self.pool_bytes = pool_bytes
        self.entries = np.zeros((2**slot_bits, 3), np.uint64)
        self.pool = bytearray()

    def lookup(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word token counts. `data` needs `KEY_BYTES` of trailing padding."""
        if len(self.pool) > self.pool_bytes:
            self.entries.fill(0)
            self.pool.clear()
        lengths = ends - starts
        low, high = _pack_keys(data, starts, lengths)
        slots = (
            (low * _GOLDEN_RATIO + (low >> 32) + high) * _GOLDEN_RATIO >> self.shift
        ).view(np.int64)
        stored_low, stored_high, packed_spans = self.entries.take(slots, axis=0).T
        offsets = (packed_spans >> 32).view(np.int64)
        counts = (packed_spans & 0xFFFFFFFF).view(np.int64)

        misses = np.flatnonzero(
            (stored_low != low) | (stored_high != high) | (lengths > KEY_BYTES)
        )
        words = [
            data[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        offsets[misses], counts[misses] = self._pooled(words)
        cacheable = misses[lengths[misses] <= KEY_BYTES]
        inserts = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self.entries[slots[inserts]] = np.stack(
            [
                low[inserts],
                high[inserts],
                (offsets[inserts] << 32 | counts[inserts]).view(np.uint64),
            ],
            1,
        )

        positions = np.repeat(offsets - np.cumsum(counts) + counts, counts)
        positions += np.arange(len(positions))
        return np.frombuffer(self.pool, np.int32).take(positions), counts

    def _pooled(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Append the words' token ids to the pool and return each word's pool offset and token count."""
        encoded = list(map(self.memo.__getitem__, words))
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        offsets = len(self.pool) // 4 + np.cumsum(counts) - counts
        self.pool += b"".join(encoded)
        return offsets, counts


def _pack_keys(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sliding_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    low = sliding_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    high = sliding_view[starts + 8] & _PREFIX_MASKS.take(lengths - 8, mode="clip")
    return low, high | lengths.view(np.uint64) << 56
