"""Simple-8b encoding: each word has a 4-bit selector and packs as many integers as fit in its low 60 bits.

Based on Anh and Moffat, "Index compression using 64-bit words" (2010). Selector 0 is an escape here:
its word holds the top four bits of the value in the next word, so any 64-bit integer can be stored.
Words never span blocks, so blocks can be decoded independently and packing is vectorized across them.
"""

from __future__ import annotations

import numpy as np

IDS_PER_BLOCK = 512

# Values per word and bits per value, indexed by selector.
VALUES_PER_WORD = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = np.array([4, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
ESCAPE, SINGLE = 0, 15

_PAYLOAD_BITS = np.uint64(60)
_SENTINEL_WIDTH = 255


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers, returning the packed words and the first word index of each block of `IDS_PER_BLOCK` values."""
    values = ids.astype(np.int64).view(np.uint64)
    best_selectors = _find_best_selectors(values)
    starts = _find_word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets, shifts, mask = _get_word_layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            (values[starts[word_indices] + offsets] & mask) << shifts
        )
    top_bits = values[starts] >> _PAYLOAD_BITS
    overflows = np.flatnonzero(top_bits)
    words = np.insert(words, overflows, top_bits[overflows])
    starts = np.insert(starts, overflows, starts[overflows])
    return words, np.searchsorted(starts, np.arange(0, len(values), IDS_PER_BLOCK))


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode the integers from the words of any sequence of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = VALUES_PER_WORD[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets, shifts, mask = _get_word_layout(selector)
        values[starts[word_indices] + offsets] = (words[word_indices] >> shifts) & mask
    is_escape = selectors == ESCAPE
    values[starts[is_escape]] |= words[is_escape] << _PAYLOAD_BITS
    return values.view(np.int64)


def _get_word_layout(selector: int) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Return a word's value offsets and bit shifts as column vectors, and the bit mask for a single value."""
    offsets = np.arange(VALUES_PER_WORD[selector])[:, None]
    width = int(BIT_WIDTHS[selector])
    return offsets, (offsets * width).astype(np.uint64), np.uint64(2**width - 1)


def _find_best_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, find the selector that packs the most values without crossing a block boundary."""
    smeared = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        smeared |= smeared >> np.uint64(shift)
    widths = np.pad(
        np.bitwise_count(smeared),
        (0, -len(values) % IDS_PER_BLOCK),
        constant_values=_SENTINEL_WIDTH,
    )
    widths = np.pad(
        widths.reshape(-1, IDS_PER_BLOCK),
        ((0, 0), (0, VALUES_PER_WORD.max())),
        constant_values=_SENTINEL_WIDTH,
    )
    max_widths = widths[:, :IDS_PER_BLOCK].copy()
    best_selectors = np.full(max_widths.shape, SINGLE, np.uint8)
    for selector in range(SINGLE - 1, ESCAPE, -1):
        for offset in range(VALUES_PER_WORD[selector + 1], VALUES_PER_WORD[selector]):
            np.maximum(
                max_widths, widths[:, offset : offset + IDS_PER_BLOCK], out=max_widths
            )
        # If a selector fits, every selector that packs fewer values also fits.
        fits = max_widths <= BIT_WIDTHS[selector]
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors.ravel()[: len(values)]


def _find_word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Find the start position of each word under greedy packing, vectorized across blocks."""
    visited = np.zeros(len(best_selectors) + 1, bool)
    visited[-1] = True
    positions = np.arange(0, len(best_selectors), IDS_PER_BLOCK)
    while len(positions):
        visited[positions] = True
        positions = positions + VALUES_PER_WORD[best_selectors[positions]]
        positions = positions[~visited[positions]]
    return np.flatnonzero(visited[:-1])
