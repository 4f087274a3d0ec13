"""Approximate passage matching under word-level edit distance, using CGK embedding and bit-sampling LSH.

The CGK random walk (Chakraborty, Goldenberg and Koucký, 2016) takes 2n steps over a sequence of
length n. Each step emits the current symbol and advances if the random bit for that step and symbol
is set. Two walks misaligned by an edit tend to resynchronize, so a small edit distance becomes a
small Hamming distance. Each hash key samples a few steps of a walk, as in Zhang and Zhang,
"EmbedJoin" (2017). Walks are added until synthetically edited items are found at the target recall.

Texts are scanned with item-length sliding windows. Items of similar length share a window size to
limit the number of sizes per text; verification always uses the full item.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Words that occur in the items get symbol ids starting at `FIRST_WORD`. All others map to `OTHER_WORD`.
PADDING, OTHER_WORD, FIRST_WORD = 0, 1, 2

SAMPLES_PER_KEY, KEYS_PER_WALK = 4, 4
WINDOW_GROWTH = 1.2

# Number of synthetic passages used to estimate recall, and the maximum number of walks to reach the target.
TRIALS, MAX_WALKS = 2000, 200

_WINDOW_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class PackedSequences:
    """Concatenated symbol sequences, each followed by one padding symbol that stops a walk from advancing."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[np.ndarray]) -> PackedSequences:
        lengths = np.array([len(sequence) for sequence in sequences], np.int64)
        ends = np.cumsum(lengths + 1) - 1
        symbols = np.full(lengths.sum() + len(lengths), PADDING, np.int32)
        for sequence, end in zip(sequences, ends):
            symbols[end - len(sequence) : end] = sequence
        return cls(symbols, ends - lengths, ends)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions)


class CGKEmbedding:
    """A random CGK embedding for fixed-size windows, with the steps sampled by each hash key."""

    def __init__(self, size: int, rng: np.random.Generator):
        self.size = size
        # The top bit of symbol * multiplier + offset is the step's random bit.
        self.multipliers, self.offsets = rng.integers(
            0, 2**32, (2, 2 * size), np.uint32
        )
        # Stratify the samples across the walk so that a key does not depend on a single word.
        stratified_samples = np.arange(SAMPLES_PER_KEY) + rng.random(
            (KEYS_PER_WALK, SAMPLES_PER_KEY)
        )
        self.sampled = (stratified_samples * 2 * size / SAMPLES_PER_KEY).astype(int)
        self.weights = rng.integers(0, 2**64, self.sampled.shape, np.uint64)

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the hash keys of the windows at `starts`, with shape (KEYS_PER_WALK, len(starts))."""
        keys = np.zeros((KEYS_PER_WALK, len(starts)), np.uint64)
        positions = starts.copy()
        ends = starts + self.size
        for step in range(self.sampled.max() + 1):
            emitted = symbols[positions].view(np.uint32) * (positions < ends)
            for key_index, sample_index in zip(*np.nonzero(self.sampled == step)):
                keys[key_index] += (emitted + np.uint64(1)) * self.weights[
                    key_index, sample_index
                ]
            positions += (
                emitted * self.multipliers[step] + self.offsets[step] >= 2**31
            ) & (emitted != PADDING)
        return keys


class WindowHashTables:
    """LSH tables for items that share a window size, with enough walks to reach the target recall."""

    def __init__(
        self,
        items: dict[int, np.ndarray],
        edit_rate: float,
        recall: float,
        rng: np.random.Generator,
    ):
        self.size = min(map(len, items.values()))
        self.max_edits = max_allowed_edits(max(map(len, items.values())), edit_rate)
        self.tables: list[tuple[CGKEmbedding, np.ndarray, np.ndarray]] = []
        item_indices = np.array(list(items))
        packed_items = PackedSequences.of(list(items.values()))
        source_items = rng.choice(item_indices, TRIALS)
        trials = PackedSequences.of(
            [
                _apply_random_edits(items[item_index], edit_rate, rng)
                for item_index in source_items
            ]
        )
        missed = np.arange(TRIALS)
        # Target half the allowed miss rate to leave a margin for sampling error.
        while len(missed) > TRIALS * (1 - recall) / 2:
            if len(self.tables) == MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks don't reach a recall of {recall} at an edit rate of {edit_rate}"
                )
            embedding = CGKEmbedding(self.size, rng)
            keys = embedding.keys(packed_items.symbols, packed_items.starts).ravel()
            self.tables.append(
                (
                    embedding,
                    np.sort(keys),
                    np.tile(item_indices, KEYS_PER_WALK)[np.argsort(keys)],
                )
            )
            # A window starts at every word of a text. Three are enough to measure a lower bound on recall.
            starts = np.minimum(
                trials.starts[missed, None] + np.arange(3), trials.ends[missed, None]
            ).ravel()
            positions, matched_items = _find_collisions(
                self.tables[-1], trials.symbols, starts
            )
            trial_indices = trials.owners(positions)
            missed = np.setdiff1d(
                missed, trial_indices[source_items[trial_indices] == matched_items]
            )

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of distinct (item index, window start) pairs that share a hash key."""
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            matches = [
                _find_collisions(
                    table, symbols, starts[offset : offset + _WINDOW_BATCH_SIZE]
                )
                for table in self.tables
            ]
            encoded_pairs = np.unique(
                np.concatenate(
                    [
                        item_indices * len(symbols) + positions
                        for positions, item_indices in matches
                    ]
                )
            )
            yield np.column_stack(np.divmod(encoded_pairs, len(symbols)))


class PassageIndex:
    """Index for finding passages within `edit_rate` of an item, in substitutions, deletions and insertions per item word."""

    def __init__(
        self,
        items: Sequence[np.ndarray],
        edit_rate: float,
        recall: float,
        seed: int = 0,
    ):
        self.items, self.edit_rate = items, edit_rate
        items_by_size: dict[int, dict[int, np.ndarray]] = {}
        size = 0
        for item_index in sorted(range(len(items)), key=lambda i: len(items[i])):
            if len(items[item_index]) > size * WINDOW_GROWTH:
                size = len(items[item_index])
            items_by_size.setdefault(size, {})[item_index] = items[item_index]
        rng = np.random.default_rng(seed)
        self.windows = [
            WindowHashTables(bucket, edit_rate, recall, rng)
            for bucket in items_by_size.values()
        ]
        self.known_pairs = np.zeros(2 ** (64 * sum(map(len, items))).bit_length(), bool)
        for item in items:
            self.known_pairs[self._pair_slots(item)] = True

    def search(self, texts: PackedSequences) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance per matching (text index, item index). Every match is verified exactly."""
        distances = {}
        for text_index, item_index, start, end in self._regions(texts):
            distance = min_substring_edit_distance(
                self.items[item_index].tolist(), texts.symbols[start:end].tolist()
            )
            if distance <= distances.get(
                (text_index, item_index),
                max_allowed_edits(len(self.items[item_index]), self.edit_rate),
            ):
                distances[text_index, item_index] = distance
        return distances

    def _regions(self, texts: PackedSequences) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start, end) for the candidate region around each run of colliding windows."""
        for tables, starts in self._possible_windows(texts.symbols):
            for pairs in filter(len, tables.collisions(texts.symbols, starts)):
                item_indices, positions = pairs.T
                text_indices = texts.owners(positions)
                boundaries = (
                    np.flatnonzero(
                        np.diff(item_indices)
                        | np.diff(text_indices)
                        | (np.diff(positions) > tables.size)
                    )
                    + 1
                )
                for first, last in zip([0, *boundaries], [*(boundaries - 1), -1]):
                    text_index = int(text_indices[first])
                    item_index = int(item_indices[first])
                    length = len(self.items[item_index])
                    start = positions[first] - length
                    end = positions[last] + 2 * length + tables.max_edits
                    yield text_index, item_index, max(
                        start, texts.starts[text_index]
                    ), min(end, texts.ends[text_index])

    def _possible_windows(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[WindowHashTables, np.ndarray]]:
        """Yield the tables and candidate starts for each window size, pruning windows that cannot start a match.

        An edit affects at most one word and two bigrams, so all the others must occur in some item.
        """
        is_known_bigram = self.known_pairs[self._pair_slots(symbols)]
        max_size = max((tables.size for tables in self.windows), default=0)
        word_cumsum, bigram_cumsum = (
            np.cumsum(np.pad(mask, (1, max_size + 1)), dtype=np.int32)
            for mask in (symbols >= FIRST_WORD, is_known_bigram)
        )
        for tables in self.windows:
            size, max_edits = tables.size, tables.max_edits
            bigram_counts = (
                bigram_cumsum[size - 1 :][: len(symbols)]
                - bigram_cumsum[: len(symbols)]
            )
            starts = np.flatnonzero(bigram_counts >= size - 1 - 2 * max_edits)
            yield tables, starts[
                word_cumsum[starts + size] - word_cumsum[starts] >= size - max_edits
            ]

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        """Hash each bigram to a slot. Collisions may cause extra windows to be embedded, but never false negatives."""
        unsigned = symbols.view(np.uint32)
        hashes = (unsigned[:-1] * np.uint32(0x9E3779B1) + unsigned[1:]) * np.uint32(
            0x85EBCA6B
        )
        return hashes >> np.uint32(33 - len(self.known_pairs).bit_length())


def max_allowed_edits(length: int, edit_rate: float) -> int:
    return int(length * edit_rate + 1e-9)


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`, using Myers' bit-vector algorithm (1999)."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = 2 ** len(pattern) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = full_mask & horiz_pos << 1 & diag_zero
    return min_distance


def _find_collisions(
    table: tuple, symbols: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts and item indices that share a hash key in one table."""
    embedding, sorted_keys, item_indices = table
    keys = embedding.keys(symbols, starts).ravel()
    bucket_starts = np.searchsorted(sorted_keys, keys)
    hits = np.flatnonzero(sorted_keys.take(bucket_starts, mode="clip") == keys)
    counts = np.searchsorted(sorted_keys, keys[hits], "right") - bucket_starts[hits]
    entry_indices = np.repeat(
        bucket_starts[hits] + counts - np.cumsum(counts), counts
    ) + np.arange(counts.sum())
    return np.repeat(starts[hits % len(starts)], counts), item_indices[entry_indices]


def _apply_random_edits(
    item: np.ndarray, edit_rate: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of the item with the maximum allowed number of random edits, prefixed with one `OTHER_WORD`."""
    symbols = item.tolist()
    for edit_type in rng.integers(0, 3, max_allowed_edits(len(item), edit_rate)):
        position = int(rng.random() * len(symbols))
        n_deleted, n_inserted = ((1, 1), (1, 0), (0, 1))[edit_type]
        symbols[position : position + n_deleted] = [OTHER_WORD] * n_inserted
    return np.array([OTHER_WORD, *symbols], np.int32)
