"""Benchmark decontamination: find documents that contain exact or near-duplicate benchmark items.

Texts are compared as sequences of case-folded words, ignoring punctuation, whitespace and case. The
benchmark is indexed in blocks of bounded size. Each block is broadcast and matched against all
documents in one pass without a shuffle, so neither hot sources nor duplicates cause skew.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickloom.llm.batches import map_column, to_strings
from clickloom.llm.cgk import FIRST_WORD, OTHER_WORD, PassageIndex, PackedSequences
from clickloom.llm.columns import unused_column_name
from clickloom.session import materialize

EDIT_RATE, TARGET_RECALL = 0.2, 0.95

# Target number of benchmark characters per broadcast index.
BLOCK_CHARACTERS = 2**21

_LEAKS_SCHEMA = "array<struct<edit_distance: int, item_id: long>>"
_WORD_PATTERN = re.compile(r"\w+")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    recall: float = TARGET_RECALL,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add `leaks`: the (edit_distance, item_id) of each benchmark item matching a passage, in ascending distance order.

    A passage matches if it is within `edit_rate` word edits per item word. Exact matches are always
    found, matches at the maximum distance are found with probability at least `recall`, and every
    reported match is verified. Rows are searched independently and without truncation, so duplicate
    rows are preserved. Documents and items whose text is null or has no words never match. Duplicate
    items are reported once, but identical texts with different ids are reported once per id.
    """
    df, leaks_col = _with_leaks(docs, benchmark, edit_rate, recall, block_characters)
    return df.withColumn("leaks", F.col(leaks_col)).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the rows for which `find_leaks` finds no matches, with their columns unchanged."""
    df, leaks_col = _with_leaks(docs, benchmark, edit_rate, recall, BLOCK_CHARACTERS)
    return df.filter(F.size(leaks_col) == 0).drop(leaks_col)


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float,
    recall: float,
    block_characters: int,
) -> tuple[DataFrame, str]:
    if not 0 <= edit_rate < 1 or not 0 < recall < 1:
        raise ValueError("edit_rate and recall must lie between 0 and 1")
    leaks_col = unused_column_name(docs, "all_leaks")
    new_leaks_col = unused_column_name(docs, "new_leaks")
    df = docs.withColumn(leaks_col, F.array().cast(_LEAKS_SCHEMA))
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, block_characters)
    ):
        if block_index:
            # Materialize the previous pass so executors hold only one block in memory at a time.
            df = materialize(df, "leaks")
        df = map_column(
            df,
            "text",
            _LeakSearcher(items, edit_rate, recall),
            f"{new_leaks_col} {_LEAKS_SCHEMA}",
            keep_source=True,
        )
        df = df.withColumn(
            leaks_col, F.sort_array(F.concat(leaks_col, new_leaks_col))
        ).drop(new_leaks_col)
    return df, leaks_col


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[Row]]:
    """Yield deduplicated benchmark items in size-bounded blocks, in a deterministic order."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    items = materialize(items, "benchmark-items")
    n_blocks = -(
        -(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_characters
    )
    for block_index in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
        ).collect()
        if items_with_words := [
            item for item in block if _WORD_PATTERN.search(item["text"])
        ]:
            yield sorted(items_with_words, key=lambda item: item["text"])


class _LeakSearcher:
    def __init__(self, items: list[Row], edit_rate: float, recall: float):
        self.symbols: dict[str, int] = {}
        ids_by_sequence = defaultdict(list)
        for item_id, text in items:
            words = _WORD_PATTERN.findall(text.casefold())
            ids_by_sequence[
                tuple(
                    self.symbols.setdefault(w, FIRST_WORD + len(self.symbols))
                    for w in words
                )
            ].append(item_id)
        self.item_ids = list(ids_by_sequence.values())
        self.index = PassageIndex(
            [np.array(sequence, np.int32) for sequence in ids_by_sequence],
            edit_rate,
            recall,
        )

    def _symbols_of(self, text: str) -> np.ndarray:
        words = _WORD_PATTERN.findall(text.casefold())
        return np.fromiter(
            map(self.symbols.get, words, repeat(OTHER_WORD)), np.int32, len(words)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        leaks = [[] for _ in range(len(texts))]
        for (text_index, item_index), distance in self.index.search(
            PackedSequences.of([*map(self._symbols_of, to_strings(texts))])
        ).items():
            leaks[text_index] += [
                (distance, item_id) for item_id in self.item_ids[item_index]
            ]
        return pa.array(
            leaks,
            pa.list_(pa.struct({"edit_distance": pa.int32(), "item_id": pa.int64()})),
        )
