"""Range partitioning of a corpus into size-balanced shards, using only DataFrame functions.

Records are ordered by a hash of their group and then by doc_id. Split points are quantiles of a
size-weighted sample of these keys. The resulting ranges are measured exactly, and oversized ones are
resampled and split again. A shard consists of consecutive ranges. Sampling only proposes split points:
balance depends on the exact sizes, and no task has to number more than one range's records.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.columns import (
    bind,
    array_literal,
    make_struct,
    unused_column_name,
    text_or_empty,
)
from clickloom.session import materialize

# Bytes per record in addition to its text.
RECORD_OVERHEAD_BYTES = 8

TOLERANCE, RANGE_ROWS = 0.005, 4_000_000

_PIECES_PER_CUT, _DRAWS_PER_PIECE = 32, 8
_LEAST, _GREATEST = -(2**63), 2**63 - 1

Key = tuple[int, int]


@dataclass(frozen=True)
class _KeyRange:
    """Key range from `start` (inclusive) to the next range's start (exclusive)."""

    start: Key
    weight: int = 0
    rows: int = 0
    divisible: bool = False


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    tolerance: float = TOLERANCE,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus 8), `shard` and `slot`, a contiguous zero-based index within the shard.

    Each shard is within `tolerance` of an equal share of the bytes, or within the largest record's size
    if that is greater. Records in the same `group` (identical texts by default) are adjacent, and are split
    across shards only if the group is too large for that balance. The result does not depend on partitioning.

    Null and empty texts have size 8 and form one group. A null doc_id sorts first in its group. Rows with
    the same group and doc_id count as one record, but each gets a slot. Empty input produces empty output.
    """
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST))
    key = make_struct(
        group=F.xxhash64(text_or_empty() if group is None else group), doc_id=doc_id
    )
    keys = materialize(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    ranges = _compute_range_stats(keys, [(_LEAST, _LEAST)])
    while split_plan := _plan_range_splits(ranges, n_shards, tolerance, range_rows):
        ranges = _compute_range_stats(
            keys,
            sorted(
                {r.start for r in ranges}
                | _sample_split_points(keys, ranges, split_plan)
            ),
        )
    shard_ids, slot_offsets = _assign_ranges_to_shards(ranges, n_shards)

    key_col = unused_column_name(docs, "key")
    range_col = unused_column_name(docs, "range")
    keyed_docs = docs.withColumns({key_col: key, "size": size})
    keyed_docs = keyed_docs.withColumn(
        range_col, _find_range_index(F.col(key_col), [r.start for r in ranges])
    )
    row_index = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col, "size")) - 1
    )
    shard = F.get(array_literal(shard_ids, "array<int>"), F.col(range_col))
    slot = (
        F.get(array_literal(slot_offsets, "array<long>"), F.col(range_col)) + row_index
    )
    return keyed_docs.withColumns({"shard": shard, "slot": slot}).drop(
        key_col, range_col
    )


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, group: Column | None = None
) -> None:
    """Write the output of `assign_shards` as a new Parquet dataset partitioned by shard, each file sorted by slot."""
    assign_shards(docs, n_shards, group).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def _find_range_index(key: Column, starts: list[Key]) -> Column:
    """Binary search for the index of the last range start that is less than or equal to `key`."""
    bounds = array_literal(
        [{"group": g, "doc_id": d} for g, d in starts],
        "array<struct<group: long, doc_id: long>>",
    )
    steps = F.lit([2**power for power in reversed(range(len(starts).bit_length()))])

    def search(target: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0),
            lambda i, step: F.when(
                F.get(bounds, i + step) <= target, i + step
            ).otherwise(i),
        )

    return bind(key, search)


def _compute_range_stats(keys: DataFrame, starts: list[Key]) -> list[_KeyRange]:
    totals = keys.groupBy(_find_range_index(F.col("key"), starts).alias("range")).agg(
        F.sum("size"),
        F.count("*"),
        (F.min("key.group") < F.max("key.group"))
        | (F.min("key.doc_id") < F.max("key.doc_id")),
    )
    stats_by_range = {index: stats for index, *stats in totals.collect()}
    return [
        _KeyRange(start, *stats_by_range.get(index, ()))
        for index, start in enumerate(starts)
    ]


def _plan_range_splits(
    ranges: list[_KeyRange], n_shards: int, tolerance: float, range_rows: int
) -> dict[int, int]:
    """Return a subrange count for each range with too many rows for a task, or too many bytes at a shard boundary."""
    total_bytes = sum(r.weight for r in ranges)
    offset = 0
    split_plan = {}
    max_bytes = tolerance * total_bytes / n_shards
    for index, key_range in enumerate(ranges):
        if key_range.divisible:
            n_boundaries = (
                (offset + key_range.weight) * n_shards - 1
            ) // total_bytes - offset * n_shards // total_bytes
            if key_range.rows > range_rows or (
                n_boundaries and key_range.weight > max_bytes
            ):
                splits_for_balance = min(
                    _PIECES_PER_CUT * n_boundaries,
                    math.ceil(3 * key_range.weight / max_bytes),
                )
                split_plan[index] = max(
                    splits_for_balance, 3 * key_range.rows // range_rows
                )
        offset += key_range.weight
    return split_plan


def _sample_split_points(
    keys: DataFrame, ranges: list[_KeyRange], split_plan: dict[int, int]
) -> set[Key]:
    """Sample size-weighted quantiles of each oversized range. Sample size scales with subranges, not data volume."""
    rates = [
        _DRAWS_PER_PIECE * split_plan.get(index, 0) / max(r.weight, 1)
        for index, r in enumerate(ranges)
    ]
    rate = F.get(array_literal(rates, "array<double>"), F.col("range"))
    candidates = keys.withColumn(
        "range", _find_range_index(F.col("key"), [r.start for r in ranges])
    ).filter(rate > 0)
    records = candidates.groupBy("range", "key").agg(F.sum("size").alias("weight"))
    jitter = F.pmod(F.xxhash64("key", F.lit(len(ranges))), F.lit(2**52)) / 2**52
    sampled = records.select(
        "range", "key", F.floor(F.col("weight") * rate + jitter).alias("draws")
    ).filter("draws > 0")
    samples = defaultdict(list)
    for index, key, n_draws in sorted(sampled.collect()):
        samples[index] += [tuple(key)] * n_draws

    split_points = set()
    for index, sample in samples.items():
        last_split = ranges[index].start
        for group, doc_id in sample[_DRAWS_PER_PIECE::_DRAWS_PER_PIECE]:
            # Split before the group. If the group repeats, split before the record; if that repeats too, after it.
            next_key = (
                (group, doc_id + 1)
                if doc_id < _GREATEST
                else (min(group + 1, _GREATEST), _LEAST)
            )
            options = [(group, _LEAST), (group, doc_id), next_key]
            last_split = options[min(bisect_right(options, last_split), 2)]
            split_points.add(last_split)
    return split_points


def _assign_ranges_to_shards(
    ranges: list[_KeyRange], n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and its starting slot within that shard."""
    ends = list(accumulate(r.weight for r in ranges))
    shard_ids = [
        (2 * end - r.weight) * n_shards // max(2 * ends[-1], 1)
        for r, end in zip(ranges, ends)
    ]
    row_counts, slot_offsets = defaultdict(int), []
    for key_range, shard in zip(ranges, shard_ids):
        slot_offsets.append(row_counts[shard])
        row_counts[shard] += key_range.rows
    return shard_ids, slot_offsets
