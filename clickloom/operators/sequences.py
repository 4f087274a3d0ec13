"""Skew-resistant ordered window functions for groups of any size.

A Spark window processes each group in one task, which a hot key such as a crawler or popular page
would overload. `scan` splits each group into consecutive segments instead. Windows run within a
segment, and state is carried between segments through one summary row per segment. The summaries
also reveal segments skewed by a traffic burst, which are split further by range partitioning.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column, alias_columns
from clickloom.functions.times import MICROS_PER_MINUTE, time_bucket
from clickloom.session import checkpoint, get_shuffle_partitions

SEGMENT_WIDTH = 15 * MICROS_PER_MINUTE

# Segments with at most this many rows are never worth splitting.
MIN_CROWD = 100_000


def time_segment(timestamp: ColumnOrName) -> Column:
    """Bucket timestamps into segments: at most 96 per group per day, regardless of row count."""
    return time_bucket(timestamp, SEGMENT_WIDTH)


def magnitude_segment(value: ColumnOrName) -> Column:
    """Bucket numbers into log-scale segments about 1% wide, so that a few thousand cover any range."""
    value = as_column(value)
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 100)


class OrderedWindows:
    """Ascending and descending window specs for a given partitioning and ordering."""

    def __init__(
        self, partition: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
    ):
        self._partition, self._order = partition, order

    @property
    def forward(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self._order)

    @property
    def backward(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(
            *(as_column(c).desc() for c in self._order)
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class ScanStep(ABC):
    """One output column of `scan`. Set `rising` for cheaper summaries if `value` is non-decreasing in sort order."""

    def __init__(self, value: ColumnOrName, rising: bool = False):
        self.value, self.rising = as_column(value), rising

    def _first_by(self, position: Column) -> Column:
        return F.min(self.value) if self.rising else F.min_by(self.value, position)

    def _last_by(self, position: Column) -> Column:
        return F.max(self.value) if self.rising else F.max_by(self.value, position)

    @abstractmethod
    def summarise(self, position: Column) -> Column:
        """Aggregate a segment's rows into the summary that other segments need."""

    @abstractmethod
    def carry(self, summary: Column, segment_windows: OrderedWindows) -> Column:
        """Compute the value carried into a segment from the other segments' summaries."""

    @abstractmethod
    def finish(self, carried: Column, row_windows: OrderedWindows) -> Column:
        """Compute a row's output from its own segment and the carried value."""


class RunningSum(ScanStep):
    """The cumulative sum up to and including the current row, treating nulls as 0."""

    def summarise(self, position):
        return F.sum(self.value)

    def carry(self, summary, segment_windows):
        return F.sum(summary).over(_preceding_frame(segment_windows.forward))

    def finish(self, carried, row_windows):
        zero = F.lit(0)
        return F.coalesce(carried, zero) + F.coalesce(
            F.sum(self.value).over(_cumulative_frame(row_windows.forward)), zero
        )


class RowNumber(RunningSum):
    """The 1-based row number within the group."""

    def __init__(self):
        super().__init__(F.lit(1))


class GroupSum(ScanStep):
    """The sum over the whole group, treating nulls as 0."""

    def summarise(self, position):
        return F.sum(F.coalesce(self.value, F.lit(0)))

    def carry(self, summary, segment_windows):
        other_segments_sum = (
            F.sum(summary).over(_unbounded_frame(segment_windows.forward)) - summary
        )
        return F.when(other_segments_sum != 0, other_segments_sum)

    def finish(self, carried, row_windows):
        zero = F.lit(0)
        return F.coalesce(carried, zero) + F.coalesce(
            F.sum(self.value).over(_unbounded_frame(row_windows.forward)), zero
        )


class Lag(ScanStep):
    """The previous row's value, or null for the first row."""

    def summarise(self, position):
        return self._last_by(position)

    def carry(self, summary, segment_windows):
        return F.lag(summary).over(segment_windows.forward)

    def finish(self, carried, row_windows):
        is_segment_start = F.lag(F.lit(True)).over(row_windows.forward).isNull()
        return F.when(is_segment_start, carried).otherwise(
            F.lag(self.value).over(row_windows.forward)
        )


class Lead(ScanStep):
    """The next row's value, or null for the last row."""

    def summarise(self, position):
        return self._first_by(position)

    def carry(self, summary, segment_windows):
        return F.lead(summary).over(segment_windows.forward)

    def finish(self, carried, row_windows):
        is_segment_end = F.lead(F.lit(True)).over(row_windows.forward).isNull()
        return F.when(is_segment_end, carried).otherwise(
            F.lead(self.value).over(row_windows.forward)
        )


class ForwardFill(ScanStep):
    """The last non-null value at or before the current row."""

    def summarise(self, position):
        return self._last_by(F.when(self.value.isNotNull(), position))

    def carry(self, summary, segment_windows):
        return F.last(summary, ignorenulls=True).over(
            _preceding_frame(segment_windows.forward)
        )

    def finish(self, carried, row_windows):
        return F.coalesce(
            F.last(self.value, ignorenulls=True).over(
                _cumulative_frame(row_windows.forward)
            ),
            carried,
        )


class PreviousNonNull(ForwardFill):
    """The last non-null value strictly before the current row."""

    def finish(self, carried, row_windows):
        return F.coalesce(
            F.last(self.value, ignorenulls=True).over(
                _preceding_frame(row_windows.forward)
            ),
            carried,
        )


class BackwardFill(ScanStep):
    """The first non-null value at or after the current row."""

    def summarise(self, position):
        return self._first_by(F.when(self.value.isNotNull(), position))

    def carry(self, summary, segment_windows):
        return F.last(summary, ignorenulls=True).over(
            _preceding_frame(segment_windows.backward)
        )

    def finish(self, carried, row_windows):
        return F.coalesce(
            F.last(self.value, ignorenulls=True).over(
                _cumulative_frame(row_windows.backward)
            ),
            carried,
        )


def scan(
    df: DataFrame,
    *,
    by: Sequence[str],
    segment: Column,
    order: Sequence[ColumnOrName],
    per_group: Callable[[DataFrame], DataFrame] | None = None,
    **steps: ScanStep,
) -> DataFrame:
    """Add one column per step, computed in `order` within each group. Null is a valid group key.

    `segment` must be non-decreasing in `order`. `df` is read twice, first for only a few columns, so it
    should be materialized or cheap to recompute. `per_group` may join extra columns to a DataFrame that
    has the `by` columns. These are joined back with the summaries, which avoids another shuffle of `df`.
    """
    key = ["_segment", "_slice", *by]
    position = F.struct(*order)
    aggs = [
        F.count("*").alias("_rows"),
        *(step.summarise(position).alias(name) for name, step in steps.items()),
    ]
    segmented = df.withColumns({"_segment": segment, "_slice": F.lit(0)})
    summaries = checkpoint(segmented.groupBy(*key).agg(*aggs))
    if (sliced := _split_skewed_segments(segmented, summaries, key, order)) is not None:
        segmented = sliced
        summaries = sliced.groupBy(*key).agg(*aggs)

    segment_windows = OrderedWindows(by, ["_segment", "_slice"])
    carry_cols = {
        f"_carried_{name}": step.carry(F.col(name), segment_windows)
        for name, step in steps.items()
    }
    carried = summaries.select(*key, *alias_columns(carry_cols))
    if per_group:
        carried = per_group(carried)
    extra_cols = [name for name in carried.columns if name not in (*key, *carry_cols)]
    # Most groups fit into one segment and have nothing to carry, which keeps the join small.
    carried = carried.dropna(how="all", subset=[*carry_cols, *extra_cols])

    # A single struct key makes the join null-safe and lets the join and the windows share one shuffle.
    join_key = F.struct(*key).alias("_part")
    row_windows = OrderedWindows(["_part"], order)
    joined = segmented.select(*df.columns, join_key).join(
        carried.select(join_key, *carry_cols, *extra_cols), "_part", "left"
    )
    outputs = {
        name: step.finish(F.col(f"_carried_{name}"), row_windows)
        for name, step in steps.items()
    }
    return joined.select(*df.columns, *alias_columns(outputs), *extra_cols)


def _split_skewed_segments(
    df: DataFrame,
    summaries: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame | None:
    """Split segments that exceed the per-task row threshold into even slices, or return None if none do."""
    total_rows, max_segment_rows = summaries.agg(F.sum("_rows"), F.max("_rows")).first()
    skew_threshold = max(
        MIN_CROWD, (total_rows or 0) // get_shuffle_partitions(df.sparkSession)
    )
    if (max_segment_rows or 0) <= skew_threshold:
        return None
    # There are always fewer skewed segments than shuffle partitions, so their keys are safe to broadcast.
    skewed_segments = summaries.filter(F.col("_rows") > skew_threshold)
    num_slices = 2 * skewed_segments.agg(F.sum("_rows")).first()[0] // skew_threshold
    skewed_keys = F.broadcast(skewed_segments.select(F.struct(*key).alias("_part")))
    condition = F.struct(*key) == F.col("_part")
    # A checkpointed row ID breaks ties between identical rows and keeps the split deterministic on retry.
    skewed_rows = checkpoint(
        df.join(skewed_keys, condition, "left_semi").withColumn(
            "_tie", F.monotonically_increasing_id()
        )
    )
    sliced = skewed_rows.repartitionByRange(
        num_slices, *key, *order, "_tie"
    ).withColumn("_slice", F.spark_partition_id())
    return df.join(skewed_keys, condition, "left_anti").unionByName(
        checkpoint(sliced.drop("_tie"))
    )
