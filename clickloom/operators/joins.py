"""Joins whose cost stays linear under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.sequences import ForwardFill, scan, time_segment
from clickloom.session import BROADCAST_BYTES, checkpoint, get_shuffle_partitions

# Target rows per block, for each key and join side, in `blocked_join`.
BLOCK_ROWS = 256


def lookup(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `df` to `table`, whose keys must be unique unless this is a semi or anti join.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits skewed
    keys. It can only split a join that shuffles both sides itself, which a plain join to an
    aggregate does not; the null-safe condition forces that shuffle.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def estimate_row_bytes() -> Column:
    """Return a conservative estimate of a narrow row's size in a join hash table, in bytes."""
    return F.octet_length(F.struct("*").cast("string")) + 64


def can_broadcast(estimated_bytes: int) -> bool:
    """Return whether a table's summed `estimate_row_bytes` allows a broadcast, avoiding the other side's shuffle."""
    return estimated_bytes <= BROADCAST_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if it is small enough, to avoid shuffling the other join side."""
    return (
        F.broadcast(stored)
        if can_broadcast(stored.agg(F.sum(estimate_row_bytes())).first()[0] or 0)
        else stored
    )


def blocked_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner join two DataFrames, spreading each key's output across many tasks. Null keys never match.

    AQE detects skew from input size, so it misses keys whose few rows produce very many pairs.
    This join counts each side's rows per key, splits them into blocks, and joins each pair of
    blocks separately. A key with one block on each side is not replicated.
    """
    salted_key = [*key, "_left", "_right"]

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*key).agg(F.ceil(F.count("*") / block_rows).alias(output_col))

    block_counts = count_blocks(left, "_left").join(
        count_blocks(right, "_right"), list(key)
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            lookup(df, block_counts, key, "inner")
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col)))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_key)
        )

    return (
        add_salt(left, "_left", "_right")
        .join(add_salt(right, "_right", "_left"), salted_key)
        .drop("_left", "_right")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the nearest right row in time with the same key, or to nulls if there is none.

    The match is the latest row at or before the left timestamp, or with `forward` the earliest at or
    after it; `strict` excludes equal timestamps. Null keys never match. Both sides are unioned into
    one timeline, which avoids a per-key cross join.
    """
    direction = -1 if forward else 1
    value_cols = [name for name in right.columns if name not in key]
    left_timeline = left.select(
        *key,
        (F.unix_micros(left_time_col) * direction).alias("_time"),
        F.lit(0 if strict else 2).alias("_turn"),
        F.struct(*left.columns).alias("_row"),
    )
    right_timeline = right.dropna(subset=[*key, right_time_col]).select(
        *key,
        (F.unix_micros(right_time_col) * direction).alias("_time"),
        F.lit(1).alias("_turn"),
        F.struct(*value_cols).alias("_other"),
    )
    timeline = scan(
        checkpoint(left_timeline.unionByName(right_timeline, allowMissingColumns=True)),
        by=key,
        segment=time_segment(F.timestamp_micros("_time")),
        order=["_time", "_turn", "_other"],
        _match=ForwardFill("_other"),
    )
    return timeline.filter(F.col("_turn") != 1).select("_row.*", "_match.*")
