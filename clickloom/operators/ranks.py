"""Exact ranks and medians, computed from value counts to avoid sorting whole groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.sequences import GroupSum, RunningSum, magnitude_segment, scan


def rank_values(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each distinct non-null value per group, with row counts `below` it, `above` it and `in_group`."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("equal"))
    )
    ranked = scan(
        counts,
        by=by,
        segment=magnitude_segment(value_col),
        order=[value_col],
        at_most=RunningSum("equal"),
        in_group=GroupSum("equal"),
    )
    return ranked.select(
        *by,
        value_col,
        (F.col("at_most") - F.col("equal")).alias("below"),
        (F.col("in_group") - F.col("at_most")).alias("above"),
        "in_group",
    )


def exact_median(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each group with non-null values, averaging the middle two for an even count."""
    is_middle_value = 2 * F.greatest("below", "above") <= F.col("in_group")
    return (
        rank_values(df, by, value_col)
        .filter(is_middle_value)
        .groupBy(*by)
        .agg(F.avg(value_col).alias(output_col))
    )
