"""Arithmetic with the null handling that reports expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Return the sum over a group, or 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def round_amount(amount: ColumnOrName) -> Column:
    """Round an amount to six decimal places to remove floating-point summation error."""
    return F.round(amount, 6)


def at_least_zero(value: ColumnOrName) -> Column:
    """Clamp negative values to 0. Unlike `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, F.lit(0)).otherwise(value)


def array_sum(values: Column, dtype: str) -> Column:
    """Return the sum of an array's non-null elements, or null if there are none."""
    return F.aggregate(
        values,
        F.lit(None).cast(dtype),
        lambda acc, value: F.coalesce(acc + value, acc, value),
    )


def log_scale(value: ColumnOrName) -> Column:
    """Return ln(1 + x), treating null and negative values as 0."""
    return F.log1p(F.greatest(as_column(value), F.lit(0)))
