"""Date spines and gap filling for daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import explode_date_range
from clickloom.session import checkpoint


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum of `date_col`, inclusive."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(explode_date_range("first", "last").alias(date_col))


def fill_missing_dates(daily: DataFrame, date_col: str) -> DataFrame:
    """Add a null-filled row for each date missing between a daily table's first and last dates."""
    daily = checkpoint(daily)
    return build_date_spine(daily, date_col).join(daily, date_col, "left")
