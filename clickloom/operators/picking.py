"""Top-N row selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName


def top_per_key(
    df: DataFrame,
    key: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark also applies limits of up to 1,000 on the map side, so hot keys are pruned before the shuffle.
    """
    window = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def first_per_key(
    df: DataFrame, key: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    return top_per_key(df, key, order, 1, "_rank").drop("_rank")
