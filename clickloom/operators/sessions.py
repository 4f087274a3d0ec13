"""Inactivity-based sessionization that scales to users with any number of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import micros_between, time_bucket


def assign_session_numbers(
    spans: DataFrame, by: str, gap_micros: int, count_cols: Sequence[str]
) -> DataFrame:
    """Number the sessions formed by activity spans at most `gap_micros` apart.

    `spans` has start_ts and end_ts, which are equal for a single event. Spans starting in the same
    time slot of width `gap_micros` share a session, so they are pre-aggregated on the map side. That
    leaves one row per `slot`, few enough for a regular window to assign each its `session_index`.
    """
    slots = spans.groupBy(by, time_bucket("start_ts", gap_micros).alias("slot")).agg(
        *_session_aggregates(count_cols)
    )
    window = Window.partitionBy(by).orderBy("slot")
    previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        micros_between(previous_end, "start_ts") <= gap_micros, 0
    ).otherwise(1)
    return (
        slots.withColumn("opens", is_new_session)
        .withColumn("session_index", F.sum("opens").over(window))
        .drop("opens")
    )


def aggregate_sessions(
    slots: DataFrame, by: str, count_cols: Sequence[str]
) -> DataFrame:
    """Aggregate `assign_session_numbers` output to one row per session, with its start, end and summed counts."""
    return slots.groupBy(by, "session_index").agg(*_session_aggregates(count_cols))


def _session_aggregates(count_cols: Sequence[str]) -> list:
    return [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
