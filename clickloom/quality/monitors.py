"""Monitors for source freshness and event volume anomalies."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.numbers import coalesce_zero
from clickloom.functions.times import (
    explode_date_range,
    timestamp_literal,
    seconds_between,
)
from clickloom.session import checkpoint
from clickloom.sources.export import filter_daily_shards, shard_date


def check_freshness(
    export: DataFrame, timestamp_column: str, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Report the age of the latest record and the number of missing daily shards for each data stream."""
    timestamp = F.timestamp_micros(timestamp_column)
    shards = filter_daily_shards(export).groupBy(
        "stream_id", shard_date().alias("shard")
    )
    streams = (
        shards.agg(
            F.max(F.when(timestamp <= timestamp_literal(as_of), timestamp)).alias(
                "latest_ts"
            )
        )
        .groupBy("stream_id")
        .agg(
            F.max("latest_ts").alias("latest_ts"),
            F.min("shard").alias("first_shard"),
            F.max("shard").alias("last_shard"),
            F.count("*").alias("shards"),
        )
    )
    age_seconds = seconds_between("latest_ts", timestamp_literal(as_of))
    return streams.select(
        "stream_id",
        "latest_ts",
        age_seconds.alias("age_seconds"),
        (age_seconds.isNull() | (age_seconds > max_age.total_seconds())).alias(
            "is_stale"
        ),
        "first_shard",
        "last_shard",
        (F.datediff("last_shard", "first_shard") + 1 - F.col("shards")).alias(
            "missing_days"
        ),
    )


def detect_volume_anomalies(
    events: DataFrame, baseline_days: int = 14, z_threshold: float = 3.0
) -> DataFrame:
    """Compare daily counts per event name to a trailing baseline and flag absolute z-scores above `z_threshold`."""
    counts = checkpoint(
        events.groupBy("event_name", "event_date_dt").agg(F.count("*").alias("events"))
    )
    first_date, last_date = (
        counts.agg(agg_func("event_date_dt")).scalar() for agg_func in (F.min, F.max)
    )
    event_names = (
        counts.select("event_name")
        .distinct()
        .withColumns({"first": first_date, "last": last_date})
    )
    spine = event_names.select(
        "event_name", explode_date_range("first", "last").alias("event_date_dt")
    )
    daily = spine.join(counts, ["event_name", "event_date_dt"], "left").withColumn(
        "events", coalesce_zero("events")
    )

    baseline_window = (
        Window.partitionBy("event_name")
        .orderBy("event_date_dt")
        .rowsBetween(-baseline_days, -1)
    )
    has_full_baseline = F.count("*").over(baseline_window) == baseline_days
    with_baseline = daily.withColumns(
        {
            "baseline_mean": F.when(
                has_full_baseline, F.avg("events").over(baseline_window)
            ),
            "baseline_stddev": F.when(
                has_full_baseline, F.stddev_samp("events").over(baseline_window)
            ),
        }
    )
    deviation = F.col("events") - F.col("baseline_mean")
    z_score = F.round(F.try_divide(deviation, "baseline_stddev"), 6)
    # The z-score is null for a zero-variance baseline, in which case any deviation is an anomaly.
    is_anomaly = F.coalesce(F.abs(z_score) > z_threshold, deviation != 0, F.lit(False))
    return with_baseline.withColumns({"z_score": z_score, "is_anomaly": is_anomaly})
