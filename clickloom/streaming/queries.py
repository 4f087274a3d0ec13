"""Predefined replays. Each runs an export through a streaming job in batches and returns the output table.

Tables and checkpoints are written under `target`, or to a scratch folder by default. A stopped replay
resumes when called with the same target. For a live feed, call the jobs with your own `Feed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources import schemas
from clickloom.sources.export import Sources
from clickloom.streaming import daily, intraday
from clickloom.streaming.replay import replay


def stream_stg_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage shards as they arrive, deduplicating events and quarantining rows without a valid date."""
    export_path = Sources(spark, source).path("raw_events")
    feed = replay(
        spark, export_path, daily.stage_continuously, target, schemas.EVENTS.names
    )
    return (
        daily.staged_table(feed)
        .read()
        .select(
            "event_id",
            "event_date_dt",
            "event_timestamp_utc",
            "event_name",
            "user_pseudo_id",
            "ga_session_id",
            "event_server_timestamp_offset_us",
            "page_location",
            "geo_city",
            "ecommerce_purchase_revenue",
            "table_suffix",
        )
    )


def stream_fact_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update session metrics incrementally from an event stream, handling late and duplicate events."""
    feed = replay(
        spark, Sources(spark, source).path("raw_events"), daily.track_sessions, target
    )
    return daily.to_session_fact(daily.sessions_table(feed).read())


def stream_order_refunds(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Match refunds to their purchases, regardless of arrival order."""
    feed = replay(
        spark, Sources(spark, source).path("raw_events"), daily.match_refunds, target
    )
    return daily.refunds_table(feed).read().drop("refund_week")


def stream_checkout_timeouts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return alerts for checkouts that are not followed by a purchase within 30 minutes."""
    feed = replay(
        spark,
        Sources(spark, source).path("raw_events"),
        daily.alert_on_checkouts,
        target,
    )
    return daily.timeouts_table(feed).read().drop("checkout_date")


def stream_hourly_event_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count intraday events by hour and event name as they arrive."""
    feed = replay(
        spark,
        Sources(spark, source).path("intraday_events"),
        intraday.count_hourly,
        target,
    )
    return intraday.hourly_table(feed).read().drop("window_date")


def stream_active_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count active users over 30-minute windows sliding every 5 minutes."""
    feed = replay(
        spark,
        Sources(spark, source).path("intraday_events"),
        intraday.count_active_users,
        target,
    )
    return intraday.active_table(feed).read().drop("window_date")


def stream_gap_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sessionize the intraday stream by inactivity gap, merging sessions that a late event bridges."""
    feed = replay(
        spark,
        Sources(spark, source).path("intraday_events"),
        intraday.track_gap_sessions,
        target,
    )
    return intraday.visits_table(feed).read().drop("start_date")
