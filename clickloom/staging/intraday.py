"""Merge and reconcile provisional intraday events with the final daily export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.numbers import total
from clickloom.staging.events import COLUMNS, stage_events


def with_intraday(daily_df: DataFrame, intraday_export_df: DataFrame) -> DataFrame:
    """Union staged daily events with new events from intraday shards after the latest daily shard.

    The result has the staged columns of `daily_df`, plus an `origin` column identifying the feed.
    """
    last_daily_shard = F.coalesce(
        daily_df.agg(F.max("table_suffix")).scalar(), F.lit("")
    )
    columns = [name for name in daily_df.columns if name in COLUMNS]
    provisional_df = stage_events(
        intraday_export_df.filter(F.col("table_suffix") > last_daily_shard),
        columns=columns,
    )
    intraday_only_df = provisional_df.join(daily_df, "event_id", "left_anti")
    finalized_df = daily_df.select(
        *provisional_df.columns, F.lit("daily").alias("origin")
    )
    return finalized_df.unionByName(
        intraday_only_df.withColumn("origin", F.lit("intraday"))
    )


def reconcile_feeds(daily_df: DataFrame, intraday_df: DataFrame) -> DataFrame:
    """Count matched and unmatched staged events and sum each feed's revenue, by day and event name.

    Events present in both feeds use the date from the daily export.
    """

    def select_feed_columns(events: DataFrame, feed: str) -> DataFrame:
        return events.select(
            "event_id",
            "event_name",
            F.col("event_date_dt").alias(f"{feed}_date"),
            F.col("ecommerce_purchase_revenue").alias(f"{feed}_revenue"),
        )

    provisional_df = select_feed_columns(intraday_df, "intraday")
    min_date, max_date = (
        provisional_df.agg(agg_fn("intraday_date")).scalar()
        for agg_fn in (F.min, F.max)
    )
    day = F.coalesce("daily_date", "intraday_date")
    in_daily = F.col("daily_date").isNotNull()
    in_intraday = F.col("intraday_date").isNotNull()
    # Daily events outside the date range matter only if they match an intraday event, which has the same timestamp.
    may_match = (
        F.col("event_timestamp_utc")
        >= intraday_df.agg(F.min("event_timestamp_utc")).scalar()
    )
    return (
        select_feed_columns(
            daily_df.filter(
                F.col("event_date_dt").between(min_date, max_date) | may_match
            ),
            "daily",
        )
        .join(provisional_df, ["event_id", "event_name"], "full")
        .filter(day.between(min_date, max_date))
        .groupBy(day.alias("event_date_dt"), "event_name")
        .agg(
            F.count_if(in_daily & in_intraday).alias("in_both"),
            F.count_if(~in_intraday).alias("only_daily"),
            F.count_if(~in_daily).alias("only_intraday"),
            total("daily_revenue").alias("daily_revenue"),
            total("intraday_revenue").alias("intraday_revenue"),
        )
    )
