"""Predefined staging jobs that read from a source folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.keys import surrogate_key
from clickloom.functions.params import array_size_or_zero
from clickloom.session import checkpoint
from clickloom.sources.export import Sources
from clickloom.sources.tables import Layout, write_output_table
from clickloom.staging import intraday, pivots
from clickloom.staging.events import COLUMNS, LAYOUT, NESTED_COLUMNS, stage_events
from clickloom.staging.items import ITEM_INPUTS, stage_items
from clickloom.staging.loading import (
    load_staged,
    load_staged_by_position,
    materialize_staged,
)
from clickloom.staging.sampling import sample_users

# The shop's custom event parameters, as (key, type, alias).
SHOP_PARAMS = (
    ("test_arm",),
    ("session_engaged", "auto", "engaged_text"),
    ("search_term",),
    ("load_seconds", "float"),
    ("shipping_tier", "string", "delivery"),
    ("value", "int", "whole_value"),
    ("never_sent", "double"),
)


def stg_events(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per event, with all non-nested staged columns."""
    return load_staged_by_position(
        spark, source, *(name for name in COLUMNS if name not in NESTED_COLUMNS)
    )


def stg_items(spark: SparkSession, source: str) -> DataFrame:
    """Return one typed row per event and item index."""
    return stage_items(load_staged_by_position(spark, source, *ITEM_INPUTS))


def custom_params_pivot(
    spark: SparkSession, source: str, keys: Iterable[tuple | str] = SHOP_PARAMS
) -> DataFrame:
    """Pivot custom event parameters into one column per (key, type, alias)."""
    return pivots.pivot_key_values(
        load_staged_by_position(spark, source, "event_params"), "event_params", keys
    )


def event_params_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Pivot the 54 standard event parameters into typed columns."""
    return custom_params_pivot(spark, source, pivots.STANDARD_EVENT_PARAMS)


def user_properties_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Pivot the 16 standard user properties, as sent with each event, into typed columns."""
    events = load_staged_by_position(spark, source, "user_properties")
    return pivots.pivot_key_values(
        events, "user_properties", pivots.STANDARD_USER_PROPERTIES
    )


def intraday_merge(spark: SparkSession, source: str) -> DataFrame:
    """Combine the daily export with later intraday shards into an up-to-date view of events."""
    daily_df = materialize_staged(spark, source, "traffic_source_source")
    return intraday.with_intraday(
        daily_df, Sources(spark, source).intraday_events
    ).select(
        "event_id",
        "origin",
        "event_date_dt",
        "event_timestamp_utc",
        "event_name",
        "user_pseudo_id",
        "ga_session_id",
        "traffic_source_source",
        "table_suffix",
    )


def intraday_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the intraday feed against the final daily export, by day and event name."""
    revenue_col = "ecommerce_purchase_revenue"
    intraday_df = checkpoint(
        stage_events(Sources(spark, source).intraday_events, columns=[revenue_col])
    )
    return intraday.reconcile_feeds(
        load_staged(spark, source, revenue_col), intraday_df
    )


def user_sample_export(
    spark: SparkSession, source: str, share: float = 0.1, target: str | None = None
) -> DataFrame:
    """Write all staged events for a sample of users and return summary counts per sampled user."""
    # Duplicates of an event have the same user, so sampling first is safe and avoids staging most rows.
    sample_df = stage_events(sample_users(Sources(spark, source).raw_events, share))
    stored_df = write_output_table(
        sample_df, target, "sampled_events", Layout(cluster_by=LAYOUT.cluster_by)
    )
    return stored_df.groupBy(
        "user_pseudo_id", surrogate_key("user_pseudo_id").alias("user_key")
    ).agg(
        F.count("*").alias("events"),
        F.count_distinct("ga_session_id").alias("sessions"),
        F.sum(array_size_or_zero("items")).alias("item_entries"),
    )
