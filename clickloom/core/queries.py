"""Built-in jobs that each build one star schema table from a source directory.

Jobs that accept a `target` overwrite their table in that directory and return the persisted
result. If no target is given, they write to a temporary directory.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.core import activity, dimensions, history, labels, orders
from clickloom.core.layouts import LAYOUTS
from clickloom.core.loading import (
    load_order_events,
    load_orders,
    load_pageviews,
    load_sessions,
    build_product_attributes,
)
from clickloom.settings import DEFAULTS
from clickloom.sources.export import (
    Sources,
    filter_daily_shards,
    get_latest_shard_date,
    shard_date,
)
from clickloom.sources.tables import output_table, write_output_table
from clickloom.staging.items import item_activity
from clickloom.staging.loading import load_staged


def _store_table(name: str, df: DataFrame, target: str | None) -> DataFrame:
    return write_output_table(df, target, name, LAYOUTS[name])


def page_url_canonical(spark: SparkSession, source: str) -> DataFrame:
    """Map each logged URL to its canonical page: host, path and query without tracking parameters."""
    return dimensions.count_events_by_url(load_staged(spark, source, "page_location"))


def traffic_channels(spark: SparkSession, source: str) -> DataFrame:
    """Map each observed combination of source, medium, campaign and term to a marketing channel."""
    return dimensions.count_events_by_traffic_source(
        load_staged(spark, source, *dimensions.TRAFFIC_INPUT_COLUMNS)
    )


def dim_date(
    spark: SparkSession,
    source: str,
    first_day: date = DEFAULTS.calendar_start,
    days_ahead: int = DEFAULTS.calendar_days_ahead,
    fiscal_start_month: int = DEFAULTS.fiscal_start_month,
    target: str | None = None,
) -> DataFrame:
    """Build the date dimension with ISO weeks, period bounds and fiscal periods, extending past the latest shard."""
    latest_shard_date = get_latest_shard_date(Sources(spark, source).raw_events)
    return _store_table(
        "dim_date",
        dimensions.dim_date(
            spark, latest_shard_date, first_day, days_ahead, fiscal_start_month
        ),
        target,
    )


def dim_device(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the device dimension with browser families, latest hardware attributes and activity counts."""
    return _store_table(
        "dim_device",
        dimensions.dim_device(
            load_staged(spark, source, *dimensions.DEVICE_INPUT_COLUMNS)
        ),
        target,
    )


def dim_device_labels(spark: SparkSession, source: str) -> DataFrame:
    """Derive high-level OS and browser families and a language tag for the device dimension."""
    return labels.build_device_labels(
        dimensions.dim_device(
            load_staged(spark, source, *dimensions.DEVICE_INPUT_COLUMNS)
        )
    )


def dim_geo(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the geography dimension with one row per country, region and city."""
    return _store_table(
        "dim_geo",
        dimensions.dim_geo(load_staged(spark, source, *dimensions.GEO_INPUT_COLUMNS)),
        target,
    )


def dim_geo_labels(spark: SparkSession, source: str) -> DataFrame:
    """Derive display names, location granularity and EU membership for the geography dimension."""
    geo = dimensions.dim_geo(load_staged(spark, source, *dimensions.GEO_INPUT_COLUMNS))
    return labels.build_geo_labels(geo, Sources(spark, source).eu_countries)


def dim_items(
    spark: SparkSession,
    source: str,
    as_of: datetime = datetime(2021, 9, 1, tzinfo=UTC),
    active_days: int = DEFAULTS.items_active_days,
    target: str | None = None,
) -> DataFrame:
    """Build the product dimension with current attributes, observed prices and an active flag."""
    items = item_activity(load_staged(spark, source, "items"))
    return _store_table(
        "dim_items", dimensions.dim_items(items, as_of, active_days), target
    )


def dim_items_labels(spark: SparkSession, source: str) -> DataFrame:
    """Derive category paths and normalised names, brands and variants for the product dimension."""
    return labels.build_item_labels(
        build_product_attributes(load_staged(spark, source, "items"))
    )


def dim_page(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the page dimension with the latest title and view count of each canonical page."""
    return _store_table(
        "dim_page",
        dimensions.dim_page(load_staged(spark, source, *dimensions.PAGE_INPUT_COLUMNS)),
        target,
    )


def dim_traffic(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the traffic dimension with channels, paid flags, display names and activity counts."""
    return _store_table(
        "dim_traffic",
        dimensions.dim_traffic(
            load_staged(spark, source, *dimensions.TRAFFIC_INPUT_COLUMNS)
        ),
        target,
    )


def dim_user(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the user dimension with each user's latest context and account."""
    return _store_table(
        "dim_user",
        dimensions.dim_user(load_staged(spark, source, *dimensions.USER_INPUT_COLUMNS)),
        target,
    )


def fact_event(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the event fact table with foreign keys to all dimensions, a conversion flag and engagement time."""
    return _store_table(
        "fact_event",
        activity.fact_event(load_staged(spark, source, *activity.EVENT_INPUT_COLUMNS)),
        target,
    )


def fact_pageview(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the page view fact table with position in session, time on page, entrances and exits."""
    return _store_table("fact_pageview", load_pageviews(spark, source), target)


def fact_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """The session fact, with duration, engagement, conversions, revenue, context and landing page."""
    return _store_table("fact_sessions", load_sessions(spark, source), target)


def fact_order(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the order fact table with amounts, item totals, refunds and data quality flags."""
    return _store_table("fact_order", load_orders(spark, source), target)


def fact_order_item(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the order line fact table with product attributes, refunds, discounts and unit prices."""
    products = build_product_attributes(load_staged(spark, source, "items"))
    return _store_table(
        "fact_order_item",
        orders.fact_order_item(load_order_events(spark, source), products),
        target,
    )


def user_snapshot_history(
    spark: SparkSession,
    source: str,
    first_load: date = date(2021, 4, 4),
    target: str | None = None,
) -> DataFrame:
    """Build the SCD Type 2 user history: load shards through `first_load`, then merge later ones incrementally."""
    snapshots = Sources(spark, source).user_snapshots
    table = output_table(spark, target, "user_history", history.LAYOUT)
    history.merge_snapshots(table, filter_daily_shards(snapshots, through=first_load))
    history.merge_snapshots(table, snapshots.filter(shard_date() > F.lit(first_load)))
    return table.read().drop("valid_from_date")


def orders_with_user_history(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each order with the buyer's point-in-time loyalty, subscription and lifetime value."""
    versions = history.build_user_versions(Sources(spark, source).user_snapshots)
    return history.join_orders_with_history(load_orders(spark, source), versions)
