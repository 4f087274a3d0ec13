"""Dimension tables. All except the date dimension are aggregated from staged events or items."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import channels, alias_columns
from clickloom.functions.events import (
    PLACEHOLDER_USER_IDS,
    event_sort_key,
    has_user,
    is_event,
    latest_non_empty,
    first_last_seen_columns,
)
from clickloom.functions.keys import (
    DEVICE_KEY_COLUMNS,
    GEO_KEY_COLUMNS,
    TRAFFIC_KEY_COLUMNS,
    natural_key,
    surrogate_key,
)
from clickloom.functions.text import title_case, null_if_empty
from clickloom.functions.times import (
    explode_date_range,
    fiscal_calendar_columns,
    timestamp_literal,
    utc_date,
    week_start,
)
from clickloom.functions.urls import canonical_page_columns
from clickloom.settings import DEFAULTS
from clickloom.staging.items import CATEGORY_COLUMNS
from clickloom.staging.users import LATEST_CONTEXT, stage_users

# Maps a browser name substring to its browser family, in order of precedence.
BROWSER_FAMILIES = {
    "edge": "edge",
    "firefox": "firefox",
    "samsung": "samsung internet",
    "opera": "opera",
    "chrome": "chrome",
    "safari": "safari",
}

# String values that represent true in the export.
TRUTHY_VALUES = ("true", "1", "yes")

# Staged columns required by each dimension, in addition to the base columns.
DEVICE_INPUT_COLUMNS = (
    *DEVICE_KEY_COLUMNS.values(),
    "device_mobile_brand_name",
    "device_mobile_model_name",
    "device_mobile_marketing_name",
    "device_mobile_os_hardware_model",
    "device_language",
    "device_is_limited_ad_tracking",
)
GEO_INPUT_COLUMNS = (
    *GEO_KEY_COLUMNS.values(),
    "geo_continent",
    "geo_sub_continent",
    "geo_metro",
)
PAGE_INPUT_COLUMNS = ("page_location", "page_title")
TRAFFIC_INPUT_COLUMNS = tuple(TRAFFIC_KEY_COLUMNS.values())
USER_INPUT_COLUMNS = (*LATEST_CONTEXT.values(), "user_id")

ITEM_ATTRIBUTES = {
    "product_item_id": "product_item_id",
    "item_name_latest": "item_name",
    "item_variant_latest": "item_variant",
    "item_brand_latest": "item_brand",
    **{name: name for name in CATEGORY_COLUMNS},
}


def _activity_aggregates() -> list[Column]:
    return [
        *first_last_seen_columns(),
        F.count("*").alias("events_observed"),
        F.count_distinct("user_pseudo_id").alias("users_observed"),
    ]


def _seen_date_columns() -> list[Column]:
    return [
        utc_date("first_seen_ts").alias("first_seen_date"),
        utc_date("last_seen_ts").alias("last_seen_date"),
    ]


def dim_date(
    spark: SparkSession,
    today: date | None,
    first_day: date = DEFAULTS.calendar_start,
    days_ahead: int = DEFAULTS.calendar_days_ahead,
    fiscal_start_month: int = DEFAULTS.fiscal_start_month,
) -> DataFrame:
    """Return one row per day from `first_day` through `days_ahead` days after `today`, in date order."""
    last_day = F.date_add(F.lit(today).cast("date"), days_ahead)
    days = spark.range(1, numPartitions=1).select(
        explode_date_range(F.lit(first_day), last_day).alias("date")
    )
    day = F.col("date")
    period_bounds = {}
    for period, months in (("month", 1), ("quarter", 3), ("year", 12)):
        period_bounds[f"{period}_start"] = F.trunc(day, period)
        period_bounds[f"{period}_end"] = F.last_day(
            F.add_months(F.trunc(day, period), months - 1)
        )
    columns = {
        "date_key": surrogate_key(day),
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
        "day_name": F.date_format(day, "EEEE"),
        "month_name": F.date_format(day, "MMMM"),
        "yyyymm": F.date_format(day, "yyyy-MM"),
        "iso_date": day.cast("string"),
        "iso_week": F.weekofyear(day),
        "iso_year": F.extract(F.lit("YEAROFWEEK"), day),
        "iso_week_start": week_start(day),
        "iso_week_end": F.date_add(week_start(day), 6),
        "iso_day_of_week": F.weekday(day) + 1,
        "is_weekend": F.weekday(day) >= 5,
        **period_bounds,
        **{f"is_{name}": day == bound for name, bound in period_bounds.items()},
        "fiscal_year_start_month": F.lit(fiscal_start_month),
    }
    return days.select(
        day, *alias_columns(columns), *fiscal_calendar_columns(day, fiscal_start_month)
    )


def dim_device(events: DataFrame) -> DataFrame:
    """Return one row per device category, OS and browser version, with the latest hardware attributes."""
    sort_key = event_sort_key()
    latest_values = {
        "brand": F.lower(latest_non_empty("device_mobile_brand_name", sort_key)),
        "model": F.lower(latest_non_empty("device_mobile_model_name", sort_key)),
        "marketing_name": F.lower(
            latest_non_empty("device_mobile_marketing_name", sort_key)
        ),
        "hardware_model": latest_non_empty("device_mobile_os_hardware_model", sort_key),
        "language": latest_non_empty("device_language", sort_key),
        "limit_ad_tracking": F.coalesce(
            F.lower(F.max_by("device_is_limited_ad_tracking", sort_key)).isin(
                *TRUTHY_VALUES
            ),
            F.lit(False),
        ),
    }
    browser = F.col("browser")
    category = F.col("device_category")
    family_cases = [
        F.when(browser.contains(substring), family)
        for substring, family in BROWSER_FAMILIES.items()
    ]
    return (
        events.groupBy(*natural_key(DEVICE_KEY_COLUMNS))
        .agg(*alias_columns(latest_values), *_activity_aggregates())
        .select(
            *DEVICE_KEY_COLUMNS,
            surrogate_key(*DEVICE_KEY_COLUMNS).alias("device_key"),
            *latest_values,
            F.coalesce(*family_cases, browser).alias("browser_family"),
            category.isin("mobile", "tablet").alias("is_mobile"),
            (category == "tablet").alias("is_tablet"),
            (category == "desktop").alias("is_desktop"),
            "first_seen_ts",
            "last_seen_ts",
            "events_observed",
            "users_observed",
        )
    )


def dim_geo(events: DataFrame) -> DataFrame:
    """Return one row per country, region and city. Events without geo data share the row with an empty natural key."""
    latest_values = {
        name: latest_non_empty(f"geo_{name}", event_sort_key())
        for name in ("continent", "sub_continent", "metro")
    }
    locations = events.groupBy(*natural_key(GEO_KEY_COLUMNS)).agg(
        *alias_columns(latest_values), *_activity_aggregates()
    )
    attributes = [name for name in locations.columns if name not in GEO_KEY_COLUMNS]
    return locations.select(
        *GEO_KEY_COLUMNS, surrogate_key(*GEO_KEY_COLUMNS).alias("geo_key"), *attributes
    )


def dim_items(
    items: DataFrame, as_of: datetime, active_days: int = DEFAULTS.items_active_days
) -> DataFrame:
    """Return one row per product id, name and variant, with each attribute's latest non-empty value."""
    sort_key = event_sort_key("item_index")
    products = items.groupBy("item_key").agg(
        *(
            latest_non_empty(source, sort_key).alias(name)
            for name, source in ITEM_ATTRIBUTES.items()
        ),
        *first_last_seen_columns(),
        F.count("*").alias("observed_item_rows"),
        F.min("item_price").alias("min_observed_price"),
        F.max("item_price").alias("max_observed_price"),
        F.avg("item_price").alias("avg_observed_price"),
    )
    active_since = timestamp_literal(as_of - timedelta(days=active_days))
    return products.withColumn(
        "is_active_recent", F.col("last_seen_ts") >= active_since
    )


def dim_page(events: DataFrame) -> DataFrame:
    """Return one row per viewed canonical page, with the title from its latest view."""
    views = events.filter(is_event("page_view") & F.col("page_location").isNotNull())
    return views.groupBy(*canonical_page_columns("page_location")).agg(
        F.max_by("page_title", event_sort_key()).alias("page_title_latest"),
        *first_last_seen_columns(),
        F.count("*").alias("observed_views"),
    )


def dim_traffic(events: DataFrame) -> DataFrame:
    """Return one row per source, medium, campaign, content and term, from events with a session id.

    Users and sessions are counted by pre-aggregating per user, because two distinct counts
    would shuffle every event three times.
    """
    per_user = (
        events.filter(F.col("ga_session_id").isNotNull())
        .groupBy(*natural_key(TRAFFIC_KEY_COLUMNS), "user_pseudo_id")
        .agg(
            *first_last_seen_columns(),
            F.count("*").alias("events"),
            F.count_distinct("ga_session_id").alias("sessions"),
        )
    )
    traffic_sources = per_user.groupBy(*TRAFFIC_KEY_COLUMNS).agg(
        F.min("first_seen_ts").alias("first_seen_ts"),
        F.max("last_seen_ts").alias("last_seen_ts"),
        F.sum("events").alias("events_observed"),
        F.count("user_pseudo_id").alias("users_observed"),
        F.sum(F.when(has_user(), F.col("sessions")).otherwise(0)).alias(
            "sessions_observed"
        ),
    )
    display_columns = {
        "source_host": title_case(channels.extract_source_host("source")),
        "source_display": title_case("source"),
        "medium_display": "medium",
        "campaign_display": title_case("campaign"),
        "content_display": title_case("content"),
        "term_display": "term",
    }
    return traffic_sources.withColumn(
        "channel_grouping", channels.channel_grouping()
    ).select(
        *TRAFFIC_KEY_COLUMNS,
        surrogate_key(*TRAFFIC_KEY_COLUMNS).alias("traffic_key"),
        "channel_grouping",
        F.col("channel_grouping").isin(*channels.PAID_CHANNELS).alias("is_paid"),
        F.col("channel_grouping").isin(*channels.NONPAID_CHANNELS).alias("is_nonpaid"),
        *(
            null_if_empty(column).alias(name)
            for name, column in display_columns.items()
        ),
        "first_seen_ts",
        "last_seen_ts",
        *_seen_date_columns(),
        "events_observed",
        "users_observed",
        "sessions_observed",
    )


def dim_user(events: DataFrame) -> DataFrame:
    """Return staged users with their latest `user_id`, falling back to a placeholder only if no other id exists."""
    user_id = F.col("user_id")
    sort_key = F.struct(~user_id.isin(*PLACEHOLDER_USER_IDS), event_sort_key())
    users = stage_users(
        events, user_id=F.max_by(user_id, F.when(user_id.isNotNull(), sort_key))
    )
    return users.select(
        "user_pseudo_id",
        "user_key",
        "user_id",
        "first_seen_ts",
        "last_seen_ts",
        *_seen_date_columns(),
        *LATEST_CONTEXT,
    )


def count_events_by_url(events: DataFrame) -> DataFrame:
    """Return the canonical page and event count for each raw URL."""
    url_counts = (
        events.filter(F.col("page_location").isNotNull())
        .groupBy("page_location")
        .agg(F.count("*").alias("events"))
    )
    page_key, *url_parts = canonical_page_columns("page_location")
    return url_counts.select("page_location", *url_parts, page_key, "events")


def count_events_by_traffic_source(events: DataFrame) -> DataFrame:
    """Return the channel grouping and event count for each source, medium, campaign and term."""
    key_columns = {
        name: source
        for name, source in TRAFFIC_KEY_COLUMNS.items()
        if name != "content"
    }
    traffic_counts = events.groupBy(*natural_key(key_columns)).agg(
        F.count("*").alias("events")
    )
    return traffic_counts.select(
        *key_columns, channels.channel_grouping().alias("channel_grouping"), "events"
    )
