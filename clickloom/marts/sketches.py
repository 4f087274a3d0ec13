"""Approximate reports built from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.core.labels import category_label_columns
from clickloom.functions import alias_columns
from clickloom.functions.events import (
    event_sort_key,
    has_user,
    is_event,
    latest_non_empty,
)
from clickloom.functions.text import normalize_label
from clickloom.functions.times import week_start
from clickloom.functions.urls import page_key
from clickloom.marts.marketing import with_channels
from clickloom.staging.items import CATEGORY_COLUMNS

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
HLL_PRECISION_BITS = 15

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and an HLL sketch of distinct users per day and device category."""
    return (
        events.filter(has_user())
        .groupBy(
            "event_date_dt", normalize_label("device_category").alias("device_category")
        )
        .agg(F.count("*").alias("events"), _user_sketch().alias("users"))
    )


def _user_sketch() -> Column:
    # Hash the ID first because HLL sketches ignore empty strings.
    return F.hll_sketch_agg(F.xxhash64("user_pseudo_id"), HLL_PRECISION_BITS)


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU from daily sketches, per device category and overall (null category)."""
    day = F.col("event_date_dt")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
    }
    periods = sketches.unpivot(
        ["device_category", "events", "users"],
        alias_columns(period_starts),
        "period",
        "period_start",
    )
    period_cols = ["period", "period_start"]
    return periods.groupingSets(
        [[*period_cols, "device_category"], period_cols],
        *period_cols,
        "device_category",
    ).agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )


def item_price_profile(items: DataFrame) -> DataFrame:
    """Return each product's category path and approximate median and 90th percentile observed price."""
    sort_key = event_sort_key("item_index")
    products = items.groupBy("item_key").agg(
        *(latest_non_empty(name, sort_key).alias(name) for name in CATEGORY_COLUMNS),
        F.count("item_price").alias("priced_rows"),
        F.percentile_approx("item_price", [0.5, 0.9], QUANTILE_ACCURACY).alias(
            "prices"
        ),
    )
    return products.select(
        "item_key",
        *category_label_columns(),
        "priced_rows",
        F.get("prices", 0).alias("p50_observed_price"),
        F.get("prices", 1).alias("p90_observed_price"),
    )


def session_percentiles(sessions: DataFrame) -> DataFrame:
    """Estimate percentiles of session duration, engagement time and page views per channel."""
    metrics = ["session_duration_sec", "engagement_time_ms", "pageviews"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    summaries = (
        with_channels(sessions)
        .unpivot("channel_grouping", metrics, "metric", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("channel_grouping", "metric")
        .agg(
            F.count("*").alias("sessions"),
            F.max("value").alias("max_value"),
            F.percentile_approx(
                "value", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return summaries.withColumns(
        {name: F.get("quantiles", i) for i, name in enumerate(quantiles)}
    ).drop("quantiles")


def top_pages(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return pages with at least `min_share` of weekly views, using one frequent-items sketch per week.

    The long tail of URLs is never shuffled. The count error is under 5% of that share, and
    the threshold is set 10% below it so that no heavy hitter is missed.
    """
    threshold = 0.9 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.col("page_key"),
        F.lit(int(2 / threshold)),
        F.lit(int(100 / min_share)),
    )
    weekly = (
        events.filter(is_event("page_view") & F.col("page_location").isNotNull())
        .select(
            week_start("event_date_dt").alias("week_start"),
            page_key("page_location").alias("page_key"),
        )
        .groupBy("week_start")
        .agg(top_k.alias("pages"), F.count("*").alias("week_views"))
    )
    pages = weekly.select(
        "week_start", F.inline("pages").alias("page_key", "approx_views"), "week_views"
    )
    return pages.filter(F.col("approx_views") >= threshold * F.col("week_views"))


def channel_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate the user overlap for each pair of channels, using one sketch per channel.

    There are only eleven channels, so their sketches are collected into a single row to generate the pairs.
    """
    audiences = (
        with_channels(sessions)
        .groupBy("channel_grouping")
        .agg(_user_sketch().alias("users"))
    )
    collected = audiences.agg(
        F.sort_array(F.collect_list(F.struct("channel_grouping", "users"))).alias(
            "channels"
        )
    )
    pairs = collected.select(
        "channels", F.posexplode("channels").alias("position", "a")
    ).select(
        "a",
        F.explode(F.slice("channels", F.col("position") + 2, F.size("channels"))).alias(
            "b"
        ),
    )
    size_a = F.hll_sketch_estimate("a.users")
    size_b = F.hll_sketch_estimate("b.users")
    union_size = F.hll_sketch_estimate(F.hll_union("a.users", "b.users"))
    return pairs.select(
        F.col("a.channel_grouping").alias("channel_a"),
        F.col("b.channel_grouping").alias("channel_b"),
        size_a.alias("approx_users_a"),
        size_b.alias("approx_users_b"),
        union_size.alias("approx_union"),
        F.greatest(
            F.least(size_a + size_b - union_size, size_a, size_b), F.lit(0)
        ).alias("approx_shared"),
    )
