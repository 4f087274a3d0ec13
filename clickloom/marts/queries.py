"""Predefined reports that read from a source directory and build only the tables they need.

If the warehouse is already materialized, call the mart functions on its tables instead. Jobs that accept
a `target` overwrite their mart in that directory, or write to a scratch directory if it is omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.core import dimensions, orders
from clickloom.core.loading import (
    load_order_events,
    load_orders,
    load_pageviews,
    load_sessions,
)
from clickloom.core.orders import ORDER_EVENTS
from clickloom.functions.events import SESSION_KEY_COLUMNS
from clickloom.functions.urls import canonical_page_columns
from clickloom.marts import (
    attribution,
    audience,
    behavior,
    commerce,
    company,
    content,
    experiments,
    marketing,
    sketches,
)
from clickloom.session import materialize
from clickloom.sources.export import Sources
from clickloom.sources.tables import Layout, output_table, write_output_table
from clickloom.staging.events import stage_deliveries
from clickloom.staging.items import item_activity
from clickloom.staging.loading import load_staged, materialize_staged


def daily_kpis(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate sessions, users, engagement, orders and revenue by day."""
    users = dimensions.dim_user(
        load_staged(spark, source, *dimensions.USER_INPUT_COLUMNS)
    )
    kpis = company.daily_kpis(
        load_sessions(spark, source), load_orders(spark, source), users
    )
    return write_output_table(kpis, target, "daily_kpis")


def revenue_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate orders, buyers and revenue by channel, device category and country, with all subtotals."""
    # Order events supply their own device and geo dimension rows, but a traffic row only if they have a session.
    input_columns = (
        *orders.ORDER_INPUT_COLUMNS,
        *dimensions.DEVICE_INPUT_COLUMNS,
        *dimensions.GEO_INPUT_COLUMNS,
    )
    order_events = materialize_staged(spark, source, *input_columns, only=ORDER_EVENTS)
    traffic = dimensions.dim_traffic(
        load_staged(spark, source, *dimensions.TRAFFIC_INPUT_COLUMNS)
    )
    devices = dimensions.dim_device(order_events)
    geo = dimensions.dim_geo(order_events)
    cube = company.revenue_cube(orders.fact_order(order_events), traffic, devices, geo)
    return write_output_table(cube, target, "revenue_cube")


def fiscal_period_revenue(
    spark: SparkSession, source: str, fiscal_start_month: int = 4
) -> DataFrame:
    """Compute daily revenue with fiscal quarter-to-date and year-to-date totals."""
    return company.fiscal_revenue(load_orders(spark, source), fiscal_start_month)


def daily_revenue_usd(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue per currency and convert it to USD so it can be summed across currencies."""
    events = materialize_staged(
        spark,
        source,
        *orders.ORDER_INPUT_COLUMNS,
        "ecommerce_purchase_revenue_in_usd",
        only=ORDER_EVENTS,
    )
    return company.revenue_in_usd(orders.fact_order(events), events)


def campaign_performance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate sessions, engagement, conversions and revenue by channel, source, medium and campaign."""
    campaigns = marketing.campaign_performance(load_sessions(spark, source))
    return write_output_table(campaigns, target, "campaign_performance")


def landing_page_performance(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate session bounces, conversions and revenue by landing page and channel."""
    pages = dimensions.dim_page(
        load_staged(spark, source, *dimensions.PAGE_INPUT_COLUMNS)
    )
    return marketing.landing_page_performance(load_sessions(spark, source), pages)


def acquisition_cohort_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute cumulative revenue per user by acquisition week and channel."""
    return marketing.cohort_value(
        load_sessions(spark, source), load_orders(spark, source)
    )


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return marketing.customer_rfm(load_orders(spark, source))


def last_touch_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each order to the buyer's last non-direct session within a 30-day lookback window."""
    return attribution.last_touch(
        load_sessions(spark, source), load_orders(spark, source)
    )


def multi_touch_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Compare channels under first-touch, linear, time-decay and position-based attribution."""
    return attribution.multi_touch(
        load_sessions(spark, source), load_orders(spark, source)
    )


def markov_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute conversions to channels by their Markov chain removal effect."""
    return attribution.markov(load_sessions(spark, source))


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts, and stickiness."""
    return audience.rolling_active_users(load_staged(spark, source))


def weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the retention rate by week for each weekly cohort of new users."""
    return audience.weekly_retention(load_staged(spark, source))


def feature_adoption(
    spark: SparkSession,
    source: str,
    excluded: Sequence[str] = audience.AUTOMATIC_EVENTS,
) -> DataFrame:
    """Compute weekly reach and first-time use for each tracked feature."""
    return audience.feature_adoption(load_staged(spark, source), excluded)


def audience_daily_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Compute each audience's daily size and the number of users who joined or left."""
    return audience.audience_sizes(Sources(spark, source).user_snapshots)


def prediction_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compare the predicted purchase scores in user snapshots with subsequent purchases."""
    return audience.prediction_calibration(
        Sources(spark, source).user_snapshots, load_staged(spark, source)
    )


def purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions at each funnel step from product view to purchase, by device category."""
    return behavior.funnel(materialize_staged(spark, source, "device_category"))


def site_search_terms(spark: SparkSession, source: str) -> DataFrame:
    """Count searches, zero-result searches and searches followed by a product view for each search term."""
    return behavior.search_terms(load_staged(spark, source, "event_params"))


def gap_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity timeout, including events without a session ID."""
    return behavior.sessionize_events(load_staged(spark, source))


def user_activity_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Compute event rate metrics per user and flag likely crawlers."""
    return behavior.activity_bursts(load_staged(spark, source, "engagement_time_msec"))


def identity_stitching(spark: SparkSession, source: str) -> DataFrame:
    """Resolve linked browsers, app installs and accounts to a single person ID."""
    return behavior.stitch_identities(load_staged(spark, source, "user_id"))


def page_performance(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate views, users, entrances, exits and time on page for each canonical page."""
    return content.page_performance(load_pageviews(spark, source))


def _load_pageviews(spark: SparkSession, source: str) -> DataFrame:
    """Load and materialize only the page view fact columns needed by the navigation reports."""
    views = load_staged(spark, source, "page_location", only=("page_view",))
    canonical_views = views.select(
        *SESSION_KEY_COLUMNS,
        "event_timestamp_utc",
        "event_id",
        *canonical_page_columns("page_location"),
    )
    return materialize(canonical_views, "page-trail")


def page_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return the five most common next pages for each page."""
    return content.next_pages(_load_pageviews(spark, source))


def page_importance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each page's PageRank over the observed transitions."""
    return content.page_importance(_load_pageviews(spark, source))


def page_click_depth(spark: SparkSession, source: str) -> DataFrame:
    """Compute each page's click depth from a home page over observed transitions; null if unreachable."""
    return content.click_depth(_load_pageviews(spark, source))


def product_performance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate views, cart additions, sales and refunds per product, and rank by revenue within each category."""
    items = item_activity(load_staged(spark, source, "items"))
    products = commerce.product_performance(
        items, orders.build_order_lines(load_order_events(spark, source))
    )
    return write_output_table(products, target, "product_performance")


def cart_abandonment(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each product added to a cart was purchased within seven days."""
    events = materialize_staged(
        spark, source, "items", only=("add_to_cart", "purchase")
    )
    max_event_ts = stage_deliveries(Sources(spark, source).raw_events, columns=()).agg(
        F.max("event_timestamp_utc")
    )
    return commerce.cart_outcomes(events, now=max_event_ts.scalar())


def basket_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Compute support, confidence and lift for product pairs purchased together."""
    return commerce.basket_pairs(
        orders.get_latest_purchase_lines(
            load_staged(spark, source, *orders.LINE_INPUT_COLUMNS)
        )
    )


def experiment_results(
    spark: SparkSession, source: str, key: str = "test_arm", control: str = "a"
) -> DataFrame:
    """Compare each A/B test arm with the control on conversion rate and revenue per exposed user."""
    assignments = experiments.assign_arms(
        stage_deliveries(Sources(spark, source).raw_events, columns=["event_params"]),
        key,
    )
    purchases = load_staged(
        spark, source, *experiments.PURCHASE_INPUTS, only=("purchase",)
    )
    return experiments.compare_arms(
        experiments.user_outcomes(assignments, purchases), control
    )


def approx_active_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct users per day, week and month from stored daily sketches."""
    table = output_table(
        spark, target, "daily_user_sketches", Layout(partition_by="event_date_dt")
    )
    table.replace_partitions(
        sketches.daily_user_sketches(load_staged(spark, source, "device_category"))
    )
    return sketches.active_users(table.read())


def approx_item_price_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return category paths and approximate median and 90th percentile prices for each product."""
    return sketches.item_price_profile(
        item_activity(load_staged(spark, source, "items"))
    )


def approx_session_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of session duration, engagement time and depth per channel."""
    return sketches.session_percentiles(load_sessions(spark, source))


def approx_top_pages(spark: SparkSession, source: str) -> DataFrame:
    """Return pages that account for at least 1% of weekly views, with estimated view counts."""
    return sketches.top_pages(load_staged(spark, source, "page_location"))


def approx_channel_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the user overlap between each pair of marketing channels."""
    return sketches.channel_overlap(load_sessions(spark, source))
