"""Activity fact tables: events, page views and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import alias_columns
from clickloom.functions.events import (
    CONVERSION_EVENTS,
    SESSION_KEY_COLUMNS,
    event_sort_key,
    has_session,
    is_event,
)
from clickloom.functions.keys import (
    CONTEXT_COLUMNS,
    DEVICE_KEY_COLUMNS,
    GEO_KEY_COLUMNS,
    TRAFFIC_KEY_COLUMNS,
    foreign_keys,
    surrogate_key,
)
from clickloom.functions.numbers import total
from clickloom.functions.text import null_if_empty
from clickloom.functions.times import seconds_between, utc_date
from clickloom.functions.urls import canonical_page_columns, page_key
from clickloom.operators.joins import lookup
from clickloom.operators.sequences import Lead, RowNumber, scan, time_segment

# A session is engaged if it reaches either threshold or has a conversion.
ENGAGEMENT_THRESHOLD_MS = 10_000
MIN_ENGAGED_PAGEVIEWS = 2

# Staged columns required by each fact table, in addition to the base columns.
PAGE_PARAMS = ("page_location", "page_referrer", "page_title")
EVENT_INPUT_COLUMNS = (
    *CONTEXT_COLUMNS,
    *PAGE_PARAMS,
    "page_path",
    "content_group",
    "event_previous_timestamp_utc",
    "event_value_in_usd",
    "engagement_time_msec",
    "traffic_source_name",
)
PAGEVIEW_INPUT_COLUMNS = (*CONTEXT_COLUMNS, *PAGE_PARAMS)
SESSION_INPUT_COLUMNS = (
    *CONTEXT_COLUMNS,
    "page_location",
    "page_path",
    "page_title",
    "ga_session_number",
    "engagement_time_msec",
    "param_transaction_id",
    "ecommerce_purchase_revenue",
)

_SESSION_CONTEXT = {
    "device_category": "device_category",
    "device_os": "device_operating_system",
    "device_os_version": "device_operating_system_version",
    "browser": "device_web_browser",
    "browser_version": "device_web_browser_version",
    "geo_country": "geo_country",
    "geo_region": "geo_region",
    "geo_city": "geo_city",
    "traffic_source": "traffic_source_source",
    "traffic_medium": "traffic_source_medium",
    "traffic_campaign": "traffic_campaign",
    "traffic_content": "traffic_content",
    "traffic_term": "traffic_term",
}


def fact_event(events: DataFrame) -> DataFrame:
    """Return one row per event with its dimension foreign keys. This is a projection, so it needs no shuffle."""
    return events.select(
        "event_id",
        "event_name",
        "event_date_dt",
        "event_timestamp_utc",
        "event_previous_timestamp_utc",
        *SESSION_KEY_COLUMNS,
        *foreign_keys("event_date_dt"),
        page_key("page_location").alias("page_key"),
        "page_title",
        "page_location",
        "page_path",
        "page_referrer",
        "content_group",
        is_event(*CONVERSION_EVENTS).alias("is_conversion"),
        "event_value_in_usd",
        "engagement_time_msec",
        F.col("traffic_source_source").alias("traffic_source"),
        F.col("traffic_source_medium").alias("traffic_medium"),
        F.col("traffic_source_name").alias("traffic_campaign"),
        "device_category",
        F.col("device_operating_system").alias("device_os"),
        F.col("device_web_browser").alias("browser"),
        "geo_country",
        "geo_region",
        "geo_city",
    )


def fact_pageview(events: DataFrame, by_day: bool = False) -> DataFrame:
    """Return one row per page view, with its position in the session and the time until the next view.

    Views with a null user or session id are also sequenced, treating null as a single user or
    session. This causes heavy skew, so groups are split across tasks. `by_day` rebalances by date
    for writing, before adding the keys, which would nearly double the shuffle size.
    """
    time_column = "event_timestamp_utc"
    base_columns = ("event_id", *SESSION_KEY_COLUMNS, time_column, "event_date_dt")
    views = events.filter(is_event("page_view")).select(
        *base_columns, *PAGEVIEW_INPUT_COLUMNS
    )
    first_views = views.groupBy("user_pseudo_id").agg(
        F.min(time_column).alias("user_first_pageview_ts")
    )
    sequenced_views = scan(
        views,
        by=SESSION_KEY_COLUMNS,
        segment=time_segment(time_column),
        order=[time_column, "event_id"],
        per_group=lambda sessions: lookup(sessions, first_views, ["user_pseudo_id"]),
        view_number_in_session=RowNumber(),
        next_pageview_ts=Lead(time_column, rising=True),
    )
    if by_day:
        sequenced_views = sequenced_views.hint("rebalance", "event_date_dt")
    return sequenced_views.select(
        *base_columns,
        *PAGE_PARAMS,
        surrogate_key(*SESSION_KEY_COLUMNS, *PAGE_PARAMS).alias("sk_page"),
        *foreign_keys("event_date_dt"),
        *canonical_page_columns("page_location"),
        "view_number_in_session",
        "next_pageview_ts",
        "user_first_pageview_ts",
        seconds_between(time_column, "next_pageview_ts").alias("time_on_page_sec"),
        seconds_between("user_first_pageview_ts", time_column).alias(
            "time_from_first_pageview_sec"
        ),
        (F.col("view_number_in_session") == 1).alias("is_entrance"),
        F.col("next_pageview_ts").isNull().alias("is_exit"),
    )


def fact_sessions(events: DataFrame, by_day: bool = False) -> DataFrame:
    """Return one row per user and session id, with totals, the first event's context and the landing page.

    Uses a single aggregation with fixed-size state, so even very large sessions are combined
    map-side. Keys are hashed afterwards, once per session. The context is split into several
    structs so that those a report does not read are pruned all the way down to the scan.
    `by_day` rebalances by date for writing, before adding the keys.
    """
    is_pageview = is_event("page_view")
    is_purchase = is_event("purchase")
    sort_key = event_sort_key()
    totals = {
        "events": F.count("*"),
        "pageviews": F.count_if(is_pageview),
        "engagement_time_ms": F.sum("engagement_time_msec"),
        "conversions": F.count_if(is_event(*CONVERSION_EVENTS)),
        "transactions": F.count_distinct(
            F.when(is_purchase, null_if_empty("param_transaction_id"))
        ),
        "revenue": total(F.when(is_purchase, F.col("ecommerce_purchase_revenue"))),
    }
    sessions = (
        events.filter(has_session())
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(
            F.min("event_timestamp_utc").alias("session_start_ts"),
            F.max("event_timestamp_utc").alias("session_end_ts"),
            F.max("ga_session_number").alias("session_number"),
            F.min_by(
                F.struct(*DEVICE_KEY_COLUMNS.values(), *GEO_KEY_COLUMNS.values()),
                sort_key,
            ).alias("setting"),
            F.min_by(F.struct(*TRAFFIC_KEY_COLUMNS.values()), sort_key).alias("origin"),
            F.min_by(
                F.struct("page_location", "page_path", "page_title"),
                F.when(is_pageview, sort_key),
            ).alias("landing"),
            *alias_columns(totals),
        )
        .select(
            "*",
            "setting.*",
            "origin.*",
            utc_date("session_start_ts").alias("session_start_date"),
        )
    )
    if by_day:
        sessions = sessions.hint("rebalance", "session_start_date")
    is_engaged = (
        (F.col("engagement_time_ms") >= ENGAGEMENT_THRESHOLD_MS)
        | (F.col("pageviews") >= MIN_ENGAGED_PAGEVIEWS)
        | (F.col("conversions") > 0)
    )
    date_key, user_key, session_key, *context_keys = foreign_keys("session_start_date")
    return sessions.select(
        *SESSION_KEY_COLUMNS,
        session_key,
        user_key,
        date_key,
        *context_keys,
        page_key("landing.page_location").alias("landing_page_key"),
        "session_start_ts",
        "session_end_ts",
        seconds_between("session_start_ts", "session_end_ts").alias(
            "session_duration_sec"
        ),
        "session_start_date",
        *totals,
        is_engaged.alias("engaged_session_flag"),
        "session_number",
        *alias_columns(_SESSION_CONTEXT),
        null_if_empty(
            F.regexp_extract("landing.page_location", "https?://([^/]+)", 1)
        ).alias("lp_host"),
        F.col("landing.page_path").alias("lp_path"),
        F.col("landing.page_title").alias("lp_title"),
    )
