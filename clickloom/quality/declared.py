"""Data quality check definitions for the source and warehouse tables."""

from __future__ import annotations

from clickloom.quality.checks import Check


def not_null(table: str, *columns: str) -> list[Check]:
    return [Check(table, column, "not_null") for column in columns]


def primary_key(table: str, column: str) -> list[Check]:
    return [Check(table, column, "not_null"), Check(table, column, "unique")]


def foreign_key(table: str, column: str, parent: str) -> Check:
    return Check(table, column, "relationships", parent)


SOURCE_CHECKS = (
    *not_null(
        "raw_events", "event_date", "event_timestamp", "event_name", "user_pseudo_id"
    ),
    *primary_key("user_snapshots", "pseudo_user_id"),
)

STAGING_CHECKS = (
    *primary_key("stg_events", "event_id"),
    *not_null("stg_events", "event_date_dt", "event_name", "user_pseudo_id"),
    *primary_key("stg_items", "event_item_key"),
    *not_null("stg_items", "event_id", "item_index"),
    foreign_key("stg_items", "event_id", "stg_events"),
    *primary_key("stg_users", "user_key"),
    *not_null("stg_users", "user_pseudo_id"),
)

CORE_CHECKS = (
    *primary_key("dim_device", "device_key"),
    *not_null("dim_device", "device_category", "os", "browser"),
    *primary_key("dim_geo", "geo_key"),
    *primary_key("dim_items", "item_key"),
    *primary_key("dim_traffic", "traffic_key"),
    *not_null("dim_traffic", "source", "medium"),
    *primary_key("fact_event", "event_id"),
    *not_null("fact_event", "date_key", "user_key"),
    *primary_key("fact_pageview", "event_id"),
    *not_null("fact_pageview", "date_key", "user_key", "page_key"),
    foreign_key("fact_pageview", "page_key", "dim_page"),
    *primary_key("fact_sessions", "session_key"),
    *not_null(
        "fact_sessions",
        "date_key",
        "user_key",
        "user_pseudo_id",
        "ga_session_id",
        "session_start_ts",
    ),
    *primary_key("fact_order", "order_key"),
    *not_null("fact_order", "date_key", "user_key", "transaction_id"),
    *primary_key("fact_order_item", "order_item_key"),
    *not_null("fact_order_item", "date_key", "user_key", "transaction_id", "item_key"),
    foreign_key("fact_order_item", "order_key", "fact_order"),
    foreign_key("fact_order_item", "item_key", "dim_items"),
)

WAREHOUSE_CHECKS = (*STAGING_CHECKS, *CORE_CHECKS)

# Regex patterns that staged column values must match. Nulls are allowed.
ACCEPTED_VALUES = {
    "platform": "WEB|IOS|ANDROID",
    "device_category": "mobile|desktop|tablet",
    "param_currency": "[A-Z]{3}",
    "event_name": "[a-z][a-z0-9_]*",
}

# Maps each foreign key of fact_event to the table it references.
EVENT_PARENTS = {
    "date_key": "dim_date",
    "user_key": "dim_user",
    "session_key": "fact_sessions",
    "device_key": "dim_device",
    "geo_key": "dim_geo",
    "traffic_key": "dim_traffic",
    "page_key": "dim_page",
}
