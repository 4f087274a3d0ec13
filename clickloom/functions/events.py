"""Event predicates, sort keys and order-based aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column
from clickloom.functions.text import null_if_empty

# Event names that count as a conversion.
CONVERSION_EVENTS = ("purchase", "generate_lead", "sign_up")

# Placeholder user_id values that mean the user is not signed in.
PLACEHOLDER_USER_IDS = ("", "undefined")

SESSION_KEY_COLUMNS = ("user_pseudo_id", "ga_session_id")


def is_event(*names: str) -> Column:
    return F.col("event_name").isin(*names)


def has_user() -> Column:
    return F.col("user_pseudo_id").isNotNull()


def has_session() -> Column:
    return has_user() & F.col("ga_session_id").isNotNull()


def event_sort_key(*tie_breakers: ColumnOrName) -> Column:
    """Return a chronological sort key. The event ID breaks ties within the same microsecond."""
    return F.struct("event_timestamp_utc", "event_id", *tie_breakers)


def latest_non_empty(text: ColumnOrName, sort_key: ColumnOrName) -> Column:
    """Return the group's latest non-null, non-empty value, ordered by `sort_key`."""
    return F.max_by(text, F.when(null_if_empty(text).isNotNull(), as_column(sort_key)))


def first_last_seen_columns() -> list[Column]:
    """Return aggregates for the group's first and last event timestamps."""
    return [
        F.min("event_timestamp_utc").alias("first_seen_ts"),
        F.max("event_timestamp_utc").alias("last_seen_ts"),
    ]
