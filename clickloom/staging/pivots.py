"""Pivot key/value arrays into typed columns within each row, without an explode or a shuffle."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.params import VALUE_TYPES, param_value_as_string, param, slot


class PivotKey(NamedTuple):
    """A key to pivot. `type` selects the value field; 'auto' reads whichever field is populated, as a string."""

    key: str
    type: str = "auto"
    alias: str | None = None


def _typed_keys(value_type: str, *keys: str, prefix: str = "") -> list[PivotKey]:
    return [PivotKey(key, value_type, prefix + key) for key in keys]


# The standard event parameters sent by the export's producers, in column order.
STANDARD_EVENT_PARAMS = (
    *_typed_keys("string", "page_location", "page_referrer", "page_title"),
    *_typed_keys(
        "int",
        "ga_session_id",
        "ga_session_number",
        "engaged_session_event",
        "engagement_time_msec",
    ),
    *_typed_keys("string", "session_engaged"),
    *_typed_keys("int", "percent_scrolled"),
    *_typed_keys("double", "value", prefix="param_"),
    *_typed_keys(
        "string",
        "currency",
        "transaction_id",
        "affiliation",
        "coupon",
        "payment_type",
        prefix="param_",
    ),
    *_typed_keys("string", "content_type", "content_id", "content_group"),
    *_typed_keys(
        "string", "source", "medium", "campaign", "term", "content", prefix="param_"
    ),
    *_typed_keys("string", "gclid", "dclid", "srsltid", "search_term"),
    *_typed_keys(
        "int", "search_results", "video_current_time", "video_duration", "video_percent"
    ),
    *_typed_keys(
        "string",
        "video_provider",
        "video_title",
        "video_url",
        "visible",
        "file_extension",
        "file_name",
    ),
    *_typed_keys(
        "string",
        "link_classes",
        "link_domain",
        "link_id",
        "link_text",
        "link_url",
        "outbound",
    ),
    *_typed_keys("int", "debug_mode"),
    *_typed_keys("string", "debug_target", "method"),
    *_typed_keys("int", "entrances"),
    *_typed_keys(
        "string",
        "ignore_referrer",
        "campaign_content",
        "campaign_id",
        "campaign_source",
        "campaign_medium",
    ),
    *_typed_keys("string", "campaign_name", "campaign_term"),
)

# The standard user properties, in column order.
STANDARD_USER_PROPERTIES = (
    *_typed_keys(
        "string",
        "user_id",
        "user_type",
        "user_status",
        "subscription_status",
        "subscription_type",
    ),
    *_typed_keys("string", "loyalty_status"),
    *_typed_keys("double", "customer_lifetime_value"),
    *_typed_keys("string", "first_purchase_date", "last_purchase_date"),
    *_typed_keys("int", "total_purchases"),
    *_typed_keys(
        "string",
        "user_segment",
        "user_cohort",
        "preferred_language",
        "account_creation_method",
    ),
    *_typed_keys("string", "email_subscribe_status", "push_subscribe_status"),
)


def _read_value(value: Column, value_type: str) -> Column:
    if value_type == "auto":
        return param_value_as_string(value, ("string", "int", "double", "float"))
    if value_type not in VALUE_TYPES:
        raise ValueError(
            f"a pivot key's type is 'auto' or one of {VALUE_TYPES}, not {value_type!r}"
        )
    return slot(value, value_type)


def _non_null_entries(array_col: str, value_type: str) -> Column:
    return F.filter(
        array_col, lambda entry: _read_value(entry["value"], value_type).isNotNull()
    )


def typed_value(key: PivotKey, array_col: str = "event_params") -> Column:
    """Return the key's first non-null value of the requested type, or null if there is none."""
    matches = F.filter(
        array_col,
        lambda entry: (entry["key"] == key.key)
        & _read_value(entry["value"], key.type).isNotNull(),
    )
    return _read_value(F.get(matches, 0)["value"], key.type)


def normalize_pivot_keys(
    keys: Iterable[tuple | str], default_type: str = "auto"
) -> list[PivotKey]:
    """Convert (key, type, alias) tuples and bare names to `PivotKey` objects. Bare names use `default_type`."""
    return [
        PivotKey(key, default_type) if isinstance(key, str) else PivotKey(*key)
        for key in keys
    ]


def pivot_key_values(
    events: DataFrame,
    array_col: str,
    keys: Iterable[tuple | str],
    default_type: str = "auto",
) -> DataFrame:
    """Pivot `array_col` into one column per (key, type, alias), dropping events where it is null or empty.

    Duplicate keys resolve to their first value of the requested type. The array is filtered once
    per type, so each key is then a simple lookup. Bare key names use `default_type`.
    """
    pivot_keys = normalize_pivot_keys(keys, default_type)
    types = sorted({key.type for key in pivot_keys})
    filtered_df = events.filter(F.size(array_col) > 0).select(
        "event_id", *(_non_null_entries(array_col, t).alias(t) for t in types)
    )
    return filtered_df.select(
        "event_id",
        *(
            _read_value(param(key.key, key.type), key.type).alias(key.alias or key.key)
            for key in pivot_keys
        ),
    )
