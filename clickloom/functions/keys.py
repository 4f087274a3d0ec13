"""Conformed keys. Facts and dimensions share these functions so their join keys always match."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column
from clickloom.functions.text import normalize_label

# Placeholder for null key components. Existing warehouses hash this exact value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# Natural key columns of each conformed dimension, mapped to their source columns in staged events.
DEVICE_KEY_COLUMNS = {
    "device_category": "device_category",
    "os": "device_operating_system",
    "os_version": "device_operating_system_version",
    "browser": "device_web_browser",
    "browser_version": "device_web_browser_version",
}
GEO_KEY_COLUMNS = {"country": "geo_country", "region": "geo_region", "city": "geo_city"}
TRAFFIC_KEY_COLUMNS = {
    "source": "traffic_source_source",
    "medium": "traffic_source_medium",
    "campaign": "traffic_campaign",
    "content": "traffic_content",
    "term": "traffic_term",
}
CONTEXT_COLUMNS = (
    *DEVICE_KEY_COLUMNS.values(),
    *GEO_KEY_COLUMNS.values(),
    *TRAFFIC_KEY_COLUMNS.values(),
)


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with '-'."""
    null_placeholder = F.lit(NULL_KEY_PLACEHOLDER)
    return F.md5(
        F.concat_ws(
            "-",
            *(
                F.coalesce(as_column(column).cast("string"), null_placeholder)
                for column in columns
            ),
        )
    )


def natural_key(key_columns: dict[str, str]) -> list[Column]:
    """Derive a dimension's normalised natural key columns from staged events."""
    return [normalize_label(source).alias(name) for name, source in key_columns.items()]


def conformed_key(key_columns: dict[str, str]) -> Column:
    """Derive a dimension's surrogate key from staged events."""
    return F.md5(
        F.concat_ws("-", *(normalize_label(source) for source in key_columns.values()))
    )


def foreign_keys(fact_date: ColumnOrName) -> list[Column]:
    """Derive the six foreign keys common to all fact tables from staged event columns and `fact_date`."""
    return [surrogate_key(fact_date).alias("date_key"), *_event_keys()]


@cache
def _event_keys() -> tuple[Column, ...]:
    return (
        surrogate_key("user_pseudo_id").alias("user_key"),
        surrogate_key("user_pseudo_id", "ga_session_id").alias("session_key"),
        conformed_key(DEVICE_KEY_COLUMNS).alias("device_key"),
        conformed_key(GEO_KEY_COLUMNS).alias("geo_key"),
        conformed_key(TRAFFIC_KEY_COLUMNS).alias("traffic_key"),
    )
