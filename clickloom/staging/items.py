"""Staged items: one row per product listed on an event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.keys import surrogate_key
from clickloom.sources import schemas

_OTHER_TIMESTAMP_COLUMNS = (
    "event_previous_timestamp_utc",
    "event_server_timestamp_utc",
    "user_first_touch_timestamp_utc",
)

# Staged columns that `stage_items` requires in addition to the base columns.
ITEM_INPUTS = (
    "items",
    "param_transaction_id",
    "param_currency_code",
    *_OTHER_TIMESTAMP_COLUMNS,
)

CATEGORY_COLUMNS = (
    "item_category",
    "item_category2",
    "item_category3",
    "item_category4",
    "item_category5",
)

_KEYS = ("event_id", "item_index", "event_item_key", "item_key")

# Maps each output column to its source field in the item struct.
_FIELDS = {
    (
        "product_item_id"
        if field == "item_id"
        else "item_" + field.removeprefix("item_")
    ): field
    for field in schemas.ITEM.names
}


def items_with_id() -> Column:
    """Filter an event's `items` array to entries with a non-null item_id."""
    return F.filter("items", lambda item: item["item_id"].isNotNull())


def unnest_items(events: DataFrame, *event_columns: str) -> DataFrame:
    """Explode events into one row per item with a non-null ID, appending `event_columns`.

    Carrying event columns through the explode saves downstream jobs a join back to the events.
    """
    exploded_df = events.select("*", F.posexplode("items").alias("item_index", "item"))
    return exploded_df.filter(F.col("item.item_id").isNotNull()).select(
        "event_id",
        "item_index",
        surrogate_key("event_id", "item_index").alias("event_item_key"),
        surrogate_key("item.item_id", "item.item_name", "item.item_variant").alias(
            "item_key"
        ),
        *(F.expr(f"item.{field} AS {name}") for name, field in _FIELDS.items()),
        *event_columns,
    )


def item_activity(events: DataFrame) -> DataFrame:
    """Explode items with minimal event context: user, session, event name, date and timestamp."""
    return unnest_items(
        events,
        "user_pseudo_id",
        "ga_session_id",
        "event_name",
        "event_date_dt",
        "event_timestamp_utc",
    )


def stage_items(events: DataFrame) -> DataFrame:
    """Return one row per item of each staged event, keyed by event_id and zero-based array index."""
    context = (
        "user_pseudo_id",
        "event_name",
        "event_date_dt",
        "event_timestamp_utc",
        *_OTHER_TIMESTAMP_COLUMNS,
    )
    params = ("param_transaction_id", "param_currency")
    items = unnest_items(
        events.withColumn("param_currency", F.col("param_currency_code")),
        *context,
        *params,
    )
    return items.select(*_KEYS, *context, *_FIELDS, *params)
