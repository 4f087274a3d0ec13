"""E-commerce fact tables: orders and order lines, net of refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import alias_columns
from clickloom.functions.events import SESSION_KEY_COLUMNS, event_sort_key, is_event
from clickloom.functions.keys import CONTEXT_COLUMNS, foreign_keys, surrogate_key
from clickloom.functions.numbers import (
    array_sum,
    at_least_zero,
    round_amount,
    coalesce_zero,
    total,
)
from clickloom.functions.times import utc_date
from clickloom.operators.joins import lookup
from clickloom.operators.picking import first_per_key
from clickloom.staging.items import items_with_id, unnest_items

# Maximum difference between total line revenue and order revenue before a mismatch is flagged.
REVENUE_TOLERANCE = 0.01

ORDER_EVENTS = ("purchase", "refund")

# Staged columns required by each fact table, in addition to the base columns.
LINE_INPUT_COLUMNS = (
    *CONTEXT_COLUMNS,
    "param_transaction_id",
    "param_currency",
    "items",
)
ORDER_INPUT_COLUMNS = (
    *LINE_INPUT_COLUMNS,
    "param_coupon",
    "param_affiliation",
    "param_shipping_tier",
    "ecommerce_purchase_revenue",
    "ecommerce_refund_value",
    "ecommerce_shipping_value",
    "ecommerce_tax_value",
)

# Maps each order line attribute to (product dimension column, fallback column on the line).
_PRODUCT_ATTRIBUTES = {
    "item_name": ("item_name_latest", "item_name"),
    "item_brand": ("item_brand_latest", "item_brand"),
    "item_variant": ("item_variant_latest", "item_variant"),
    "item_category1": ("item_category", "item_category"),
    **{
        f"item_category{level}": (f"item_category{level}",) * 2 for level in range(2, 6)
    },
}

_PURCHASE_CONTEXT = (
    *SESSION_KEY_COLUMNS,
    "param_currency",
    "event_timestamp_utc",
    *CONTEXT_COLUMNS,
)


def filter_order_events(events: DataFrame) -> DataFrame:
    """Keep purchases and refunds with a non-null transaction id, and add it as `transaction_id`."""
    is_order_event = is_event(*ORDER_EVENTS) & F.col("param_transaction_id").isNotNull()
    return events.filter(is_order_event).withColumn(
        "transaction_id", F.col("param_transaction_id")
    )


def _order_context_columns() -> list[Column | str]:
    """Return the columns that both orders and order lines derive from the purchase event."""
    order_date = utc_date("event_timestamp_utc")
    date_key, user_key, session_key, *context_keys = foreign_keys(order_date)
    return [
        surrogate_key("transaction_id").alias("order_key"),
        user_key,
        session_key,
        date_key,
        *context_keys,
        *SESSION_KEY_COLUMNS,
        F.col("param_currency").alias("currency"),
        F.col("event_timestamp_utc").alias("order_ts"),
        order_date.alias("order_date"),
    ]


def fact_order(events: DataFrame) -> DataFrame:
    """Return one row per transaction with a purchase, using its latest purchase event net of all refunds.

    Item arrays are summed within each event row, so only one aggregation and no join is needed.
    """
    lines = F.col("lines")
    non_empty_lines = F.when(F.size(lines) > 0, lines)
    line_totals = {
        "line_items": F.array_size(non_empty_lines).cast("long"),
        "distinct_items": F.array_size(
            F.array_distinct(non_empty_lines["item_id"])
        ).cast("long"),
        "items_quantity": array_sum(lines["quantity"], "long"),
        "items_revenue": array_sum(lines["item_revenue"], "double"),
    }
    amounts = {
        "revenue": coalesce_zero("ecommerce_purchase_revenue"),
        "tax": coalesce_zero("ecommerce_tax_value"),
        "shipping": coalesce_zero("ecommerce_shipping_value"),
    }
    order_attributes = {
        "order_coupon": "param_coupon",
        "order_affiliation": "param_affiliation",
        "shipping_tier": "param_shipping_tier",
    }
    purchase = F.struct(
        *_PURCHASE_CONTEXT,
        *alias_columns(amounts),
        *line_totals,
        *alias_columns(order_attributes),
    )

    def sum_refunds(column: str) -> Column:
        return total(F.when(is_event("refund"), F.col(column)))

    reported_refund = round_amount(sum_refunds("ecommerce_refund_value"))
    orders = (
        filter_order_events(events)
        .withColumn("lines", items_with_id())
        .withColumns(line_totals)
        .groupBy("transaction_id")
        .agg(
            F.max_by(purchase, F.when(is_event("purchase"), event_sort_key())).alias(
                "purchase"
            ),
            F.when(reported_refund != 0, reported_refund)
            .otherwise(round_amount(sum_refunds("items_revenue")))
            .alias("refund_value"),
            sum_refunds("items_quantity").alias("refunded_items_qty"),
        )
        .filter(F.col("purchase").isNotNull())
        .select("*", "purchase.*")
    )
    revenue = F.col("revenue")
    refund = F.col("refund_value")
    return orders.select(
        "transaction_id",
        *_order_context_columns(),
        *amounts,
        *line_totals,
        "refund_value",
        "refunded_items_qty",
        round_amount(revenue - refund).alias("net_revenue"),
        F.try_divide(revenue, "items_quantity").alias("avg_item_price"),
        (
            round_amount(F.abs(coalesce_zero("items_revenue") - revenue))
            > REVENUE_TOLERANCE
        ).alias("revenue_mismatch_flag"),
        (refund > 0).alias("has_refund_flag"),
        *order_attributes,
    )


def get_latest_purchase_lines(events: DataFrame) -> DataFrame:
    """Deduplicate purchase lines by transaction and item index, keeping the latest line for each."""
    purchase_lines = unnest_items(
        filter_order_events(events).filter(is_event("purchase")),
        "transaction_id",
        *_PURCHASE_CONTEXT,
    )
    return first_per_key(
        purchase_lines, ["transaction_id", "item_index"], [event_sort_key().desc()]
    )


def build_order_lines(events: DataFrame) -> DataFrame:
    """Return purchase lines with their refunds, discounts and unit prices.

    Refunds are joined by product, not item index, so two lines for the same product each show the full refund.
    """
    refunds = (
        unnest_items(
            filter_order_events(events).filter(is_event("refund")), "transaction_id"
        )
        .groupBy("transaction_id", "item_key")
        .agg(
            F.sum("item_quantity").alias("refund_quantity"),
            F.sum("item_revenue").alias("refund_revenue"),
        )
    )
    return lookup(
        get_latest_purchase_lines(events), refunds, ["transaction_id", "item_key"]
    ).withColumns(_line_metric_columns())


def _line_metric_columns() -> dict[str, Column]:
    price = F.col("item_price")
    quantity = F.col("item_quantity")
    revenue = F.col("item_revenue")
    refunded_quantity = coalesce_zero("refund_quantity")
    refunded_revenue = round_amount(coalesce_zero("refund_revenue"))
    net_quantity = at_least_zero(quantity - refunded_quantity)
    net_revenue = round_amount(revenue - refunded_revenue)
    return {
        "refunded_item_quantity": refunded_quantity,
        "refunded_item_revenue": refunded_revenue,
        "net_item_quantity": net_quantity,
        "net_item_revenue": net_revenue,
        "item_discount_value": round_amount(
            at_least_zero(
                coalesce_zero(price) * coalesce_zero(quantity) - coalesce_zero(revenue)
            )
        ),
        "purchase_unit_price": F.try_divide(revenue, quantity),
        "effective_unit_price": F.try_divide(net_revenue, net_quantity),
    }


def fact_order_item(events: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich the output of `build_order_lines` with keys and current product attributes from `dim_items`."""
    attributes = F.struct(
        *(dim_column for dim_column, _ in _PRODUCT_ATTRIBUTES.values())
    )
    return lookup(
        build_order_lines(events),
        products.select("item_key", attributes.alias("product")),
        ["item_key"],
    ).select(
        "transaction_id",
        "item_index",
        surrogate_key("transaction_id", "item_index").alias("order_item_key"),
        *_order_context_columns(),
        "item_key",
        "product_item_id",
        *(
            F.coalesce(f"product.{dim_column}", fallback).alias(name)
            for name, (dim_column, fallback) in _PRODUCT_ATTRIBUTES.items()
        ),
        "item_price",
        "item_quantity",
        "item_revenue",
        *_line_metric_columns(),
        "item_coupon",
        "item_affiliation",
    )
