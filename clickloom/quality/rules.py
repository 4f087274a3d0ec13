"""Validation rules for column values and orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.core.orders import REVENUE_TOLERANCE, filter_order_events
from clickloom.functions.events import is_event


def find_unaccepted_values(events: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return values that do not fully match their column's pattern, with event counts and first and last dates."""
    failures = [
        F.when(
            ~F.col(column).rlike(rf"\A(?:{pattern})\z"),
            F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")),
        )
        for column, pattern in patterns.items()
    ]
    return (
        events.select("event_date_dt", F.inline(F.array_compact(F.array(*failures))))
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("events"),
            F.min("event_date_dt").alias("first_date"),
            F.max("event_date_dt").alias("last_date"),
        )
    )


def find_order_violations(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per transaction and violated business rule."""
    is_purchase = is_event("purchase")
    is_refund = is_event("refund")
    buyer_id = F.when(is_purchase, F.col("user_pseudo_id"))
    event_ts = F.col("event_timestamp_utc")
    transactions = (
        filter_order_events(events)
        .groupBy("transaction_id")
        .agg(
            F.count_if(is_purchase).alias("purchase_events"),
            F.count_if(is_refund).alias("refund_events"),
            (F.min(buyer_id) != F.max(buyer_id)).alias("several_users"),
            (
                F.min(F.when(is_refund, event_ts))
                < F.min(F.when(is_purchase, event_ts))
            ).alias("refund_first"),
        )
    )
    purchase_count = F.col("purchase_events")
    rules = {
        "repeated_purchase": purchase_count > 1,
        "several_users": F.col("several_users"),
        "no_items": (purchase_count > 0) & F.col("line_items").isNull(),
        "revenue_mismatch": F.col("revenue_mismatch_flag"),
        "over_refunded": F.col("net_revenue") < -REVENUE_TOLERANCE,
        "refund_before_order": F.col("refund_first"),
        "refund_without_order": purchase_count == 0,
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    return transactions.join(orders, "transaction_id", "left").select(
        "transaction_id",
        F.explode(violations).alias("rule"),
        "purchase_events",
        "refund_events",
    )
