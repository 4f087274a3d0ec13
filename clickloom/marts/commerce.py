"""Commerce marts: product performance, cart abandonment and market basket analysis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import (
    SESSION_KEY_COLUMNS,
    event_sort_key,
    has_user,
    has_session,
    is_event,
    latest_non_empty,
)
from clickloom.functions.numbers import round_amount, total
from clickloom.functions.times import to_micros, add_micros
from clickloom.operators.joins import asof_join, lookup
from clickloom.operators.pairs import count_cooccurrences
from clickloom.operators.ranks import rank_values
from clickloom.session import checkpoint
from clickloom.staging.items import item_activity

_PRODUCT = "product_item_id"
_TIME = "event_timestamp_utc"


def product_performance(items: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Aggregate views, cart additions, sales and refunds per product, and rank by revenue within each category."""
    sort_key = event_sort_key("item_index")
    event_counts = items.groupBy(_PRODUCT, "event_name").agg(
        F.count_distinct("event_id").alias("events"),
        latest_non_empty("item_category", sort_key).alias("category"),
        F.max(F.when(F.col("item_category") != "", sort_key)).alias("category_order"),
    )
    engagement = event_counts.groupBy(_PRODUCT).agg(
        F.coalesce(F.max_by("category", "category_order"), F.lit("")).alias("category"),
        total(F.when(is_event("view_item"), F.col("events"))).alias("views"),
        total(F.when(is_event("add_to_cart"), F.col("events"))).alias("cart_adds"),
    )
    sales = order_lines.groupBy(_PRODUCT).agg(
        F.count_distinct("transaction_id").alias("orders"),
        F.sum("item_quantity").alias("units"),
        F.sum("refunded_item_quantity").alias("refunded_units"),
        F.round(round_amount(F.sum("item_revenue")), 2).alias("revenue"),
        F.round(round_amount(F.sum("net_item_revenue")), 2).alias("net_revenue"),
    )
    products = checkpoint(engagement.join(sales, _PRODUCT, "left").fillna(0))
    return lookup(
        products,
        rank_values(products, ["category"], "revenue"),
        ["category", "revenue"],
    ).select(
        *products.columns,
        F.try_divide("cart_adds", "views").alias("cart_rate"),
        (F.col("above") + 1).alias("category_rank"),
    )


def cart_outcomes(
    events: DataFrame,
    patience: timedelta = timedelta(days=7),
    now: Column | None = None,
) -> DataFrame:
    """Classify each product in a session's cart as purchased in that session, purchased later, open or abandoned.

    `patience` is the conversion window. An unpurchased item is still open if its window ends after
    `now`, which defaults to the latest event timestamp.
    """
    now = events.agg(F.max(_TIME)).scalar() if now is None else now
    items = item_activity(events.filter(has_user()))
    cart_items = (
        items.filter(is_event("add_to_cart") & has_session())
        .groupBy(*SESSION_KEY_COLUMNS, _PRODUCT)
        .agg(F.min(_TIME).alias("added_ts"))
    )
    purchases = items.filter(is_event("purchase")).select(
        *SESSION_KEY_COLUMNS, _PRODUCT, F.col(_TIME).alias("bought")
    )
    cart_purchases = asof_join(
        cart_items,
        purchases.drop("ga_session_id"),
        ["user_pseudo_id", _PRODUCT],
        "added_ts",
        "bought",
        forward=True,
    )
    same_session_flags = purchases.distinct().withColumn("same_session", F.lit(True))
    window_end = add_micros("added_ts", to_micros(patience))
    is_converted = F.col("bought") <= window_end
    outcome = (
        F.when(is_converted & F.col("same_session"), "same_session")
        .when(is_converted, "later")
        .when(window_end > now, "open")
        .otherwise("abandoned")
    )
    return cart_purchases.join(same_session_flags, purchases.columns, "left").select(
        *SESSION_KEY_COLUMNS,
        _PRODUCT,
        "added_ts",
        F.when(is_converted, F.col("bought")).alias("purchased_ts"),
        outcome.alias("outcome"),
    )


def basket_pairs(order_lines: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for product pairs that co-occur in at least two orders."""
    basket_items = checkpoint(
        order_lines.select("transaction_id", _PRODUCT)
        .toDF("group", "member")
        .distinct()
    )
    pairs = count_cooccurrences(basket_items).toDF("product_a", "product_b", "baskets")
    product_counts = basket_items.groupBy("member").count()
    for side in "ab":
        pairs = lookup(
            pairs,
            product_counts.toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
        )
    total_baskets = basket_items.agg(F.count_distinct("group").cast("double")).scalar()
    count_ab = F.col("baskets")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return pairs.withColumns(
        {
            "support": count_ab / total_baskets,
            "confidence_ab": count_ab / count_a,
            "confidence_ba": count_ab / count_b,
            "lift": count_ab * total_baskets / count_a / count_b,
        }
    )
