"""Company-wide KPI marts. Amounts are summed without currency conversion, except in `revenue_in_usd`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.core.orders import filter_order_events
from clickloom.functions.events import event_sort_key, is_event
from clickloom.functions.numbers import round_amount, coalesce_zero
from clickloom.functions.text import normalize_label
from clickloom.functions.times import fiscal_calendar_columns
from clickloom.operators.calendar import fill_missing_dates
from clickloom.operators.joins import broadcast_if_small, lookup
from clickloom.session import checkpoint


def _daily_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.col("order_date").alias("date")).agg(
        F.count("*").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("net_revenue").alias("net_revenue"),
    )


def daily_kpis(sessions: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate traffic, engagement and sales by day, including days with no activity."""
    daily_sessions = sessions.groupBy(F.col("session_start_date").alias("date")).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if("engaged_session_flag").alias("engaged_sessions"),
        F.sum("pageviews").alias("pageviews"),
        F.avg((F.col("transactions") > 0).cast("int")).alias("conversion_rate"),
    )
    daily_new_users = users.groupBy(F.col("first_seen_date").alias("date")).agg(
        F.count("*").alias("new_users")
    )
    daily_metrics = fill_missing_dates(
        daily_sessions.join(_daily_orders(orders), "date", "full"), "date"
    ).join(daily_new_users, "date", "left")
    return daily_metrics.select(
        "date",
        *(
            coalesce_zero(name).alias(name)
            for name in (
                "sessions",
                "users",
                "new_users",
                "engaged_sessions",
                "pageviews",
            )
        ),
        "conversion_rate",
        coalesce_zero("orders").alias("orders"),
        *(
            round_amount(coalesce_zero(name)).alias(name)
            for name in ("revenue", "net_revenue")
        ),
        (round_amount("revenue") / F.col("orders")).alias("average_order_value"),
    )


def revenue_cube(
    orders: DataFrame, traffic: DataFrame, devices: DataFrame, geo: DataFrame
) -> DataFrame:
    """Aggregate orders, buyers and revenue by channel, device category and country, with all subtotals.

    Dimension keys can collide because their components may contain the separator. Each dimension is
    deduplicated to the minimum label per key so that the join does not double-count orders.
    """
    dimensions = {
        "channel_grouping": (traffic, "traffic_key"),
        "device_category": (devices, "device_key"),
        "country": (geo, "geo_key"),
    }
    enriched_orders = orders.select(
        "user_pseudo_id",
        "revenue",
        "net_revenue",
        *(join_key for _, join_key in dimensions.values()),
    )
    for label_column, (dimension, join_key) in dimensions.items():
        labels = checkpoint(
            dimension.groupBy(join_key).agg(F.min(label_column).alias(label_column))
        )
        enriched_orders = lookup(
            enriched_orders, broadcast_if_small(labels), [join_key]
        )
    cube = (
        enriched_orders.fillna("(unknown)", list(dimensions))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.count("*").alias("orders"),
            F.count_distinct("user_pseudo_id").alias("buyers"),
            round_amount(F.sum("revenue")).alias("revenue"),
            round_amount(F.sum("net_revenue")).alias("net_revenue"),
        )
    )
    return cube.select(
        "grouping_level", *dimensions, "orders", "buyers", "revenue", "net_revenue"
    )


def fiscal_revenue(orders: DataFrame, start_month: int) -> DataFrame:
    """Compute daily revenue with fiscal quarter-to-date and year-to-date totals and the revenue seven days earlier."""
    daily_revenue = fill_missing_dates(_daily_orders(orders), "date").select(
        "date",
        *fiscal_calendar_columns("date", start_month),
        coalesce_zero("orders").alias("orders"),
        coalesce_zero("revenue").alias("revenue"),
    )

    def build_date_window(*partition_columns):
        return Window.partitionBy(*partition_columns).orderBy("date")

    return daily_revenue.select(
        "date",
        "fiscal_year",
        "fiscal_quarter",
        "fiscal_month_number",
        "fiscal_year_start",
        "fiscal_year_end",
        "orders",
        "revenue",
        F.sum("revenue")
        .over(build_date_window("fiscal_year", "fiscal_quarter"))
        .alias("quarter_to_date"),
        F.sum("revenue").over(build_date_window("fiscal_year")).alias("year_to_date"),
        F.lag("revenue")
        .over(build_date_window(F.weekday("date")))
        .alias("revenue_week_before"),
    )


def revenue_in_usd(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Convert daily revenue per currency to USD at the exchange rate implied by that day's purchases.

    The rate is derived from `rated_orders`, whose purchase events report both local and USD amounts.
    Missing rates are forward-filled per currency, and `rate_date` records the rate's source date.
    `usd_rate` and `rate_date` are null before a currency's first rate. The rate for USD is always 1.
    """
    usd_amounts = (
        filter_order_events(events)
        .filter(is_event("purchase"))
        .groupBy("transaction_id")
        .agg(
            F.max_by("ecommerce_purchase_revenue_in_usd", event_sort_key()).alias("usd")
        )
    )
    has_rate = F.col("usd").isNotNull() & (F.col("revenue") > 0)
    daily_revenue = (
        orders.join(usd_amounts, "transaction_id", "left")
        .groupBy(
            F.col("order_date").alias("date"),
            F.upper(normalize_label("currency")).alias("currency"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_if(has_rate).alias("rated_orders"),
            round_amount(F.sum("revenue")).alias("revenue"),
            round_amount(F.sum("net_revenue")).alias("net_revenue"),
            (
                F.sum(F.when(has_rate, F.col("usd")))
                / F.sum(F.when(has_rate, F.col("revenue")))
            ).alias("usd_rate"),
        )
    )
    daily_rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("usd_rate"))
    currency_window = Window.partitionBy("currency").orderBy("date")
    rate_columns = {
        "usd_rate": daily_rate,
        "rate_date": F.when(daily_rate.isNotNull(), F.col("date")),
    }
    daily_revenue = daily_revenue.withColumns(
        {
            name: F.last(value, ignorenulls=True).over(currency_window)
            for name, value in rate_columns.items()
        }
    )
    return daily_revenue.withColumns(
        {
            f"{name}_usd": F.col(name) * F.col("usd_rate")
            for name in ("revenue", "net_revenue")
        }
    )
