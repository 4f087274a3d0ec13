"""Load fact tables directly from a source folder, for jobs that run without a materialized warehouse.

Fact columns that a job does not read are pruned from the aggregation, the shuffles and the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.core import activity, dimensions, orders
from clickloom.functions.times import utc_midnight
from clickloom.staging.items import item_activity
from clickloom.staging.loading import load_staged, materialize_staged


def load_sessions(spark: SparkSession, source: str) -> DataFrame:
    return activity.fact_sessions(
        load_staged(spark, source, *activity.SESSION_INPUT_COLUMNS)
    )


def load_pageviews(spark: SparkSession, source: str) -> DataFrame:
    return activity.fact_pageview(
        materialize_staged(
            spark, source, *activity.PAGEVIEW_INPUT_COLUMNS, only=("page_view",)
        )
    )


def load_orders(spark: SparkSession, source: str) -> DataFrame:
    return orders.fact_order(load_staged(spark, source, *orders.ORDER_INPUT_COLUMNS))


def load_order_events(spark: SparkSession, source: str) -> DataFrame:
    """Load staged purchase and refund events, materialized for reuse."""
    return materialize_staged(
        spark, source, *orders.ORDER_INPUT_COLUMNS, only=orders.ORDER_EVENTS
    )


def build_product_attributes(events: DataFrame) -> DataFrame:
    """Return the `dim_items` columns used by order lines. None of them depends on the `as_of` date."""
    products = dimensions.dim_items(item_activity(events), as_of=utc_midnight(date.max))
    return products.select("item_key", *dimensions.ITEM_ATTRIBUTES)
