"""SCD Type 2 user history, built from daily user snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import alias_columns
from clickloom.functions.params import param_slot
from clickloom.functions.times import utc_date
from clickloom.operators.joins import asof_join, broadcast_if_small, lookup
from clickloom.operators.picking import first_per_key
from clickloom.session import checkpoint
from clickloom.sources.export import filter_daily_shards, shard_date
from clickloom.sources.tables import Layout, Table

LAYOUT = Layout(
    key=("pseudo_user_id", "version"),
    partition_by="valid_from_date",
    cluster_by=("pseudo_user_id",),
)

STATE_COLUMNS = ("user_id", "loyalty_status", "subscription_status", "ltv_revenue")


def deduplicate_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the row with the latest `last_touch_timestamp` per user and daily shard, and add `snapshot_date`.

    The result has at most one row per user per day, so downstream per-user windows stay small.
    """
    sort_order = [
        F.desc_nulls_last("last_touch_timestamp"),
        F.xxhash64(*snapshots.columns),
    ]
    latest = first_per_key(
        filter_daily_shards(snapshots), ["pseudo_user_id", "table_suffix"], sort_order
    )
    return latest.withColumn("snapshot_date", shard_date())


def build_user_versions(
    snapshots: DataFrame, current_versions: DataFrame | None = None
) -> DataFrame:
    """Return new versions from the snapshots, plus any `current_versions` that they expire.

    A snapshot creates a version only if its `last_touch_timestamp` is later than all previous ones for that user.
    """
    state_columns = {
        "user_id": "user_id",
        "loyalty_status": param_slot("loyalty_status", "string", "user_properties"),
        "subscription_status": param_slot(
            "subscription_status", "string", "user_properties"
        ),
        "ltv_revenue": "user_ltv.revenue",
    }
    candidates = deduplicate_daily_snapshots(
        snapshots.filter(F.col("last_touch_timestamp").isNotNull())
    ).select(
        "pseudo_user_id",
        "snapshot_date",
        F.timestamp_micros("last_touch_timestamp").alias("valid_from"),
        F.lit(1).alias("versions"),
        *alias_columns(state_columns),
    )
    if current_versions is not None:
        # An existing version has no snapshot date, so it sorts first and seeds the running version count.
        existing = current_versions.select(
            "pseudo_user_id",
            "valid_from",
            F.col("version").alias("versions"),
            *STATE_COLUMNS,
        )
        candidates = candidates.unionByName(existing, allowMissingColumns=True)

    user_window = Window.partitionBy("pseudo_user_id").orderBy(
        F.asc_nulls_first("snapshot_date")
    )
    prev_max_valid_from = F.max("valid_from").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_version = prev_max_valid_from.isNull() | (
        F.col("valid_from") > prev_max_valid_from
    )
    version_rows = candidates.withColumn("opens", starts_version).filter("opens")
    versions = version_rows.withColumns(
        {
            "version": F.sum("versions").over(user_window).cast("int"),
            "valid_to": F.lead("valid_from").over(user_window),
        }
    )
    return versions.filter(
        F.col("snapshot_date").isNotNull() | F.col("valid_to").isNotNull()
    ).select(
        "pseudo_user_id",
        "version",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *STATE_COLUMNS,
        utc_date("valid_from").alias("valid_from_date"),
    )


def merge_snapshots(history: Table, snapshots: DataFrame) -> None:
    """Merge snapshot shards into the history table. Idempotent: reapplying a shard has no effect."""
    current_versions = None
    if history.exists():
        snapshot_users = broadcast_if_small(
            checkpoint(snapshots.select("pseudo_user_id").distinct())
        )
        current_versions = lookup(
            history.read().filter("is_current"),
            snapshot_users,
            ["pseudo_user_id"],
            "left_semi",
        )
    history.merge(build_user_versions(snapshots, current_versions))


def join_orders_with_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order to the user's attributes as of the order time (a point-in-time join)."""
    join_key = F.col("pseudo_user_id").alias("user_pseudo_id")
    versions = history.select(
        join_key, "valid_from", "loyalty_status", "subscription_status", "ltv_revenue"
    )
    order_rows = orders.select(
        "transaction_id", "user_pseudo_id", "order_ts", "revenue"
    )
    return asof_join(order_rows, versions, ["user_pseudo_id"], "order_ts", "valid_from")
