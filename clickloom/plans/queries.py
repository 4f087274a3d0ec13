"""Predefined warehouse jobs that run against a source directory.

The incremental jobs replay history: an initial load, then one run per later date, each reading
only the shards through its run date. Output goes under `target`, or a scratch directory by default.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.core import activity, orders
from clickloom.core.layouts import LAYOUTS
from clickloom.core.loading import build_product_attributes
from clickloom.functions.events import SESSION_KEY_COLUMNS, has_session
from clickloom.functions.numbers import coalesce_zero
from clickloom.plans import incremental
from clickloom.plans.drills import INJECTED_FAILURE_MESSAGE, FailingWarehouse
from clickloom.plans.models import STAR_SCHEMA
from clickloom.plans.warehouse import RunFailed, Warehouse
from clickloom.quality.audits import drift
from clickloom.session import run_concurrently, scratch_folder
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources import archive
from clickloom.sources.export import Sources
from clickloom.sources.tables import Layout, output_table
from clickloom.staging import events as staging
from clickloom.staging.loading import materialize_staged_snapshots

WEEKLY_RUNS = (date(2021, 3, 28), date(2021, 4, 4), date(2021, 4, 11))
THREE_DAY_RUNS = (date(2021, 4, 5), date(2021, 4, 8), date(2021, 4, 11))


def _create_warehouse(
    spark: SparkSession, target: str | None, settings: Settings = DEFAULTS
) -> Warehouse:
    return Warehouse(spark, target or scratch_folder(spark, "warehouse"), settings)


def warehouse_full_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start_date: date = DEFAULTS.start_date,
    select: Iterable[str] = STAR_SCHEMA,
    upstream: bool = True,
) -> DataFrame:
    """Run a full build of the warehouse, or the selected tables, and return row counts."""
    warehouse = _create_warehouse(
        spark, target, replace(DEFAULTS, start_date=start_date)
    )
    warehouse.build(Sources(spark, source).raw_events, select=select, upstream=upstream)
    return warehouse.row_counts()


def warehouse_daily_run(
    spark: SparkSession,
    source: str,
    run_date: date = date(2021, 4, 11),
    target: str | None = None,
) -> DataFrame:
    """Build the warehouse as of the previous day, run the daily load, and compare row counts."""
    export_df = Sources(spark, source).raw_events
    warehouse = _create_warehouse(spark, target)
    warehouse.build(export_df, through=run_date - timedelta(days=1))
    before_df = warehouse.row_counts().select(
        "table_name", F.col("row_count").alias("rows_before")
    )
    warehouse.daily_run(export_df, run_date)
    after_df = warehouse.row_counts().select(
        "table_name", F.col("row_count").alias("rows_after")
    )
    return before_df.join(after_df, "table_name")


def warehouse_resume(spark: SparkSession, source: str) -> DataFrame:
    """Test recovery: inject a failure while writing fact_sessions, then resume from a new instance."""
    export_df = Sources(spark, source).raw_events
    path = scratch_folder(spark, "warehouse")
    names = ("stg_events", "dim_page", "fact_sessions", "fact_order")
    failing_warehouse = FailingWarehouse(
        spark, path, replace(DEFAULTS, parallel_tables=1), stop_at="fact_sessions"
    )
    try:
        failing_warehouse.build(export_df, select=names, fail_fast=True)
    except RunFailed as error:
        if INJECTED_FAILURE_MESSAGE not in str(error.errors.get("fact_sessions")):
            raise

    warehouse = Warehouse(spark, path)
    exists_after_failure = {name: warehouse.exists(name) for name in names}
    warehouse.resume(export_df)

    def summarize_table(name: str) -> DataFrame:
        table = warehouse.table(name)
        return table.read().agg(
            F.lit(name).alias("table_name"),
            F.lit(table.labels()["attempt"]).alias("finished_in_attempt"),
            F.lit(exists_after_failure[name]).alias("visible_after_stop"),
            F.count("*").alias("row_count"),
            F.count_distinct(*table.layout.key).alias("distinct_keys"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, names))


def warehouse_backfill(
    spark: SparkSession,
    source: str,
    start_date: date = date(2021, 1, 20),
    target: str | None = None,
) -> DataFrame:
    """Rebuild staging from an earlier start date, including archived JSON shards, and compare daily counts."""
    sources = Sources(spark, source)
    warehouse = _create_warehouse(spark, target)
    archive_table, quarantine_table = archive.archive_tables(spark, warehouse.path)
    run_concurrently(
        spark,
        lambda: warehouse.build(sources.raw_events, select=["stg_events"]),
        lambda: archive.ingest_lines(
            sources.export_lines, archive_table, quarantine_table
        ),
    )
    before_df = (
        warehouse.read("stg_events")
        .groupBy("event_date_dt")
        .agg(F.count("*").alias("events_before"))
    )

    backfill_warehouse = _create_warehouse(
        spark, warehouse.path, replace(DEFAULTS, start_date=start_date)
    )
    backfill_warehouse.build(
        sources.raw_events, archive=archive_table.read(), select=["stg_events"]
    )
    user_counts_df = (
        backfill_warehouse.read("stg_events")
        .groupBy("event_date_dt", "user_pseudo_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if("from_archive").alias("archive_events"),
            F.count_distinct(F.when(has_session(), F.col("ga_session_id"))).alias(
                "sessions"
            ),
        )
    )
    after_df = user_counts_df.groupBy("event_date_dt").agg(
        F.sum("events").alias("events"),
        F.sum("archive_events").alias("archive_events"),
        F.count("user_pseudo_id").alias("users"),
        F.sum("sessions").alias("sessions"),
    )
    return after_df.join(before_df, "event_date_dt", "left").withColumn(
        "events_before", coalesce_zero("events_before")
    )


def stg_events_incremental(
    spark: SparkSession,
    source: str,
    dates: Sequence[date] = WEEKLY_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally load stg_events by merging only the last seven days of shards."""
    export_df = Sources(spark, source).raw_events
    warehouse = _create_warehouse(spark, target)
    warehouse.build(export_df, through=dates[0], select=["stg_events"])
    for run_date in dates[1:]:
        warehouse.update(export_df, run_date, select=["stg_events"])
    return warehouse.read("stg_events").select(
        "event_id",
        "event_date_dt",
        "event_timestamp_utc",
        "event_name",
        *SESSION_KEY_COLUMNS,
        "event_server_timestamp_offset_us",
        "geo_city",
        "ecommerce_purchase_revenue",
        "table_suffix",
        "run_date",
    )


def stg_events_day_overwrite(
    spark: SparkSession,
    source: str,
    final_through: date = date(2021, 4, 7),
    run_date: date = date(2021, 4, 11),
    target: str | None = None,
) -> DataFrame:
    """Load intraday events as provisional partitions, overwrite them from the daily export, and compare by day."""
    sources = Sources(spark, source)
    intraday_start = final_through + timedelta(days=1)
    table = output_table(spark, target, "stg_events", staging.LAYOUT)
    deliveries_df = staging.stage_deliveries_with_positions(
        sources.raw_events, through=final_through
    )
    final_df = table.replace(
        staging.deduplicate_for_write(deliveries_df), gathered=True
    ).read()
    table.append(
        staging.stage_events_from_day(sources.intraday_events, intraday_start).join(
            final_df, "event_id", "left_anti"
        )
    )
    before_df = table.read()

    partitions = table.replace_partitions(
        staging.stage_events_from_day(
            sources.raw_events, intraday_start, through=run_date
        )
    )
    is_replaced = F.col("event_date_dt").cast("string").isin(*partitions)

    combined_df = before_df.withColumn("stored", F.lit("before")).unionByName(
        table.read().withColumn("stored", F.lit("after"))
    )
    # Partitions that were not overwritten cannot differ, so they need no per-event comparison.
    event_counts_df = combined_df.groupBy(
        "event_date_dt", F.when(is_replaced, F.col("event_id"))
    ).agg(
        F.count_if(F.col("stored") == "before").alias("rows_before"),
        F.count_if(F.col("stored") == "after").alias("rows_after"),
    )
    return event_counts_df.groupBy("event_date_dt", is_replaced.alias("replaced")).agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
        F.count_if(F.col("rows_after") == 0).alias("removed"),
        F.count_if(F.col("rows_before") == 0).alias("added"),
    )


def _replay_fact(
    name: str,
    snapshots: dict[date, DataFrame],
    build: Callable[[DataFrame], DataFrame],
    updates: Callable[[DataFrame, date], DataFrame],
    target: str | None,
    gathered: bool = False,
) -> DataFrame:
    """Build a fact table from the first staged snapshot, then merge the updates from each later one."""
    (initial_date, initial_df), *later_snapshots = snapshots.items()
    table = output_table(initial_df.sparkSession, target, name, LAYOUTS[name])
    table.replace(
        incremental.with_run_date(build(initial_df), initial_date), gathered=gathered
    )
    for run_date, events_df in later_snapshots:
        table.merge(
            incremental.with_run_date(updates(events_df, run_date), run_date),
            gathered=gathered,
        )
    return table.read()


def fact_event_incremental(
    spark: SparkSession,
    source: str,
    dates: Sequence[date] = THREE_DAY_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally load fact_event with a three-day lookback."""
    snapshots = materialize_staged_snapshots(
        spark, source, dates, *activity.EVENT_INPUT_COLUMNS
    )
    return _replay_fact(
        "fact_event", snapshots, activity.fact_event, incremental.event_updates, target
    ).select(
        "event_id",
        "event_name",
        "event_date_dt",
        "event_timestamp_utc",
        "user_key",
        "session_key",
        "geo_key",
        "traffic_key",
        "page_key",
        "is_conversion",
        "engagement_time_msec",
        "run_date",
    )


def fact_pageview_incremental(
    spark: SparkSession,
    source: str,
    dates: Sequence[date] = WEEKLY_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally load fact_pageview, recomputing sequence and timing around late-arriving page views."""
    snapshots = materialize_staged_snapshots(
        spark, source, dates, *activity.PAGEVIEW_INPUT_COLUMNS, only=("page_view",)
    )
    build = partial(activity.fact_pageview, by_day=True)
    return _replay_fact(
        "fact_pageview",
        snapshots,
        build,
        incremental.pageview_updates,
        target,
        gathered=True,
    ).select(
        "event_id",
        *SESSION_KEY_COLUMNS,
        "event_date_dt",
        "page_key",
        "view_number_in_session",
        "time_on_page_sec",
        "time_from_first_pageview_sec",
        "is_entrance",
        "is_exit",
        "run_date",
    )


def fact_sessions_incremental(
    spark: SparkSession,
    source: str,
    dates: Sequence[date] = WEEKLY_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally load fact_sessions with a seven-day lookback, without splitting sessions at its boundary."""
    snapshots = materialize_staged_snapshots(
        spark, source, dates, *activity.SESSION_INPUT_COLUMNS
    )
    return _replay_fact(
        "fact_sessions",
        snapshots,
        activity.fact_sessions,
        incremental.session_updates,
        target,
    ).select(
        *SESSION_KEY_COLUMNS,
        "session_key",
        "traffic_key",
        "landing_page_key",
        "session_start_ts",
        "session_end_ts",
        "session_start_date",
        "events",
        "pageviews",
        "engagement_time_ms",
        "conversions",
        "transactions",
        "revenue",
        "engaged_session_flag",
        "run_date",
    )


def fact_order_incremental(
    spark: SparkSession,
    source: str,
    dates: Sequence[date] = WEEKLY_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally load fact_order, handling new purchases, duplicate purchases and refunds of older orders."""
    snapshots = materialize_staged_snapshots(
        spark, source, dates, *orders.ORDER_INPUT_COLUMNS, only=orders.ORDER_EVENTS
    )
    return _replay_fact(
        "fact_order", snapshots, orders.fact_order, incremental.order_updates, target
    ).select(
        "transaction_id",
        "order_key",
        "user_key",
        "order_ts",
        "order_date",
        "revenue",
        "line_items",
        "refund_value",
        "refunded_items_qty",
        "net_revenue",
        "has_refund_flag",
        "run_date",
    )


def fact_order_item_incremental(
    spark: SparkSession,
    source: str,
    dates: Sequence[date] = WEEKLY_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally load fact_order_item, applying recent line-item refunds to orders of any age."""
    order_snapshots, item_snapshots = run_concurrently(
        spark,
        lambda: materialize_staged_snapshots(
            spark, source, dates, *orders.LINE_INPUT_COLUMNS, only=orders.ORDER_EVENTS
        ),
        lambda: materialize_staged_snapshots(spark, source, dates, "items"),
    )

    def build(events_df: DataFrame) -> DataFrame:
        return orders.fact_order_item(
            events_df, build_product_attributes(item_snapshots[min(dates)])
        )

    def build_updates(events_df: DataFrame, run_date: date) -> DataFrame:
        return incremental.order_item_updates(
            events_df, build_product_attributes(item_snapshots[run_date]), run_date
        )

    return _replay_fact(
        "fact_order_item", order_snapshots, build, build_updates, target
    ).select(
        "transaction_id",
        "item_index",
        "order_item_key",
        "item_key",
        "item_brand",
        "order_date",
        "item_quantity",
        "item_revenue",
        "refunded_item_quantity",
        "net_item_quantity",
        "net_item_revenue",
        "run_date",
    )


def fact_event_schema_sync(
    spark: SparkSession,
    source: str,
    first_load: date = date(2021, 4, 8),
    run_date: date = date(2021, 4, 11),
    target: str | None = None,
) -> DataFrame:
    """Merge into a fact table with schema evolution: drop `browser`, add `platform` and `geo_country`."""
    table = output_table(
        spark, target, "fact_event", Layout(("event_id",), "event_date_dt")
    )
    common_columns = ("event_id", "event_date_dt", "event_name")
    snapshots = materialize_staged_snapshots(
        spark,
        source,
        [first_load, run_date],
        "device_web_browser",
        "platform",
        "geo_country",
    )
    table.replace(
        snapshots[first_load].select(
            *common_columns, F.col("device_web_browser").alias("browser")
        )
    )

    recent_df = snapshots[run_date].filter(
        incremental.within_lookback(run_date, DEFAULTS.event_lookback_days)
    )
    table.merge(recent_df.select(*common_columns, "platform", "geo_country"))
    return table.read()


def lookback_drift_audit(
    spark: SparkSession, source: str, dates: Sequence[date] = THREE_DAY_RUNS
) -> DataFrame:
    """Count the events and corrections per day that arrived too late for the fact_event lookback window.

    All columns of the stored fact are compared with a full build from the shards available to its last run.
    """
    snapshots = materialize_staged_snapshots(
        spark, source, dates, *activity.EVENT_INPUT_COLUMNS
    )
    stored_df = _replay_fact(
        "fact_event", snapshots, activity.fact_event, incremental.event_updates, None
    )
    return drift(
        stored_df, activity.fact_event(snapshots[max(dates)]), LAYOUTS["fact_event"]
    )
