"""Entry points for running data quality tests, monitors and audits on a source folder.

Failed checks never abort a job. Jobs that accept a `target` write failing rows there, defaulting to a scratch folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.core import activity, dimensions, orders
from clickloom.core.loading import load_order_events
from clickloom.functions.keys import CONTEXT_COLUMNS
from clickloom.plans.models import RunContext, derive_table
from clickloom.quality import audits, declared, monitors, rules
from clickloom.quality.checks import CheckStore, filter_checks
from clickloom.quality.tracking_plan import PlanTables, Requirement, TrackingPlan
from clickloom.session import materialize, run_concurrently, scratch_folder
from clickloom.settings import DEFAULTS
from clickloom.sources.export import Sources, get_latest_shard_date
from clickloom.sources.tables import write_output_table
from clickloom.staging.events import filter_accepted_rows
from clickloom.staging.items import ITEM_INPUTS
from clickloom.staging.loading import load_staged, materialize_staged

log = logging.getLogger(__name__)

# Required parameters for each of the shop's events.
SHOP_TRACKING_PLAN = {
    "page_view": Requirement("auto", ["page_location", "page_title"]),
    "view_search_results": Requirement(
        "string", ["search_term", ("search_results", "int")]
    ),
    "video_progress": Requirement(
        "int", ["video_percent", "video_duration", ("video_title", "string")]
    ),
    "purchase": Requirement(
        "string", ["transaction_id", "currency", ("value", "double")]
    ),
}

# Staged columns required by the staging views and by the full star schema, respectively.
_VIEW_INPUTS = (*ITEM_INPUTS, *dimensions.USER_INPUT_COLUMNS)
_STAR_INPUTS = (
    *_VIEW_INPUTS,
    *dimensions.DEVICE_INPUT_COLUMNS,
    *dimensions.GEO_INPUT_COLUMNS,
    *activity.EVENT_INPUT_COLUMNS,
    *activity.SESSION_INPUT_COLUMNS,
    *orders.ORDER_INPUT_COLUMNS,
)

# These tables are small relative to their source events and have many tests, so they are worth materializing first.
_COMMERCE_TABLES = {"dim_items", "fact_order", "fact_order_item"}


def _create_check_store(spark: SparkSession, target: str | None) -> CheckStore:
    return CheckStore(spark, target or scratch_folder(spark, "tests"))


def _make_table_reader(events: DataFrame, source: str) -> Callable[[str], DataFrame]:
    """Return a function that derives a warehouse table by name from a source folder's staged events."""
    export = Sources(events.sparkSession, source).raw_events
    run_context = RunContext(export, get_latest_shard_date(export), DEFAULTS)
    return lambda name: derive_table(name, events, run_context)


def source_tests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the declared not-null and uniqueness tests on the raw exports."""
    sources = Sources(spark, source)
    tables = {
        "raw_events": sources.raw_events,
        "user_snapshots": sources.user_snapshots,
    }
    return _create_check_store(spark, target).run(declared.SOURCE_CHECKS, tables.get)


def staging_tests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the 13 declared tests on the staging tables."""
    read_table = _make_table_reader(
        materialize_staged(spark, source, *_VIEW_INPUTS), source
    )
    return _create_check_store(spark, target).run(declared.STAGING_CHECKS, read_table)


def core_tests(
    spark: SparkSession,
    source: str,
    tables: Iterable[str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run the 43 declared tests on the star schema, or only those for the given tables."""
    checks = filter_checks(declared.CORE_CHECKS, tables)
    read_table = _make_table_reader(
        materialize_staged(spark, source, *_STAR_INPUTS), source
    )
    table_names = _COMMERCE_TABLES.intersection(check.table for check in checks)
    jobs = (
        lambda name=name: materialize(read_table(name), name) for name in table_names
    )
    stored = dict(zip(table_names, run_concurrently(spark, *jobs)))
    return _create_check_store(spark, target).run(
        checks, lambda name: stored[name] if name in stored else read_table(name)
    )


def star_orphan_audit(spark: SparkSession, source: str) -> DataFrame:
    """For each fact_event foreign key, count the rows that an inner join to its parent table would drop."""
    # The audit only reads keys, so stage just their input columns and leave the attribute inputs null.
    key_inputs = materialize_staged(spark, source, *CONTEXT_COLUMNS, "page_location")
    empty_events = load_staged(spark, source, *_STAR_INPUTS).filter(F.lit(False))
    read_table = _make_table_reader(
        key_inputs.unionByName(empty_events, allowMissingColumns=True), source
    )
    parents = {
        column: (name, read_table(name))
        for column, name in declared.EVENT_PARENTS.items()
    }
    return audits.audit_foreign_keys(read_table("fact_event"), parents)


def accepted_values_tests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report platforms, device categories, currencies and event names that do not match the accepted patterns."""
    failing = rules.find_unaccepted_values(
        load_staged(spark, source, *declared.ACCEPTED_VALUES), declared.ACCEPTED_VALUES
    )
    stored = write_output_table(failing, target, "unaccepted_values")
    for column, count in stored.groupBy("column_name").count().collect():
        log.warning("stg_events.%s: %d values are not accepted", column, count)
    return stored


def source_freshness(
    spark: SparkSession,
    source: str,
    as_of: datetime = datetime(2021, 4, 13, tzinfo=UTC),
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Check that every stream in each export has delivered data within `max_age` and has no missing days."""
    sources = Sources(spark, source)
    exports = {
        "raw_events": (sources.raw_events, "event_timestamp"),
        "intraday_events": (sources.intraday_events, "event_timestamp"),
        "user_snapshots": (sources.user_snapshots, "last_touch_timestamp"),
    }
    reports = (
        monitors.check_freshness(export, ts_column, as_of, max_age).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, (export, ts_column) in exports.items()
    )
    return reduce(DataFrame.unionByName, reports)


def order_rule_violations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report transactions that violate a business rule for purchases, line items or refunds."""
    events = load_order_events(spark, source)
    violations = rules.find_order_violations(events, orders.fact_order(events))
    return write_output_table(violations, target, "order_violations")


def event_volume_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag days when an event's volume deviates from the previous two weeks, such as during tracking outages."""
    return monitors.detect_volume_anomalies(load_staged(spark, source))


def duplicate_event_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report events delivered more than once and whether the duplicates conflict."""
    return audits.find_duplicate_events(
        filter_accepted_rows(Sources(spark, source).raw_events)
    )


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile event arrival delays to help choose lookback windows for daily runs."""
    return audits.profile_arrival_delays(
        filter_accepted_rows(Sources(spark, source).raw_events)
    )


def param_key_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List the parameter and property keys in use and their value fields, to configure pivots and detect drift."""
    return audits.profile_param_keys(
        load_staged(spark, source, "event_params", "user_properties")
    )


def tracking_plan_tables(
    spark: SparkSession,
    source: str,
    plan: TrackingPlan = SHOP_TRACKING_PLAN,
    target: str | None = None,
) -> DataFrame:
    """Write a typed table per event name in the plan, and quarantine events with missing or mistyped parameters."""
    tables = PlanTables(spark, target or scratch_folder(spark, "tracking-plan"), plan)
    return tables.replace(
        load_staged(spark, source, "event_params", only=tuple(plan))
    ).report()
