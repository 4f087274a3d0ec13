"""Build the rows that a daily run upserts into each incremental table.

The lookback window only determines *which* users, sessions or orders to refresh. Each is then
recomputed from its full event history, so nothing is truncated at the window boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.core import activity, orders
from clickloom.functions.events import SESSION_KEY_COLUMNS, has_session, is_event
from clickloom.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    lookup,
    estimate_row_bytes,
)
from clickloom.session import checkpoint, materialize
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.places import POSITION_COLUMNS
from clickloom.staging.events import (
    best_copies,
    deduplicate_for_write,
    improving_copies,
    stage_deliveries_with_positions,
)

_DAY = "event_date_dt"


def with_run_date(df: DataFrame, run_date: date | None) -> DataFrame:
    """Add a `run_date` column. Unlike a wall-clock timestamp, it keeps reruns idempotent."""
    return df.withColumn("run_date", F.lit(run_date).cast("date"))


def within_lookback(run_date: date, days: int) -> Column:
    return F.col(_DAY) >= F.lit(run_date - timedelta(days=days))


def _read_deliveries(
    export: DataFrame, since: date, through: date | None, from_archive: bool
) -> DataFrame:
    return stage_deliveries_with_positions(export, since, through).withColumn(
        "from_archive", F.lit(from_archive)
    )


def build_staging_rows(
    export: DataFrame,
    since: date,
    through: date | None,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Stage and deduplicate export and archive events, partitioned by day. Ties prefer the export's row."""
    deliveries = _read_deliveries(export, since, through, from_archive=False)
    if archive is not None:
        archived = _read_deliveries(archive, since, through, from_archive=True)
        if archived.columns != deliveries.columns:
            deliveries = deliveries.drop(*POSITION_COLUMNS)
            archived = archived.drop(*POSITION_COLUMNS)
        deliveries = deliveries.unionByName(archived)
    return deduplicate_for_write(
        deliveries, partial(best_copies, then_by=[F.col("from_archive")])
    )


def build_staging_updates(
    export: DataFrame,
    run_date: date,
    settings: Settings = DEFAULTS,
    ahead: DataFrame | None = None,
) -> DataFrame:
    """Stage events from recent shards, regardless of event date, partitioned by day. Older shards are not read.

    These supersede stored duplicates, unless the stored table is `ahead` of this run and must be compared against.
    """
    since = max(
        settings.start_date, run_date - timedelta(days=settings.staging_lookback_days)
    )
    deliveries = _read_deliveries(export, since, run_date, from_archive=False)
    return deduplicate_for_write(
        deliveries,
        best_copies if ahead is None else partial(improving_copies, stored=ahead),
    )


def get_events_for_recent_keys(
    events: DataFrame, key: Sequence[str], run_date: date, days: int
) -> DataFrame:
    """Return the full event history of every key with an event in the lookback window.

    Recent events are always included and need no join. Older events are scanned using only their key
    columns, and only the date partitions that contain an affected key are read in full.
    """
    recent = events.filter(within_lookback(run_date, days))
    older = events.filter(~within_lookback(run_date, days))
    recent_keys = broadcast_if_small(checkpoint(recent.select(*key).distinct()))
    key_dates = checkpoint(
        lookup(older.select(*key, _DAY), recent_keys, key, "left_semi").distinct()
    )
    bytes_per_day = dict(
        key_dates.groupBy(_DAY).agg(F.sum(estimate_row_bytes())).collect()
    )
    lookup_df = (
        F.broadcast(key_dates)
        if can_broadcast(sum(bytes_per_day.values()))
        else key_dates
    )
    return recent.unionByName(
        lookup(
            older.filter(F.col(_DAY).isin(*bytes_per_day)),
            lookup_df,
            [*key, _DAY],
            "left_semi",
        )
    )


def event_updates(
    events: DataFrame, run_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build event facts for the lookback window. Late arrivals dated before it require a full build."""
    return activity.fact_event(
        events.filter(within_lookback(run_date, settings.event_lookback_days))
    )


def pageview_updates(
    events: DataFrame, run_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute all page views of users with a recent one, partitioned by day, as late views affect adjacent rows."""
    columns = (
        "event_id",
        "event_name",
        _DAY,
        "event_timestamp_utc",
        *SESSION_KEY_COLUMNS,
        *activity.PAGEVIEW_INPUT_COLUMNS,
    )
    views = events.filter(is_event("page_view")).select(*columns)
    affected_views = get_events_for_recent_keys(
        views, ["user_pseudo_id"], run_date, settings.pageview_lookback_days
    )
    return activity.fact_pageview(materialize(affected_views, "due-views"), by_day=True)


def session_updates(
    events: DataFrame,
    run_date: date,
    settings: Settings = DEFAULTS,
    by_day: bool = False,
) -> DataFrame:
    """Recompute sessions with a recent event from all their events. `by_day` partitions them by day for writing."""
    affected_events = get_events_for_recent_keys(
        events.filter(has_session()),
        SESSION_KEY_COLUMNS,
        run_date,
        settings.session_lookback_days,
    )
    return activity.fact_sessions(affected_events, by_day)


def order_updates(
    events: DataFrame, run_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute orders with a recent purchase or refund, so that refunds apply to orders of any age."""
    affected_events = get_events_for_recent_keys(
        orders.filter_order_events(events),
        ["transaction_id"],
        run_date,
        settings.order_lookback_days,
    )
    return orders.fact_order(affected_events)


def order_item_updates(
    events: DataFrame,
    products: DataFrame,
    run_date: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute all line items of the orders in `order_updates`, using the current attributes in `products`."""
    affected_events = get_events_for_recent_keys(
        orders.filter_order_events(events),
        ["transaction_id"],
        run_date,
        settings.order_lookback_days,
    )
    return orders.fact_order_item(affected_events, products)
