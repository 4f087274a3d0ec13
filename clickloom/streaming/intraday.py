"""Real-time reports over the intraday export. Each merges a batch's new rows into its stored aggregates.

By default they accept arbitrarily late rows and deduplicate against a `DeduplicationStore`, so executors
hold no state. Given a `lateness` such as '3 days', they use it as a watermark: later rows are dropped,
and Spark's state store retains only that period. A target must always use the same mode.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.events import has_user, is_event
from clickloom.functions.times import to_micros, add_micros, utc_date
from clickloom.marts.behavior import INACTIVITY
from clickloom.operators.joins import broadcast_if_small, lookup
from clickloom.operators.sessions import assign_session_numbers, aggregate_sessions
from clickloom.sources.tables import Layout, Table
from clickloom.staging.events import staged_columns, with_event_id
from clickloom.streaming.runtime import (
    Feed,
    DeduplicationStore,
    is_batch_applied,
    get_time_range,
)

_USER = "user_pseudo_id"
_TIME = "event_timestamp_utc"


def _read_events(feed: Feed, lateness: str | None) -> DataFrame:
    events = with_event_id(feed.rows().select(staged_columns(())))
    events = events.select("event_id", "event_name", _TIME, _USER, "ga_session_id")
    return events.withWatermark(_TIME, lateness) if lateness else events


def _start_deduplicated_query(
    feed: Feed,
    table: Table,
    stream: DataFrame,
    dedup_key: Sequence[str],
    write_batch: Callable[[DataFrame, int], None],
    lateness: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch's distinct, previously unseen rows to `write_batch`.

    `write_batch` must label `table` with the batch id.
    """
    name = table.path.rpartition("/")[2]
    dedup_store = DeduplicationStore(feed, f"{name}_seen", dedup_key)
    if lateness:
        # Streaming deduplication has no map-side combine. A first pass salted by input partition
        # serves the same purpose, so a heavily duplicated row never overloads a single task.
        stream = (
            stream.withColumn("split", F.spark_partition_id())
            .dropDuplicates()
            .drop("split")
            .dropDuplicates()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            write_batch(
                (
                    batch_df
                    if lateness
                    else dedup_store.admit(
                        batch_df.distinct(), batch_id, get_time_range(batch_df)
                    )
                ),
                batch_id,
            )

    return feed.start(name, stream, process_batch)


def _add_counts(table: Table, window_counts: DataFrame, batch_id: int) -> None:
    """Add a batch's window counts to the stored totals. A day has few windows, so its partition is rewritten."""
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    partial_counts = window_counts.withColumns(bounds).select(
        *bounds,
        *window_counts.columns[1:],
        utc_date("window_start").alias("window_date"),
    )
    count_columns = [
        name for name in window_counts.columns[1:] if name not in table.layout.key
    ]
    if table.exists():
        partial_counts = partial_counts.unionByName(
            table.read(table.partitions_of(partial_counts))
        )
    totals = partial_counts.groupBy(*partial_counts.drop(*count_columns).columns).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    table.replace_partitions(totals, batch=batch_id)


def hourly_table(feed: Feed) -> Table:
    return feed.table(
        "hourly_events", Layout(("window_start", "event_name"), "window_date")
    )


def count_hourly(feed: Feed, lateness: str | None = None) -> StreamingQuery:
    """Count deduplicated events by hour and event name in `hourly_table`."""
    table = hourly_table(feed)

    def write_batch(events: DataFrame, batch_id: int) -> None:
        hourly_counts = events.groupBy(F.window(_TIME, "1 hour"), "event_name").agg(
            F.count("*").alias("events"),
            F.count_if(~has_user()).alias("events_without_user"),
            F.count_if(F.col("ga_session_id").isNull()).alias("events_without_session"),
        )
        _add_counts(table, hourly_counts, batch_id)

    return _start_deduplicated_query(
        feed, table, _read_events(feed, lateness), ["event_id"], write_batch, lateness
    )


def active_table(feed: Feed) -> Table:
    return feed.table("active_users", Layout(("window_start",), "window_date"))


def count_active_users(feed: Feed, lateness: str | None = None) -> StreamingQuery:
    """Maintain exact distinct user and buyer counts in `active_table`, over 30-minute windows sliding every 5 minutes.

    In each window, a user is counted as active on their first event and as a buyer on their first purchase.
    """
    table = active_table(feed)
    buyer_flags = F.when(
        is_event("purchase"), F.array(F.lit(False), F.lit(True))
    ).otherwise(F.array(F.lit(False)))
    user_windows = (
        _read_events(feed, lateness)
        .filter(has_user())
        .withColumn("as_buyer", F.explode(buyer_flags))
        .select(F.window(_TIME, "30 minutes", "5 minutes"), _USER, "as_buyer")
        .withColumn(_TIME, F.col("window.start"))
    )

    def write_batch(new_user_windows: DataFrame, batch_id: int) -> None:
        user_count = F.count_if(~F.col("as_buyer"))
        buyer_count = F.count_if("as_buyer")
        window_counts = new_user_windows.groupBy("window").agg(
            user_count.alias("active_users"), buyer_count.alias("purchasing_users")
        )
        _add_counts(table, window_counts, batch_id)

    return _start_deduplicated_query(
        feed, table, user_windows, [_TIME, _USER, "as_buyer"], write_batch, lateness
    )


def visits_table(feed: Feed) -> Table:
    return feed.table(
        "live_gap_sessions", Layout((_USER, "start_ts"), "start_date", (_USER,))
    )


def track_gap_sessions(
    feed: Feed, inactivity: timedelta = INACTIVITY, lateness: str | None = None
) -> StreamingQuery:
    """Sessionize events by inactivity gap into `visits_table`, including sessions that are still open.

    New events are merged as time intervals with their users' nearby stored sessions; other users'
    sessions are copied unchanged. The affected daily partitions are replaced in a single write, so
    an event that bridges two sessions leaves one merged session.
    """
    gap_micros = to_micros(inactivity)
    count_columns = ("events", "pageviews")
    table = visits_table(feed)
    start_date = utc_date("start_ts").alias("start_date")

    def merge_intervals(intervals: DataFrame) -> DataFrame:
        return aggregate_sessions(
            assign_session_numbers(intervals, _USER, gap_micros, count_columns),
            _USER,
            count_columns,
        ).drop("session_index")

    def write_batch(events: DataFrame, batch_id: int) -> None:
        intervals = events.select(
            _USER,
            F.col(_TIME).alias("start_ts"),
            F.col(_TIME).alias("end_ts"),
            F.lit(1).cast("long").alias("events"),
            is_event("page_view").cast("long").alias("pageviews"),
        )
        if not table.exists():
            table.replace(
                merge_intervals(intervals).select("*", start_date), batch=batch_id
            )
            return
        users = broadcast_if_small(events.select(_USER))
        recent_sessions = table.read().filter(
            F.col("end_ts")
            >= add_micros(intervals.agg(F.min("start_ts")).scalar(), -gap_micros)
        )
        merge_candidates = lookup(recent_sessions, users, [_USER], "left_semi")
        affected_partitions = table.partitions_of(
            merge_candidates.select(start_date).union(intervals.select(start_date))
        )
        stored_sessions = table.read(affected_partitions).select(intervals.columns)
        affected_sessions, unchanged_sessions = (
            lookup(stored_sessions, users, [_USER], how)
            for how in ("left_semi", "left_anti")
        )
        sessions = merge_intervals(
            intervals.unionByName(affected_sessions)
        ).unionByName(unchanged_sessions)
        table.replace_partitions(
            sessions.select("*", start_date),
            emptied=affected_partitions,
            batch=batch_id,
        )

    return _start_deduplicated_query(
        feed,
        table,
        _read_events(feed, lateness).filter(has_user()),
        ["event_id"],
        write_batch,
        lateness,
    )
