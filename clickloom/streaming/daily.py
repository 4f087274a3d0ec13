"""Streaming jobs over the daily export. Their state grows with history, so it is stored in tables."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.events import (
    CONVERSION_EVENTS,
    SESSION_KEY_COLUMNS,
    event_sort_key,
    has_user,
    has_session,
    is_event,
)
from clickloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    MICROS_PER_WEEK,
    to_micros,
    micros_between,
    seconds_between,
    add_micros,
    time_bucket,
    utc_date,
    week_start,
)
from clickloom.operators.joins import (
    asof_join,
    blocked_join,
    broadcast_if_small,
    lookup,
)
from clickloom.settings import DEFAULTS
from clickloom.sources import schemas
from clickloom.sources.export import filter_daily_shards, shard_date
from clickloom.sources.places import place_columns
from clickloom.sources.tables import Layout, Table
from clickloom.staging import events as staging
from clickloom.streaming.runtime import (
    Feed,
    DeduplicationStore,
    is_batch_applied,
    get_time_range,
)

_EVENT_TIME = "event_timestamp_utc"
_EPOCH = date(1970, 1, 1)

# Live sessions are partitioned by the week of their session id, modulo this number of buckets.
_ID_WEEK_BUCKETS = 256


def _read_accepted_events(feed: Feed, start_date: date, *columns: str) -> DataFrame:
    return staging.with_event_id(
        staging.filter_accepted_rows(feed.rows(), start_date).select(
            staging.staged_columns(columns)
        )
    )


def staged_table(feed: Feed) -> Table:
    return feed.table("stg_events", staging.LAYOUT)


def quarantine_table(feed: Feed) -> Table:
    return feed.table(
        "quarantined_events",
        Layout(partition_by="shard_month", cluster_by=("table_suffix",)),
    )


def stage_continuously(
    feed: Feed, start_date: date = DEFAULTS.start_date
) -> StreamingQuery:
    """Upsert the best-ranked duplicate of each event into `staged_table`, and quarantine rows without a valid date."""
    raw_stream = feed.rows()
    table = staged_table(feed)
    quarantine = quarantine_table(feed)
    invalid_record = F.when(
        staging.event_day().isNull(), F.struct(*schemas.EVENTS.names)
    ).alias("unreadable")
    columns = [
        *staging.staged_columns(),
        staging.tie_breaker(raw_stream),
        invalid_record,
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_valid_date = F.col("event_date_dt").isNotNull()
        if not is_batch_applied(quarantine, batch_id):
            rejected = batch_df.filter(~has_valid_date).select("unreadable.*")
            quarantine.append(
                rejected.withColumn("shard_month", F.trunc(shard_date(), "month")),
                batch=batch_id,
            )
        valid_events = (
            batch_df.select(*batch_df.columns, *place_columns(batch_df))
            .filter(has_valid_date)
            .drop("unreadable")
        )
        deduplicate = (
            partial(staging.improving_copies, stored=table.read())
            if table.exists()
            else staging.best_copies
        )
        table.merge(
            staging.deduplicate_for_write(valid_events, deduplicate), gathered=True
        )

    return feed.start(
        "stg_events",
        filter_daily_shards(raw_stream, start_date).select(columns),
        process_batch,
    )


def sessions_table(feed: Feed) -> Table:
    return feed.table(
        "live_sessions",
        Layout((*SESSION_KEY_COLUMNS, "id_week"), "id_week", ("user_pseudo_id",)),
    )


def _id_week_bucket() -> Column:
    """Return the weekly partition bucket for a session id.

    Session ids are start times in seconds, so a batch touches few buckets. Other ids still give correct results.
    """
    return F.pmod(
        F.floor(F.col("ga_session_id") / (MICROS_PER_WEEK // MICROS_PER_SECOND)),
        F.lit(_ID_WEEK_BUCKETS),
    ).alias("id_week")


def track_sessions(
    feed: Feed, start_date: date = DEFAULTS.start_date
) -> StreamingQuery:
    """Maintain each session's time range, counts, and first and last event in `sessions_table`.

    Each stored row is a partial aggregate, so new events are merged in without rereading old ones.
    Only sessions with new events are re-aggregated, and only their partitions are rewritten.
    """
    stream = (
        _read_accepted_events(feed, start_date)
        .filter(has_session())
        .select("event_id", "event_name", _EVENT_TIME, *SESSION_KEY_COLUMNS)
    )
    dedup_store = DeduplicationStore(feed, "session_events")
    table = sessions_table(feed)
    count_conditions = {
        "events": F.lit(True),
        "pageviews": is_event("page_view"),
        "conversions": is_event(*CONVERSION_EVENTS),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        new_events = dedup_store.admit(
            batch_df.distinct(), batch_id, get_time_range(batch_df)
        )
        partial_aggs = new_events.select(
            *SESSION_KEY_COLUMNS,
            event_sort_key("event_name").alias("first_event"),
            event_sort_key("event_name").alias("last_event"),
            *(
                condition.cast("long").alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        if table.exists():
            stored_sessions = table.read(
                table.partitions_of(new_events.select(_id_week_bucket()))
            )
            affected_sessions = lookup(
                stored_sessions,
                broadcast_if_small(new_events.select(*SESSION_KEY_COLUMNS)),
                SESSION_KEY_COLUMNS,
                "left_semi",
            )
            partial_aggs = partial_aggs.unionByName(
                affected_sessions.select(partial_aggs.columns)
            )
        sessions = partial_aggs.groupBy(*SESSION_KEY_COLUMNS).agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
        table.merge(sessions.select("*", _id_week_bucket()), batch=batch_id)

    return feed.start("live_sessions", stream, process_batch)


def to_session_fact(sessions: DataFrame) -> DataFrame:
    """Project rows of `sessions_table` onto the columns used by the session fact table."""
    start = F.col(f"first_event.{_EVENT_TIME}")
    end = F.col(f"last_event.{_EVENT_TIME}")
    return sessions.select(
        *SESSION_KEY_COLUMNS,
        start.alias("session_start_ts"),
        end.alias("session_end_ts"),
        seconds_between(start, end).alias("session_duration_sec"),
        "events",
        "pageviews",
        "conversions",
        F.col("first_event.event_name").alias("first_event_name"),
        F.col("last_event.event_name").alias("last_event_name"),
    )


def refunds_table(feed: Feed) -> Table:
    """Return the table of purchase-refund pairs. It is append-only because matched pairs never change."""
    return feed.table(
        "order_refunds", Layout(partition_by="refund_week", cluster_by=("refund_ts",))
    )


def match_refunds(
    feed: Feed,
    within: timedelta = timedelta(days=14),
    start_date: date = DEFAULTS.start_date,
) -> StreamingQuery:
    """Join each refund to its transaction's purchases at most `within` earlier, and append to `refunds_table`.

    The join key is transaction id and day, so a placeholder id shared by many orders is spread
    across days and produces few extra candidate pairs. A blocked join distributes each day's
    pairs across many tasks.
    """
    transaction_id = F.col("param_transaction_id")
    max_lag_micros = to_micros(within)
    stream = (
        _read_accepted_events(feed, start_date, "param_transaction_id")
        .filter(is_event("purchase", "refund") & (transaction_id != ""))
        .select(
            "event_id",
            "event_name",
            _EVENT_TIME,
            transaction_id.alias("transaction_id"),
        )
    )
    dedup_store = DeduplicationStore(feed, "order_events")
    table = refunds_table(feed)

    def select_join_side(events: DataFrame, name: str) -> DataFrame:
        return events.filter(is_event(name)).select(
            "transaction_id",
            F.col("event_id").alias(f"{name}_event_id"),
            F.col(_EVENT_TIME).alias(f"{name}_ts"),
            F.col("batch").alias(f"{name}_batch"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        earliest, latest = get_time_range(batch_df)
        deduplicated = batch_df.groupBy("event_id", "event_name", _EVENT_TIME).agg(
            F.min("transaction_id").alias("transaction_id")
        )
        affected_transactions = (
            dedup_store.admit(deduplicated, batch_id, (earliest, latest))
            .select("transaction_id")
            .distinct()
        )
        candidates = lookup(
            dedup_store.between(earliest - max_lag_micros, latest + max_lag_micros),
            affected_transactions,
            ["transaction_id"],
            "left_semi",
        )
        lookback_days = F.sequence(
            time_bucket(add_micros("refund_ts", -max_lag_micros), MICROS_PER_DAY),
            time_bucket("refund_ts", MICROS_PER_DAY),
        )
        purchases = select_join_side(candidates, "purchase").withColumn(
            "day", time_bucket("purchase_ts", MICROS_PER_DAY)
        )
        refunds = select_join_side(candidates, "refund").withColumn(
            "day", F.explode(lookback_days)
        )
        pairs = (
            blocked_join(purchases, refunds, ["transaction_id", "day"])
            .filter(F.greatest("purchase_batch", "refund_batch") == batch_id)
            .filter(
                micros_between("purchase_ts", "refund_ts").between(0, max_lag_micros)
            )
            .select(
                "purchase_event_id",
                "refund_event_id",
                "transaction_id",
                "purchase_ts",
                "refund_ts",
                seconds_between("purchase_ts", "refund_ts").alias("lag_seconds"),
                week_start(utc_date("refund_ts")).alias("refund_week"),
            )
        )
        table.append(pairs, batch=batch_id)

    return feed.start("order_refunds", stream, process_batch)


def timeouts_table(feed: Feed) -> Table:
    return feed.table("checkout_timeouts", Layout(("event_id",), "checkout_date"))


def alert_on_checkouts(
    feed: Feed,
    patience: timedelta = timedelta(minutes=30),
    start_date: date = DEFAULTS.start_date,
) -> StreamingQuery:
    """Maintain alerts in `timeouts_table` for checkouts that timed out without a purchase by the same user.

    Deadlines are compared with the high-water mark: the maximum event time across all event types.
    Each batch recomputes the daily partitions that its events or the advancing high-water mark can
    affect, so a late-arriving purchase retracts its alerts.
    """
    timeout_micros = to_micros(patience)
    stream = _read_accepted_events(feed, start_date).select(
        "event_id", "event_name", _EVENT_TIME, *SESSION_KEY_COLUMNS
    )
    dedup_store = DeduplicationStore(feed, "checkout_events")
    table = timeouts_table(feed)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_high_water_mark = table.labels().get("clock")
        time_range = earliest, latest = get_time_range(
            batch_df, default=stored_high_water_mark or 0
        )
        high_water_marks = (
            [latest]
            if stored_high_water_mark is None
            else [latest, stored_high_water_mark]
        )
        dedup_store.admit(
            batch_df.filter(
                is_event("begin_checkout", "purchase") & has_user()
            ).distinct(),
            batch_id,
            time_range,
        )

        first_day = (
            min(earliest, *high_water_marks) - timeout_micros
        ) // MICROS_PER_DAY
        events = dedup_store.between(first_day * MICROS_PER_DAY, max(high_water_marks))
        checkouts = events.filter(is_event("begin_checkout")).select(
            "event_id",
            *SESSION_KEY_COLUMNS,
            F.col(_EVENT_TIME).alias("checkout_ts"),
            add_micros(_EVENT_TIME, timeout_micros).alias("deadline_ts"),
        )
        purchases = events.filter(is_event("purchase")).select(
            "user_pseudo_id", F.col(_EVENT_TIME).alias("bought")
        )
        with_next_purchase = asof_join(
            checkouts,
            purchases,
            ["user_pseudo_id"],
            "checkout_ts",
            "bought",
            forward=True,
        )
        no_purchase_by_deadline = F.col("bought").isNull() | (
            F.col("bought") > F.col("deadline_ts")
        )
        alerts = with_next_purchase.filter(
            no_purchase_by_deadline
            & (F.unix_micros("deadline_ts") < max(high_water_marks))
        )
        table.replace_partitions(
            alerts.select(
                *checkouts.columns, utc_date("checkout_ts").alias("checkout_date")
            ),
            emptied=[
                day
                for day in table.partitions()
                if (date.fromisoformat(day) - _EPOCH).days >= first_day
            ],
            clock=max(high_water_marks),
        )

    return feed.start("checkout_timeouts", stream, process_batch)
