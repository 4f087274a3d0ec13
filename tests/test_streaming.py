"""Test that streaming results match batch results regardless of arrival order or restarts."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from clickloom.session import clear_scratch, run_concurrently
from clickloom.sources.files import Folder
from clickloom.sources.tables import Table
from clickloom.streaming import daily, intraday, queries
from clickloom.streaming.runtime import Feed
from tests.oracle import assert_same_rows, query_definition
from tests.rows import (
    SHARD_SCHEMA,
    make_event,
    parse_timestamp,
    make_purchase,
    make_refund,
    values,
    write_rows,
)


def live_sessions(feed: Feed) -> DataFrame:
    return daily.to_session_fact(daily.sessions_table(feed).read())


def make_table_reader(get_table):
    return lambda feed: get_table(feed).read()


# SQL definition name -> (source export, streaming job, output reader).
STREAMS = {
    "stream_stg_events": (
        "raw_events",
        daily.stage_continuously,
        make_table_reader(daily.staged_table),
    ),
    "stream_fact_sessions": ("raw_events", daily.track_sessions, live_sessions),
    "stream_order_refunds": (
        "raw_events",
        daily.match_refunds,
        make_table_reader(daily.refunds_table),
    ),
    "stream_checkout_timeouts": (
        "raw_events",
        daily.alert_on_checkouts,
        make_table_reader(daily.timeouts_table),
    ),
    "stream_hourly_event_counts": (
        "intraday_events",
        intraday.count_hourly,
        make_table_reader(intraday.hourly_table),
    ),
    "stream_active_users": (
        "intraday_events",
        intraday.count_active_users,
        make_table_reader(intraday.active_table),
    ),
    "stream_gap_sessions": (
        "intraday_events",
        intraday.track_gap_sessions,
        make_table_reader(intraday.visits_table),
    ),
}


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(
        spark, str(tmp_path / "landing"), str(tmp_path / "tables"), state_partitions=2
    )


@pytest.fixture
def deliver(feed, tmp_path):
    """Return a function that writes any given rows to a new landing file, then restarts a job and waits for it to catch up."""
    file_ids = count()

    def write_and_run(job, *rows, **options) -> None:
        if rows:
            write_rows(tmp_path / f"landing/{next(file_ids)}.parquet", rows)
        job(feed, **options).awaitTermination()

    return write_and_run


@pytest.mark.parametrize("name", STREAMS)
def test_restart_after_any_write_does_not_lose_or_duplicate_rows(
    name, feed, deliver, sources, monkeypatch
):
    export_name, job, read_output = STREAMS[name]
    rows = pq.read_table(f"{sources['untidy']}/{export_name}.parquet").to_pylist()
    deliver(job, *rows[::2])

    original_create_json = Folder.create_json
    failed_schemas = []

    def publish_and_fail(folder, file, manifest):
        """Fail once per table, after its write but before the micro-batch is committed."""
        original_create_json(folder, file, manifest)
        if (
            columns := [field["name"] for field in manifest["fields"]]
        ) not in failed_schemas:
            failed_schemas.append(columns)
            raise InterruptedError

    monkeypatch.setattr(Folder, "create_json", publish_and_fail)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        deliver(job, *rows[1::2], *rows[:20])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        deliver(job)
    deliver(job)

    expected = query_definition(sources["untidy"], name)
    assert_same_rows(
        read_output(feed).select(expected.column_names).toArrow(), expected
    )


def test_stale_duplicate_is_ignored_and_invalid_date_is_quarantined(feed, deliver):
    deliver(
        daily.stage_continuously,
        make_event(late=2, geo={"city": "right"}),
        make_event(user="bob", event_date="03/01"),
    )
    initial_files = daily.staged_table(feed).read().inputFiles()
    deliver(daily.stage_continuously, make_event(geo={"city": "wrong"}))
    assert daily.staged_table(feed).read().inputFiles() == initial_files
    assert values(
        daily.quarantine_table(feed).read(), "user_pseudo_id", "event_date"
    ) == [("bob", "03/01")]


def test_micro_batch_reaggregates_and_rewrites_only_affected_sessions(feed, deliver):
    deliver(daily.track_sessions, *(make_event(user=f"visitor {i}") for i in range(50)))
    initial_files = set(daily.sessions_table(feed).read().inputFiles())
    for event_time in ("03-01 10:00", "03-01 10:05"):
        deliver(daily.track_sessions, make_event(at=event_time))
    assert initial_files < set(daily.sessions_table(feed).read().inputFiles())
    assert values(live_sessions(feed), "events") == [(1,)] * 50 + [(2,)]


def test_query_without_watermark_has_no_state_operators(feed, tmp_path):
    write_rows(tmp_path / "landing/0.parquet", [make_event(), make_event()])
    query = intraday.count_hourly(feed)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert values(intraday.hourly_table(feed).read(), "events") == [(1,)]


def test_refund_is_matched_once_purchase_arrives(feed, deliver):
    deliver(
        daily.match_refunds,
        make_refund("t1", 5.0, "03-15"),
        make_refund("t1", 5.0, "03-15 00:00:01"),
    )
    assert daily.refunds_table(feed).read().isEmpty()
    deliver(daily.match_refunds, make_purchase("t1", 5.0, "03-01"))
    assert values(
        daily.refunds_table(feed).read(), "transaction_id", "lag_seconds"
    ) == [("t1", 14 * 86400)]


def test_checkout_alert_fires_on_timeout_and_is_retracted_by_late_purchase(
    feed, deliver
):
    def deliver_and_get_alerts(*rows) -> list:
        deliver(daily.alert_on_checkouts, *rows)
        return values(daily.timeouts_table(feed).read(), "user_pseudo_id")

    assert (
        deliver_and_get_alerts(
            make_event("begin_checkout", "03-01 23:50"),
            make_event(at="03-02 00:20", user=None),
        )
        == []
    )
    assert deliver_and_get_alerts(make_event(at="03-09", user="bob")) == [("ann",)]
    assert (
        deliver_and_get_alerts(
            make_event("purchase", "03-02 00:20", session=2, late=20)
        )
        == []
    )


def test_late_event_merges_two_sessions(feed, deliver):
    deliver(
        intraday.track_gap_sessions,
        make_event(at="03-01 23:30"),
        make_event(at="03-02 00:30"),
    )
    assert intraday.visits_table(feed).read().count() == 2
    deliver(intraday.track_gap_sessions, make_event("scroll", "03-02 00:00"))
    assert values(
        intraday.visits_table(feed).read(), "start_ts", "end_ts", "events", "pageviews"
    ) == [(parse_timestamp("03-01 23:30"), parse_timestamp("03-02 00:30"), 3, 2)]


def test_new_user_session_preserves_existing_sessions_on_same_day(feed, deliver):
    for user in ("ann", "bob"):
        deliver(intraday.track_gap_sessions, make_event(user=user))
    assert values(intraday.visits_table(feed).read(), "user_pseudo_id") == [
        ("ann",),
        ("bob",),
    ]


@pytest.mark.parametrize(
    ("job", "table", "rows_per_event"),
    [
        (intraday.count_hourly, intraday.hourly_table, 1),
        (intraday.count_active_users, intraday.active_table, 6),
    ],
)
def test_only_rows_older_than_watermark_are_dropped(
    feed, deliver, job, table, rows_per_event
):
    deliver(job, make_event(at="03-10"), lateness="3 days")
    deliver(
        job,
        make_event(at="03-10"),
        make_event(at="03-08"),
        make_event(at="03-01"),
        lateness="3 days",
    )
    assert table(feed).read().count() == 2 * rows_per_event


def test_stream_reads_shard_directories_from_wildcard_path(spark, tmp_path):
    write_rows(tmp_path / "events_20210302/0.parquet", [make_event()], SHARD_SCHEMA)
    feed = Feed(spark, f"{tmp_path}/events_*", str(tmp_path / "tables"))
    daily.stage_continuously(feed).awaitTermination()
    assert values(daily.staged_table(feed).read(), "table_suffix") == [("20210302",)]


def test_replay_of_partitioned_export_preserves_table_suffix(spark, tmp_path):
    for day in (1, 2, 3):
        rows = [make_event(at="03-01"), make_event(at=f"03-0{day} 12:00")]
        write_rows(
            tmp_path / f"raw_events.parquet/table_suffix=2021030{day}/0.parquet",
            rows,
            SHARD_SCHEMA,
        )
    staged_df = queries.stream_stg_events(spark, str(tmp_path))
    assert values(staged_df, "table_suffix") == [
        ("20210301",),
        ("20210302",),
        ("20210303",),
        ("20210303",),
    ]


def test_interrupted_replays_resume_from_target_directories(
    spark, sources, tmp_path, monkeypatch
):
    original_publish = Table._publish
    streams_to_fail = set(STREAMS)

    def publish_and_fail(table, draft, *args, **kwargs):
        """Fail each replay once, right after the first write of its second micro-batch."""
        original_publish(table, draft, *args, **kwargs)
        if (
            draft.version == 2
            and (name := table.path.split("/")[-2]) in streams_to_fail
        ):
            streams_to_fail.remove(name)
            raise InterruptedError

    def run_replay(name: str, target: str | None = None):
        return getattr(queries, name)(
            spark, sources["untidy"], f"{tmp_path}/{target or name}"
        ).toArrow()

    def assert_replay_fails(name: str) -> None:
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_replay(name)

    def read_quarantined_rows(target: str) -> list:
        df = daily.quarantine_table(Feed(spark, "", f"{tmp_path}/{target}")).read()
        return values(df, "user_pseudo_id", "event_timestamp", "event_date")

    monkeypatch.setattr(Table, "_publish", publish_and_fail)
    run_concurrently(
        spark,
        partial(run_replay, "stream_stg_events", "unbroken"),
        *(partial(assert_replay_fails, name) for name in STREAMS),
    )
    for _ in range(2):
        clear_scratch(spark)
        for name, actual in zip(
            STREAMS,
            run_concurrently(spark, *(partial(run_replay, name) for name in STREAMS)),
        ):
            assert_same_rows(actual, query_definition(sources["untidy"], name))
    assert (
        read_quarantined_rows("stream_stg_events")
        == read_quarantined_rows("unbroken")
        != []
    )
