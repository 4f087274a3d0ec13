"""Tests for reading export shards and JSON archives."""

import gzip
import json
from datetime import date

from pyspark.sql.types import StructType

from clickloom.sources import archive, queries, schemas
from clickloom.sources.export import get_latest_shard_date, read_export
from clickloom.staging.events import stage_events
from tests.rows import SHARD_SCHEMA, make_event, item, values, write_rows


def test_pruned_shards_are_not_read(spark, tmp_path):
    export_dir = tmp_path / "raw_events.parquet"
    rows = [
        make_event(at="02-27", items=[item("p"), None]),
        make_event(event_date="2021-03-01", event_params=None),
    ]
    write_rows(export_dir / "table_suffix=20210301/0.parquet", rows, SHARD_SCHEMA)
    for suffix in ("20210125", "intraday_20210302", "20210231"):
        (export_dir / f"table_suffix={suffix}").mkdir()
        # Intentionally corrupt: opening this file would fail the job.
        (export_dir / f"table_suffix={suffix}/0.parquet").write_text("not Parquet")

    profile_df = queries.export_shard_scan(spark, str(tmp_path))
    assert values(profile_df.drop("first_event_ts", "last_event_ts")) == [
        (date(2021, 3, 1), 2, 1, 1, 1, 2)
    ]


def test_wildcard_read_derives_suffix_from_path_and_prunes_shards(spark, tmp_path):
    for suffix, city in (("20210301", "first"), ("20210302", "resent")):
        write_rows(
            tmp_path / f"events_{suffix}/0.parquet",
            [make_event(geo={"city": city})],
            SHARD_SCHEMA,
        )
    for suffix in ("20210125", "intraday_20210303"):
        (tmp_path / f"events_{suffix}").mkdir()
        # Intentionally corrupt: opening this file would fail the job.
        (tmp_path / f"events_{suffix}/0.parquet").write_text("not Parquet")

    staged_df = stage_events(read_export(spark, f"{tmp_path}/events_*"))
    assert values(staged_df, "table_suffix", "geo_city") == [("20210302", "resent")]


def test_field_missing_from_shard_reads_as_null(spark, tmp_path):
    old_schema = StructType(
        [schemas.EVENTS[name] for name in ("event_name", "table_suffix")]
    )
    write_rows(
        tmp_path / "0.parquet",
        [make_event(), make_event(table_suffix="intraday_20210302")],
        old_schema,
    )
    export_df = read_export(spark, str(tmp_path))
    assert (
        values(export_df, "event_name", "device.category") == [("page_view", None)] * 2
    )
    assert get_latest_shard_date(export_df) == date(2021, 3, 1)


def test_json_ingest_assigns_status_to_each_line(spark, source_of):
    valid_event = make_event(user="zoë")
    # Synthetic test data; most of these lines are intentionally invalid or malformed.
    statuses = {
        json.dumps(valid_event | {"unknown": [1]}): "ok",
        json.dumps(valid_event, ensure_ascii=False): "ok",
        json.dumps(valid_event | {"event_date": 20210301}): "invalid",
        json.dumps(valid_event | {"event_date": "20210230"}): "invalid",
        json.dumps(valid_event | {"event_timestamp": "5"}): "invalid",
        json.dumps(valid_event | {"event_timestamp": 5.0}): "invalid",
        json.dumps(valid_event | {"event_name": None}): "invalid",
        "{}": "invalid",
        json.dumps(valid_event)[:-1]: "malformed",
        json.dumps([valid_event]): "malformed",
        json.dumps(valid_event).replace('"', "'"): "malformed",
        "null": "malformed",
        " ": "malformed",
        None: "malformed",
    }
    lines = [
        {"line_id": n, "file_name": "events_20210301/0.json", "line": line}
        for n, line in enumerate(statuses)
    ]
    report_df = queries.export_json_ingest(spark, source_of(export_lines=lines))
    expected = [
        (n, status, "zoë" if status == "ok" else None)
        for n, status in enumerate(statuses.values())
    ]
    assert values(report_df, "line_id", "status", "user_pseudo_id") == expected


def test_archive_ingest_is_idempotent(spark, tmp_path):
    (tmp_path / "events_20210301").mkdir()
    # The last line is intentionally truncated.
    lines = [json.dumps(make_event()), json.dumps(make_event()), '{"event_name": "page']
    (tmp_path / "events_20210301/0.json.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    events_table, quarantine_table = archive.archive_tables(
        spark, str(tmp_path / "tables")
    )
    for _ in range(2):
        archive.ingest_lines(
            archive.read_lines(spark, str(tmp_path)), events_table, quarantine_table
        )

    assert events_table.read().columns == [*schemas.EVENTS.names, "line_id"]
    assert (
        values(events_table.read(), "user_pseudo_id", "table_suffix")
        == [("ann", "20210301")] * 2
    )
    assert values(quarantine_table.read(), "file_name", "status", "line") == [
        ("events_20210301/0.json.gz", "malformed", lines[2])
    ]
