"""CLI tests, from the initial build to the daily run."""

import json

import pytest

from clickloom.cli import main
from clickloom.plans.warehouse import Warehouse
from clickloom.sources.tables import Table
from tests.rows import make_event, values, view, write_rows


@pytest.fixture
def command(spark, tmp_path):
    return lambda command_line: main(
        [*command_line.split(), "--target", str(tmp_path / "tables")], spark
    )


def test_jobs_command_lists_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "The session fact" in capsys.readouterr().out


def test_build_includes_loaded_archive(spark, command, source_of, tmp_path, capsys):
    (tmp_path / "events_20210120").mkdir()
    (tmp_path / "events_20210120/0.json").write_text(
        json.dumps(make_event(at="01-20", user="archived"))
    )
    build_command = (
        f"build --export {source_of(make_event())}/raw_events.parquet --select dim_user"
    )
    warehouse = Warehouse(spark, str(tmp_path / "tables"))

    assert command(f"load-archive {tmp_path}") == command(build_command) == 0
    assert values(warehouse.read("dim_user"), "user_pseudo_id") == [("ann",)]
    assert command(f"{build_command} --start-date 2021-01-20") == 0
    assert values(warehouse.read("dim_user"), "user_pseudo_id") == [
        ("ann",),
        ("archived",),
    ]

    capsys.readouterr()
    assert command("unused") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_initial_daily_run_builds_all_tables_and_only_warns_on_failed_checks(
    command, source_of, capsys
):
    export_dir = source_of(view("/"), view("/", user=None))
    assert (
        command(
            f"daily-run --export {export_dir}/raw_events.parquet --run-date 2021-03-01"
        )
        == 0
    )
    assert "55 of 56 tests passed" in capsys.readouterr().out
    assert command("test --strict --select stg_events") == 1


def test_run_command_writes_job_output(spark, command, source_of, tmp_path):
    assert command(f"run traffic_channels --source {source_of(make_event())}") == 0
    output_df = Table(spark, str(tmp_path / "tables/traffic_channels")).read()
    assert values(output_df, "channel_grouping", "events") == [("Direct", 1)]


def test_stream_without_interval_stops_after_processing_available_data(
    spark, command, tmp_path
):
    write_rows(tmp_path / "landing/0.parquet", [make_event(), make_event()])
    assert command(f"stream hourly_events --landing {tmp_path / 'landing'}") == 0
    assert values(
        Table(spark, str(tmp_path / "tables/hourly_events")).read(), "events"
    ) == [(1,)]
