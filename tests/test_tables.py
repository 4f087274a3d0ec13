"""Tests for table merges, atomic writes and schema evolution."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.operators import joins
from clickloom.sources import tables
from clickloom.sources.files import Folder
from clickloom.sources.tables import Layout, MergeResult, Table
from tests.rows import make_df, values

MON = date(2021, 3, 1)
TUE = date(2021, 3, 2)
WED = date(2021, 3, 3)
INITIAL_ROWS = [("a", MON, 1), ("b", MON, 2), ("c", TUE, 3), ("d", WED, 4)]


@pytest.fixture
def rows(spark):
    return lambda *records, value_column="value": make_df(
        spark, records, f"key string, day date, {value_column} long"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    return Table(
        spark, str(tmp_path / "table"), Layout(("key",), "day", ("key",))
    ).replace(rows(*INITIAL_ROWS))


def get_input_files(table: Table, *days) -> set[str]:
    return set(table.read(days).inputFiles())


def test_read_raises_for_missing_table(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path))
    assert not missing_table.exists()
    with pytest.raises(FileNotFoundError):
        missing_table.read()


def test_replace_overwrites_all_rows_with_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace(rows(("z", TUE, 9)), run="second")
    assert values(table.read()) == [("z", TUE, 9)]
    assert table.labels() == {"run": "second"}
    assert values(snapshot_df) == INITIAL_ROWS


def test_unused_folders_contain_exactly_the_stale_files(table, rows):
    unrelated_dir = Path(table.path, "notes")
    unrelated_dir.mkdir()
    for value in (10, 11):
        table.merge(rows(("a", MON, value)))

    def is_unused(path: Path) -> bool:
        return any(path.is_relative_to(folder) for folder in table.unused_folders())

    active_files = {
        Path(file.removeprefix("file:")) for file in table.read().inputFiles()
    }
    assert {
        file for file in Path(table.path).rglob("*.parquet") if not is_unused(file)
    } == active_files
    assert not is_unused(unrelated_dir)


def test_files_are_sorted_by_cluster_columns(table, rows):
    table.replace(rows(*((key, MON, 0) for key in "dbca")))
    (path,) = get_input_files(table, MON)
    assert pq.read_table(path.removeprefix("file://"))["key"].to_pylist() == list(
        "abcd"
    )


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_BYTES, 0])
def test_merge_rewrites_only_folders_with_matched_rows(
    table, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_limit)
    original_files = get_input_files(table, TUE, WED)
    assert table.merge(rows(("a", MON, 10), ("e", TUE, 5))) == MergeResult(
        replaced_rows=1
    )
    assert values(table.read()) == [("a", MON, 10), *INITIAL_ROWS[1:], ("e", TUE, 5)]
    assert original_files < get_input_files(table, TUE, WED)


def test_merge_moves_rows_when_partition_value_changes(table, rows):
    table.merge(rows(("c", MON, 3), ("b", WED, 2)))
    assert values(table.read()) == [
        ("a", MON, 1),
        ("b", WED, 2),
        ("c", MON, 3),
        ("d", WED, 4),
    ]
    assert table.partitions() == ["2021-03-01", "2021-03-03"]


def test_repeated_and_empty_merges_are_noops_with_null_keys_and_partitions(table, rows):
    updates = [(None, MON, 0), ("a", None, 7)]
    for batch in (updates, updates, []):
        table.merge(rows(*batch))
        assert values(table.read()) == [*updates, *INITIAL_ROWS[1:]]


@pytest.mark.parametrize("partition", [None, "shard"])
def test_merge_supports_unpartitioned_tables_and_special_partition_values(
    spark, tmp_path, partition
):
    table = Table(spark, str(tmp_path), Layout(("key",), partition))
    schema = "key long, shard string"
    table.merge(
        make_df(spark, [(1, "a/b=c %41"), (2, "a/b=c %41"), (3, "007")], schema)
    )
    table.merge(make_df(spark, [(1, "007"), (3, None)], schema))
    assert values(table.read()) == [(1, "007"), (2, "a/b=c %41"), (3, None)]


def test_replace_partitions_overwrites_only_specified_partitions(table, rows):
    assert table.replace_partitions(rows(("x", MON, 0)), emptied=[WED]) == [
        "2021-03-01"
    ]
    assert values(table.read()) == [("c", TUE, 3), ("x", MON, 0)]


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="lost"):
        table.replace(
            rows(*INITIAL_ROWS).withColumn("value", F.raise_error("lost").cast("long"))
        )
    assert values(table.read()) == INITIAL_ROWS


def test_merge_interrupted_before_commit_can_be_retried(table, rows, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_json", fail_commit)
        table.merge(rows(("a", TUE, 10)))
    assert values(table.read()) == INITIAL_ROWS
    orphaned_folders = table.unused_folders()

    table.merge(rows(("a", TUE, 10)))
    assert values(table.read()) == [("a", TUE, 10), *INITIAL_ROWS[1:]]
    assert orphaned_folders and all(
        Path(folder).exists() for folder in orphaned_folders
    )


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("1.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.create_json("1.json", {"by": "second"})
    assert folder.read_json("1.json") == {"by": "first"}


def test_merge_evolves_schema_without_restoring_dropped_column_values(table, rows):
    assert table.merge(rows(("d", WED, 40), value_column="other")) == MergeResult(
        1, ("other",), ("value",)
    )
    assert table.read().columns == ["key", "day", "other"]
    assert values(table.read(), "key", "other") == [
        ("a", None),
        ("b", None),
        ("c", None),
        ("d", 40),
    ]

    table.merge(rows(("a", MON, 10)))
    assert values(table.read(), "key", "value") == [
        ("a", 10),
        ("b", None),
        ("c", None),
        ("d", None),
    ]


def test_merge_rejects_column_type_change(table, rows):
    with pytest.raises(TypeError, match="value changed from bigint to string"):
        table.merge(rows(("a", MON, 1)).withColumn("value", F.lit("one")))


def test_append_compacts_partition_exceeding_max_folders(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    other_partition_files = get_input_files(table, TUE)
    for key in "xy":
        table.append(rows((key, MON, 0)))
    assert len(get_input_files(table, MON)) == 1
    assert get_input_files(table, TUE) == other_partition_files
    assert values(table.read()) == [*INITIAL_ROWS, ("x", MON, 0), ("y", MON, 0)]


def test_latest_version_is_resolved_and_direct_parquet_read_fails(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in range(9):
        assert table.replace(
            spark.range(1, numPartitions=1), number=version
        ).labels() == {"number": version}
    with pytest.raises(Exception, match="CONFLICTING_DIRECTORY_STRUCTURES"):
        spark.read.parquet(table.path).count()
