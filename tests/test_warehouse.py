"""Tests for warehouse full builds, daily incremental runs, failure handling and recovery."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from clickloom.definitions import list_definition_names
from clickloom.plans import models, queries
from clickloom.plans.drills import FailingWarehouse
from clickloom.plans.warehouse import RunFailed, Warehouse
from clickloom.settings import DEFAULTS
from clickloom.sources.export import Sources, read_export
from tests.oracle import assert_same_rows, query_arrow
from tests.rows import (
    SHARD_SCHEMA,
    make_event,
    item,
    make_purchase,
    make_refund,
    values,
    view,
    write_rows,
)

# The dimensions' definitions assume different settings, and order lines that are not reprocessed keep old product attributes.
TABLES_DIFFERING_FROM_FULL_BUILD = {"dim_date", "dim_items", "fact_order_item"}


@pytest.fixture(scope="module")
def caught_up(spark, sources, tmp_path_factory):
    """Return a warehouse with marts, built through March and updated with a lookback covering all late-arriving events."""
    settings = replace(DEFAULTS, fiscal_start_month=4).reaching_back(60)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), settings)
    export = Sources(spark, sources["untidy"]).raw_events
    warehouse.build(export, through=date(2021, 3, 31), select=["incremental"])
    warehouse.daily_run(export, date(2021, 4, 11), marts=["marts"])
    return warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def export_of(spark, source_of):
    return lambda *events: Sources(spark, source_of(*events)).raw_events


def test_reprocessed_order_lines_match_full_build_and_others_are_unchanged(
    caught_up, sources
):
    expected = query_arrow(
        sources["untidy"],
        """with touched as (
            select param_transaction_id as transaction_id from {events}
            where event_name in ('purchase', 'refund') and event_date_dt >= date '2021-04-11' - 60)
        from {fact_order_item} semi join touched using (transaction_id)
        union all
        from {fact_order_item through 20210331} anti join touched using (transaction_id)""",
    )
    assert_same_rows(
        caught_up.read("fact_order_item").drop("run_date").toArrow(), expected
    )


def test_star_schema_can_be_queried_in_sql(spark, caught_up):
    caught_up.register_views()
    joined_df = spark.sql(
        "select * from fact_event join dim_device using (device_key) join dim_date using (date_key)"
    )
    assert joined_df.count() == caught_up.read("stg_events").count()


def test_models_are_in_topological_order():
    model_names = list(models.MODELS)
    for index, name in enumerate(model_names):
        assert set(map(models.stored_as, models.MODELS[name].needs)) <= set(
            model_names[:index]
        )


def test_table_failure_skips_only_downstream_tables(warehouse, export_of, monkeypatch):
    failing_model = models.Model(
        ("stg_items",),
        lambda run, items_df: items_df.select(F.raise_error("broken").cast("string")),
    )
    monkeypatch.setitem(models.MODELS, "dim_items", failing_model)
    with pytest.raises(RunFailed) as exc_info:
        warehouse.build(
            export_of(make_purchase("t1", 10.0, items=[item("p")])),
            select=["fact_order", "fact_order_item"],
        )
    assert exc_info.value.outcomes == {
        "stg_events": "built",
        "dim_items": "failed",
        "fact_order": "built",
        "fact_order_item": "skipped",
    }
    assert not warehouse.exists("fact_order_item")


def test_resume_keeps_completed_tables_and_original_shard_cutoff(
    spark, warehouse, export_of
):
    events = [view("/", "03-01", session=1), view("/", "03-02", session=2)]
    failing_warehouse = FailingWarehouse(
        spark, warehouse.path, DEFAULTS, stop_at="fact_sessions"
    )
    with pytest.raises(RunFailed):
        failing_warehouse.build(export_of(*events), select=["fact_sessions"])
    assert warehouse.table("fact_sessions").unused_folders() and not warehouse.exists(
        "fact_sessions"
    )

    outcomes = warehouse.resume(export_of(*events, view("/", "03-03", session=3)))
    assert outcomes == {"stg_events": "kept", "fact_sessions": "built"}
    assert values(warehouse.read("fact_sessions"), "ga_session_id", "run_date") == [
        (1, date(2021, 3, 2)),
        (2, date(2021, 3, 2)),
    ]


def test_late_events_update_existing_rows_without_rewriting_other_partitions(
    warehouse, export_of
):
    export = export_of(
        make_purchase("quiet", 5.0, "02-01", "bob"),
        make_purchase("t1", 50.0, "02-02", "eve"),
        view("/second", "03-10 00:01"),
        view("/first", "03-09 23:59", late=2),
        make_refund("t1", 20.0, "03-11", "eve"),
    )
    fact_tables = ["fact_sessions", "fact_pageview", "fact_order"]
    warehouse.build(export, through=date(2021, 3, 10), select=fact_tables)
    unaffected_files = (
        warehouse.table("fact_order").read([date(2021, 2, 1)]).inputFiles()
    )

    for _ in range(2):
        warehouse.update(export, date(2021, 3, 11), select=fact_tables)
        assert values(
            warehouse.read("fact_sessions"),
            "user_pseudo_id",
            "session_start_date",
            "events",
        ) == [
            ("ann", date(2021, 3, 9), 2),
            ("bob", date(2021, 2, 1), 1),
            ("eve", date(2021, 2, 2), 2),
        ]
        page_views = values(
            warehouse.read("fact_pageview"), "page_path", "view_number_in_session"
        )
        assert page_views == [("/first", 1), ("/second", 2)]
        assert values(
            warehouse.read("fact_order"), "transaction_id", "net_revenue"
        ) == [("quiet", 5.0), ("t1", 30.0)]
    assert (
        warehouse.table("fact_order").read([date(2021, 2, 1)]).inputFiles()
        == unaffected_files
    )


def test_daily_run_reads_only_shards_in_lookback_window(spark, warehouse, tmp_path):
    old_shard_path, new_shard_path = (
        tmp_path / f"export/table_suffix={shard}/0.parquet"
        for shard in ("20210301", "20210309")
    )
    write_rows(old_shard_path, [make_event(at="03-01")], SHARD_SCHEMA)
    warehouse.build(
        read_export(spark, str(tmp_path / "export")),
        through=date(2021, 3, 8),
        select=["stg_events"],
    )
    # Corrupt the old shard so the run fails if it is read again.
    old_shard_path.write_text("not Parquet")
    write_rows(new_shard_path, [make_event(at="02-10")], SHARD_SCHEMA)

    warehouse.update(
        read_export(spark, str(tmp_path / "export")),
        date(2021, 3, 9),
        select=["stg_events"],
    )
    assert warehouse.table("stg_events").partitions() == ["2021-02-10", "2021-03-01"]


def test_rerunning_earlier_date_preserves_later_correction(warehouse, export_of):
    export = export_of(
        make_event(geo={"city": "wrong"}), make_event(late=20, geo={"city": "right"})
    )
    warehouse.build(export, select=["stg_events"])
    warehouse.update(export, date(2021, 3, 2), select=["stg_events"])
    assert values(warehouse.read("stg_events"), "geo_city") == [("right",)]


def test_update_backfills_fact_built_from_stale_staging(warehouse, export_of):
    export = export_of(
        make_event(at="03-01"), make_event(at="03-10"), make_event(at="03-30")
    )
    warehouse.build(export, through=date(2021, 3, 2), select=["stg_events"])
    warehouse.build(export, select=["fact_event"], upstream=False)
    assert warehouse.read("fact_event").count() == 1
    warehouse.update(export, date(2021, 3, 31), select=["fact_event"])
    assert warehouse.read("fact_event").count() == 3


def test_update_backfills_missed_days_and_drift_reports_events_outside_lookback(
    warehouse, export_of
):
    corrected_event = make_event(at="03-01", late=5, geo={"city": "Lyon"})
    export = export_of(
        make_event(at="03-01"),
        corrected_event,
        make_event(at="02-01", late=40),
        make_event(at="03-03"),
        make_event(at="03-30"),
    )
    warehouse.build(export, through=date(2021, 3, 2), select=["fact_event"])
    warehouse.update(export, date(2021, 3, 30), select=["fact_event"])
    assert values(
        warehouse.drift("fact_event"),
        "event_date_dt",
        "expected_rows",
        "missing_rows",
        "stale_rows",
    ) == [
        (date(2021, 2, 1), 1, 1, 0),
        (date(2021, 3, 1), 1, 0, 1),
        (date(2021, 3, 3), 1, 0, 0),
        (date(2021, 3, 30), 1, 0, 0),
    ]


def test_drift_audit_compares_all_columns_and_ignores_events_after_last_run(
    spark, source_of
):
    source = source_of(
        make_event(at="03-20", event_value_in_usd=10.0),
        make_event(at="03-20", event_value_in_usd=99.0, late=20),
        make_event(at="03-21", late=20),
        make_event(at="04-20"),
    )
    audit_df = queries.lookback_drift_audit(spark, source)
    assert values(audit_df, "event_date_dt", "missing_rows", "stale_rows") == [
        (date(2021, 3, 20), 0, 1),
        (date(2021, 3, 21), 1, 0),
    ]
