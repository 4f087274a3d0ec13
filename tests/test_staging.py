"""Tests for event deduplication and staging transformations."""

from datetime import date
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from clickloom.functions.keys import NULL_KEY_PLACEHOLDER
from clickloom.sources.export import Sources
from clickloom.staging import events, queries
from clickloom.staging.loading import load_staged, materialize_staged_snapshots
from clickloom.staging.sampling import sample_users
from tests.rows import entries, make_event, item, to_epoch_micros, values


def test_event_id_is_md5_of_six_fields(spark, source_of):
    hash_input = (
        f"ann-page_view-{to_epoch_micros('03-01 10:00')}-{NULL_KEY_PLACEHOLDER}-web--1"
    )
    assert values(
        load_staged(spark, source_of(make_event(session=None))), "event_id"
    ) == [(md5(hash_input.encode()).hexdigest(),)]


def test_deduplication_prefers_latest_shard_then_latest_upload(spark, source_of):
    def make_duplicate(city, late, offset):
        return make_event(
            late=late, event_server_timestamp_offset=offset, geo={"city": city}
        )

    invalid_date_event = make_duplicate("undated", 5, 0) | {"event_date": ""}
    source = source_of(
        make_duplicate("early", 0, 99),
        make_duplicate("no offset", 1, None),
        make_duplicate("best", 1, -5),
        invalid_date_event,
    )
    assert values(queries.stg_events(spark, source), "geo_city") == [("best",)]


def test_deduplication_tie_break_is_independent_of_selected_columns(spark, source_of):
    source = source_of(
        *(
            make_event(geo={"city": name}, platform=name)
            for name in ("first", "second", "a third")
        )
    )
    assert values(load_staged(spark, source, "geo_city"), "geo_city") == [("first",)]
    assert values(load_staged(spark, source, "platform"), "platform") == [("first",)]


def test_stages_rows_without_file_metadata(spark, source_of):
    export_df = Sources(
        spark, source_of(make_event(), make_event(user="bob"))
    ).raw_events
    assert values(
        events.stage_events(export_df.union(export_df)), "user_pseudo_id"
    ) == [("ann",), ("bob",)]


def test_single_pass_snapshots_match_staging_as_of_each_date(spark, sources):
    export_df = Sources(spark, sources["untidy"]).raw_events
    dates = [date(2021, 2, 20), date(2021, 3, 1), date(2021, 3, 25)]
    for day, snapshot_df in materialize_staged_snapshots(
        spark, sources["untidy"], dates, "geo_city"
    ).items():
        expected_df = events.stage_events(export_df, through=day, columns=["geo_city"])
        assert values(snapshot_df, *expected_df.columns) == values(expected_df)


def test_stage_events_from_day_matches_filtered_full_staging(spark, sources):
    export_df = Sources(spark, sources["untidy"]).raw_events
    start_date = date(2021, 3, 20)
    expected_df = events.stage_events(export_df).filter(
        F.col("event_date_dt") >= F.lit(start_date)
    )
    columns = ("event_id", "event_date_dt", "table_suffix")
    assert values(
        events.stage_events_from_day(export_df, start_date), *columns
    ) == values(expected_df, *columns)


def test_item_index_is_preserved_when_invalid_items_are_dropped(spark, source_of):
    source = source_of(
        make_event(
            items=[item(None), item("p"), None, item("p")], params={"currency": 978}
        )
    )
    items_df = queries.stg_items(spark, source)
    assert values(items_df, "item_index", "product_item_id", "param_currency") == [
        (1, "p", None),
        (3, "p", None),
    ]


def test_pivot_uses_first_value_of_requested_type(spark, source_of):
    params = entries(
        ("size", None),
        ("size", "large"),
        ("size", 3),
        ("Size", 9),
        ("load", {"float_value": 1.5}),
    )
    source = source_of(
        make_event(event_params=params), make_event(user="bob", event_params=[])
    )
    keys = [("size", "int"), ("size", "string", "label"), "load", ("never", "double")]
    pivot_df = queries.custom_params_pivot(spark, source, keys).drop("event_id")
    assert pivot_df.dtypes == [
        ("size", "bigint"),
        ("label", "string"),
        ("load", "string"),
        ("never", "double"),
    ]
    assert values(pivot_df) == [(3, "large", "1.5", None)]


def test_unknown_columns_and_types_raise(spark, sources):
    with pytest.raises(ValueError, match="colour"):
        load_staged(spark, sources["empty"], "colour")
    with pytest.raises(ValueError, match="decimal"):
        queries.custom_params_pivot(spark, sources["empty"], [("size", "decimal")])


def test_larger_user_sample_is_superset_of_smaller_sample(spark):
    users_df = spark.range(5000).select(
        F.col("id").cast("string").alias("user_pseudo_id")
    )
    sample_0, sample_10, sample_50, sample_100 = (
        set(values(sample_users(users_df, fraction))) for fraction in (0, 0.1, 0.5, 1)
    )
    assert not sample_0 and sample_10 < sample_50 < sample_100
    assert 430 < len(sample_10) < 590 and len(sample_100) == 5000
