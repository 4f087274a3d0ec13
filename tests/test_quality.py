"""Test that data quality checks detect and persist failures without aborting the run."""

import json
from datetime import date, timedelta

import pytest

from clickloom.quality import queries
from clickloom.quality.checks import Check, CheckStore, filter_checks
from clickloom.quality.declared import foreign_key, primary_key
from tests.rows import (
    make_event,
    make_df,
    item,
    parse_timestamp,
    make_purchase,
    make_refund,
    values,
)


@pytest.fixture
def read(spark):
    rows = [(1, "a"), (1, "a"), (1, "x"), (2, "x"), (None, None), (None, "")]
    return {
        "lines": make_df(spark, rows, "id long, code string"),
        "codes": make_df(spark, [("a",)], "code string"),
    }.get


def test_failures_are_counted_and_stored(spark, tmp_path, read):
    checks = [
        *primary_key("lines", "id"),
        foreign_key("lines", "code", "codes"),
        Check("lines", "code", "not_null", severity="error"),
        Check("codes", "code", "unique"),
    ]
    store = CheckStore(spark, str(tmp_path))
    assert values(store.run(checks, read)) == [
        ("codes", "code", "unique", 1, 0, "pass"),
        ("lines", "code", "not_null", 6, 1, "error"),
        ("lines", "code", "relationships", 6, 3, "warn"),
        ("lines", "id", "not_null", 6, 2, "warn"),
        ("lines", "id", "unique", 6, 1, "warn"),
    ]
    failures_df = store.failures.read()
    assert values(
        failures_df.filter("test_name <> 'not_null'"),
        "test_name",
        "offender",
        "failures",
    ) == [
        ("relationships", "", 1),
        ("relationships", "x", 2),
        ("unique", "1", 1),
    ]
    null_id_rows = values(
        failures_df.filter("column_name = 'id' and test_name = 'not_null'"), "offender"
    )
    assert [json.loads(row) for (row,) in null_id_rows] == [{"code": ""}, {}]


def test_rejects_unknown_check_type_and_empty_selection(spark, tmp_path, read):
    store = CheckStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="positive"):
        store.run([Check("lines", "id", "positive")], read)
    with pytest.raises(ValueError, match="none of the selected"):
        filter_checks(primary_key("lines", "id"), ["codes"])


def test_core_tests_can_be_filtered_by_table(spark, source_of):
    result_df = queries.core_tests(spark, source_of(make_event()), tables=["dim_geo"])
    assert values(result_df, "table_name", "test_name") == [
        ("dim_geo", "not_null"),
        ("dim_geo", "unique"),
    ]


def test_reports_each_order_rule_violation(spark, source_of):
    source = source_of(
        make_purchase("clean", 10.0, "03-01", items=[item("p")]),
        make_purchase("shared", 10.0, "03-02", "ann", items=[item("p")]),
        make_purchase("shared", 10.0, "03-03", "bob", items=[item("p")]),
        make_purchase("odd", 10.0, "03-05"),
        make_refund("odd", 10.02, "03-04"),
        make_refund("stray", 1.0, "03-06"),
    )
    assert values(
        queries.order_rule_violations(spark, source), "transaction_id", "rule"
    ) == [
        ("odd", "no_items"),
        ("odd", "over_refunded"),
        ("odd", "refund_before_order"),
        ("odd", "revenue_mismatch"),
        ("shared", "repeated_purchase"),
        ("shared", "several_users"),
        ("stray", "refund_without_order"),
    ]


def test_flags_outage_as_anomaly_after_two_weeks_of_constant_volume(spark, source_of):
    source = source_of(
        *(
            make_event(at=parse_timestamp("03-01") + timedelta(days=day))
            for day in range(16)
            if day != 14
        )
    )
    anomalies_df = queries.event_volume_anomalies(spark, source).filter("is_anomaly")
    assert values(anomalies_df, "event_date_dt", "events", "z_score") == [
        (date(2021, 3, 15), 0, None)
    ]


def test_source_freshness_allows_exact_max_age_and_ignores_future_events(
    spark, source_of
):
    source = source_of(
        make_event(at="03-01"),
        make_event(at="03-04 10:00"),
        make_event(at="03-05", stream_id="app"),
    )
    freshness_df = queries.source_freshness(
        spark, source, as_of=parse_timestamp("03-04 12:00"), max_age=timedelta(hours=2)
    )
    assert values(
        freshness_df, "stream_id", "age_seconds", "is_stale", "missing_days"
    ) == [
        ("app", None, True, 0),
        ("web", 7200, False, 2),
    ]
