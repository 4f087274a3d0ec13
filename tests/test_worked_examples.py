"""Edge-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date

from clickloom.marts import queries as marts
from clickloom.quality import queries as quality
from clickloom.staging import queries as staging
from clickloom.staging.loading import load_staged
from clickloom.staging.pivots import pivot_key_values
from tests.rows import make_event, make_purchase, values, view


def test_weekly_active_users_excludes_user_on_eighth_day(spark, source_of):
    active_users_df = marts.rolling_active_users(
        spark, source_of(make_event(at="03-01"), make_event(at="03-08", user="bob"))
    )
    assert values(active_users_df)[-2:] == [
        (date(2021, 3, 7), 0, 1, 1, 0.0),
        (date(2021, 3, 8), 1, 1, 2, 0.5),
    ]


def test_retention_weeks_end_on_sunday_and_include_inactive_weeks(spark, source_of):
    retention_df = marts.weekly_retention(
        spark, source_of(make_event(at="03-07"), make_event(at="03-15"))
    )
    assert values(retention_df, "week_number", "active_users") == [
        (0, 1),
        (1, 0),
        (2, 1),
    ]


def test_year_to_date_revenue_resets_each_fiscal_year(spark, source_of):
    revenue_df = marts.fiscal_period_revenue(
        spark,
        source_of(make_purchase("t1", 5.0, "03-31"), make_purchase("t2", 7.0, "04-01")),
    )
    assert values(revenue_df, "fiscal_year", "fiscal_quarter", "year_to_date") == [
        (2021, 4, 5.0),
        (2022, 1, 7.0),
    ]


def test_funnel_step_requires_all_previous_steps(spark, source_of):
    source = source_of(
        make_event("view_item"),
        make_event("add_to_cart"),
        make_event("purchase", "03-01 10:05"),
    )
    assert values(marts.purchase_funnel(spark, source), "step", "sessions") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_page_transitions_exclude_reloads_and_do_not_span_null_paths(spark, source_of):
    source = source_of(
        *(
            view(path, f"03-01 10:0{n}")
            for n, path in enumerate(["/a", "/a", "/b", None, "/c"])
        )
    )
    assert values(
        marts.page_transitions(spark, source), "from_path", "to_path", "moves"
    ) == [("/a", "/b", 1)]


def test_redelivered_event_counts_as_distinct_copy_but_not_distinct_payload(
    spark, source_of
):
    source = source_of(
        make_event(),
        make_event(),
        make_event(late=1),
        make_event(late=2, geo={"city": "Elsewhere"}),
        make_event(user="bob"),
    )
    audit_df = quality.duplicate_event_audit(spark, source)
    assert values(audit_df, "copies", "distinct_copies", "distinct_payloads") == [
        (4, 3, 2)
    ]


def test_arrival_delay_uses_first_delivery(spark, source_of):
    profile_df = quality.late_arrival_profile(
        spark,
        source_of(make_event(), make_event(late=5), make_event(user="bob", late=2)),
    )
    assert values(
        profile_df, "delay_days", "cumulative_share", "missed_by_lookback"
    ) == [(0, 0.5, 1), (2, 1.0, 0)]


def test_daily_export_supersedes_intraday_events_including_unmatched_ones(
    spark, source_of
):
    source = source_of(
        make_event(),
        intraday_events=[
            make_event(user="bob"),
            make_event(late=1),
            make_event(at="03-02", user="cy"),
        ],
    )
    assert values(
        staging.intraday_merge(spark, source), "user_pseudo_id", "origin"
    ) == [
        ("ann", "daily"),
        ("cy", "intraday"),
    ]


def test_untyped_pivot_keys_use_default_type(spark, source_of):
    events_df = load_staged(
        spark, source_of(make_event(params={"step": 2, "size": 3})), "event_params"
    )
    pivoted_df = pivot_key_values(
        events_df, "event_params", ["step", ("size", "auto")], default_type="int"
    )
    assert values(pivoted_df, "step", "size") == [(2, "3")]
