"""Test facts, dimensions and user history against hand-computed rows."""

from datetime import date

from clickloom.core import activity, dimensions, history, orders, queries
from clickloom.core.loading import (
    load_orders,
    load_pageviews,
    load_sessions,
    build_product_attributes,
)
from clickloom.sources.export import Sources, filter_daily_shards
from clickloom.sources.tables import Table
from clickloom.staging.loading import load_staged
from tests.rows import (
    make_event,
    item,
    to_epoch_micros,
    parse_timestamp,
    make_purchase,
    make_refund,
    values,
    view,
)


def test_session_spans_midnight_and_keeps_first_event_attributes(spark, source_of):
    source = source_of(
        make_event("session_start", "03-01 23:59:00.9"),
        view("/landing", "03-01 23:59:30", geo={"country": "France"}),
        make_purchase("t1", 30.0, "03-02 00:01"),
        make_purchase("t1", 30.0, "03-02 00:02"),
        make_purchase("", None, "03-02 00:03:00.1"),
    )
    sessions_df = load_sessions(spark, source)
    assert values(
        sessions_df,
        "session_start_date",
        "session_duration_sec",
        "geo_country",
        "lp_host",
    ) == [(date(2021, 3, 1), 239, None, "shop.example")]
    assert values(
        sessions_df, "events", "pageviews", "conversions", "transactions", "revenue"
    ) == [(5, 1, 3, 1, 60.0)]


def test_engaged_flag_is_null_only_without_engagement_signals(spark, source_of):
    source = source_of(
        make_event(session=1),
        make_event(session=2, params={"engagement_time_msec": 9999}),
        make_event(session=3, params={"engagement_time_msec": 9999.5}),
        make_event("sign_up", session=4),
        make_event(session=None),
        make_event(session=5, user=None),
    )
    flags = values(
        load_sessions(spark, source), "ga_session_id", "engaged_session_flag"
    )
    assert flags == [(1, None), (2, False), (3, True), (4, True)]


def test_pageview_numbers_and_durations_span_days(spark, source_of):
    source = source_of(
        view("/a", "03-01 10:00"),
        view(None, "03-01 10:00:01.9"),
        view("/c", "03-03 10:00"),
        view("/d", "03-01 11:00", session=None),
    )
    columns = (
        "ga_session_id",
        "view_number_in_session",
        "time_on_page_sec",
        "time_from_first_pageview_sec",
    )
    assert values(
        load_pageviews(spark, source), *columns, "is_entrance", "is_exit"
    ) == [
        (None, 1, None, 3600, True, True),
        (1, 1, 1, 0, True, False),
        (1, 2, 172798, 1, False, False),
        (1, 3, None, 172800, False, True),
    ]


def test_order_uses_latest_purchase_net_of_all_refunds(spark, source_of):
    source = source_of(
        make_purchase("resent", 99.0, "03-01", items=[item("p"), item("q")]),
        make_purchase("resent", 20.01, "03-03", items=[item("p", 2)]),
        make_refund("resent", 5.0, "02-20"),
        make_refund("resent", 0.01, "03-04", items=[item("p")]),
        make_purchase("by items", 10.02, "03-05", items=[item("p")]),
        make_refund("by items", 0.0, "03-06", items=[item("p")]),
        make_purchase("bare", None, "03-07"),
        make_refund("unknown", 1.0, "03-08"),
    )
    columns = (
        "transaction_id",
        "line_items",
        "refund_value",
        "net_revenue",
        "avg_item_price",
        "revenue_mismatch_flag",
    )
    assert values(load_orders(spark, source), *columns) == [
        ("bare", None, 0.0, 0.0, None, False),
        ("by items", 1, 10.0, 0.02, 10.02, True),
        ("resent", 1, 5.01, 15.0, 10.005, False),
    ]


def test_order_items_include_product_refund_and_latest_brand(spark, source_of):
    line_items = [
        item("p", 3, item_revenue=24.0, item_brand="Old"),
        item("p", 1),
        item("q", None),
    ]
    source = source_of(
        make_purchase("t1", 34.0, "03-01", items=line_items),
        make_refund("t1", None, "03-02", items=[item("p", 2)]),
        make_event("view_item", "03-03", items=[item("p", item_brand="New")]),
    )
    events_df = load_staged(spark, source, *orders.LINE_INPUT_COLUMNS)
    fact_df = orders.fact_order_item(events_df, build_product_attributes(events_df))
    columns = (
        "item_index",
        "item_brand",
        "net_item_quantity",
        "net_item_revenue",
        "item_discount_value",
    )
    assert values(fact_df, *columns, "effective_unit_price") == [
        (0, "New", 1, 4.0, 6.0, 4.0),
        (1, "New", 0, -10.0, 0.0, None),
        (2, None, None, None, 0.0, None),
    ]


def test_dimensions_and_foreign_keys_normalize_case_and_whitespace(spark, source_of):
    source = source_of(
        make_event(
            at="03-01",
            geo={"country": "ÖSTERREICH", "city": None, "continent": "Europe"},
        ),
        make_event(
            at="03-02",
            geo={"country": " österreich ", "city": "", "continent": ""},
            user=None,
        ),
    )
    events_df = load_staged(
        spark, source, *activity.EVENT_INPUT_COLUMNS, *dimensions.GEO_INPUT_COLUMNS
    )
    geo_df = dimensions.dim_geo(events_df)
    assert values(
        geo_df, "country", "continent", "events_observed", "users_observed"
    ) == [("österreich", "Europe", 2, 1)]
    assert (
        values(activity.fact_event(events_df), "geo_key")
        == values(geo_df, "geo_key") * 2
    )


def test_dim_date_uses_iso_weeks_and_configured_range_and_fiscal_start(
    spark, source_of
):
    source = source_of(make_event(at="01-02"))
    dates_df = queries.dim_date(
        spark, source, first_day=date(2021, 1, 1), days_ahead=2, fiscal_start_month=7
    )
    columns = (
        "date",
        "iso_year",
        "iso_week",
        "iso_day_of_week",
        "is_weekend",
        "fiscal_month_number",
    )
    assert [tuple(row) for row in dates_df.select(*columns).collect()] == [
        (date(2021, 1, 1), 2020, 53, 5, False, 7),
        (date(2021, 1, 2), 2020, 53, 6, True, 7),
        (date(2021, 1, 3), 2020, 53, 7, True, 7),
        (date(2021, 1, 4), 2021, 1, 1, False, 7),
    ]


def test_product_activity_window_is_inclusive(spark, source_of):
    source = source_of(
        make_event(at="03-01", items=[item("just")]),
        make_event(at="02-28 23:59:59.999999", items=[item("not")]),
    )
    products_df = queries.dim_items(
        spark, source, as_of=parse_timestamp("03-11"), active_days=10
    )
    assert values(products_df, "product_item_id", "is_active_recent") == [
        ("just", True),
        ("not", False),
    ]


def test_snapshot_merge_is_idempotent_and_adds_version_only_for_later_touch(
    spark, source_of, tmp_path
):
    last_touch_by_shard = {
        "20210301": "03-01",
        "20210302": "03-01",
        "20210303": "02-01",
        "20210304": "03-04",
    }
    rows = [
        {
            "pseudo_user_id": "ann",
            "table_suffix": shard,
            "last_touch_timestamp": to_epoch_micros(touch),
            "user_id": shard,
        }
        for shard, touch in last_touch_by_shard.items()
    ]
    snapshots_df = Sources(spark, source_of(user_snapshots=rows)).user_snapshots
    table = Table(spark, str(tmp_path), history.LAYOUT)
    for batch_df in (
        filter_daily_shards(snapshots_df, through=date(2021, 3, 2)),
        snapshots_df,
        snapshots_df,
    ):
        history.merge_snapshots(table, batch_df)
    assert values(
        table.read(), "version", "valid_from", "valid_to", "is_current", "user_id"
    ) == [
        (1, parse_timestamp("03-01"), parse_timestamp("03-04"), False, "20210301"),
        (2, parse_timestamp("03-04"), None, True, "20210304"),
    ]
