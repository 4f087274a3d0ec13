"""Test mart edge cases, and compare marts that have no SQL definition with brute-force results."""

import pytest

from clickloom.marts import queries
from tests import brute_force
from tests.oracle import query_tuples
from tests.rows import make_event, item, make_purchase, values

MEDIUM_BY_CHANNEL = {
    "Email": "email",
    "Paid Search": "cpc",
    "Video": "video",
    "Direct": "(none)",
}


def make_session_start(
    channel: str, at: str, session_id: int, user: str = "ann"
) -> dict:
    return make_event(
        "session_start",
        at,
        user,
        session_id,
        traffic_source={"source": "site", "medium": MEDIUM_BY_CHANNEL[channel]},
    )


def test_credits_last_non_direct_touch_in_inclusive_30_day_lookback(spark, source_of):
    source = source_of(
        make_session_start("Video", "02-28 23:59:59.999999", 1),
        make_session_start("Email", "03-01", 2),
        make_session_start("Direct", "03-31", 3),
        make_session_start("Paid Search", "03-31 00:00:00.000001", 4),
        make_purchase("t1", 10.0, "03-31", session=None),
        make_purchase("t2", 10.0, "03-31", user=None),
    )
    attribution_df = queries.last_touch_attribution(spark, source)
    assert values(
        attribution_df,
        "transaction_id",
        "channel_grouping",
        "credited_session_id",
        "touches",
    ) == [
        ("t1", "Email", 2, 2),
        ("t2", "Unattributed", None, 0),
    ]


def test_each_attribution_model_splits_order_credit_across_touches(spark, source_of):
    touches = [
        ("Video", "03-01"),
        ("Email", "03-08"),
        ("Video", "03-15"),
        ("Direct", "03-22"),
    ]
    sessions = (
        make_session_start(channel, at, session_id)
        for session_id, (channel, at) in enumerate(touches)
    )
    attribution_df = queries.multi_touch_attribution(
        spark, source_of(*sessions, make_purchase("t1", 1.0, "03-22", session=None))
    )
    assert {
        (model, channel): credit for model, channel, credit, _ in values(attribution_df)
    } == pytest.approx(
        {
            ("first", "Video"): 1,
            ("linear", "Video"): 1 / 2,
            ("linear", "Email"): 1 / 4,
            ("linear", "Direct"): 1 / 4,
            ("time_decay", "Video"): 5 / 15,
            ("time_decay", "Email"): 2 / 15,
            ("time_decay", "Direct"): 8 / 15,
            ("position", "Video"): 0.5,
            ("position", "Email"): 0.1,
            ("position", "Direct"): 0.4,
        }
    )


def test_classifies_cart_items_as_purchased_open_or_abandoned(spark, source_of):
    source = source_of(
        make_event(
            "add_to_cart",
            "03-01",
            items=[item("now"), item("last moment"), item("too late")],
        ),
        make_event("purchase", "03-01", items=[item("now")]),
        make_event("purchase", "03-08", session=None, items=[item("last moment")]),
        make_event("purchase", "03-08 00:00:01", items=[item("too late")]),
        make_event("add_to_cart", "03-02", items=[item("recent")]),
    )
    assert values(
        queries.cart_abandonment(spark, source), "product_item_id", "outcome"
    ) == [
        ("last moment", "later"),
        ("now", "same_session"),
        ("recent", "open"),
        ("too late", "abandoned"),
    ]


@pytest.mark.parametrize("source", ["shop", "untidy", "empty"])
@pytest.mark.parametrize("job", ["markov_attribution"])
def test_markov_removal_effects_match_brute_force(job, source, job_result, sources):
    sessions = query_tuples(
        sources[source],
        "select user_pseudo_id, channel_grouping, transactions > 0 from {sessions}"
        " order by user_pseudo_id, session_start_ts, ga_session_id",
    )
    effects = brute_force.removal_effects(sessions)
    conversions = sum(converted for *_, converted in sessions)
    actual = job_result(job, source).to_pylist()
    assert sorted(row["channel_grouping"] for row in actual) == sorted(effects)
    for row in actual:
        effect = effects[row["channel_grouping"]]
        assert row["sessions"] == sum(
            channel == row["channel_grouping"] for _, channel, _ in sessions
        )
        assert row["removal_effect"] == pytest.approx(effect, abs=1e-9)
        assert row["attributed_conversions"] == pytest.approx(
            conversions * effect / sum(effects.values()), abs=1e-6
        )


def test_markov_removal_effect_is_null_without_conversions(spark, source_of):
    source = source_of(make_session_start("Email", "03-01", 1))
    assert values(queries.markov_attribution(spark, source)) == [
        ("Email", 1, None, None)
    ]


@pytest.mark.parametrize("source", ["shop", "untidy", "empty"])
@pytest.mark.parametrize("job", ["page_importance"])
def test_page_importance_matches_exact_page_rank_within_tolerance(
    job, source, job_result, sources
):
    path_by_key = dict(
        query_tuples(sources[source], "select page_key, page_path from {dim_page}")
    )
    transitions = query_tuples(
        sources[source], "select from_page_key, to_page_key, moves from {page_moves}"
    )
    actual = job_result(job, source).to_pylist()
    scores = {row["page_key"]: row["score"] for row in actual}
    assert scores == pytest.approx(
        brute_force.page_rank(path_by_key, transitions), rel=1e-3
    )
    for row in actual:
        assert row["page_path"] == path_by_key[row["page_key"]]
        assert row["out_moves"] == sum(
            count for page_key, _, count in transitions if page_key == row["page_key"]
        )
        assert row["in_moves"] == sum(
            count for _, page_key, count in transitions if page_key == row["page_key"]
        )


def make_order(
    transaction_id: str, at: str, usd: float | None = None, **params
) -> dict:
    ecommerce = {"purchase_revenue": 10.0, "purchase_revenue_in_usd": usd}
    return make_event(
        "purchase",
        at,
        params={"transaction_id": transaction_id, **params},
        ecommerce=ecommerce,
    )


def test_campaign_key_collision_does_not_duplicate_orders(spark, source_of):
    source = source_of(
        make_order("t1", "03-01", campaign="spring-sale", content="banner"),
        make_order("t2", "03-02", campaign="spring", content="sale-banner"),
    )
    assert values(
        queries.revenue_cube(spark, source).filter("grouping_level = 7"),
        "orders",
        "revenue",
    ) == [(2, 20.0)]


def test_daily_revenue_passes_through_usd_and_forward_fills_exchange_rates(
    spark, source_of
):
    source = source_of(
        make_order("t1", "03-01", currency="usd"),
        make_order("t2", "03-02", currency="EUR"),
        make_order("t3", "03-03", usd=12.5, currency="EUR"),
        make_order("t4", "03-05", currency="EUR"),
    )
    revenue_df = queries.daily_revenue_usd(spark, source).selectExpr(
        "day(date)", "currency", "revenue_usd", "day(rate_date)"
    )
    assert values(revenue_df) == [
        (1, "USD", 10.0, 1),
        (2, "EUR", None, None),
        (3, "EUR", 12.5, 3),
        (5, "EUR", 12.5, 3),
    ]
