"""Test that approximate aggregates stay within their error bounds of the exact results."""

from collections import Counter
from itertools import combinations

import pytest

from tests.oracle import query_tuples

pytestmark = pytest.mark.parametrize("source", ["shop", "untidy", "empty"])


def index_by_key(rows, key_length: int) -> dict:
    rows = (
        [tuple(row.values()) for row in rows.to_pylist()]
        if hasattr(rows, "to_pylist")
        else rows
    )
    rows_by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantile(
    estimate, observed: list, quantile: float, rank_tolerance: float
) -> None:
    assert estimate in observed
    assert sum(value < estimate for value in observed) <= (
        quantile + rank_tolerance
    ) * len(observed)
    assert sum(value <= estimate for value in observed) >= (
        quantile - rank_tolerance
    ) * len(observed)


@pytest.mark.parametrize("job", ["approx_active_users"])
def test_active_users(job, source, job_result, sources):
    exact = query_tuples(
        sources[source],
        """select period, date_trunc(period, event_date_dt)::date as start, clean(device_category) as category,
            count(*), count(distinct user_pseudo_id)
        from {events}, unnest(['day', 'week', 'month']) periods (period)
        where user_pseudo_id is not null
        group by period, start, rollup (category)""",
    )
    expected = {
        key: (events, approx_count(users))
        for key, (events, users) in index_by_key(exact, 3).items()
    }
    assert index_by_key(job_result(job, source), 3) == expected


@pytest.mark.parametrize("job", ["approx_item_price_profile"])
def test_item_prices(job, source, job_result, sources):
    exact = query_tuples(
        sources[source],
        """select item_key, category_path, category_leaf, list(item_price) filter (item_price is not null)
        from {dim_items_labels} join {stg_items} using (item_key) group by all""",
    )
    actual = index_by_key(job_result(job, source), 3)
    assert actual.keys() == index_by_key(exact, 3).keys()
    for key, (prices,) in index_by_key(exact, 3).items():
        price_count, p50, p90 = actual[key]
        if prices:
            assert price_count == len(prices) and p50 <= p90
            assert_quantile(p50, prices, 0.5, 0.01)
            assert_quantile(p90, prices, 0.9, 0.01)
        else:
            assert (price_count, p50, p90) == (0, None, None)


@pytest.mark.parametrize("job", ["approx_session_percentiles"])
def test_session_percentiles(job, source, job_result, sources):
    exact = query_tuples(
        sources[source],
        """select channel_grouping, metric, list(value)
        from {sessions} unpivot (value for metric in (session_duration_sec, engagement_time_ms, pageviews))
        group by all""",
    )
    actual = index_by_key(job_result(job, source), 2)
    assert actual.keys() == index_by_key(exact, 2).keys()
    for key, (observed,) in index_by_key(exact, 2).items():
        session_count, max_value, *estimates = actual[key]
        assert (session_count, max_value, estimates) == (
            len(observed),
            max(observed),
            sorted(estimates),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_quantile(estimate, observed, quantile, 0.005)


@pytest.mark.parametrize("job", ["approx_top_pages"])
def test_top_pages(job, source, job_result, sources):
    views = query_tuples(
        sources[source],
        "select date_trunc('week', event_date_dt)::date, page_key from {fact_pageview} where page_key is not null",
    )
    views_per_page = Counter(views)
    views_per_week = Counter(week for week, _ in views)
    actual = index_by_key(job_result(job, source), 2)
    assert {
        key
        for key, count in views_per_page.items()
        if count >= 0.01 * views_per_week[key[0]]
    } <= actual.keys()
    for (week, page), (estimate, week_views) in actual.items():
        assert week_views == views_per_week[week]
        assert views_per_page[week, page] >= 0.008 * week_views
        assert abs(estimate - views_per_page[week, page]) <= 0.002 * week_views


@pytest.mark.parametrize("job", ["approx_channel_overlap"])
def test_channel_overlap(job, source, job_result, sources):
    exact = query_tuples(
        sources[source],
        "select channel_grouping, list(user_pseudo_id) from {sessions} group by all",
    )
    users = {channel: set(ids) for channel, ids in exact}
    actual = index_by_key(job_result(job, source), 2)
    assert actual.keys() == set(combinations(sorted(users), 2))
    for (a, b), (count_a, count_b, union_count, intersection_count) in actual.items():
        exact_union_count = len(users[a] | users[b])
        assert (count_a, count_b, union_count) == (
            approx_count(len(users[a])),
            approx_count(len(users[b])),
            approx_count(exact_union_count),
        )
        assert intersection_count >= 0 and abs(
            intersection_count - len(users[a] & users[b])
        ) <= max(0.03 * exact_union_count, 2)
