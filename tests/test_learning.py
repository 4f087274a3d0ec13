"""Test ML models for out-of-time accuracy, data leakage and scoring from saved models."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickloom.learning import churn, propensity, queries
from tests.brute_force import area_under_curve
from tests.oracle import query_tuples
from tests.rows import (
    make_event,
    make_df,
    item,
    to_epoch_micros,
    parse_timestamp,
    sort_rows,
    values,
)

SESSION_KEYS = ("user_pseudo_id", "ga_session_id")


@pytest.fixture
def untidy_rows(sources):
    return pq.read_table(f"{sources['untidy']}/raw_events.parquet").to_pylist()


def scores(df, *key_columns) -> dict:
    return {row[:-1]: row[-1] for row in values(df, *key_columns, df.columns[-1])}


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_source
):
    predictions = values(queries.purchase_propensity_model(spark, large_source))
    expected = query_tuples(
        large_source,
        """select user_pseudo_id, ga_session_id, bool_or(event_name = 'purchase') from {events}
        where user_pseudo_id is not null and ga_session_id is not null
        group by all having min(event_timestamp_utc) >= timestamp '2021-03-22'""",
    )
    assert [row[:3] for row in predictions] == sorted(expected)
    *_, purchased, score = zip(*predictions)
    assert area_under_curve(purchased, score) >= 0.6
    assert abs(np.mean(score) - np.mean(purchased)) <= 0.05


def test_propensity_ignores_data_after_first_session_event(
    spark, source_of, untidy_rows
):
    training_rows = [
        row for row in untidy_rows if row["event_timestamp"] < to_epoch_micros("03-22")
    ]
    first_event = make_event(
        "session_start", "03-25", session=77, device={"category": "unheard of"}
    )
    later_events = [
        make_event("add_to_cart", "03-25", session=None),
        make_event("purchase", "03-25 00:01", session=77),
    ]
    later_events += [
        make_event("purchase", "03-26", session=session) for session in range(1, 6)
    ]
    expected = scores(
        queries.purchase_propensity_model(
            spark, source_of(*training_rows, first_event)
        ),
        *SESSION_KEYS,
    )
    actual = scores(
        queries.purchase_propensity_model(
            spark, source_of(*training_rows, first_event, *later_events)
        ),
        *SESSION_KEYS,
    )
    assert actual["ann", 77] == pytest.approx(expected["ann", 77], abs=1e-6)


def test_churn_model_meets_auc_threshold(spark, large_source):
    predictions = values(queries.user_churn_model(spark, large_source))
    expected = query_tuples(
        large_source,
        """select user_pseudo_id, min(age) filter (age >= 0) as absence, count(*) filter (age between -14 and -1) = 0
        from (select user_pseudo_id, date '2021-03-28' - event_date_dt as age from {events})
        where user_pseudo_id is not null group by 1 having absence < 28""",
    )
    assert [row[:3] for row in predictions] == sorted(expected)
    *_, churned, score = zip(*predictions)
    assert area_under_curve(churned, score) >= 0.7


def test_churn_scores_and_forecasts_ignore_data_after_cutoff(
    spark, sources, source_of, untidy_rows
):
    later_events = [
        make_event("purchase", "03-30", f"user{n % 14}", 100 + n) for n in range(60)
    ]
    base_source = sources["untidy"]
    extended_source = source_of(*untidy_rows, *later_events)
    for job, key_columns in (
        (queries.user_churn_model, ["user_pseudo_id"]),
        (queries.channel_sessions_forecast, ["channel_grouping", "date"]),
    ):
        assert scores(job(spark, extended_source), *key_columns) == pytest.approx(
            scores(job(spark, base_source), *key_columns), abs=1e-6
        )


@pytest.mark.parametrize(
    ("model", "module", "fit"),
    [
        (queries.purchase_propensity_model, propensity, "train"),
        (queries.user_churn_model, churn, "train"),
    ],
)
def test_saved_model_reproduces_scores_without_retraining(
    spark, sources, tmp_path, monkeypatch, model, module, fit
):
    expected = values(model(spark, sources["untidy"], target=str(tmp_path)))
    monkeypatch.delattr(module, fit)
    assert values(model(spark, sources["untidy"], target=str(tmp_path))) == expected


def test_recommendations_are_unseen_personalized_and_no_worse_than_popularity(
    spark, large_source
):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    ranked_items = defaultdict(list)
    for user, product, is_train in query_tuples(
        large_source,
        """select user_pseudo_id, product_item_id, event_date_dt < date '2021-03-22' from {stg_items}
        where user_pseudo_id is not null and event_name in ('view_item', 'add_to_cart', 'purchase')""",
    ):
        (train_items if is_train else holdout_items)[user].add(product)
    popularity = Counter(
        product for products in train_items.values() for product in products
    )
    for user, rank, product, score in values(
        queries.product_recommendations(spark, large_source)
    ):
        assert (
            product in popularity
            and product not in train_items[user]
            and rank == len(ranked_items[user]) + 1
        )
        assert all(score <= previous_score for _, previous_score in ranked_items[user])
        ranked_items[user].append((product, score))
    recommended = {user: set(dict(pairs)) for user, pairs in ranked_items.items()}
    assert {
        user: len(products) for user, products in recommended.items()
    } == dict.fromkeys(train_items, 10)

    popular_items = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = {
        user: set([product for product in popular_items if product not in seen][:10])
        for user, seen in train_items.items()
    }
    hits, baseline_hits = (
        sum(bool(top_k[user] & holdout_items[user]) for user in train_items)
        for top_k in (recommended, baseline)
    )
    assert hits >= baseline_hits
    assert (
        sum(recommended[user] != baseline[user] for user in train_items)
        > len(train_items) / 2
    )


def test_recommends_all_unseen_products_when_fewer_than_limit(spark, source_of):
    viewed_by_user = {"ann": "a", "bob": "abc", None: "d"}
    source = source_of(
        *(
            make_event("view_item", user=user, items=list(map(item, item_ids)))
            for user, item_ids in viewed_by_user.items()
        )
    )
    actual = values(
        queries.product_recommendations(spark, source),
        "user_pseudo_id",
        "product_item_id",
    )
    assert actual == [("ann", "b"), ("ann", "c")]


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, large_source
):
    predictions = values(queries.channel_sessions_forecast(spark, large_source))
    session_counts = Counter(
        query_tuples(
            large_source, "select channel_grouping, session_start_date from {sessions}"
        )
    )
    cutoff = parse_timestamp("03-28").date()
    assert [
        (channel, (day - cutoff).days) for channel, day, *_ in predictions
    ] == sort_rows(
        (channel, horizon)
        for channel in {channel for channel, _ in session_counts}
        for horizon in range(1, 15)
    )
    for channel, day, actual, baseline, forecast in predictions:
        same_weekday_counts = [
            count
            for (other_channel, past_day), count in session_counts.items()
            if other_channel == channel
            and 0 <= (cutoff - past_day).days < 28
            and past_day.weekday() == day.weekday()
        ]
        assert (actual, baseline) == (
            session_counts[channel, day],
            sum(same_weekday_counts) / 4,
        )
        assert forecast >= 0
    actual, baseline, forecast = np.array([row[2:] for row in predictions]).T
    assert np.abs(forecast - actual).sum() <= 1.1 * np.abs(baseline - actual).sum()


@pytest.mark.parametrize("cutoff", ["03-07", "03-14"])
def test_forecast_error_is_within_tolerance_at_earlier_cutoffs(
    spark, large_source, cutoff
):
    predictions = values(
        queries.channel_sessions_forecast(
            spark, large_source, parse_timestamp(cutoff).date()
        )
    )
    actual, baseline, forecast = np.array([row[2:] for row in predictions]).T
    assert np.abs(forecast - actual).sum() <= 1.1 * np.abs(baseline - actual).sum()


@pytest.mark.parametrize("weeks", [1, 6])
def test_churn_training_has_one_example_per_active_user_per_week(
    spark, monkeypatch, weeks
):
    visits = [
        ("ann", parse_timestamp(day).date(), 1, 0, 0)
        for day in ("02-01", "02-21", "03-10")
    ]
    activity_df = make_df(
        spark,
        visits,
        "user_pseudo_id string, event_date_dt date, events long, purchases long, signed_in long",
    )
    monkeypatch.setattr(
        churn, "fit_classifier", lambda examples, *_, **__: examples.count()
    )
    assert churn.train(activity_df, parse_timestamp("03-28").date(), weeks) == weeks
