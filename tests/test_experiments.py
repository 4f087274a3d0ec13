"""Test A/B experiment results against hand-computed values."""

from math import sqrt

import pytest

from clickloom.marts.experiments import compare_arms
from clickloom.marts.queries import experiment_results
from tests.rows import make_event, make_df, values

OUTCOME_SCHEMA = "test_arm string, bought boolean, revenue double"


def make_exposure(user, arm, at="03-01 10:00") -> dict:
    return make_event(at=at, user=user, params={"banner": arm})


def make_order(
    transaction_id: str, user: str, revenue_usd: float | None, at="03-02"
) -> dict:
    ecommerce = {"purchase_revenue_in_usd": revenue_usd}
    return make_event(
        "purchase",
        at,
        user,
        params={"transaction_id": transaction_id},
        ecommerce=ecommerce,
    )


def test_assigns_users_to_first_arm_and_excludes_pre_exposure_orders(spark, source_of):
    source = source_of(
        *(
            make_exposure(user, arm)
            for user, arm in [
                ("ann", 1),
                ("bob", 1),
                ("cy", 2),
                ("di", 2),
                ("ed", 3),
                (None, 2),
            ]
        ),
        make_exposure("ann", 2, "03-05"),
        make_order("at the exposure", "ann", 10.0, "03-01 10:00"),
        make_order("before it", "bob", 99.0, "02-28"),
        make_order("sent again", "bob", 99.0),
        make_order("sent again", "cy", 30.0, "03-03"),
        make_order("no amount", "di", None),
    )
    assert values(experiment_results(spark, source, key="banner", control="1")) == [
        ("1", 2, 1, 0.5, 5.0, None, None),
        (
            "2",
            2,
            2,
            1.0,
            15.0,
            pytest.approx(0.5 / sqrt(0.75 * 0.25)),
            pytest.approx(10 / sqrt(450 / 2 + 50 / 2)),
        ),
        ("3", 1, 0, 0.0, 0.0, None, None),
    ]


@pytest.mark.parametrize("control", ["a", "absent"])
def test_statistics_are_null_for_zero_variance_or_missing_control(spark, control):
    outcomes_df = make_df(
        spark, [("a", True, 0.1)] * 21 + [("b", True, 0.7)] * 21, OUTCOME_SCHEMA
    ).repartition(5)
    assert (
        values(compare_arms(outcomes_df, control), "conversion_z", "revenue_t")
        == [(None, None)] * 2
    )
