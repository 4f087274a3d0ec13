"""Marketing attribution: allocate credit for orders to the sessions that preceded them.

An order's touchpoints are the buyer's sessions that started within its lookback window. A direct join
would pair every order with every session for highly active users. Instead, both are unioned into one
timeline with running totals, which each order reads at the start and end of its window.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import alias_columns
from clickloom.functions.channels import CHANNELS
from clickloom.functions.times import (
    to_micros,
    seconds_between,
    add_micros,
    time_bucket,
)
from clickloom.marts.marketing import with_channels
from clickloom.operators.joins import lookup
from clickloom.operators.sequences import (
    ForwardFill,
    BackwardFill,
    Lag,
    RunningSum,
    ScanStep,
    scan,
    time_segment,
)
from clickloom.session import checkpoint

LOOKBACK = timedelta(days=30)
HALF_LIFE = timedelta(weeks=1)
UNATTRIBUTED = "Unattributed"

# Position-based credit for each of the first and last touches. Middle touches split the remainder.
ENDPOINT_CREDIT = 0.4

# Tie-breakers for equal timestamps: window starts sort first and ends last, making both bounds inclusive.
_OPENS, _TOUCH, _CLOSES = 0, 1, 2


def _join_window_boundaries(
    sessions: DataFrame, orders: DataFrame, lookback: int, **steps: ScanStep
) -> DataFrame:
    """Return each order with the scan step values at the start (`opened`) and end (`closed`) of its window.

    Steps access each session as the `touch` struct. Time is bucketed into lookback-length periods, and each
    session is assigned to its own period and the next, keeping only periods in which the user ordered. This
    retains every touchpoint, filters out non-buyers' sessions and keeps `time_in_period` bounded.
    """
    partition_keys = ["user_pseudo_id", "period"]
    order = F.struct("transaction_id", "order_ts", "revenue").alias("order")
    bucketed_orders = checkpoint(
        orders.select(
            "user_pseudo_id", time_bucket("order_ts", lookback).alias("period"), order
        )
    )
    window_starts = bucketed_orders.withColumns(
        {"at": add_micros("order.order_ts", -lookback), "turn": F.lit(_OPENS)}
    )
    boundaries = window_starts.union(
        bucketed_orders.withColumns(
            {"at": F.col("order.order_ts"), "turn": F.lit(_CLOSES)}
        )
    )

    period = time_bucket("session_start_ts", lookback)
    touches = with_channels(sessions).select(
        "user_pseudo_id",
        F.explode(F.array(period, period + 1)).alias("period"),
        F.col("session_start_ts").alias("at"),
        F.lit(_TOUCH).alias("turn"),
        F.struct(
            "session_start_ts", "ga_session_id", "channel_grouping", "campaign"
        ).alias("touch"),
    )
    buyer_touches = lookup(
        touches,
        bucketed_orders.select(partition_keys).distinct(),
        partition_keys,
        "left_semi",
    )
    timeline = boundaries.unionByName(
        buyer_touches, allowMissingColumns=True
    ).withColumn("time_in_period", F.unix_micros("at") - F.col("period") * lookback)
    scanned = scan(
        checkpoint(timeline),
        by=partition_keys,
        segment=time_segment("at"),
        order=["at", "turn", "touch.ga_session_id"],
        **steps,
    )

    def get_boundary_values(boundary: int) -> Column:
        return F.first(
            F.when(F.col("turn") == boundary, F.struct(*steps)), ignorenulls=True
        )

    return (
        scanned.filter(F.col("turn") != _TOUCH)
        .groupBy("order")
        .agg(
            get_boundary_values(_OPENS).alias("opened"),
            get_boundary_values(_CLOSES).alias("closed"),
        )
        .select("order.*", "opened", "closed")
    )


def _window_delta(step_name: str) -> Column:
    return F.col(f"closed.{step_name}") - F.col(f"opened.{step_name}")


def last_touch(
    sessions: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each order to its last non-direct touch, falling back to its last touch."""
    touch = F.col("touch")
    order_windows = _join_window_boundaries(
        sessions,
        orders,
        to_micros(lookback),
        touches=RunningSum(touch.isNotNull().cast("int")),
        last=ForwardFill(touch),
        last_marketed=ForwardFill(F.when(touch["channel_grouping"] != "Direct", touch)),
    )
    window_start = add_micros("order_ts", -to_micros(lookback))
    candidates = (F.col("closed.last_marketed"), F.col("closed.last"))
    credited_touch = F.coalesce(
        *(
            F.when(candidate["session_start_ts"] >= window_start, candidate)
            for candidate in candidates
        )
    )
    return order_windows.withColumn("credited", credited_touch).select(
        "transaction_id",
        "order_ts",
        "revenue",
        F.coalesce("credited.channel_grouping", F.lit(UNATTRIBUTED)).alias(
            "channel_grouping"
        ),
        "credited.campaign",
        F.col("credited.ga_session_id").alias("credited_session_id"),
        seconds_between("credited.session_start_ts", "order_ts").alias(
            "seconds_to_order"
        ),
        _window_delta("touches").alias("touches"),
    )


def multi_touch(
    sessions: DataFrame,
    orders: DataFrame,
    lookback: timedelta = LOOKBACK,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Attribute orders and revenue to channels using first-touch, linear, time-decay and position-based models."""
    channel = F.col("touch.channel_grouping")
    # Exponential growth over time equals decay by age at order time, up to a factor that cancels on normalization.
    weight = F.pow(2.0, F.col("time_in_period") / to_micros(half_life))
    running_sums = {}
    for index, name in enumerate(CHANNELS):
        running_sums[f"touches_{index}"] = RunningSum(F.when(channel == name, 1))
        running_sums[f"weight_{index}"] = RunningSum(F.when(channel == name, weight))
    order_windows = _join_window_boundaries(
        sessions,
        orders,
        to_micros(lookback),
        first=BackwardFill(channel),
        last=ForwardFill(channel),
        **running_sums,
    )

    def get_channel_totals(index: int, name: str) -> Column:
        totals = {
            metric: _window_delta(f"{metric}_{index}")
            for metric in ("touches", "weight")
        }
        return F.struct(F.lit(name).alias("channel_grouping"), *alias_columns(totals))

    channel_totals = F.filter(
        F.array(*(get_channel_totals(*entry) for entry in enumerate(CHANNELS))),
        lambda x: x["touches"] > 0,
    )
    per_channel = order_windows.withColumn("shares", channel_totals).select(
        "revenue",
        F.col("opened.first").alias("first"),
        F.col("closed.last").alias("last"),
        F.aggregate(
            "shares", F.lit(0).cast("long"), lambda acc, x: acc + x["touches"]
        ).alias("all_touches"),
        F.aggregate("shares", F.lit(0.0), lambda acc, x: acc + x["weight"]).alias(
            "all_weight"
        ),
        F.inline_outer("shares"),
    )

    touches = F.col("touches")
    all_touches = F.col("all_touches")
    is_first, is_last = (
        (F.col("channel_grouping") == F.col(endpoint)).cast("int")
        for endpoint in ("first", "last")
    )
    middle_share = (touches - is_first - is_last) / (all_touches - 2)
    model_credits = {
        "first": is_first,
        "linear": touches / all_touches,
        "time_decay": F.col("weight") / F.col("all_weight"),
        "position": F.when(all_touches < 3, touches / all_touches).otherwise(
            ENDPOINT_CREDIT * (is_first + is_last)
            + (1 - 2 * ENDPOINT_CREDIT) * middle_share
        ),
    }
    attributions = per_channel.select(
        F.coalesce("channel_grouping", F.lit(UNATTRIBUTED)).alias("channel_grouping"),
        "revenue",
        *(
            F.when(all_touches > 0, credit).otherwise(1.0).alias(model)
            for model, credit in model_credits.items()
        ),
    ).unpivot(["channel_grouping", "revenue"], list(model_credits), "model", "credit")
    return (
        attributions.filter(F.col("credit") > 0)
        .groupBy("model", "channel_grouping")
        .agg(
            F.sum("credit").alias("credited_orders"),
            F.sum(F.col("credit") * F.col("revenue")).alias("credited_revenue"),
        )
    )


def channel_transitions(sessions: DataFrame) -> DataFrame:
    """Count sessions and conversions by channel and `origin`, the previous channel in the user journey.

    A session with a transaction ends the journey. `origin` is null for the first session of a journey.
    """
    converted = F.col("transactions") > 0
    channel_sessions = with_channels(sessions).select(
        "user_pseudo_id",
        "session_start_ts",
        "ga_session_id",
        "channel_grouping",
        converted.alias("converted"),
    )
    journeys = scan(
        checkpoint(channel_sessions),
        by=["user_pseudo_id"],
        segment=time_segment("session_start_ts"),
        order=["session_start_ts", "ga_session_id"],
        origin=Lag(F.when(~F.col("converted"), F.col("channel_grouping"))),
    )
    return journeys.groupBy("origin", "channel_grouping").agg(
        F.count("*").alias("sessions"), F.count_if("converted").alias("conversions")
    )


def _compute_removal_effects(transitions: list) -> dict[str, float]:
    """Compute exact removal effects. The Markov chain has one state per channel, regardless of session volume."""
    states = sorted({row.channel_grouping for row in transitions})
    start_counts, session_counts, conversion_counts = (
        np.zeros(len(states)) for _ in range(3)
    )
    transition_counts = np.zeros((len(states), len(states)))
    for origin, channel, sessions, conversions in transitions:
        state = states.index(channel)
        session_counts[state] += sessions
        conversion_counts[state] += conversions
        if origin is None:
            start_counts[state] += sessions
        else:
            transition_counts[states.index(origin), state] += sessions

    def expected_conversions(active_states: np.ndarray) -> float:
        coefficients = (np.diag(session_counts) - transition_counts)[
            np.ix_(active_states, active_states)
        ]
        return float(
            start_counts[active_states]
            @ np.linalg.solve(coefficients, conversion_counts[active_states])
        )

    if not conversion_counts.any():
        return {}
    all_states = np.arange(len(states))
    baseline = expected_conversions(all_states)
    effects = {
        name: 1 - expected_conversions(np.delete(all_states, i)) / baseline
        for i, name in enumerate(states)
    }
    return {name: effect if effect >= 1e-9 else 0.0 for name, effect in effects.items()}


def markov(sessions: DataFrame) -> DataFrame:
    """Attribute conversions to channels in proportion to their removal effect in a first-order Markov chain."""
    transitions = checkpoint(channel_transitions(sessions))
    # Safe to collect: at most one row per pair of the eleven channels.
    transition_rows = transitions.collect()
    effects = _compute_removal_effects(transition_rows)
    effect_cases = [
        F.when(F.col("channel_grouping") == name, effect)
        for name, effect in effects.items()
    ]
    removal_effect = F.coalesce(*effect_cases, F.lit(None).cast("double"))
    scale_factor = sum(row.conversions for row in transition_rows) / (
        sum(effects.values()) or 1.0
    )
    return transitions.groupBy("channel_grouping").agg(
        F.sum("sessions").alias("sessions"),
        removal_effect.alias("removal_effect"),
        (removal_effect * scale_factor).alias("attributed_conversions"),
    )
