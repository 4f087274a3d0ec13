"""Churn model that predicts which recently active users will be inactive for the next two weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import alias_columns
from clickloom.functions.events import has_user, is_event
from clickloom.functions.numbers import log_scale
from clickloom.learning.classifier import fit_classifier, with_score
from clickloom.session import checkpoint

ACTIVITY_WINDOW_DAYS = 28
CHURN_WINDOW_DAYS = 14
TRAINING_WEEKS = 4

FEATURES = (
    "absence",
    "recent_days",
    "active_days",
    "tenure",
    "events",
    "purchases",
    "signed_in",
    "one_day_only",
)


def aggregate_daily_user_activity(events: DataFrame) -> DataFrame:
    """Aggregate events into daily counts per user, the only input the model needs."""
    return (
        events.filter(has_user())
        .groupBy("user_pseudo_id", "event_date_dt")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event("purchase")).alias("purchases"),
            F.count("user_id").alias("signed_in"),
        )
    )


def _build_features_at_cutoffs(days: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build features for recently active users as of each cutoff (inclusive), labelling `churned` from later days."""
    days_before_cutoff = F.datediff("cutoff", "event_date_dt")
    in_activity_window = days_before_cutoff.between(0, ACTIVITY_WINDOW_DAYS - 1)

    def log_scaled_sum(column: str) -> Column:
        return log_scale(F.sum(F.when(in_activity_window, F.col(column))))

    days_since_last = F.min(F.when(in_activity_window, days_before_cutoff))
    features = {
        "absence": log_scale(days_since_last),
        "recent_days": log_scale(F.count_if(days_before_cutoff.between(0, 6))),
        "active_days": log_scale(F.count_if(in_activity_window)),
        "tenure": log_scale(F.max(F.when(in_activity_window, days_before_cutoff))),
        "events": log_scaled_sum("events"),
        "purchases": log_scaled_sum("purchases"),
        "signed_in": log_scaled_sum("signed_in") > 0,
        "one_day_only": F.count_if(days_before_cutoff >= 0) == 1,
    }
    return (
        days.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("user_pseudo_id", "cutoff")
        .agg(
            days_since_last.alias("days_since_last"),
            (F.count_if(days_before_cutoff.between(-CHURN_WINDOW_DAYS, -1)) == 0).alias(
                "churned"
            ),
            *alias_columns(features),
        )
        .filter(F.col("days_since_last").isNotNull())
    )


def train(
    days: DataFrame, cutoff: date, training_weeks: int = TRAINING_WEEKS
) -> PipelineModel:
    """Train on the latest `training_weeks` weekly cutoffs whose labels were fully observed by `cutoff`.

    Each user contributes at most `training_weeks` examples. Features can still use all earlier activity.
    """
    if training_weeks < 1:
        raise ValueError("training_weeks must be at least 1")
    training_cutoffs = [
        cutoff - timedelta(days=CHURN_WINDOW_DAYS, weeks=weeks)
        for weeks in range(training_weeks)
    ]
    examples = checkpoint(
        _build_features_at_cutoffs(
            days.filter(F.col("event_date_dt") <= F.lit(cutoff)), training_cutoffs
        )
    )
    return fit_classifier(examples, FEATURES, "churned", penalty=2.0)


def score(model: PipelineModel, days: DataFrame, cutoff: date) -> DataFrame:
    """Return each recently active user's predicted churn probability at `cutoff`, with the actual outcome."""
    return with_score(model, _build_features_at_cutoffs(days, [cutoff])).select(
        "user_pseudo_id", "days_since_last", "churned", "score"
    )
