"""Built-in jobs that train a model on data from a source directory and generate predictions.

Models are saved under `target`, or in a temporary directory by default. If a saved model already
exists there, the job reuses it instead of retraining.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.core.loading import load_sessions
from clickloom.functions.events import SESSION_KEY_COLUMNS
from clickloom.learning import churn, forecast, propensity, recommendations
from clickloom.learning.classifier import load_or_train_classifier
from clickloom.session import checkpoint, scratch_folder
from clickloom.sources.tables import Table, output_table
from clickloom.staging.items import item_activity
from clickloom.staging.loading import load_staged, materialize_staged


def _get_model_path(spark: SparkSession, target: str | None, name: str) -> str:
    return f"{target or scratch_folder(spark, 'models')}/{name}"


def purchase_propensity_model(
    spark: SparkSession,
    source: str,
    cutoff: datetime = datetime(2021, 3, 22, tzinfo=UTC),
    target: str | None = None,
) -> DataFrame:
    """Predict the purchase probability of each session from `cutoff` onwards, training on earlier events."""
    sessions = checkpoint(
        propensity.build_session_features(
            materialize_staged(spark, source, *propensity.INPUT_COLUMNS)
        )
    )
    path = _get_model_path(spark, target, f"purchase_propensity/{cutoff:%Y%m%dT%H%M%S}")
    model = load_or_train_classifier(
        spark, path, lambda: propensity.train(sessions, cutoff)
    )
    return propensity.score(model, sessions, cutoff)


def user_churn_model(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2021, 3, 28),
    target: str | None = None,
    training_weeks: int = churn.TRAINING_WEEKS,
) -> DataFrame:
    """Predict the two-week churn probability of each user active in the four weeks ending on `cutoff`.

    The model is trained on users active as of `training_weeks` earlier weekly cutoffs.
    """
    daily_activity = checkpoint(
        churn.aggregate_daily_user_activity(load_staged(spark, source, "user_id"))
    )
    path = _get_model_path(
        spark, target, f"user_churn/{cutoff:%Y%m%d}-{training_weeks}w"
    )
    return churn.score(
        load_or_train_classifier(
            spark, path, lambda: churn.train(daily_activity, cutoff, training_weeks)
        ),
        daily_activity,
        cutoff,
    )


def product_recommendations(
    spark: SparkSession, source: str, before: date = date(2021, 3, 22)
) -> DataFrame:
    """Recommend ten new products per user based on views, cart additions and purchases before the given date."""
    events = load_staged(
        spark, source, "items", only=recommendations.INTERACTION_EVENTS
    )
    return recommendations.recommend(item_activity(events), before)


def channel_sessions_forecast(
    spark: SparkSession, source: str, cutoff: date = date(2021, 3, 28)
) -> DataFrame:
    """Forecast daily sessions per channel for the two weeks after `cutoff`, with actuals for comparison."""
    return forecast.forecast_sessions(load_sessions(spark, source), cutoff)
