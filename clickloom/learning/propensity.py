"""Purchase propensity model using only features available at session start."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import alias_columns
from clickloom.functions.channels import channel_grouping
from clickloom.functions.events import (
    SESSION_KEY_COLUMNS,
    event_sort_key,
    has_user,
    has_session,
    is_event,
)
from clickloom.functions.keys import TRAFFIC_KEY_COLUMNS
from clickloom.functions.numbers import log_scale
from clickloom.functions.text import normalize_label
from clickloom.functions.times import MICROS_PER_DAY, timestamp_literal, micros_between
from clickloom.learning.classifier import fit_classifier, with_score
from clickloom.operators.sequences import ForwardFill, RunningSum, scan, time_segment
from clickloom.session import checkpoint

# The staged columns that describe a session's first event.
INPUT_COLUMNS = (
    "device_category",
    "device_operating_system",
    "geo_country",
    "ga_session_number",
    *TRAFFIC_KEY_COLUMNS.values(),
)

# Event names counted in the user's activity before each session.
HISTORY_EVENTS = (
    "session_start",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "purchase",
    "user_engagement",
)

FEATURES = (
    "device",
    "system",
    "country",
    "channel",
    "visit_number",
    "is_known",
    "days_away",
    "earlier_events",
    *(f"earlier_{name}" for name in HISTORY_EVENTS),
)

_TIMESTAMP_COLUMN = "event_timestamp_utc"


def build_session_features(events: DataFrame) -> DataFrame:
    """Return each session's first-event context, strictly prior user activity and first purchase timestamp.

    Session starts are unioned with the user's events and sorted before events with the same timestamp,
    so their running counts cover only prior activity. This avoids joining sessions to user history.
    """
    session_starts = (
        events.filter(has_session())
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(
            F.min(_TIMESTAMP_COLUMN).alias(_TIMESTAMP_COLUMN),
            F.min_by(F.struct(*INPUT_COLUMNS), event_sort_key()).alias("opening"),
            F.min(F.when(is_event("purchase"), F.col(_TIMESTAMP_COLUMN))).alias(
                "purchased_at"
            ),
        )
    )
    history = events.filter(has_user()).select(
        "user_pseudo_id", _TIMESTAMP_COLUMN, "event_name"
    )
    is_event_row = F.col("event_name").isNotNull()
    timeline = scan(
        checkpoint(
            session_starts.unionByName(history, allowMissingColumns=True).withColumn(
                "happened", is_event_row
            )
        ),
        by=["user_pseudo_id"],
        segment=time_segment(_TIMESTAMP_COLUMN),
        order=[_TIMESTAMP_COLUMN, "happened"],
        last_seen=ForwardFill(
            F.when(is_event_row, F.col(_TIMESTAMP_COLUMN)), rising=True
        ),
        earlier_events=RunningSum(is_event_row.cast("int")),
        **{
            f"earlier_{name}": RunningSum(is_event(name).cast("int"))
            for name in HISTORY_EVENTS
        },
    )
    traffic_columns = (
        normalize_label(f"opening.{TRAFFIC_KEY_COLUMNS[field]}")
        for field in ("source", "medium", "campaign", "term")
    )
    features = {
        "device": normalize_label("opening.device_category"),
        "system": normalize_label("opening.device_operating_system"),
        "country": normalize_label("opening.geo_country"),
        "channel": channel_grouping(*traffic_columns),
        "visit_number": log_scale("opening.ga_session_number"),
        "is_known": F.col("last_seen").isNotNull(),
        "days_away": log_scale(
            micros_between("last_seen", _TIMESTAMP_COLUMN) / MICROS_PER_DAY
        ),
        **{name: log_scale(name) for name in FEATURES if name.startswith("earlier_")},
    }
    return timeline.filter(~F.col("happened")).select(
        *SESSION_KEY_COLUMNS,
        F.col(_TIMESTAMP_COLUMN).alias("session_start_ts"),
        "purchased_at",
        *alias_columns(features),
    )


def train(sessions: DataFrame, cutoff: datetime) -> PipelineModel:
    """Train on sessions that started before `cutoff`, ignoring purchases from then on to avoid label leakage."""
    purchased_before_cutoff = (
        F.col("purchased_at") < timestamp_literal(cutoff)
    ).eqNullSafe(True)
    examples = sessions.filter(
        F.col("session_start_ts") < timestamp_literal(cutoff)
    ).withColumn("purchased", purchased_before_cutoff)
    return fit_classifier(examples, FEATURES, "purchased", penalty=10.0)


def score(model: PipelineModel, sessions: DataFrame, since: datetime) -> DataFrame:
    """Return the predicted purchase probability and actual outcome for sessions starting at or after `since`."""
    scored_df = with_score(
        model, sessions.filter(F.col("session_start_ts") >= timestamp_literal(since))
    )
    return scored_df.select(
        *SESSION_KEY_COLUMNS,
        F.col("purchased_at").isNotNull().alias("purchased"),
        "score",
    )
