"""Daily session forecasts per channel, using Poisson regression on level and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import explode_date_range
from clickloom.marts.marketing import with_channels
from clickloom.session import checkpoint

BASELINE_DAYS = 28

# Outlier days, such as sales or outages, are excluded from training. An outlier's total differs from its
# weekday median by more than both this fraction and this many Poisson standard deviations.
OUTLIER_RELATIVE_THRESHOLD = 0.15
OUTLIER_DEVIATION_THRESHOLD = 3

# L2 penalty that shrinks coefficients towards zero, expressed in sessions.
REGULARIZATION_PENALTY = 100.0

_CHANNEL = "channel_grouping"
_SESSIONS = "actual_sessions"


def _count_daily_sessions(sessions: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Count daily sessions for each channel seen by `cutoff`, zero-filled over the full history and horizon."""
    by_channel_and_date = with_channels(sessions).groupBy(
        _CHANNEL, F.col("session_start_date").alias("date")
    )
    counts = checkpoint(by_channel_and_date.agg(F.count("*").alias(_SESSIONS)))
    channels = counts.filter(F.col("date") <= F.lit(cutoff)).select(_CHANNEL).distinct()
    earliest_date = counts.agg(F.min("date")).first()[0] or cutoff
    start_date = min(earliest_date, cutoff - timedelta(days=BASELINE_DAYS - 1))
    end_date = cutoff + timedelta(days=horizon)
    date_spine = channels.select(
        _CHANNEL, explode_date_range(F.lit(start_date), F.lit(end_date)).alias("date")
    )
    return (
        date_spine.join(counts, [_CHANNEL, "date"], "left")
        .fillna(0)
        .withColumn("age", F.datediff(F.lit(cutoff), "date"))
    )


def forecast_sessions(
    sessions: DataFrame, cutoff: date, horizon: int = 14
) -> DataFrame:
    """Forecast daily sessions per channel after `cutoff`, with a same-weekday mean baseline and actuals.

    The offset is the log of the channel's mean on non-outlier days. The regression adds shared weekly
    seasonality, plus per-channel seasonality where the data supports it. The earlier trend is fitted so it
    does not bias the level downwards, but is not extrapolated: the level reflects the last four weeks.
    """
    days_before_cutoff = F.col("age")
    session_count = F.col(_SESSIONS)
    weekday = F.weekday("date")
    is_historical = days_before_cutoff >= 0
    weekday_window = Window.partitionBy(_CHANNEL, weekday)
    day_total = F.sum(session_count).over(Window.partitionBy("date"))
    daily_counts = _count_daily_sessions(sessions, cutoff, horizon).withColumn(
        "day_total", day_total
    )

    weekday_median = F.median(
        F.when(is_historical & (F.col("day_total") > 0), F.col("day_total"))
    ).over(weekday_window)
    tolerance = F.greatest(
        OUTLIER_RELATIVE_THRESHOLD * weekday_median,
        OUTLIER_DEVIATION_THRESHOLD * F.sqrt(weekday_median),
    )
    is_training_day = is_historical & (
        weekday_median.isNull()
        | (F.abs(F.col("day_total") - weekday_median) <= tolerance)
    )
    channel_mean = F.avg(F.when(F.col("ordinary"), session_count)).over(
        Window.partitionBy(_CHANNEL)
    )
    recent_session_count = F.when(
        days_before_cutoff.between(0, BASELINE_DAYS - 1), session_count
    )
    features_df = daily_counts.withColumn("ordinary", is_training_day).withColumns(
        {
            "offset": F.log(F.greatest(channel_mean, F.lit(1e-3))),
            "baseline_sessions": F.avg(recent_session_count).over(weekday_window),
            "earlier_weeks": F.greatest(days_before_cutoff - BASELINE_DAYS, F.lit(0))
            / 7,
            "rhythm": F.concat_ws(" ", _CHANNEL, weekday),
            # Scale up the shared weekday indicators so they are regularised less than per-channel effects.
            **{
                f"weekday_{day}": F.when(weekday == day, 3.0).otherwise(0.0)
                for day in range(7)
            },
        }
    )
    feature_columns = [
        "earlier_weeks",
        "rhythm",
        *(f"weekday_{day}" for day in range(7)),
    ]
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=512
    )
    # One partition is enough: 11 channels produce about 4,000 rows per year, regardless of session volume.
    hashed_df = checkpoint(hasher.transform(features_df).coalesce(1))

    training_df = hashed_df.filter("ordinary")
    forecast_df = hashed_df.filter(~is_historical)
    training_session_count = training_df.agg(F.sum(session_count)).first()[0]
    if training_session_count:
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol=_SESSIONS,
            offsetCol="offset",
            predictionCol="forecast_sessions",
            fitIntercept=False,
            regParam=REGULARIZATION_PENALTY / training_session_count,
            tol=1e-4,
        )
        forecast_df = regression.fit(training_df).transform(forecast_df)
    else:
        forecast_df = forecast_df.withColumn("forecast_sessions", F.lit(0.0))
    return forecast_df.select(
        _CHANNEL, "date", _SESSIONS, "baseline_sessions", "forecast_sessions"
    )
