"""Active user, retention and audience membership metrics.

Events are pre-aggregated to one row per user and day or week. Rows per user are therefore bounded by
the date range, so window partitions stay small even for high-volume users such as crawlers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.core.history import deduplicate_daily_snapshots
from clickloom.functions.events import has_user, is_event
from clickloom.functions.numbers import coalesce_zero, total
from clickloom.functions.times import explode_date_range, week_start, weeks_between
from clickloom.operators.calendar import build_date_spine
from clickloom.operators.joins import lookup
from clickloom.session import checkpoint

# Automatically collected events, which do not indicate feature usage.
AUTOMATIC_EVENTS = ("session_start", "first_visit", "scroll")


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact active user counts over trailing 1-, 7- and 28-day windows for each date.

    Each active day starts an interval that lasts until the user's next active day, capped at 28 days. Users
    are therefore counted once per date, and only the aggregates by date and duration need to be exploded.
    """
    window_sizes = (1, 7, 28)
    user_days = events.select(
        "user_pseudo_id", F.col("event_date_dt").alias("date")
    ).distinct()
    next_active_date = F.lead("date").over(
        Window.partitionBy("user_pseudo_id").orderBy("date")
    )
    intervals = user_days.withColumn(
        "lasts", F.least(F.datediff(next_active_date, "date"), F.lit(max(window_sizes)))
    )
    interval_counts = checkpoint(
        intervals.groupBy("date", "lasts").agg(F.count("user_pseudo_id").alias("users"))
    )
    active_counts = (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
        )
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < days, F.col("users"))).alias(
                    f"active_{days}d"
                )
                for days in window_sizes
            )
        )
    )
    daily_counts = (
        build_date_spine(interval_counts, "date")
        .join(active_counts, "date", "left")
        .fillna(0)
    )
    return daily_counts.withColumn(
        "stickiness", F.try_divide("active_1d", "active_28d")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention rates, with cohorts defined by each user's first active week."""
    user_weeks = events.groupBy("user_pseudo_id").agg(
        F.collect_set(week_start("event_date_dt")).alias("weeks")
    )
    # Events without a user belong to no cohort, but still count toward the last observed week.
    activity = checkpoint(
        user_weeks.select(
            F.when(has_user(), F.array_min("weeks")).alias("cohort_week"),
            F.explode("weeks").alias("week"),
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_users"))
    )
    cohorts = (
        activity.filter(F.col("week") == F.col("cohort_week"))
        .select("cohort_week", F.col("active_users").alias("cohort_users"))
        .withColumn("last", activity.agg(F.max("week")).scalar())
        .withColumn(
            "week_number",
            F.explode(F.sequence(F.lit(0), weeks_between("cohort_week", "last"))),
        )
    )
    activity_by_week_number = activity.withColumn(
        "week_number", weeks_between("cohort_week", "week")
    )
    return cohorts.join(
        activity_by_week_number, ["cohort_week", "week_number"], "left"
    ).select(
        "cohort_week",
        "week_number",
        "cohort_users",
        coalesce_zero("active_users").alias("active_users"),
        (coalesce_zero("active_users") / F.col("cohort_users")).alias("retention_rate"),
    )


def feature_adoption(
    events: DataFrame, excluded: Sequence[str] = AUTOMATIC_EVENTS
) -> DataFrame:
    """Compute total, first-time and repeat users per week and event name, plus adoption among all active users."""
    usage = checkpoint(
        events.filter(has_user())
        .groupBy(
            "user_pseudo_id",
            "event_name",
            week_start("event_date_dt").alias("week_start"),
        )
        .agg(F.count("*").alias("events"))
    )
    weekly_active_users = usage.groupBy("week_start").agg(
        F.count_distinct("user_pseudo_id").alias("active_users")
    )
    prev_usage_week = F.lag("week_start").over(
        Window.partitionBy("user_pseudo_id", "event_name").orderBy("week_start")
    )
    weekly_usage = (
        usage.filter(~is_event(*excluded))
        .withColumn("weeks_since", weeks_between(prev_usage_week, "week_start"))
        .groupBy("week_start", "event_name")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("users"),
            F.count_if(F.col("weeks_since").isNull()).alias("first_time_users"),
            F.count_if(F.col("weeks_since") == 1).alias("repeat_users"),
        )
    )
    cumulative_window = Window.partitionBy("event_name").orderBy("week_start")
    return lookup(weekly_usage, weekly_active_users, ["week_start"]).select(
        *weekly_usage.columns,
        (F.col("users") / F.col("active_users")).alias("adoption_rate"),
        F.sum("first_time_users").over(cumulative_window).alias("cumulative_users"),
    )


def audience_sizes(snapshots: DataFrame) -> DataFrame:
    """Compute each audience's daily size and the number of users who joined or left.

    Snapshots contain only changed users, so sizes are running sums of membership changes. This avoids
    forward-filling each user across days with no changes.
    """
    empty_array = F.array().cast("array<bigint>")
    memberships = deduplicate_daily_snapshots(snapshots).select(
        "pseudo_user_id",
        "snapshot_date",
        F.coalesce(F.array_compact("audiences.id"), empty_array).alias("now"),
    )
    prev_audiences = F.coalesce(
        F.lag("now").over(
            Window.partitionBy("pseudo_user_id").orderBy("snapshot_date")
        ),
        empty_array,
    )
    membership_diffs = memberships.withColumn("before", prev_audiences).select(
        "snapshot_date",
        F.array_except("now", "before").alias("joined"),
        F.array_except("before", "now").alias("left"),
    )
    # Use explode_outer to keep dates with no membership changes, since they still extend the date spine.
    changes = checkpoint(
        membership_diffs.select(
            "*", F.explode_outer(F.concat("joined", "left")).alias("audience_id")
        )
        .groupBy("audience_id", "snapshot_date")
        .agg(
            F.count_if(F.array_contains("joined", F.col("audience_id"))).alias(
                "joined_users"
            ),
            F.count_if(F.array_contains("left", F.col("audience_id"))).alias(
                "left_users"
            ),
        )
    )
    date_spine = (
        changes.filter(F.col("audience_id").isNotNull())
        .groupBy("audience_id")
        .agg(F.min("snapshot_date").alias("first"))
        .withColumn("last", changes.agg(F.max("snapshot_date")).scalar())
        .select(
            "audience_id", explode_date_range("first", "last").alias("snapshot_date")
        )
    )
    member_count = F.sum(F.col("joined_users") - F.col("left_users")).over(
        Window.partitionBy("audience_id").orderBy("snapshot_date")
    )
    daily = date_spine.join(changes, ["audience_id", "snapshot_date"], "left").fillna(
        0, ["joined_users", "left_users"]
    )
    return daily.select(
        "audience_id",
        "snapshot_date",
        member_count.alias("members"),
        "joined_users",
        "left_users",
    )


def prediction_calibration(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Compare the export's seven-day purchase scores with observed purchase rates in ten equal-width buckets."""
    horizon_days = 7
    buyer_id = F.when(is_event("purchase"), F.col("user_pseudo_id")).alias(
        "pseudo_user_id"
    )
    event_dates = checkpoint(events.select(buyer_id, "event_date_dt").distinct())
    purchases = (
        event_dates.filter(F.col("pseudo_user_id").isNotNull())
        .groupBy("pseudo_user_id")
        .agg(F.collect_list("event_date_dt").alias("purchase_dates"))
    )
    score = F.col("predictions.purchase_score_7d")
    has_full_horizon = (
        F.date_add("snapshot_date", horizon_days)
        <= event_dates.agg(F.max("event_date_dt")).scalar()
    )
    scored_snapshots = deduplicate_daily_snapshots(snapshots).filter(
        score.between(0, 1) & has_full_horizon
    )
    has_purchase = F.exists(
        "purchase_dates",
        lambda day: F.datediff(day, "snapshot_date").between(1, horizon_days),
    )
    outcome = F.col("outcome")
    return (
        scored_snapshots.join(purchases, "pseudo_user_id", "left")
        .withColumn("outcome", F.when(has_purchase, 1).otherwise(0))
        .groupBy(F.least(F.floor(score * 10), F.lit(9)).cast("int").alias("bucket"))
        .agg(
            F.count("*").alias("snapshots"),
            total(outcome).alias("buyers"),
            F.avg(score).alias("mean_score"),
            F.avg(outcome).alias("purchase_rate"),
            F.avg(F.pow(score - outcome, 2)).alias("brier_score"),
        )
    )
