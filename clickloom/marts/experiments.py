"""A/B test marts: post-exposure conversion and revenue for each arm, compared with the control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.core.orders import filter_order_events
from clickloom.functions.events import event_sort_key, has_user, is_event
from clickloom.functions.numbers import coalesce_zero, total
from clickloom.operators.joins import lookup
from clickloom.session import checkpoint
from clickloom.staging.events import best_copies
from clickloom.staging.pivots import PivotKey, typed_value

# Staged columns required from purchase events, in addition to the base columns.
PURCHASE_INPUTS = ("param_transaction_id", "ecommerce_purchase_revenue_in_usd")

_USER = "user_pseudo_id"
_TIME = "event_timestamp_utc"


def assign_arms(deliveries: DataFrame, param_key: str) -> DataFrame:
    """Return each exposed user's `test_arm` and `exposed_ts` from their first event with the parameter `param_key`.

    Takes the output of `stage_deliveries` and extracts the arm before deduplication to avoid shuffling `event_params`.
    """
    events = best_copies(
        deliveries.withColumn("test_arm", typed_value(PivotKey(param_key))).drop(
            "event_params"
        )
    )
    first_exposure = F.min_by(
        F.struct("test_arm", F.col(_TIME).alias("exposed_ts")), event_sort_key()
    )
    exposures = events.filter(has_user() & F.col("test_arm").isNotNull())
    return (
        exposures.groupBy(_USER)
        .agg(first_exposure.alias("first"))
        .select(_USER, "first.*")
    )


def user_outcomes(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each assigned user's `bought` flag and USD `revenue` from orders at or after their first exposure.

    As in the order fact table, an order is the latest purchase event per transaction, regardless of user.
    """
    assignments = checkpoint(assignments)
    latest_purchase = F.max_by(
        F.struct(_USER, _TIME, "ecommerce_purchase_revenue_in_usd"), event_sort_key()
    )
    orders = (
        filter_order_events(events)
        .filter(is_event("purchase"))
        .groupBy("transaction_id")
        .agg(latest_purchase.alias("latest"))
    )
    buyers = (
        lookup(
            orders.select("latest.*").filter(has_user()), assignments, [_USER], "inner"
        )
        .filter(F.col(_TIME) >= F.col("exposed_ts"))
        .groupBy(_USER)
        .agg(total("ecommerce_purchase_revenue_in_usd").alias("spent"))
    )
    return assignments.join(buyers, _USER, "left").select(
        _USER,
        "test_arm",
        F.col("spent").isNotNull().alias("bought"),
        coalesce_zero("spent").alias("revenue"),
    )


def compare_arms(outcomes: DataFrame, control: str) -> DataFrame:
    """Compute conversion rate and revenue per user by arm, with pooled z and Welch's t statistics (arm minus control).

    A statistic is null for the control arm, when the control is missing, when either arm has fewer
    than two users, or when the standard error is zero.
    """
    # Force zero variance for constant revenue: rounding error from merging partial variances would give a tiny standard error.
    variance = F.when(
        F.min("revenue") < F.max("revenue"), F.var_samp("revenue")
    ).otherwise(0.0)
    arm_metrics = checkpoint(
        outcomes.groupBy("test_arm").agg(
            F.count("*").alias("users"),
            F.count_if("bought").alias("buyers"),
            (F.count_if("bought") / F.count("*")).alias("conversion_rate"),
            F.avg("revenue").alias("revenue_per_user"),
            variance.alias("variance"),
        )
    )
    user_count = F.col("users")
    baseline = F.col("control")
    is_comparable = (
        (F.col("test_arm") != control) & (user_count > 1) & (baseline["users"] > 1)
    )

    def compute_statistic(mean_column: str, squared_standard_error: Column) -> Column:
        return F.when(
            is_comparable,
            F.try_divide(
                F.col(mean_column) - baseline[mean_column],
                F.sqrt(squared_standard_error),
            ),
        )

    pooled_rate = (F.col("buyers") + baseline["buyers"]) / (
        user_count + baseline["users"]
    )
    statistics = {
        "conversion_z": compute_statistic(
            "conversion_rate",
            pooled_rate * (1 - pooled_rate) * (1 / user_count + 1 / baseline["users"]),
        ),
        "revenue_t": compute_statistic(
            "revenue_per_user",
            F.col("variance") / user_count + baseline["variance"] / baseline["users"],
        ),
    }
    control_metrics = (
        arm_metrics.filter(F.col("test_arm") == control)
        .select(F.struct(*arm_metrics.columns))
        .scalar()
    )
    return (
        arm_metrics.withColumn("control", control_metrics)
        .withColumns(statistics)
        .drop("control", "variance")
    )
