"""Marketing marts: campaign and landing page performance, cohort value and RFM scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.channels import channel_grouping
from clickloom.functions.events import has_user
from clickloom.functions.numbers import round_amount, coalesce_zero
from clickloom.functions.text import normalize_label
from clickloom.functions.times import week_start, weeks_between
from clickloom.operators.joins import lookup
from clickloom.operators.ranks import rank_values
from clickloom.session import checkpoint


def with_channels(sessions: DataFrame) -> DataFrame:
    """Add normalized source, medium, campaign and term columns and the `channel_grouping` derived from them."""
    traffic_columns = {
        name: normalize_label(f"traffic_{name}")
        for name in ("source", "medium", "campaign", "term")
    }
    return sessions.withColumns(traffic_columns).withColumn(
        "channel_grouping", channel_grouping()
    )


def campaign_performance(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, engagement, conversions and revenue by channel, source, medium and campaign."""
    campaigns = checkpoint(
        with_channels(sessions)
        .groupBy("channel_grouping", "source", "medium", "campaign")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("user_pseudo_id").alias("users"),
            F.count_if(F.col("session_number") == 1).alias("first_sessions"),
            F.count_if("engaged_session_flag").alias("engaged_sessions"),
            *(
                F.sum(name).alias(name)
                for name in ("conversions", "transactions", "revenue")
            ),
        )
    )
    channel_totals = campaigns.groupBy("channel_grouping").agg(
        round_amount(F.sum("revenue")).alias("channel_revenue")
    )
    return lookup(campaigns, channel_totals, ["channel_grouping"]).select(
        *campaigns.columns,
        (F.col("engaged_sessions") / F.col("sessions")).alias("engagement_rate"),
        (F.col("revenue") / F.col("sessions")).alias("revenue_per_session"),
        F.try_divide("revenue", "channel_revenue").alias("revenue_share"),
    )


def landing_page_performance(sessions: DataFrame, pages: DataFrame) -> DataFrame:
    """Aggregate session bounces, conversions and revenue by landing page and channel."""
    bounce_count = F.count_if(~F.col("engaged_session_flag").eqNullSafe(True))
    landing_metrics = (
        with_channels(sessions.filter(F.col("landing_page_key").isNotNull()))
        .groupBy("landing_page_key", "channel_grouping")
        .agg(
            F.count("*").alias("sessions"),
            bounce_count.alias("bounces"),
            (bounce_count / F.count("*")).alias("bounce_rate"),
            F.count_if(F.col("conversions") > 0).alias("converting_sessions"),
            F.sum("revenue").alias("revenue"),
            F.avg("session_duration_sec").alias("avg_duration_sec"),
        )
    )
    page_columns = ("page_domain", "page_path", "page_title_latest")
    enriched_metrics = landing_metrics.join(
        pages.withColumnRenamed("page_key", "landing_page_key"),
        "landing_page_key",
        "left",
    )
    return enriched_metrics.select(
        *landing_metrics.columns[:2], *page_columns, *landing_metrics.columns[2:]
    )


def cohort_value(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute weekly cumulative revenue per user for cohorts defined by first-session week and channel."""
    cohort_keys = ["cohort_week", "channel_grouping"]
    users = checkpoint(
        with_channels(sessions)
        .groupBy("user_pseudo_id")
        .agg(
            week_start(F.min("session_start_date")).alias("cohort_week"),
            F.min_by(
                "channel_grouping", F.struct("session_start_ts", "ga_session_id")
            ).alias("channel_grouping"),
            F.max("session_start_date").alias("last_date"),
        )
    )
    week_spine = (
        users.groupBy(*cohort_keys)
        .agg(F.count("*").alias("cohort_users"))
        .withColumn("horizon", users.agg(F.max("last_date")).scalar())
        .withColumn(
            "week_number",
            F.explode(F.sequence(F.lit(0), weeks_between("cohort_week", "horizon"))),
        )
    )
    weekly_sales = (
        lookup(
            orders.select("user_pseudo_id", "order_date", "revenue"),
            users,
            ["user_pseudo_id"],
            "inner",
        )
        .groupBy(
            *cohort_keys,
            weeks_between("cohort_week", "order_date").alias("week_number"),
        )
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    cumulative_revenue = F.sum(coalesce_zero("revenue")).over(
        Window.partitionBy(*cohort_keys).orderBy("week_number")
    )
    return week_spine.join(weekly_sales, [*cohort_keys, "week_number"], "left").select(
        *cohort_keys,
        "week_number",
        "cohort_users",
        coalesce_zero("orders").alias("orders"),
        coalesce_zero("revenue").alias("revenue"),
        (cumulative_revenue / F.col("cohort_users")).alias(
            "cumulative_revenue_per_user"
        ),
    )


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Score each buyer by quintile on recency, frequency and monetary value; ties get the same score."""
    customers = checkpoint(
        orders.groupBy("user_pseudo_id").agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("frequency"),
            F.round(round_amount(F.sum("net_revenue")), 2).alias("monetary"),
        )
    )
    recency = F.datediff(
        customers.agg(F.max("last_order")).scalar(), "last_order"
    ).alias("recency_days")
    buyers = customers.filter(has_user()).select(
        "user_pseudo_id", recency, "frequency", "monetary"
    )

    # Higher is better for every measure, so scores are derived from the number of buyers with a lower value.
    measures = {
        "r_score": F.unix_date("last_order"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    measure_values = customers.filter(has_user()).unpivot(
        "user_pseudo_id",
        [value.cast("double").alias(name) for name, value in measures.items()],
        "measure",
        "value",
    )
    quintiles = rank_values(measure_values, ["measure"], "value").select(
        "measure",
        "value",
        F.expr("cast(1 + 5 * below div in_group as int)").alias("score"),
    )
    scores = (
        lookup(measure_values, quintiles, ["measure", "value"])
        .groupBy("user_pseudo_id")
        .agg(
            *(
                F.max(F.when(F.col("measure") == name, F.col("score"))).alias(name)
                for name in measures
            )
        )
    )
    return buyers.join(scores, "user_pseudo_id").withColumn(
        "rfm_cell", F.concat_ws("", *measures)
    )
