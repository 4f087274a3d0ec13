"""User behavior marts: funnels, site search, sessionization, event rates and identity resolution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import (
    CONVERSION_EVENTS,
    PLACEHOLDER_USER_IDS,
    SESSION_KEY_COLUMNS,
    event_sort_key,
    has_user,
    has_session,
    is_event,
)
from clickloom.functions.params import param_slot, param_text
from clickloom.functions.text import normalize_label
from clickloom.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    to_micros,
    micros_between,
    add_micros,
    time_bucket,
)
from clickloom.operators.graphs import connected_components
from clickloom.operators.joins import asof_join, lookup
from clickloom.operators.ranks import exact_median
from clickloom.operators.sequences import (
    PreviousNonNull,
    RunningSum,
    scan,
    time_segment,
)
from clickloom.operators.sessions import assign_session_numbers, aggregate_sessions
from clickloom.session import checkpoint

PURCHASE_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
INACTIVITY = timedelta(minutes=30)

# Users with at least this many page views and no engagement or conversions are flagged as likely crawlers.
SUSPECT_PAGEVIEWS = 50

_USER = "user_pseudo_id"
_TIME = "event_timestamp_utc"


def funnel(events: DataFrame, steps: Sequence[str] = PURCHASE_STEPS) -> DataFrame:
    """Compute session counts, conversion rate and average time since entry per funnel step and device category.

    Steps must occur in order. Each step joins its events to the sessions that reached the previous step.
    """
    session_events = events.filter(has_session())
    sessions = checkpoint(
        session_events.groupBy(*SESSION_KEY_COLUMNS).agg(
            normalize_label(F.min_by("device_category", event_sort_key())).alias(
                "device_category"
            ),
            F.min(F.when(is_event(steps[0]), F.col(_TIME))).alias("entered"),
        )
    )
    sessions_by_step = [
        sessions.filter(F.col("entered").isNotNull()).withColumn("at", F.col("entered"))
    ]
    for event_name in steps[1:]:
        step_events = lookup(
            session_events.filter(is_event(event_name)).select(
                *SESSION_KEY_COLUMNS, _TIME
            ),
            sessions_by_step[-1],
            SESSION_KEY_COLUMNS,
            "inner",
        )
        step_sessions = (
            step_events.filter(F.col(_TIME) >= F.col("at"))
            .groupBy(sessions.columns)
            .agg(F.min(_TIME).alias("at"))
        )
        sessions_by_step.append(checkpoint(step_sessions))

    # Step 0 contains all sessions and provides the denominator for step 1's conversion rate.
    step_dfs = [
        sessions.withColumn("at", F.lit(None).cast("timestamp")),
        *sessions_by_step,
    ]
    step_metrics = (
        reduce(
            DataFrame.unionByName,
            (df.withColumn("step", F.lit(step)) for step, df in enumerate(step_dfs)),
        )
        .groupBy("device_category", "step")
        .agg(
            F.count("*").alias("sessions"),
            F.avg(micros_between("entered", "at") / MICROS_PER_SECOND).alias(
                "avg_seconds_from_view"
            ),
        )
    )
    step_spine = (
        sessions.select("device_category")
        .distinct()
        .select("*", F.posexplode(F.lit(["", *steps])))
    )
    previous_step_count = F.lag("sessions").over(
        Window.partitionBy("device_category").orderBy("step")
    )
    return (
        step_spine.toDF("device_category", "step", "step_name")
        .join(step_metrics, ["device_category", "step"], "left")
        .fillna(0, ["sessions"])
        .withColumn("step_rate", F.try_divide("sessions", previous_step_count))
        .filter(F.col("step") > 0)
        .select(
            "device_category",
            "step",
            "step_name",
            "sessions",
            "step_rate",
            "avg_seconds_from_view",
        )
    )


def search_terms(
    events: DataFrame, patience: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count searches, zero-result searches and searches followed by a product view for each search term.

    `patience` is the maximum time between a search and a product view in the same session.
    """
    term = F.regexp_replace(normalize_label(param_text("search_term")), " +", " ")
    searches = (
        events.filter(is_event("view_search_results"))
        .select(
            *SESSION_KEY_COLUMNS,
            _TIME,
            term.alias("term"),
            param_slot("search_results", "int").alias("results"),
        )
        .filter(F.col("term") != "")
    )
    product_views = events.filter(is_event("view_item")).select(
        *SESSION_KEY_COLUMNS, F.col(_TIME).alias("viewed_at")
    )
    followed_count = F.count_if(
        micros_between(_TIME, "viewed_at") <= to_micros(patience)
    )
    return (
        asof_join(
            searches,
            product_views,
            SESSION_KEY_COLUMNS,
            _TIME,
            "viewed_at",
            forward=True,
            strict=True,
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct(_USER).alias("users"),
            F.count_if(F.col("results") == 0).alias("zero_result_searches"),
            followed_count.alias("followed_searches"),
            (followed_count / F.count("*")).alias("follow_rate"),
        )
    )


def sessionize_events(
    events: DataFrame, inactivity_timeout: timedelta = INACTIVITY
) -> DataFrame:
    """Sessionize events on gaps longer than `inactivity_timeout` and count the exported session IDs per session."""
    timeout_micros = to_micros(inactivity_timeout)
    count_columns = ("events", "pageviews", "untagged_events")
    spans = checkpoint(
        events.filter(has_user())
        .groupBy(*SESSION_KEY_COLUMNS, time_bucket(_TIME, timeout_micros).alias("slot"))
        .agg(
            F.min(_TIME).alias("start_ts"),
            F.max(_TIME).alias("end_ts"),
            F.count("*").alias("events"),
            F.count_if(is_event("page_view")).alias("pageviews"),
            F.count_if(F.col("ga_session_id").isNull()).alias("untagged_events"),
        )
    )
    session_buckets = assign_session_numbers(
        spans, _USER, timeout_micros, count_columns
    )
    exported_session_counts = (
        lookup(
            spans.select(*SESSION_KEY_COLUMNS, "slot"),
            session_buckets.select(_USER, "slot", "session_index"),
            [_USER, "slot"],
        )
        .groupBy(_USER, "session_index")
        .agg(F.count_distinct("ga_session_id").alias("exported_sessions"))
    )
    return aggregate_sessions(session_buckets, _USER, count_columns).join(
        exported_session_counts, [_USER, "session_index"]
    )


def activity_bursts(events: DataFrame) -> DataFrame:
    """Compute each user's peak 60-second event count and median gap between events, and flag likely crawlers."""
    is_human = is_event(*CONVERSION_EVENTS) | (F.col("engagement_time_msec") > 0)
    events = checkpoint(
        events.filter(has_user()).select(
            _USER,
            _TIME,
            "event_date_dt",
            is_event("page_view").alias("is_view"),
            is_human.alias("is_human"),
        )
    )
    user_metrics = events.groupBy(_USER).agg(
        F.count("*").alias("events"),
        F.count_if("is_view").alias("pageviews"),
        F.size(F.collect_set("event_date_dt")).cast("long").alias("active_days"),
        F.count_if("is_human").alias("human_events"),
    )

    # Emit +1 at each event and -1 a minute later, so the running sum is a sliding 60-second event count.
    delta = F.col("change")
    timeline = events.select(
        _USER, _TIME, F.explode(F.lit([1, -1])).alias("change")
    ).select(
        _USER,
        delta,
        F.when(delta > 0, F.col(_TIME))
        .otherwise(add_micros(_TIME, MICROS_PER_MINUTE))
        .alias("at"),
    )
    rolling_counts = scan(
        timeline,
        by=[_USER],
        segment=time_segment("at"),
        order=["at", "change"],
        recent=RunningSum(delta),
        before=PreviousNonNull(F.when(delta > 0, F.col("at")), rising=True),
    )
    event_metrics = checkpoint(
        rolling_counts.filter(delta > 0).select(
            _USER, "recent", micros_between("before", "at").alias("gap")
        )
    )
    peak_counts = event_metrics.groupBy(_USER).agg(
        F.max("recent").alias("peak_events_60s")
    )
    return (
        user_metrics.join(peak_counts, _USER)
        .join(exact_median(event_metrics, [_USER], "gap", "median_gap"), _USER, "left")
        .select(
            _USER,
            "events",
            "pageviews",
            "active_days",
            "peak_events_60s",
            (F.col("median_gap") / MICROS_PER_SECOND).alias("median_gap_sec"),
            (
                (F.col("pageviews") >= SUSPECT_PAGEVIEWS) & (F.col("human_events") == 0)
            ).alias("is_suspect"),
        )
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Assign one person ID to browsers and app installs that are transitively linked by shared accounts.

    Each account is first mapped to its minimum device ID. This avoids collisions between account and
    device IDs, and reduces the graph to devices that share an account.
    """
    account = F.when(
        ~F.col("user_id").isin(*PLACEHOLDER_USER_IDS), F.col("user_id")
    ).alias("account")
    device_accounts = checkpoint(
        events.filter(has_user())
        .groupBy(_USER, account)
        .agg(F.min(_TIME).alias("first_seen"))
    )
    logins = device_accounts.filter(F.col("account").isNotNull())
    account_anchors = logins.groupBy("account").agg(F.min(_USER).alias("anchor"))
    edges = (
        lookup(logins, account_anchors, ["account"])
        .select(_USER, "anchor")
        .toDF("source", "target")
    )
    components = connected_components(edges).toDF(_USER, "component")

    account_counts = account_anchors.groupBy(F.col("anchor").alias(_USER)).agg(
        F.count("*").alias("accounts")
    )
    devices = checkpoint(
        device_accounts.groupBy(_USER)
        .agg(F.min("first_seen").alias("first_seen"))
        .join(account_counts, _USER, "left")
        .join(components, _USER, "left")
        .withColumn("person_id", F.coalesce("component", _USER))
    )
    persons = devices.groupBy("person_id").agg(
        F.count("*").alias("devices"),
        F.sum(F.coalesce("accounts", F.lit(0))).alias("accounts"),
        F.min("first_seen").alias("person_first_seen_ts"),
    )
    return lookup(devices.select(_USER, "person_id"), persons, ["person_id"])
