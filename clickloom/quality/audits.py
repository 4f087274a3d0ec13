"""Audits that profile the export and measure potential data loss in the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import alias_columns
from clickloom.functions.events import is_event
from clickloom.functions.numbers import round_amount, coalesce_zero, total
from clickloom.functions.params import VALUE_TYPES, slot
from clickloom.functions.times import parse_compact_date
from clickloom.operators.joins import lookup
from clickloom.operators.picking import first_per_key
from clickloom.session import checkpoint
from clickloom.sources import schemas
from clickloom.sources.export import shard_date
from clickloom.sources.tables import Layout
from clickloom.staging.events import (
    DELIVERY_ORDER,
    event_key,
    staged_columns,
    with_event_id,
)

# JSON serialization truncates timestamps to milliseconds by default.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}


def audit_foreign_keys(
    fact_df: DataFrame, parents: Mapping[str, tuple[str, DataFrame]]
) -> DataFrame:
    """Count null, matched and orphan fact rows for each foreign key.

    `parents` maps each foreign key column to its parent table's name and DataFrame.
    All keys are pre-aggregated in one scan of the fact table, so a hot key is joined only once.
    """
    key_counts_df = (
        fact_df.select(*parents)
        .unpivot([], list(parents), "column_name", "key")
        .groupBy("column_name", "key")
        .count()
    )
    parent_keys_df = reduce(
        DataFrame.unionByName,
        (
            parent_df.select(
                F.lit(column).alias("column_name"),
                F.col(column).alias("key"),
                F.lit(True).alias("known"),
            )
            for column, (_, parent_df) in parents.items()
        ),
    ).distinct()
    row_count = F.col("count")
    is_orphan = F.col("key").isNotNull() & F.col("known").isNull()
    relationships_df = fact_df.sparkSession.range(1).select(
        F.stack(
            F.lit(len(parents)),
            *(
                F.lit(text)
                for column, (name, _) in parents.items()
                for text in (column, name)
            ),
        )
    )
    return (
        relationships_df.toDF("column_name", "parent_table")
        .unionByName(
            key_counts_df.join(parent_keys_df, ["column_name", "key"], "left"),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            F.max("parent_table").alias("parent_table"),
            total(F.when(F.col("key").isNull(), row_count)).alias("null_rows"),
            total(F.when(F.col("known"), row_count)).alias("matched_rows"),
            total(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def drift(stored: DataFrame, rebuilt: DataFrame, layout: Layout) -> DataFrame:
    """Count an incremental table's missing, stale and surplus rows per day, relative to a full build.

    Rows are compared by a hash of their common columns, with doubles rounded to ignore floating-point error.
    """
    partition_column = layout.partition_by
    common_dtypes = [column for column in stored.dtypes if column in rebuilt.dtypes]
    normalized_row = F.struct(
        *(
            round_amount(name).alias(name) if dtype == "double" else name
            for name, dtype in common_dtypes
        )
    )
    fingerprint = F.struct(
        partition_column,
        F.md5(F.to_json(normalized_row, _JSON_OPTIONS)).alias("digest"),
    )
    joined_df = stored.select(*layout.key, fingerprint.alias("found")).join(
        rebuilt.select(*layout.key, fingerprint.alias("expected")),
        list(layout.key),
        "full",
    )
    actual = F.col("found")
    expected = F.col("expected")
    return joined_df.groupBy(
        F.coalesce(expected, actual)[partition_column].alias(partition_column)
    ).agg(
        F.count(expected).alias("expected_rows"),
        F.count_if(actual.isNull()).alias("missing_rows"),
        F.count_if(actual != expected).alias("stale_rows"),
        F.count_if(expected.isNull()).alias("surplus_rows"),
    )


def find_duplicate_events(accepted_df: DataFrame) -> DataFrame:
    """Return events delivered more than once, with their total and distinct copy counts.

    Payloads are compared by a hash of their JSON representation to avoid shuffling nested data.
    """
    metadata_columns = ("table_suffix", "event_server_timestamp_offset")
    payload_hash = F.md5(
        F.to_json(
            F.struct(
                *(name for name in schemas.EVENTS.names if name not in metadata_columns)
            )
        )
    )
    deliveries_df = with_event_id(
        accepted_df.select(*staged_columns(()), payload_hash.alias("payload"))
    )
    variants_df = deliveries_df.groupBy("event_id", "payload", *DELIVERY_ORDER).count()
    return (
        variants_df.groupBy("event_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("distinct_copies"),
            F.count_distinct("payload").alias("distinct_payloads"),
            parse_compact_date(F.min("table_suffix")).alias("first_shard"),
            parse_compact_date(F.max("table_suffix")).alias("last_shard"),
        )
        .filter(F.col("copies") > 1)
    )


def profile_arrival_delays(accepted_df: DataFrame) -> DataFrame:
    """Count events by days from event date to first delivery, and how many each lookback window would miss."""
    first_deliveries_df = first_per_key(
        accepted_df.select(staged_columns(())),
        event_key(),
        ["table_suffix", "event_date_dt"],
    )
    delays_df = first_deliveries_df.groupBy(
        F.datediff(shard_date(), "event_date_dt").alias("delay_days")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(is_event("purchase")).alias("purchases"),
        F.count_if(is_event("refund")).alias("refunds"),
    )
    # The aggregate has only one row per delay, so a single window partition is safe.
    delay_window = Window.partitionBy(F.col("delay_days").isNull()).orderBy(
        "delay_days"
    )
    cumulative_events = F.sum("events").over(delay_window)
    total_events = F.sum("events").over(
        delay_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return delays_df.withColumns(
        {
            "cumulative_share": cumulative_events / total_events,
            "missed_by_lookback": total_events - cumulative_events,
        }
    )


def profile_param_keys(events_df: DataFrame) -> DataFrame:
    """Profile the frequency and value types of event_params and user_properties keys per event name."""
    arrays_df = events_df.unpivot(
        ["event_name", "event_date_dt"],
        ["event_params", "user_properties"],
        "list_name",
        "entries",
    )
    # Counting only a key's first occurrence in each array gives the event count without a distinct.
    entries_df = arrays_df.withColumn("keys", F.col("entries.key")).select(
        "list_name",
        "event_name",
        "event_date_dt",
        "keys",
        F.posexplode_outer("entries").alias("position", "entry"),
    )
    is_first_occurrence = (
        F.array_position("keys", F.col("entry.key")) == F.col("position") + 1
    )
    values = {name: slot(F.col("entry.value"), name) for name in VALUE_TYPES}
    count_exprs = {
        "entries": F.count("*"),
        "events": F.count_if(is_first_occurrence),
        **{f"{name}_values": F.count(value) for name, value in values.items()},
        "empty_values": F.count_if(
            reduce(lambda a, b: a & b, (value.isNull() for value in values.values()))
        ),
    }
    key_stats_df = checkpoint(
        entries_df.groupBy(
            "list_name", "event_name", F.col("entry.key").alias("param_key")
        ).agg(
            *alias_columns(count_exprs),
            F.min("event_date_dt").alias("first_date"),
            F.max("event_date_dt").alias("last_date"),
            F.count_if(coalesce_zero("position") == 0).alias("lists_begun"),
        )
    )
    # Each array, even an empty one, counts once in lists_begun, so event totals need no second scan.
    event_totals_df = key_stats_df.groupBy("list_name", "event_name").agg(
        F.sum("lists_begun").alias("all_events")
    )
    return lookup(
        key_stats_df.filter(F.col("param_key").isNotNull()),
        event_totals_df,
        ["list_name", "event_name"],
    ).select(
        "list_name",
        "event_name",
        "param_key",
        *count_exprs,
        (F.col("events") / F.col("all_events")).alias("coverage"),
        "first_date",
        "last_date",
    )
