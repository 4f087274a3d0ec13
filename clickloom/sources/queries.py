"""Entry points for scanning and ingesting the exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.params import array_size_or_zero
from clickloom.session import scratch_folder
from clickloom.settings import DEFAULTS
from clickloom.sources import archive
from clickloom.sources.export import (
    Sources,
    filter_daily_shards,
    is_sharded,
    read_export,
    shard_date,
    write_shards,
)
from clickloom.staging.events import event_day, session_id


def export_shard_scan(
    spark: SparkSession, source: str, start_date: date = DEFAULTS.start_date
) -> DataFrame:
    """Report the size, late rows and time range of each daily shard from `start_date` on. Other shards are pruned.

    If the export is not yet partitioned by shard, a partitioned copy is written to a scratch folder first.
    """
    sources = Sources(spark, source)
    shard_folder = sources.path("raw_events")
    if not is_sharded(spark, shard_folder):
        shard_folder = scratch_folder(spark, "shards")
        write_shards(sources.raw_events, shard_folder)
    events = filter_daily_shards(read_export(spark, shard_folder), start_date)
    return events.groupBy(shard_date().alias("shard_date")).agg(
        F.count("*").alias("row_count"),
        F.count_if(event_day().isNull()).alias("bad_date_rows"),
        F.count_if(event_day() < shard_date()).alias("late_rows"),
        F.sum(array_size_or_zero("event_params.key")).alias("param_entries"),
        F.sum(array_size_or_zero("items.item_id")).alias("item_entries"),
        F.timestamp_micros(F.min("event_timestamp")).alias("first_event_ts"),
        F.timestamp_micros(F.max("event_timestamp")).alias("last_event_ts"),
    )


def export_json_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest archived JSON shards, quarantine bad records and report the status of each line."""
    archive_table, quarantine = archive.archive_tables(spark, target)
    archive.ingest_lines(Sources(spark, source).export_lines, archive_table, quarantine)
    loaded = archive_table.read().select(
        "line_id",
        F.lit("ok").alias("status"),
        "table_suffix",
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        session_id().alias("ga_session_id"),
        F.col("device.category").alias("device_category"),
        array_size_or_zero("event_params").alias("param_count"),
        array_size_or_zero("items").alias("item_count"),
    )
    return loaded.unionByName(
        quarantine.read().select("line_id", "status", "table_suffix"),
        allowMissingColumns=True,
    )
