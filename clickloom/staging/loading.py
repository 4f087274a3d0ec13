"""Load staged events directly from a source folder, for jobs that run without a persisted warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.events import is_event
from clickloom.session import materialize
from clickloom.sources.export import Sources
from clickloom.staging.events import (
    stage_deliveries,
    deduplicate_by_position,
    stage_deliveries_with_positions,
    stage_events,
    stage_versions,
)


def _load_export(spark: SparkSession, source: str, only: tuple[str, ...]) -> DataFrame:
    export_df = Sources(spark, source).raw_events
    return export_df.filter(is_event(*only)) if only else export_df


def load_staged(
    spark: SparkSession, source: str, *columns: str, only: tuple[str, ...] = ()
) -> DataFrame:
    """Load staged events with the base columns and `columns`, for a single consumer. `only` filters by event name."""
    return stage_events(_load_export(spark, source, only), columns=columns)


def load_staged_by_position(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    """Like `load_staged`, but scan the export twice to avoid sorting or shuffling many or large `columns`."""
    return deduplicate_by_position(
        stage_deliveries_with_positions(
            Sources(spark, source).raw_events, columns=columns
        )
    )


def materialize_staged(
    spark: SparkSession, source: str, *columns: str, only: tuple[str, ...] = ()
) -> DataFrame:
    """Materialize `load_staged` so the export is parsed and deduplicated only once for multiple consumers."""
    return materialize(load_staged(spark, source, *columns, only=only), "staged")


def materialize_staged_snapshots(
    spark: SparkSession,
    source: str,
    dates: Sequence[date],
    *columns: str,
    only: tuple[str, ...] = (),
) -> dict[date, DataFrame]:
    """Like `materialize_staged`, but return a snapshot per date, in order, using only shards through that date."""
    dates = sorted(set(dates))
    deliveries_df = stage_deliveries(
        _load_export(spark, source, only), through=dates[-1], columns=columns
    )
    versions = materialize(stage_versions(deliveries_df, dates), "staged")

    def get_snapshot(day: date) -> DataFrame:
        is_replaced = (F.col("replaced_on") <= F.lit(day)).eqNullSafe(True)
        return versions.filter((F.col("staged_on") <= F.lit(day)) & ~is_replaced).drop(
            "staged_on", "replaced_on"
        )

    return {day: get_snapshot(day) for day in dates}
