"""Validate events against a tracking plan of required parameters, and write valid events to typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import alias_columns, quoted
from clickloom.functions.events import is_event
from clickloom.session import held, run_concurrently
from clickloom.sources.tables import Layout, Table
from clickloom.staging.pivots import PivotKey, normalize_pivot_keys, typed_value

EVENT_COLUMNS = ("event_id", "event_name", "event_date_dt")
CONTEXT_COLUMNS = ("event_timestamp_utc", "user_pseudo_id")
REASON_COLUMNS = ("missing_keys", "mistyped_keys")

_RESERVED_COLUMNS = {
    *EVENT_COLUMNS,
    *CONTEXT_COLUMNS,
    *REASON_COLUMNS,
    "is_quarantined",
    "event_params",
}


@dataclass(frozen=True)
class Requirement:
    """Required parameters for one event name, each given as a key of `default_type` or a (key, type) tuple."""

    default_type: str
    required: Sequence[tuple | str]

    @property
    def keys(self) -> dict[str, PivotKey]:
        return {
            key.key: key
            for key in normalize_pivot_keys(self.required, self.default_type)
        }


TrackingPlan = Mapping[str, Requirement]


def key_columns(plan: TrackingPlan) -> list[str]:
    """Return the plan's keys in order. Each key maps to one column, so its type must match across event names."""
    column_types: dict[str, str] = {}
    for name, key in (
        entry for requirement in plan.values() for entry in requirement.keys.items()
    ):
        column_type = {"auto": "string", "float": "double"}.get(key.type, key.type)
        if name in _RESERVED_COLUMNS:
            raise ValueError(
                f"the key {name} has the name of a column that every event gets"
            )
        if column_types.setdefault(name, column_type) != column_type:
            raise ValueError(
                f"the key {name} is planned both as {column_types[name]} and as {column_type}"
            )
    return list(column_types)


def validate(events: DataFrame, plan: TrackingPlan) -> DataFrame:
    """Return the events covered by the plan with a column per key, `REASON_COLUMNS` and `is_quarantined`.

    An unreadable key is reported as mistyped if it was sent with a value of another type, and as missing
    otherwise. Only quarantined events keep their raw parameters. Validation is per row and needs no shuffle.
    """

    def select_by_event(columns: Mapping[str, Column]) -> Column:
        return F.coalesce(
            *(F.when(is_event(name), column) for name, column in columns.items())
        )

    def extract_value(key: str) -> Column:
        return select_by_event(
            {
                name: typed_value(spec.keys[key])
                for name, spec in plan.items()
                if key in spec.keys
            }
        )

    def invalid_keys(has_value: bool) -> Column:
        def key_if_invalid(key: str) -> Column:
            return F.when(
                F.isnull(quoted(key))
                & (typed_value(PivotKey(key)).isNotNull() == has_value),
                key,
            )

        return select_by_event(
            {
                name: F.concat_ws(",", *map(key_if_invalid, spec.keys))
                for name, spec in plan.items()
            }
        )

    value_columns = alias_columns(
        {key: extract_value(key) for key in key_columns(plan)}
    )
    return (
        events.filter(is_event(*plan))
        .select(*EVENT_COLUMNS, *CONTEXT_COLUMNS, *value_columns, "event_params")
        .withColumns(
            {
                "missing_keys": invalid_keys(has_value=False),
                "mistyped_keys": invalid_keys(has_value=True),
            }
        )
        .withColumn("is_quarantined", F.concat(*REASON_COLUMNS) != "")
        .withColumn(
            "event_params", F.when(F.col("is_quarantined"), F.col("event_params"))
        )
    )


class PlanTables:
    """Tracking plan tables under `path`: one per event name for valid events, and `quarantine` for invalid ones."""

    def __init__(self, spark: SparkSession, path: str, plan: TrackingPlan):
        if not plan:
            raise ValueError("the tracking plan names no event")
        daily_layout = Layout(("event_id",), "event_date_dt")
        self.spark, self.plan = spark, plan
        self.typed = {
            name: Table(spark, f"{path}/events_{quote(name, safe='')}", daily_layout)
            for name in plan
        }
        self.quarantine = Table(
            spark,
            f"{path}/quarantine",
            Layout(cluster_by=("event_name", "event_date_dt")),
        )

    def replace(self, events: DataFrame) -> PlanTables:
        """Validate the staged events once and overwrite each table with the results."""
        with held(validate(events, self.plan), self.spark) as validated:
            is_invalid = F.col("is_quarantined")

            def write_typed(name: str) -> None:
                columns = (*EVENT_COLUMNS, *CONTEXT_COLUMNS, *self.plan[name].keys)
                self.typed[name].replace(
                    validated.filter(is_event(name) & ~is_invalid).select(
                        *map(quoted, columns)
                    )
                )

            write_quarantine = partial(
                self.quarantine.replace, validated.filter(is_invalid)
            )
            run_concurrently(
                self.spark,
                write_quarantine,
                *(partial(write_typed, name) for name in self.plan),
            )
        return self

    def report(self) -> DataFrame:
        """Return every stored event with its validation result and the values that could be extracted."""
        tables = (table.read() for table in (self.quarantine, *self.typed.values()))
        events = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tables
        )
        validation_defaults = {"is_quarantined": False} | dict.fromkeys(
            REASON_COLUMNS, ""
        )
        return events.select(
            *EVENT_COLUMNS,
            *(
                F.coalesce(name, F.lit(default)).alias(name)
                for name, default in validation_defaults.items()
            ),
            *map(quoted, key_columns(self.plan)),
        )
