"""Read a landing folder as a stream and apply each micro-batch to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import MICROS_PER_WEEK, time_bucket
from clickloom.session import configure, held
from clickloom.sources import schemas
from clickloom.sources.export import with_wildcard_table_suffix
from clickloom.sources.tables import Layout, Table

_EVENT_TIME = "event_timestamp_utc"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Feed:
    """A stream of export files arriving in `landing`, with a `target` folder for a job's tables and checkpoints.

    With a trigger `interval` such as '5 minutes' a job keeps running; without one, it stops after
    processing all available files. Restarting with the same target resumes from the checkpoint.
    `state_partitions` defaults to the cluster's parallelism and cannot change after the first run.
    """

    spark: SparkSession
    landing: str
    target: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def table(self, name: str, layout: Layout) -> Table:
        return Table(self.spark, f"{self.target}/{name}", layout)

    def rows(self) -> DataFrame:
        """Read the export files as a stream, using a separate Spark session to isolate the state settings."""
        session = configure(self.spark.newSession())
        n_partitions = (
            self.state_partitions or self.spark.sparkContext.defaultParallelism
        )
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
        session.conf.set(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        reader = session.readStream.schema(schemas.EVENTS)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return with_wildcard_table_suffix(reader.parquet(self.landing), self.landing)

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each batch and its id. A restart may replay the last batch."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so it can be read repeatedly without rerunning stateful operators.
            with held(batch_df, self.spark) as materialized_df:
                process_batch(materialized_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.target}/_progress/{name}"
        )
        return writer.foreachBatch(on_batch).trigger(**trigger).start()


class DeduplicationStore:
    """A table of the distinct events a job has ingested, each with the id of the batch that first contained it.

    For streams over the full history, this replaces Spark's state store, which would have to retain
    every id indefinitely. It is plain Parquet partitioned by week, and a batch reads only its own time range.
    Rows with the same `key` are duplicates and must have the same event time.
    """

    def __init__(self, feed: Feed, name: str, key: Sequence[str] = ("event_id",)):
        self.key = list(key)
        self.table = feed.table(
            name, Layout(partition_by="week", cluster_by=(_EVENT_TIME,))
        )

    def admit(
        self, events: DataFrame, batch_id: int, time_range: tuple[int, int]
    ) -> DataFrame:
        """Record and return the events not seen in earlier batches. `events` must be distinct and within `time_range`."""
        if not is_batch_applied(self.table, batch_id):
            if self.table.exists():
                events = events.join(self.between(*time_range), self.key, "left_anti")
            new_records = events.withColumns(
                {
                    "batch": F.lit(batch_id).cast("long"),
                    "week": time_bucket(_EVENT_TIME, MICROS_PER_WEEK),
                }
            )
            self.table.append(new_records, batch=batch_id)
        return self.between(*time_range).filter(F.col("batch") == batch_id)

    def between(self, start_micros: int, end_micros: int) -> DataFrame:
        """Return the stored events in an inclusive time range, given in epoch microseconds."""
        weeks = [
            week
            for week in self.table.partitions()
            if start_micros // MICROS_PER_WEEK
            <= int(week)
            <= end_micros // MICROS_PER_WEEK
        ]
        start = F.timestamp_micros(F.lit(start_micros))
        end = F.timestamp_micros(F.lit(end_micros))
        return self.table.read(weeks).filter(F.col(_EVENT_TIME).between(start, end))


def get_time_range(df: DataFrame, default: int = 0) -> tuple[int, int]:
    """Return the minimum and maximum event time in epoch microseconds, or `default` for both if `df` is empty."""
    earliest, latest = df.agg(
        F.unix_micros(F.min(_EVENT_TIME)), F.unix_micros(F.max(_EVENT_TIME))
    ).first()
    return (default, default) if earliest is None else (earliest, latest)


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether a write labelled with `batch_id` has committed, so reapplying the batch would double-count it."""
    return table.labels().get("batch") == batch_id
