"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.files import Folder

# Maximum size of the broadcast side of a join.
BROADCAST_BYTES = 32 * 2**20

# Target compressed input size per scan or post-shuffle task. The export expands 10x or more when decompressed.
INPUT_BYTES_PER_PARTITION = 16 * 2**20
MAX_SHUFFLE_PARTITIONS = 100_000

# Bounds on the advisory partition size that adaptive query execution (AQE) uses for shuffles and skewed days.
# A task decompresses and sorts its whole partition, so larger inputs need more partitions, not larger ones.
MIN_PIECE_BYTES = 4 * 2**20
MAX_PIECE_BYTES = 2 * INPUT_BYTES_PER_PARTITION

REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
}

# Performance defaults. Values already set on the session take precedence.
TUNING_SETTINGS = {
    # A scan task sorts all of its input, and the default 128 MB split decompresses to gigabytes.
    "spark.sql.files.maxPartitionBytes": str(INPUT_BYTES_PER_PARTITION),
    # Lowered proportionally so that a task still reads up to 32 small files.
    "spark.sql.files.openCostInBytes": str(INPUT_BYTES_PER_PARTITION // 32),
    # Choose broadcast joins from runtime statistics only, never from size estimates.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_BYTES),
    # Split skewed join partitions at lower thresholds, even if that adds a downstream shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep all cores busy on small shuffles too, since a few rows can still be written to many date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Delete shuffle files from the executors after each write instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JIT compiler is slow to optimise long methods, so wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "3000",
    # Unlike the default INT96, this type has min/max statistics, which enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keys are hex digests. The default codec cannot compress them, while zstd halves their size.
    "spark.sql.parquet.compression.codec": "zstd",
}

# Settings that can only be applied at session startup. None is required for correctness.
STARTUP_SETTINGS = {
    "spark.app.name": "clickloom",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A daily run generates far more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column costs more than building the wide plans themselves.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_PROCESS_SCRATCH_NAME = f"clickloom-{uuid.uuid4().hex}"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that the jobs rely on to an existing session."""
    defaults = {
        name: value
        for name, value in TUNING_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (REQUIRED_SETTINGS | defaults).items():
        spark.conf.set(name, value)
    # One file listing task per date partition would take longer to schedule than to run.
    _increase_setting(
        spark, _LISTING_PARALLELISM_KEY, max(spark.sparkContext.defaultParallelism, 8)
    )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the shuffle partition count to the largest input so far, and size partitions to use all cores."""
    num_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if num_partitions > get_shuffle_partitions(spark):
        _increase_setting(spark, _INITIAL_PARTITIONS_KEY, num_partitions)
    bytes_per_core = input_bytes // spark.sparkContext.defaultParallelism
    _increase_setting(
        spark,
        _ADVISORY_PARTITION_SIZE_KEY,
        min(max(bytes_per_core, MIN_PIECE_BYTES), MAX_PIECE_BYTES),
    )


def _increase_setting(spark: SparkSession, name: str, value: int) -> None:
    """Set a numeric setting if unset, or increase it if this function set it. User overrides are preserved."""
    marker_key = f"clickloom.{name}"
    current = spark.conf.get(name, None)
    if current is None or (
        current == spark.conf.get(marker_key, None) and value > int(current)
    ):
        spark.conf.set(marker_key, value)
        spark.conf.set(name, value)


def start_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Return a configured session. Master, memory and the shared folder come from spark-submit or `options`."""
    return configure(
        SparkSession.builder.config(
            map=STARTUP_SETTINGS | dict(options or {})
        ).getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="clickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's scratch directory in the shared folder."""
    return f"{shared_folder(spark)}/{_PROCESS_SCRATCH_NAME}/{label}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders. DataFrames that still read from them become invalid."""
    Folder(spark, f"{shared_folder(spark)}/{_PROCESS_SCRATCH_NAME}").remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame to the shared folder so that it is computed once and survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Unlike `checkpoint`, this allows column pruning on wide rows."""
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize a DataFrame, read it back with `spark` and delete the files on exit. Use in long-running jobs."""
    path = scratch_folder(spark, "held")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        Folder(spark, path).remove()


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run a few independent Spark jobs concurrently and return their results in order."""
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
