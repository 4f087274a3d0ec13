"""Backfill a streaming table by replaying a stored export through its streaming job."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.session import MAX_PIECE_BYTES, scratch_folder
from clickloom.sources.export import read_export
from clickloom.sources.files import Folder
from clickloom.streaming.runtime import Feed

BATCHES = 3

_COMPLETION_MARKER = "finished.json"

# The export columns that identify the user, event and time. Most streams read only these.
IDENTIFYING_COLUMNS = (
    "event_date",
    "event_timestamp",
    "event_name",
    "event_params",
    "event_bundle_sequence_id",
    "user_pseudo_id",
    "stream_id",
    "table_suffix",
)


def replay(
    spark: SparkSession,
    export_path: str,
    job: Callable[[Feed], StreamingQuery],
    target: str | None = None,
    columns: Sequence[str] = IDENTIFYING_COLUMNS,
) -> Feed:
    """Replay an export through `job` in several batches, writing its tables under `target` or a scratch folder.

    The export's `columns` are copied once to a landing folder next to the job's tables and checkpoints.
    Rerunning with the same target reuses those files and resumes from the checkpoint, so no rows are
    lost or duplicated. To follow an export that is still growing, give the job a `Feed` on the export itself.
    """
    target = target or scratch_folder(spark, "replay")
    landing_path, n_files = _write_landing_files(
        spark, export_path, columns, f"{target}/landing/{job.__name__}"
    )
    feed = Feed(spark, landing_path, target, math.ceil(n_files / BATCHES))
    job(feed).awaitTermination()
    return feed


def _write_landing_files(
    spark: SparkSession, export_path: str, columns: Sequence[str], path: str
) -> tuple[str, int]:
    """Write the landing files under `path` unless already complete, and return their folder and file count.

    A batch reads whole files, so the rows are split across several files, without a shuffle.
    Each attempt writes to its own folder, and only the one named in the completion marker is ever read.
    """
    landing_root = Folder(spark, path)
    export_df = read_export(spark, export_path)
    if not landing_root.has(_COMPLETION_MARKER):
        attempt_id = uuid.uuid4().hex
        target_file_count = max(
            2 * BATCHES, Folder(spark, export_path).total_bytes() // MAX_PIECE_BYTES
        )
        writer = export_df.select(*columns).write.option(
            "maxRecordsPerFile", math.ceil(export_df.count() / target_file_count)
        )
        writer.parquet(f"{path}/{attempt_id}")
        landing_root.create_json(
            _COMPLETION_MARKER,
            {
                "attempt": attempt_id,
                "files": len(Folder(spark, f"{path}/{attempt_id}").names()),
            },
        )
    marker = landing_root.read_json(_COMPLETION_MARKER)
    return f"{path}/{marker['attempt']}", marker["files"]
