"""Ingestion of shards archived as newline-delimited JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from clickloom.functions.text import null_if_empty
from clickloom.functions.times import parse_compact_date
from clickloom.session import materialize, run_concurrently
from clickloom.sources import schemas
from clickloom.sources.tables import Layout, Table, output_table

LAYOUT = Layout(key=("table_suffix", "line_id"), partition_by="table_suffix")

_FIELDS = [field for field in schemas.EVENTS if field.name != "table_suffix"]

# Read event_date as a variant to preserve its JSON type. A string field would also accept a number as a date.
_LINE_SCHEMA = StructType(
    [
        StructField(field.name, VariantType()) if field.name == "event_date" else field
        for field in _FIELDS
    ]
).add("_unreadable", StringType())

_STRICT_JSON = {
    "columnNameOfCorruptRecord": "_unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from the compressed or uncompressed `events_yyyyMMdd/*` files under a folder.

    The line_id is a hash of the file name and line text, so it is stable across loads.
    """
    file_name = F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0)
    return spark.read.text(f"{folder}/events_*").select(
        F.xxhash64(file_name, "value").alias("line_id"),
        file_name.alias("file_name"),
        F.col("value").alias("line"),
    )


def archive_tables(spark: SparkSession, target: str | None) -> tuple[Table, Table]:
    """Return the tables for archived events and quarantined lines."""
    return tuple(
        output_table(spark, target, name, LAYOUT)
        for name in ("archived_events", "quarantined_lines")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON line into a status and, if the status is 'ok', the export columns.

    A line is 'malformed' if it is not a JSON object, and 'invalid' if it does not match the declared
    schema or lacks a parseable event_date, event_timestamp or event_name. Only failing lines are
    parsed a second time to distinguish the two cases.
    """
    parsed = lines.withColumn("event", F.from_json("line", _LINE_SCHEMA, _STRICT_JSON))
    raw_date = F.col("event.event_date")
    event_date = F.when(
        F.schema_of_variant(raw_date) == "STRING", raw_date.try_cast("string")
    )
    is_valid = (
        F.col("event._unreadable").isNull()
        & F.col("event.event_name").isNotNull()
        & F.col("event.event_timestamp").isNotNull()
        & parse_compact_date(event_date).isNotNull()
    )
    is_object = F.schema_of_variant(F.try_parse_json("line")).startswith("OBJECT")
    validated = parsed.withColumn(
        "status",
        F.when(is_valid, "ok").when(is_object, "invalid").otherwise("malformed"),
    )
    values = {field.name: F.col(f"event.{field.name}") for field in _FIELDS} | {
        "event_date": event_date
    }
    return validated.select(
        "line_id",
        "file_name",
        "status",
        F.when(F.col("status") != "ok", F.col("line")).alias("line"),
        *(
            F.when(F.col("status") == "ok", value).alias(name)
            for name, value in values.items()
        ),
        null_if_empty(F.regexp_extract("file_name", "^events_([0-9]{8})", 1)).alias(
            "table_suffix"
        ),
    )


def ingest_lines(lines: DataFrame, archive: Table, quarantine: Table) -> None:
    """Write valid lines to `archive` as export rows, and rejected lines to `quarantine` with their raw text.

    Both tables are merged on line_id, so reloading the same files is idempotent.
    """
    parsed = materialize(parse_lines(lines), "parsed-lines")
    is_valid = F.col("status") == "ok"
    valid_rows = parsed.filter(is_valid).select(*schemas.EVENTS.names, "line_id")
    rejected_rows = parsed.filter(~is_valid).select(
        "line_id", "file_name", "status", "line", "table_suffix"
    )
    run_concurrently(
        lines.sparkSession,
        lambda: archive.merge(valid_rows),
        lambda: quarantine.merge(rejected_rows),
    )
