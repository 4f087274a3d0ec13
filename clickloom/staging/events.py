"""Staged events: one typed row per event, accounting for duplicate and late-arriving deliveries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.keys import surrogate_key
from clickloom.functions.params import param_integer, param_slot, param_text
from clickloom.functions.times import parse_compact_date
from clickloom.operators.joins import can_broadcast
from clickloom.operators.picking import first_per_key
from clickloom.session import checkpoint, run_concurrently
from clickloom.settings import DEFAULTS
from clickloom.sources import places, schemas
from clickloom.sources.export import filter_daily_shards, shard_date
from clickloom.sources.tables import Layout

LAYOUT = Layout(
    key=("event_id",),
    partition_by="event_date_dt",
    cluster_by=("event_name", "user_pseudo_id", "ga_session_id"),
    fixed_time="event_timestamp_utc",
)


def session_id() -> Column:
    return param_slot("ga_session_id", "int")


def event_day() -> Column:
    return parse_compact_date("event_date")


def _flatten_struct(struct: str, prefix: str) -> dict[str, str]:
    names = schemas.EVENTS[struct].dataType.names
    return {
        f"{prefix}_{name}": f"{struct}.{name}" for name in names if name != "web_info"
    }


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


NESTED_COLUMNS = (
    "privacy_info",
    "user_ltv",
    "user_properties",
    "event_params",
    "items",
)

# Maps each staged column except event_id to a SQL expression over the export row, or to a function
# returning a Column. All parameters the star schema needs are extracted here, so dimensions and
# facts never read the key/value arrays, which account for most of an event's size.
COLUMNS: dict[str, str | Callable[[], Column]] = {
    "event_date_dt": event_day,
    "event_timestamp_utc": "timestamp_micros(event_timestamp)",
    "event_previous_timestamp_utc": "timestamp_micros(event_previous_timestamp)",
    "event_server_timestamp_offset_us": "event_server_timestamp_offset",
    "event_server_timestamp_utc": "timestamp_micros(try_add(event_timestamp, event_server_timestamp_offset))",
    "user_first_touch_timestamp_utc": "timestamp_micros(user_first_touch_timestamp)",
    **_passthrough_columns(
        "event_name",
        "event_value_in_usd",
        "event_bundle_sequence_id",
        "user_id",
        "user_pseudo_id",
    ),
    "ga_session_id": session_id,
    "ga_session_number": partial(param_slot, "ga_session_number", "int"),
    "engagement_time_msec": partial(param_integer, "engagement_time_msec"),
    "param_transaction_id": partial(param_slot, "transaction_id", "string"),
    "param_currency_code": partial(param_slot, "currency", "string"),
    **{
        f"param_{key}": partial(param_text, key)
        for key in ("currency", "coupon", "affiliation", "shipping_tier")
    },
    **{
        f"traffic_{key}": partial(param_text, key)
        for key in ("campaign", "content", "term")
    },
    **{
        key: partial(param_text, key)
        for key in ("page_host", "page_path", "page_title", "page_location")
    },
    "page_referrer": partial(param_text, "page_referrer"),
    "content_group": partial(param_text, "content_group1"),
    **_flatten_struct("device", "device"),
    "device_web_browser": "device.web_info.browser",
    "device_web_browser_version": "device.web_info.browser_version",
    **_flatten_struct("event_dimensions", "event_dimensions"),
    **_flatten_struct("geo", "geo"),
    **_flatten_struct("app_info", "app"),
    **_flatten_struct("traffic_source", "traffic_source"),
    **_flatten_struct("ecommerce", "ecommerce"),
    **_passthrough_columns("stream_id", "platform", "table_suffix", *NESTED_COLUMNS),
}

# The export has no event ID. Rows that match on these columns and the session ID are duplicates.
IDENTITY_COLUMNS = (
    "event_timestamp_utc",
    "event_name",
    "user_pseudo_id",
    "event_bundle_sequence_id",
    "stream_id",
)

# Deduplication keeps the first row when sorted by these columns, descending with nulls last.
DELIVERY_ORDER = ("table_suffix", "event_server_timestamp_offset_us")

# Included in every projection of staged columns, after event_id.
BASE_COLUMNS = ("event_date_dt", *IDENTITY_COLUMNS, "ga_session_id", *DELIVERY_ORDER)


def _session_id_or_default() -> Column:
    return F.coalesce("ga_session_id", F.lit(-1))


def event_key() -> list[Column | str]:
    """Return the event deduplication key in terms of staged columns."""
    return [*IDENTITY_COLUMNS, _session_id_or_default()]


def with_event_id(rows: DataFrame) -> DataFrame:
    """Prepend event_id, a surrogate key shared by all duplicates of an event. Requires the base columns."""
    micros = F.unix_micros("event_timestamp_utc")
    parts = (
        "user_pseudo_id",
        "event_name",
        micros,
        "event_bundle_sequence_id",
        "stream_id",
        _session_id_or_default(),
    )
    return rows.select(surrogate_key(*parts).alias("event_id"), "*")


def filter_accepted_rows(
    export_df: DataFrame,
    since: date | None = DEFAULTS.start_date,
    through: date | None = None,
) -> DataFrame:
    """Keep rows that come from daily shards in the date range and have a parseable event_date."""
    return filter_daily_shards(export_df, since, through).filter(
        event_day().isNotNull()
    )


def staged_columns(names: Iterable[str] | None = None) -> list[Column]:
    """Return expressions over the export for the base columns plus `names`, or all staged columns by default."""
    requested = set(COLUMNS if names is None else (*BASE_COLUMNS, *names))
    if unknown := requested - COLUMNS.keys():
        raise ValueError(f"not staged columns: {sorted(unknown)}")
    return [_staged_column(name) for name in COLUMNS if name in requested]


@cache
def _staged_column(name: str) -> Column:
    source = COLUMNS[name]
    return (
        F.expr(f"{source} AS {name}")
        if isinstance(source, str)
        else source().alias(name)
    )


def tie_breaker(export_df: DataFrame) -> Column:
    """Return a tie-breaker for equally ranked duplicates that is deterministic across reads of the same files.

    The first row in a file gets the highest value. Only file metadata is used, so column pruning
    is unaffected. Falls back to hashing all columns if the DataFrame has no file metadata.
    """
    try:
        metadata = export_df.metadataColumn("_metadata")
        priority = F.hash(metadata["file_name"]) - F.shiftleft(
            metadata["row_index"], 32
        )
    except AnalysisException:
        priority = F.xxhash64(*export_df.columns)
    return priority.alias("tie_breaker")


def stage_deliveries(
    export_df: DataFrame,
    since: date | None = DEFAULTS.start_date,
    through: date | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Select the staged columns and `tie_breaker` for every accepted row, without deduplicating."""
    return filter_accepted_rows(export_df, since, through).select(
        *staged_columns(columns), tie_breaker(export_df)
    )


def best_copies(rows: DataFrame, then_by: Sequence[Column] = ()) -> DataFrame:
    """Deduplicate `stage_deliveries` output, keeping each event's last upload from its latest shard.

    Rows are grouped by the natural key rather than event_id. This lets filters on user, name or time
    push down to the scan. The ID is never shuffled, and is computed only if it is used.
    """
    order = [*map(F.desc_nulls_last, DELIVERY_ORDER), *then_by, F.desc("tie_breaker")]
    return with_event_id(first_per_key(rows, event_key(), order).drop("tie_breaker"))


def stage_events(
    export_df: DataFrame,
    since: date | None = DEFAULTS.start_date,
    through: date | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Stage and deduplicate the shards in the inclusive range, optionally keeping only base columns and `columns`."""
    return best_copies(stage_deliveries(export_df, since, through, columns))


def stage_deliveries_with_positions(
    export_df: DataFrame,
    since: date | None = DEFAULTS.start_date,
    through: date | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Like `stage_deliveries`, but add row position columns if the export is a plain file scan."""
    projection = [
        *staged_columns(columns),
        tie_breaker(export_df),
        *places.place_columns(export_df),
    ]
    return filter_accepted_rows(export_df, since, through).select(projection)


def _select_by_position(rows: DataFrame, positions_df: DataFrame) -> DataFrame:
    return places.filter_by_position(
        rows.drop("tie_breaker"), F.broadcast(positions_df), "left_semi"
    )


def deduplicate_by_position(rows: DataFrame) -> DataFrame:
    """Deduplicate `stage_deliveries_with_positions` output by filtering to the positions `best_copies` keeps.

    Positions are computed eagerly by sorting only key columns, so no task buffers full rows. Falls back
    to sorting and shuffling full rows if positions are unavailable or too large to broadcast.
    """
    if places.FILE in rows.columns:
        positions_df = places.build_position_blocks(best_copies(rows))
        if can_broadcast(places.estimate_block_bytes(positions_df)):
            return with_event_id(
                _select_by_position(rows, positions_df).drop(*places.POSITION_COLUMNS)
            )
    return best_copies(rows.drop(*places.POSITION_COLUMNS))


def deduplicate_for_write(
    rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame] = best_copies
) -> DataFrame:
    """Apply `deduplicate` to `stage_deliveries_with_positions` output and co-locate rows by day for writing.

    Deduplication runs eagerly and shuffles only the columns it reads. Full rows are shuffled only if
    they are not co-located with the rest of their day, such as late-arriving events. Falls back to a
    full shuffle if positions are unavailable or too large to broadcast.
    """
    date_col = LAYOUT.partition_by
    if places.FILE in rows.columns:
        positions_df, long_runs = run_concurrently(
            rows.sparkSession,
            lambda: places.build_position_blocks(deduplicate(rows)),
            lambda: places.find_long_runs(rows, date_col),
        )
        if can_broadcast(places.estimate_block_bytes(positions_df)):
            return with_event_id(
                places.repartition_for_write(
                    _select_by_position(rows, positions_df), long_runs, date_col
                )
            )
    return deduplicate(rows.drop(*places.POSITION_COLUMNS)).hint("rebalance", date_col)


def stage_events_from_day(
    export_df: DataFrame,
    first_day: date,
    since: date | None = DEFAULTS.start_date,
    through: date | None = None,
) -> DataFrame:
    """Return the rows of `stage_events` dated on or after `first_day`.

    Deduplication never prefers an earlier shard, so staging can start at the first shard with a row
    in this date range. Finding that shard reads only two narrow columns.
    """
    recent_df = filter_accepted_rows(export_df, since, through).filter(
        F.col("event_date") >= f"{first_day:%Y%m%d}"
    )
    first_shard = recent_df.agg(F.min(shard_date())).first()[0] or date.max
    return stage_events(export_df, first_shard, through).filter(
        F.col("event_date_dt") >= F.lit(first_day)
    )


def stage_versions(rows: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build event versions as of each of the ascending `dates`, in one pass over `stage_deliveries` output.

    Each version is valid from `staged_on` until a later delivery supersedes it on `replaced_on`,
    which is null for the current version.
    """
    staged_on = F.coalesce(
        *(F.when(F.col("table_suffix") <= f"{day:%Y%m%d}", F.lit(day)) for day in dates)
    )
    rows = rows.withColumn("staged_on", staged_on)
    payload = F.struct(
        *(
            name
            for name in rows.columns
            if name not in (*IDENTITY_COLUMNS, "tie_breaker")
        )
    )
    priority = F.struct(*DELIVERY_ORDER, "tie_breaker")
    latest_per_date = [
        F.max_by(payload, F.when(F.col("staged_on") == F.lit(day), priority))
        for day in dates
    ]
    events = rows.groupBy(*event_key()).agg(
        F.array_compact(F.array(*latest_per_date)).alias("versions")
    )
    versions = events.select(
        *IDENTITY_COLUMNS,
        F.col("versions.staged_on").alias("dates"),
        F.posexplode("versions"),
    )
    return with_event_id(
        versions.select(
            *IDENTITY_COLUMNS,
            "col.*",
            F.get("dates", F.col("pos") + 1).alias("replaced_on"),
        )
    )


def improving_copies(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate deliveries, keeping only events that are new or strictly outrank their row in `stored`.

    Only the base columns of stored rows are compared, within the shuffle that deduplication already needs.
    """
    min_timestamp = rows.agg(F.min("event_timestamp_utc")).scalar()
    existing_df = stored.filter(F.col("event_timestamp_utc") >= min_timestamp).select(
        *BASE_COLUMNS, F.lit(True).alias("is_stored")
    )
    latest_df = best_copies(
        rows.unionByName(existing_df, allowMissingColumns=True),
        then_by=[F.desc_nulls_last("is_stored")],
    )
    return latest_df.filter(F.col("is_stored").isNull()).drop("is_stored")
