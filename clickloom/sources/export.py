"""Readers and helpers for the date-sharded exports."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.times import parse_compact_date
from clickloom.session import configure, tune_shuffle_partitions
from clickloom.sources import schemas
from clickloom.sources.files import Folder


def read_export(
    spark: SparkSession, path: str, schema: StructType = schemas.EVENTS
) -> DataFrame:
    """Read an export as one DataFrame, configure the session and tune shuffle partitions for the input size.

    The export may be Parquet files with a table_suffix column, one `table_suffix=...` folder per
    shard, or folders like `events_20210301` under a path that ends in `events_*`.
    """
    df = configure(spark).read.schema(schema).parquet(path)
    tune_shuffle_partitions(spark, Folder(spark, path).total_bytes())
    return with_wildcard_table_suffix(df, path)


def with_wildcard_table_suffix(df: DataFrame, path: str) -> DataFrame:
    """If `path` ends in `_*`, set table_suffix to the text matched by the wildcard.

    The suffix is derived only from the file path, so filtering on it still prunes files.
    """
    if not path.endswith("_*"):
        return df
    prefix = re.escape(quote(path.rpartition("/")[2].removesuffix("*")))
    return df.withColumn(
        "table_suffix",
        F.regexp_extract("_metadata.file_path", f"/{prefix}([^/]*)/[^/]+$", 1),
    )


def is_sharded(spark: SparkSession, path: str) -> bool:
    return any(name.startswith("table_suffix=") for name in Folder(spark, path).names())


def write_shards(export: DataFrame, path: str) -> None:
    """Write an export partitioned by table_suffix to enable partition pruning."""
    export.hint("rebalance", "table_suffix").write.partitionBy("table_suffix").parquet(
        path
    )


def shard_date() -> Column:
    """Parse the shard date from table_suffix. Returns null for intraday and other non-date suffixes."""
    return parse_compact_date("table_suffix")


def filter_daily_shards(
    export: DataFrame, since: date | None = None, through: date | None = None
) -> DataFrame:
    """Filter an export to the daily shards within the given inclusive date range.

    The suffix is compared as a string, which enables both partition and row group pruning.
    """
    condition = shard_date().isNotNull()
    if since:
        condition &= F.col("table_suffix") >= f"{since:%Y%m%d}"
    if through:
        condition &= F.col("table_suffix") <= f"{through:%Y%m%d}"
    return export.filter(condition)


def get_latest_shard_date(
    export: DataFrame, archive: DataFrame | None = None
) -> date | None:
    """Return the latest shard date across an export and its optional archive."""
    shards = export.select("table_suffix")
    if archive is not None:
        shards = shards.union(archive.select("table_suffix"))
    return shards.distinct().agg(F.max(shard_date())).first()[0]


@dataclass(frozen=True)
class Sources:
    """Source datasets in a folder, each stored as `<name>.parquet` (a single file or a folder of files)."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def raw_events(self) -> DataFrame:
        return read_export(self.spark, self.path("raw_events"))

    @property
    def intraday_events(self) -> DataFrame:
        return read_export(self.spark, self.path("intraday_events"))

    @property
    def export_lines(self) -> DataFrame:
        return read_export(self.spark, self.path("export_lines"), schemas.EXPORT_LINES)

    @property
    def user_snapshots(self) -> DataFrame:
        return read_export(
            self.spark, self.path("user_snapshots"), schemas.USER_SNAPSHOTS
        )

    @property
    def eu_countries(self) -> DataFrame:
        return read_export(self.spark, self.path("eu_countries"), schemas.EU_COUNTRIES)
