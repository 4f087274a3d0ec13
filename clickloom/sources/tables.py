"""Parquet tables with atomic writes: readers never see a partial write.

Plain Parquet has no MERGE, and overwriting in place can lose data if a job fails mid-write.
Instead, each write is an ordinary Parquet write to a new `load=...` folder, committed by a small
manifest that lists the folders in the new table version. An interrupted write leaves no manifest
and is never read. Concurrent writers to the same table are not supported.

The manifest folder is deliberately not hidden. This makes a plain Parquet read of the table path
fail instead of silently including rows from superseded loads.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions import quoted
from clickloom.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    lookup,
    estimate_row_bytes,
)
from clickloom.session import checkpoint, scratch_folder
from clickloom.sources import places
from clickloom.sources.files import Folder

# A partition spread across more than this many folders is compacted into one.
MAX_FOLDERS = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDER = "_folder"


@dataclass(frozen=True)
class Layout:
    """A table's key, partitioning and clustering.

    `partition_by` is a day, week or shard column, so the date range bounds the partition count. If
    it is part of the key, a merge scans only the partitions present in the updates. `cluster_by` sorts
    each file to enable row group skipping. `fixed_time` names a time column that is constant across
    versions of a row, letting a merge skip rows older than the earliest update.
    """

    key: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    fixed_time: str | None = None


@dataclass(frozen=True)
class MergeResult:
    replaced_rows: int
    added_columns: tuple[str, ...] = ()
    removed_columns: tuple[str, ...] = ()


@dataclass
class _Manifest:
    """Metadata for one table version. `first_loads` maps each added column to the load that introduced it."""

    version: int = 0
    fields: list[dict] = field(default_factory=list)
    first_loads: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    labels: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.fields})

    @property
    def load_prefix(self) -> str:
        return f"v{self.version:08d}"

    def folders_of(self, partitions: Iterable) -> list[str]:
        partition_names = {_partition_name(value) for value in partitions}
        return [
            folder
            for folder in self.folders
            if _parse_partition(folder) in partition_names
        ]


class Table:
    """A Parquet table at `path`. Keyword `labels` passed to a write are stored in its manifest.

    Writes shuffle rows by the partition column, unless `gathered` marks them as already co-located.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._published = Folder(spark, f"{self.path}/published")

    def exists(self) -> bool:
        return self._current().version > 0

    def labels(self) -> dict:
        """Return the labels of the latest committed write."""
        return self._current().labels

    def partitions(self) -> list[str]:
        """Return the table's partition values as sorted strings."""
        return _list_partitions(self._current().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`, whether or not they exist in the table."""
        values = (
            df.select(F.col(self.layout.partition_by).cast("string"))
            .distinct()
            .collect()
        )
        return sorted(_partition_name(value) for (value,) in values)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes don't affect the result."""
        manifest = self._current()
        if manifest.version == 0:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._scan(
            manifest,
            manifest.folders if partitions is None else manifest.folders_of(partitions),
        )

    def replace(self, df: DataFrame, *, gathered: bool = False, **labels) -> Table:
        """Overwrite the entire table with `df`."""
        draft = _Manifest(
            self._current().version + 1, df.schema.jsonValue()["fields"], labels=labels
        )
        self._publish(draft, self._load(draft, df, gathered))
        return self

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable = (), **labels
    ) -> list[str]:
        """Overwrite the partitions in `df` and return their values. Clear those in `emptied` and keep the rest."""
        draft = self._draft(df, labels)
        new_folders = self._load(draft, df)
        self._publish(
            draft,
            new_folders,
            dropped=draft.folders_of([*_list_partitions(new_folders), *emptied]),
        )
        return _list_partitions(new_folders)

    def append(self, df: DataFrame, **labels) -> None:
        """Append rows without deduplicating. The caller must ensure they are new."""
        draft = self._draft(df, labels)
        self._publish(draft, self._load(draft, df))

    def merge(
        self, updates: DataFrame, *, gathered: bool = False, **labels
    ) -> MergeResult:
        """Upsert rows by key.

        Updates are written alongside existing data, so insert-only partitions are not rewritten. Only
        folders containing replaced rows are rewritten, in any partition. The table adopts the schema of
        `updates`: removed columns are dropped from all partitions, and added ones are null in existing rows.
        """
        if not self.exists():
            self.replace(updates, gathered=gathered, **labels)
            return MergeResult(0)
        previous_columns = self._current().schema.names
        draft = self._draft(updates, labels)
        new_folders = self._load(draft, updates, gathered)
        replaced_df = checkpoint(
            self._outdated_by(draft, self._scan(draft, new_folders))
        )
        deletes_df = places.build_position_blocks(replaced_df, _FOLDER)
        stats_df = deletes_df.groupBy(_FOLDER).agg(
            F.sum("rows").alias("rows"), F.sum(estimate_row_bytes()).alias("bytes")
        )
        folders = {unquote(folder): folder for folder in draft.folders}
        delete_stats = {folders[stats[_FOLDER]]: stats for stats in stats_df.collect()}
        self._publish(
            draft,
            new_folders + self._load_survivors(draft, deletes_df, delete_stats),
            dropped=delete_stats,
        )
        return MergeResult(
            replaced_rows=sum(stats.rows for stats in delete_stats.values()),
            added_columns=tuple(
                name for name in updates.columns if name not in previous_columns
            ),
            removed_columns=tuple(
                name for name in previous_columns if name not in updates.columns
            ),
        )

    def unused_folders(self) -> list[str]:
        """List folders the current version doesn't reference, for a retention job to delete between runs."""
        used, unused = set(self._current().folders), []
        for load in Folder(self.spark, self.path).names():
            if load.startswith("load="):
                folders = set(self._folders_in(load))
                unused += sorted(folders - used) if folders & used else [load]
        return [f"{self.path}/{folder}" for folder in unused]

    def _current(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search finds it in a few probes."""

        def is_missing(version: int) -> bool:
            return not self._published.has(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            _Manifest(**self._published.read_json(_manifest_name(latest)))
            if latest
            else _Manifest()
        )

    def _draft(self, df: DataFrame, labels: dict) -> _Manifest:
        """Build the next version's uncommitted manifest from the existing folders and the schema of `df`."""
        current = self._current()
        draft = _Manifest(
            current.version + 1,
            df.schema.jsonValue()["fields"],
            {},
            current.folders,
            labels,
        )
        types = {
            column.name: column.dataType.simpleString() for column in current.schema
        }
        for name, dtype in df.dtypes if current.folders else ():
            if name not in types:
                draft.first_loads[name] = draft.load_prefix
            elif types[name] != dtype:
                raise TypeError(
                    f"{name} changed from {types[name]} to {dtype}; rebuild {self.path} in full"
                )
            elif name in current.first_loads:
                draft.first_loads[name] = current.first_loads[name]
        return draft

    def _publish(
        self, draft: _Manifest, new_folders: list[str], dropped: Iterable[str] = ()
    ) -> None:
        draft.folders = sorted({*draft.folders, *new_folders}.difference(dropped))
        counts = Counter(map(_parse_partition, draft.folders))
        if fragmented := draft.folders_of(
            name for name, count in counts.items() if count > MAX_FOLDERS
        ):
            self._publish(
                draft,
                self._load(draft, self._scan(draft, fragmented)),
                dropped=fragmented,
            )
        else:
            self._published.create_json(_manifest_name(draft.version), asdict(draft))

    def _scan(
        self,
        manifest: _Manifest,
        folders: Iterable[str],
        *extra_cols: Column,
        placed: bool = False,
    ) -> DataFrame:
        schema = manifest.schema
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(StructType(list(schema)).add("load", "string"))
        df = (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        if placed:
            extra_cols = (*extra_cols, *places.place_columns(df))
        # Null out added columns in older files, which may contain a dropped column of the same name.
        masked = {
            name: F.when(F.col("load") >= first, F.col(name))
            for name, first in manifest.first_loads.items()
        }
        return (df.withColumns(masked) if masked else df).select(
            *map(quoted, schema.names), *extra_cols
        )

    def _folder(self) -> Column:
        """Return an expression for each scanned row's folder, without the on-disk path escaping."""
        parts = [F.lit("load="), "load"]
        partition = self.layout.partition_by
        if partition:
            parts += [
                F.lit(f"/{partition}="),
                F.coalesce(F.col(partition).cast("string"), F.lit(_NULL_PARTITION)),
            ]
        return F.concat(*parts).alias(_FOLDER)

    def _outdated_by(self, stored: _Manifest, updates: DataFrame) -> DataFrame:
        """Return the folder and position of each existing row that an update replaces."""
        key = self.layout.key
        time_col = self.layout.fixed_time
        folders = stored.folders
        if self.layout.partition_by in key:
            folders = stored.folders_of(self.partitions_of(updates))
        df = self._scan(stored, folders, self._folder(), placed=True)
        if time_col:
            df = df.filter(F.col(time_col) >= updates.agg(F.min(time_col)).scalar())
        return lookup(
            df, broadcast_if_small(updates.select(*key)), key, "left_semi"
        ).select(_FOLDER, *places.POSITION_COLUMNS)

    def _load_survivors(
        self, draft: _Manifest, deletes_df: DataFrame, delete_stats: dict[str, Row]
    ) -> list[str]:
        """Rewrite affected folders without their replaced rows. Avoids a shuffle if the positions can be broadcast."""
        counts = (
            dict(
                self._scan(draft, delete_stats, self._folder())
                .groupBy(_FOLDER)
                .count()
                .collect()
            )
            if delete_stats
            else {}
        )
        to_rewrite = {
            folder: stats
            for folder, stats in delete_stats.items()
            if stats.rows < counts[stats[_FOLDER]]
        }
        if not to_rewrite:
            return []
        positions_df = deletes_df.filter(F.col(_FOLDER).isin(*map(unquote, to_rewrite)))
        use_broadcast = can_broadcast(sum(stats.bytes for stats in to_rewrite.values()))
        df = self._scan(draft, to_rewrite, placed=True)
        retained_df = places.filter_by_position(
            df,
            F.broadcast(positions_df) if use_broadcast else positions_df,
            "left_anti",
        )
        return self._load(
            draft, retained_df.drop(*places.POSITION_COLUMNS), gathered=use_broadcast
        )

    def _load(
        self, draft: _Manifest, df: DataFrame, gathered: bool = False
    ) -> list[str]:
        """Write `df` as a new load and return its folders. `gathered` skips rebalancing by partition."""
        load = f"load={draft.load_prefix}-{uuid.uuid4().hex[:12]}"
        # Rebalancing writes one file per small partition and splits large ones into evenly sized files.
        if self.layout.partition_by and not gathered:
            df = df.hint("rebalance", self.layout.partition_by)
        self._write(df, f"{self.path}/{load}")
        return self._folders_in(load)

    def _write(self, df: DataFrame, path: str) -> None:
        partition_cols = [self.layout.partition_by] if self.layout.partition_by else []
        if partition_cols or self.layout.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, *self.layout.cluster_by)
        df.write.partitionBy(*partition_cols).parquet(path)

    def _folders_in(self, load: str) -> list[str]:
        if self.layout.partition_by is None:
            return [load]
        return [
            f"{load}/{name}"
            for name in Folder(self.spark, f"{self.path}/{load}").names()
        ]


def output_table(
    spark: SparkSession, target: str | None, name: str, layout: Layout = Layout()
) -> Table:
    """Return the table `name` under `target`, or under a new scratch folder if no target is given."""
    return Table(spark, f"{target or scratch_folder(spark, 'output')}/{name}", layout)


def write_output_table(
    df: DataFrame, target: str | None, name: str, layout: Layout = Layout()
) -> DataFrame:
    """Overwrite the `output_table` with `df` and read it back."""
    return output_table(df.sparkSession, target, name, layout).replace(df).read()


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _partition_name(value) -> str:
    return _NULL_PARTITION if value in (None, "") else str(value)


def _parse_partition(folder: str) -> str:
    return _partition_name(unquote(folder.partition("/")[2].partition("=")[2]))


def _list_partitions(folders: Iterable[str]) -> list[str]:
    return sorted(set(map(_parse_partition, folders)))
