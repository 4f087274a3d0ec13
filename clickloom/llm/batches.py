"""Utilities for applying Python functions to text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import clickloom

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2**20

MEMO_ENTRIES, MEMO_KEY_LENGTH = 800_000, 48

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class BoundedCache(dict):
    """Size-bounded cache that memoizes a function's results for short words.

    When full, it evicts the newer half: frequent words tend to appear early, so they are in the older half.
    """

    def __init__(self, compute: Callable, entries: int | None = None):
        self.compute = compute
        self.entries = entries or MEMO_ENTRIES

    def __missing__(self, key):
        result = self.compute(key)
        if len(key) <= MEMO_KEY_LENGTH:
            if len(self) >= self.entries:
                for _ in range(self.entries // 2):
                    self.popitem()
            self[key] = result
        return result


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices holding about `SLICE_BYTES` of `column`."""
    for batch in batches:
        slice_ids = (
            np.cumsum(_get_value_lengths(batch.column(column)), dtype=np.int64)
            // SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def _get_value_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_get_value_lengths, values.flatten()))
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy()


def to_strings(texts: pa.Array) -> list[str]:
    return texts.fill_null("").to_pylist()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def unpack_id_lists(packed: Sequence[bytes]) -> pa.ListArray:
    """Build id lists from packed int32 bytes, the fastest format for concatenating per-word ids."""
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
    )


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` with a function from this library.

    Batches are buffered off-heap on both sides of a worker, so their size is capped at
    `SLICE_BYTES` unless the session already configures a limit.
    """
    spark = df.sparkSession
    _ship_package_to_local_workers(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)
    return df.mapInArrow(func, schema)


def map_column(
    df: DataFrame,
    source: str,
    model: Callable,
    output_ddl: str,
    *,
    keep_source: bool = False,
) -> DataFrame:
    """Apply `model` to Arrow slices of the `source` column, adding the column defined by `output_ddl` ("name type").

    The model is broadcast, so each worker initializes it once and reuses its cache across tasks. It
    must be of bounded size, like a vocabulary. The source column is dropped unless `keep_source` is set.
    """
    (output_field,) = StructType.fromDDL(output_ddl).fields
    column_names = [name.lower() for name in df.columns]
    source_index = column_names.index(source.lower())
    passthrough_indices = [
        i
        for i, name in enumerate(column_names)
        if name != output_field.name and (keep_source or i != source_index)
    ]
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def apply_model(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_index):
            yield batch.select(passthrough_indices).append_column(
                output_field.name, broadcast_model.value(batch.column(source_index))
            )

    renamed = df.toDF(*(f"_{i}" for i in range(len(column_names))))
    mapped = map_batches(
        renamed,
        apply_model,
        StructType([*(renamed.schema[i] for i in passthrough_indices), output_field]),
    )
    return mapped.toDF(*(df.columns[i] for i in passthrough_indices), output_field.name)


def _ship_package_to_local_workers(spark: SparkSession) -> None:
    """Distribute the package to local workers, which don't inherit `sys.path`. Clusters use `--py-files`."""
    sc = spark.sparkContext
    package_dir = Path(clickloom.__file__).parent
    if sc.master.partition("[")[0] == "local" and package_dir.is_dir():
        if not any(Path(path).name == package_dir.name for path in sc.listFiles):
            sc.addFile(str(package_dir), recursive=True)
