"""Filter and partition wide rows by their position in Parquet files to avoid shuffling them.

A full event is about ten times larger in a shuffle than in its file. Rows are therefore selected
using a narrow projection, and a second scan reads the full rows by file path and row index.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup
from clickloom.session import checkpoint

POSITION_COLUMNS = FILE, ROW = "_file", "_row"

# Row positions are grouped into blocks of this many consecutive rows of a file.
BLOCK_ROWS = 4096

# The approximate number of consecutive rows that one task reads, and the minimum that justifies a separate output file.
STRETCH_ROWS, MIN_FILE_ROWS = 2**18, 4096

# Positions per bitmap word, and the size of a block excluding its file path and positions.
_WORD_BITS, _BLOCK_OVERHEAD_BYTES = 64, 192

_SCAN_NODES = {"LogicalRelation", "Project", "Filter", "SubqueryAlias"}


def place_columns(rows: DataFrame) -> list[Column]:
    """Return the file path and row index columns, or an empty list if they are not a stable, unique row identifier."""
    plan = rows._jdf.queryExecution().analyzed()
    if not (plan.deterministic() and _is_scan(plan)):
        return []
    try:
        metadata = rows.metadataColumn("_metadata")
        columns = [metadata["file_path"].alias(FILE), metadata["row_index"].alias(ROW)]
        rows.select(columns)
    except AnalysisException:
        return []
    return columns


def _is_scan(plan) -> bool:
    children = plan.children()
    return plan.nodeName() in _SCAN_NODES and all(
        _is_scan(children.apply(i)) for i in range(children.size())
    )


def _part(size: int) -> Column:
    return F.expr(f"{ROW} div {size}")


def _offset() -> Column:
    return (F.col(ROW) % BLOCK_ROWS).cast("short")


def _bitmap(offsets: Column) -> Column:
    """Encode offsets as a bitmap with one bit per position, up to the block's last offset."""

    def build_word(word_index: Column) -> Column:
        in_word = F.filter(offsets, lambda pos: F.floor(pos / _WORD_BITS) == word_index)
        masks = F.transform(
            in_word,
            lambda pos: F.call_function(
                "shiftleft", F.lit(1).cast("long"), pos % _WORD_BITS
            ),
        )
        return F.aggregate(
            masks, F.lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask)
        )

    return F.transform(
        F.sequence(F.lit(0), F.floor(F.col("_last") / _WORD_BITS)), build_word
    )


def build_position_blocks(rows: DataFrame, *file_columns: str) -> DataFrame:
    """Encode row positions as one row per block, with the row count in column `rows`. Positions must be unique.

    Each block stores either the present offsets or the missing ones up to its last offset, whichever are fewer.
    Long lists are converted to bitmaps, so a position takes at most one bit regardless of the row distribution.
    """
    blocks = rows.groupBy(
        *file_columns,
        F.col(FILE).alias("_block_file"),
        _part(BLOCK_ROWS).alias("_block"),
    ).agg(
        F.count("*").alias("rows"),
        F.max(_offset()).alias("_last"),
        F.collect_list(_offset()).alias("_listed"),
    )
    is_dense = 2 * F.col("rows") > F.col("_last")
    missing_offsets = F.array_except(
        F.sequence(F.lit(0).cast("short"), "_last"), "_listed"
    )
    offsets = F.col("_listed")
    blocks = blocks.withColumns(
        {
            "_dense": is_dense,
            "_listed": F.when(is_dense, missing_offsets).otherwise(offsets),
        }
    )
    use_list = 16 * F.size(offsets) <= F.col("_last")
    blocks = blocks.withColumn("_bits", F.when(~use_list, _bitmap(offsets)))
    return checkpoint(blocks.withColumn("_listed", F.when(use_list, offsets)))


def estimate_block_bytes(blocks: DataFrame) -> int:
    """Estimate the broadcast size of `build_position_blocks` output. Paths count twice: in the join key and the row."""
    offset_bytes = F.coalesce(2 * F.array_size("_listed"), 8 * F.array_size("_bits"))
    return (
        blocks.agg(
            F.sum(
                offset_bytes + 2 * F.octet_length("_block_file") + _BLOCK_OVERHEAD_BYTES
            )
        ).first()[0]
        or 0
    )


def filter_by_position(rows: DataFrame, blocks: DataFrame, how: str) -> DataFrame:
    """Keep ('left_semi') or drop ('left_anti') the rows whose positions are in `blocks`."""
    same_block = (F.col(FILE) == F.col("_block_file")) & (
        _part(BLOCK_ROWS) == F.col("_block")
    )
    word = F.get("_bits", F.floor(_offset() / _WORD_BITS).cast("int"))
    is_listed = F.coalesce(
        F.array_contains("_listed", _offset()),
        F.getbit(word, _offset() % _WORD_BITS) == 1,
    )
    is_present = (_offset() <= F.col("_last")) & (is_listed != F.col("_dense"))
    return rows.join(blocks, same_block & is_present, how)


def repartition_for_write(rows: DataFrame, long_runs: DataFrame, by: str) -> DataFrame:
    """Rebalance rows for a write partitioned on `by`. Rows in `long_runs` are not shuffled."""
    if long_runs.isEmpty():
        return rows.drop(*POSITION_COLUMNS).hint("rebalance", by)
    rows = rows.withColumn("_stretch", _part(STRETCH_ROWS))
    long_run_rows, remaining_rows = (
        lookup(rows, F.broadcast(long_runs), long_runs.columns, how).drop(
            *POSITION_COLUMNS, "_stretch"
        )
        for how in ("left_semi", "left_anti")
    )
    return long_run_rows.union(remaining_rows.hint("rebalance", by))


def find_long_runs(rows: DataFrame, by: str) -> DataFrame:
    """For each `STRETCH_ROWS` row range of a file, find the values of `by` with enough rows to fill an output file."""
    run_counts = rows.groupBy(FILE, _part(STRETCH_ROWS).alias("_stretch"), by).count()
    return checkpoint(run_counts.filter(F.col("count") >= MIN_FILE_ROWS).drop("count"))
