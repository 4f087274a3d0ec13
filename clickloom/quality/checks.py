"""Run declarative column-level data quality checks and store the failing rows or values."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.numbers import coalesce_zero
from clickloom.session import get_shuffle_partitions
from clickloom.sources.tables import Table

log = logging.getLogger(__name__)

TEST_KEY = ("table_name", "column_name", "test_name")


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column.

    'not_null' fails for each row with a null, and 'unique' for each duplicated value.
    'relationships' fails for each row whose value is missing from the same column of `parent`.
    `severity` is the status reported when the check has failures.
    """

    table: str
    column: str
    test: str
    parent: str | None = None
    severity: str = "warn"

    def identity(self) -> list[Column]:
        return [
            F.lit(value).alias(name)
            for name, value in zip(TEST_KEY, (self.table, self.column, self.test))
        ]


def filter_checks(checks: Iterable[Check], tables: Iterable[str] | None) -> list[Check]:
    """Return the checks for the given tables, or all checks if `tables` is None."""
    selected_tables = None if tables is None else set(tables)
    selected_checks = [
        check
        for check in checks
        if selected_tables is None or check.table in selected_tables
    ]
    if not selected_checks:
        raise ValueError("none of the selected tables has declared tests")
    return selected_checks


def _find_null_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each failing row as JSON, once per failed check. All columns are checked in a single scan."""
    null_conditions = [F.col(check.column).isNull() for check in checks]
    failed_checks = F.array_compact(
        F.array(
            *(
                F.when(is_null, F.struct(*c.identity()))
                for is_null, c in zip(null_conditions, checks)
            )
        )
    )
    return df.filter(reduce(Column.__or__, null_conditions)).select(
        F.inline(failed_checks),
        F.to_json(F.struct("*")).alias("offender"),
        F.lit(1).cast("long").alias("failures"),
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count each non-null value. Hex digests, including all surrogate keys, are shuffled as 16-byte binary."""
    value = F.col(column)
    non_null_df = df.filter(value.isNotNull()).select(value)
    ((name, dtype),) = non_null_df.dtypes
    if dtype != "string":
        return non_null_df.groupBy(non_null_df[0]).count()
    is_digest = non_null_df[0].rlike(r"\A[0-9a-f]{32}\z")
    group_keys = F.when(is_digest, F.unhex(non_null_df[0])).alias("digest"), F.when(
        ~is_digest, non_null_df[0]
    ).alias("text")
    return (
        non_null_df.groupBy(*group_keys)
        .count()
        .select(F.coalesce("text", F.lower(F.hex("digest"))).alias(name), "count")
    )


def _find_failing_values(check: Check, read: Callable[[str], DataFrame]) -> DataFrame:
    """Return duplicate or orphan values, aggregating before any join so that a hot key is a single row."""
    value = F.col(check.column)
    counts_df = _value_counts(read(check.table), check.column)
    if check.test == "unique":
        failures_df = counts_df.filter(F.col("count") > 1)
        failure_count = F.lit(1).cast("long")
    elif check.test == "relationships":
        failures_df = counts_df.join(read(check.parent), check.column, "left_anti")
        failure_count = F.col("count")
    else:
        raise ValueError(f"unknown test {check.test!r}")
    return failures_df.select(
        *check.identity(),
        value.cast("string").alias("offender"),
        failure_count.alias("failures"),
    )


def find_failures(
    checks: Sequence[Check], read: Callable[[str], DataFrame]
) -> DataFrame:
    """Return every row or value that fails a check, with its failure count."""
    failure_dfs = [
        _find_failing_values(check, read)
        for check in checks
        if check.test != "not_null"
    ]
    for table, table_checks in _group_by_table(
        check for check in checks if check.test == "not_null"
    ).items():
        null_rows_df = _find_null_rows(read(table), table_checks)
        # Coalesce to limit the task count, since every task reports metrics for all branches of the union.
        failure_dfs.append(
            null_rows_df.coalesce(get_shuffle_partitions(null_rows_df.sparkSession))
        )
    return reduce(DataFrame.unionByName, failure_dfs)


def summarize_checks(
    checks: Sequence[Check], read: Callable[[str], DataFrame], failures_df: DataFrame
) -> DataFrame:
    """Return one summary row per check, including checks that passed."""

    def build_check_rows(table: str, table_checks: list[Check]) -> DataFrame:
        entries = F.array(
            *(
                F.struct(*c.identity(), F.lit(c.severity).alias("severity"))
                for c in table_checks
            )
        )
        return (
            read(table)
            .agg(F.count("*").alias("rows_tested"))
            .select(F.inline(entries), "rows_tested")
        )

    checks_df = reduce(
        DataFrame.unionByName,
        (build_check_rows(*entry) for entry in _group_by_table(checks).items()),
    )
    failure_counts_df = failures_df.groupBy(*TEST_KEY).agg(
        F.sum("failures").alias("failures")
    )
    return checks_df.join(failure_counts_df, list(TEST_KEY), "left").select(
        *TEST_KEY,
        "rows_tested",
        coalesce_zero("failures").alias("failures"),
        F.when(F.col("failures") > 0, F.col("severity"))
        .otherwise("pass")
        .alias("status"),
    )


def _group_by_table(checks: Iterable[Check]) -> dict[str, list[Check]]:
    grouped: dict[str, list[Check]] = {}
    for check in checks:
        grouped.setdefault(check.table, []).append(check)
    return grouped


class CheckStore:
    """Storage for the latest run: `results` has one row per check, `failures` the failing rows and values."""

    def __init__(self, spark: SparkSession, path: str):
        self.results = Table(spark, f"{path}/results")
        self.failures = Table(spark, f"{path}/failures")

    def run(
        self, checks: Sequence[Check], read: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Run the checks, loading tables by name with `read`. Check failures are logged and stored, never raised."""
        read = cache(read)
        failures_df = self.failures.replace(find_failures(checks, read)).read()
        results_df = self.results.replace(
            summarize_checks(checks, read, failures_df)
        ).read()
        for row in results_df.filter(F.col("failures") > 0).collect():
            log.warning(
                "%s.%s: %d failures of %s",
                row.table_name,
                row.column_name,
                row.failures,
                row.test_name,
            )
        return results_df
