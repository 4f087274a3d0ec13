"""Fault injection for disaster recovery drills: simulates a partial write of one warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.plans.warehouse import Warehouse
from clickloom.session import materialize
from clickloom.settings import Settings
from clickloom.sources.tables import Table

INJECTED_FAILURE_MESSAGE = "write stopped on purpose by a recovery drill"


class FailingTable(Table):
    """A table that writes its even-day partitions, then fails the Spark job on the first odd-day row."""

    def _write(self, df: DataFrame, path: str) -> None:
        df = materialize(df, "stopped")
        partition_col = self.layout.partition_by
        is_even_day = F.dayofmonth(partition_col) % 2 == 0
        super()._write(df.filter(is_even_day), path)
        failing_df = df.filter(~is_even_day).withColumn(
            df.columns[0], F.raise_error(INJECTED_FAILURE_MESSAGE).cast("string")
        )
        failing_df.write.mode("append").partitionBy(partition_col).parquet(path)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)


class FailingWarehouse(Warehouse):
    """A warehouse that fails partway through writing the table named by `stop_at`."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings, stop_at: str
    ):
        super().__init__(spark, path, settings)
        self.stop_at = stop_at

    def table(self, name: str) -> Table:
        table = super().table(name)
        return (
            FailingTable(self.spark, table.path, table.layout)
            if name == self.stop_at
            else table
        )
