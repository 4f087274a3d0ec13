"""Column expressions shared by all jobs, implemented with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: dict[str, ColumnOrName]) -> list[Column]:
    """Return each column in the mapping, aliased to its key."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can be selected even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"
