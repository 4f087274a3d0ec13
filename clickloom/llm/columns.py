"""Column helpers for expensive per-document expressions that must be evaluated only once."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def array_literal(values: list, data_type: str) -> Column:
    """Encode a long list as a single literal, which is much faster to plan than one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Defining the column in an earlier projection is not enough: the optimizer may inline its expression
    into a lambda or filter, where it is re-evaluated for each element or reference.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a cumulative aggregate (e.g. sum or max) of a null-free array in O(n log n) by recursive doubling."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - offset)), x)
        )

    def scan_array(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int")),
            items,
            scan_step,
        )

    return bind(values, scan_array)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns, using a generator so downstream filters cannot inline the expression."""
    struct_col = unused_column_name(df, "fields")
    df = df.withColumn(struct_col, F.explode_outer(F.array(fields)))
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
