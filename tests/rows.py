"""Builders for export rows. All users, accounts, shops and orders are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources import schemas

SCHEMAS = {
    "raw_events": schemas.EVENTS,
    "intraday_events": schemas.EVENTS,
    "export_lines": schemas.EXPORT_LINES,
    "user_snapshots": schemas.USER_SNAPSHOTS,
    "eu_countries": schemas.EU_COUNTRIES,
}

# Shard files omit the partition column because its value is encoded in the directory name.
SHARD_SCHEMA = StructType(
    [field for field in schemas.EVENTS if field.name != "table_suffix"]
)

_VALUE_FIELD_BY_TYPE = {str: "string_value", int: "int_value", float: "double_value"}


def parse_timestamp(text: str) -> datetime:
    """Parse a timestamp without a year, such as '03-01 10:00', as a UTC datetime in 2021."""
    return datetime.fromisoformat(f"2021-{text}").replace(tzinfo=UTC)


def to_epoch_micros(timestamp: str | datetime) -> int:
    timestamp = parse_timestamp(timestamp) if isinstance(timestamp, str) else timestamp
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def entries(*pairs: tuple) -> list[dict]:
    """Build a key/value list, storing each value in the field for its type. Dicts and None pass through unchanged."""
    return [
        {
            "key": key,
            "value": (
                {_VALUE_FIELD_BY_TYPE[type(value)]: value}
                if type(value) in _VALUE_FIELD_BY_TYPE
                else value
            ),
        }
        for key, value in pairs
    ]


def make_event(
    name="page_view",
    at="03-01 10:00",
    user="ann",
    session=1,
    *,
    late=0,
    params=(),
    **fields,
) -> dict:
    """Build an export row that arrives `late` days after its event date."""
    event_time = parse_timestamp(at) if isinstance(at, str) else at
    param_pairs = [
        *([] if session is None else [("ga_session_id", session)]),
        *dict(params).items(),
    ]
    return {
        "event_date": f"{event_time:%Y%m%d}",
        "event_timestamp": to_epoch_micros(event_time),
        "event_name": name,
        "event_params": entries(*param_pairs),
        "user_pseudo_id": user,
        "stream_id": "web",
        "table_suffix": f"{event_time + timedelta(days=late):%Y%m%d}",
        **fields,
    }


def view(path: str | None, *args, **kwargs) -> dict:
    params = {} if path is None else {"page_location": f"https://shop.example{path}"}
    return make_event("page_view", *args, params=params, **kwargs)


def item(product: str | None, quantity=1, price=10.0, **fields) -> dict:
    revenue = None if None in (quantity, price) else quantity * price
    return {
        "item_id": product,
        "quantity": quantity,
        "price": price,
        "item_revenue": revenue,
        **fields,
    }


def make_purchase(transaction_id, revenue, *args, **kwargs) -> dict:
    params = {"transaction_id": transaction_id}
    return make_event(
        "purchase",
        *args,
        params=params,
        ecommerce={"purchase_revenue": revenue},
        **kwargs,
    )


def make_refund(transaction_id, refund_value, *args, **kwargs) -> dict:
    return make_event(
        "refund",
        *args,
        params={"transaction_id": transaction_id},
        ecommerce={"refund_value": refund_value},
        **kwargs,
    )


def write_rows(path: Path, rows, schema=schemas.EVENTS) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_source(folder: Path, **tables) -> str:
    """Write all five source tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """A DataFrame of some tuples, with `columns` such as 'key string, value long'."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted by `sort_rows`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))
