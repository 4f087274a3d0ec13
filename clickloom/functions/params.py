"""Accessors for the export's key/value arrays, which store each value in one of four typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column

VALUE_TYPES = ("string", "int", "float", "double")


def param(key: str, entries: ColumnOrName = "event_params") -> Column:
    """Return the value struct of the first entry matching `key`, or null if there is none.

    Uses a position lookup because it supports codegen, which a `filter` lambda does not.
    """
    entries = as_column(entries)
    position = F.array_position(entries["key"], key).cast("int")
    return F.get(entries, position - 1)["value"]


def slot(value: Column, name: str) -> Column:
    return value[f"{name}_value"]


def param_value_as_string(
    value: Column, value_types: tuple[str, ...] = ("string", "int", "double")
) -> Column:
    """Return the first non-null field among `value_types`, cast to a string."""
    return F.coalesce(*(slot(value, name).cast("string") for name in value_types))


def param_slot(key: str, name: str, entries: ColumnOrName = "event_params") -> Column:
    """Return one typed field of a parameter, or null if the value was sent in a different field."""
    return slot(param(key, entries), name)


def param_text(key: str, entries: ColumnOrName = "event_params") -> Column:
    """Return a parameter as a string, even if it was sent as a number."""
    return param_value_as_string(param(key, entries))


def param_integer(key: str, entries: ColumnOrName = "event_params") -> Column:
    """Return a parameter as an integer, rounding doubles half away from zero."""
    value = param(key, entries)
    return F.coalesce(
        slot(value, "int"), F.round(slot(value, "double")).try_cast("long")
    )


def array_size_or_zero(entries: ColumnOrName) -> Column:
    """Return the number of entries, or 0 for a null array."""
    return F.coalesce(F.array_size(entries), F.lit(0))
