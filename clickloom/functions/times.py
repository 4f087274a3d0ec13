"""Dates, instants and spans. None of these depends on the session's time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column, alias_columns

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal; a moment without a zone is taken as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware - utc_midnight(date(1970, 1, 1)))))


def micros_to_timestamps(*columns: str, suffix: str = "_utc") -> list[Column]:
    """Columns of microseconds since 1970 as timestamps, each named after its source."""
    return [F.timestamp_micros(column).alias(column + suffix) for column in columns]


def parse_compact_date(text: ColumnOrName) -> Column:
    """The date written as exactly eight digits, yyyyMMdd; null for anything else.

    This runs for every export row, and a cast is much cheaper than parsing by a pattern.
    """
    text = as_column(text)
    with_dashes = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    return F.when(text.rlike(r"\A[0-9]{8}\z"), with_dashes.try_cast("date"))


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def time_bucket(timestamp: ColumnOrName, width: int) -> Column:
    """The number of the `width` microseconds long slot, counted from 1970, that holds an instant."""
    return F.floor(F.unix_micros(timestamp) / width)


def add_micros(timestamp: ColumnOrName, by: int) -> Column:
    """The instant `by` microseconds later."""
    return F.timestamp_micros(F.unix_micros(timestamp) + by)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from start to end, rounded down."""
    return F.floor(micros_between(start, end) / MICROS_PER_SECOND)


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def weeks_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar weeks from the week of one date to the week of another."""
    return (F.datediff(week_start(end), week_start(start)) / 7).cast("int")


def explode_date_range(first: ColumnOrName, last: ColumnOrName) -> Column:
    """One row per date from first through last, and none if last is earlier or either is null."""
    first, last = as_column(first), as_column(last)
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def fiscal_calendar_columns(day: ColumnOrName, start_month: int) -> list[Column]:
    """A date's place in a fiscal year that starts in `start_month` and is named by the year it ends in."""
    if not 1 <= start_month <= 12:
        raise ValueError(
            f"the fiscal year must start in a month from 1 to 12, not {start_month}"
        )
    as_if_calendar_year = F.add_months(day, 1 - start_month)
    first_day = F.add_months(F.trunc(as_if_calendar_year, "year"), start_month - 1)
    last_day = F.last_day(F.add_months(first_day, 11))
    return alias_columns(
        {
            "fiscal_year": F.year(last_day),
            "fiscal_month_number": F.month(as_if_calendar_year),
            "fiscal_quarter": F.quarter(as_if_calendar_year),
            "fiscal_year_start": first_day,
            "fiscal_year_end": last_day,
        }
    )
