"""Warehouse settings and their defaults."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date, datetime


@dataclass(frozen=True)
class Settings:
    """Warehouse configuration, including date ranges and lookback windows for daily runs."""

    start_date: date = date(2021, 1, 26)

    staging_lookback_days: int = 7
    event_lookback_days: int = 3
    session_lookback_days: int = 7
    pageview_lookback_days: int = 14
    order_lookback_days: int = 14

    calendar_start: date = date(2020, 11, 1)
    calendar_days_ahead: int = 365
    fiscal_start_month: int = 1

    # A product is active if it was seen within this many days before `items_as_of` (default: the run date).
    items_active_days: int = 180
    items_as_of: datetime | None = None

    parallel_tables: int = 8

    def reaching_back(self, min_days: int) -> Settings:
        """Return a copy with every lookback window at least `min_days` long, to catch up after missed runs."""
        lookbacks = {
            name: value
            for name, value in asdict(self).items()
            if name.endswith("_lookback_days")
        }
        return replace(
            self, **{name: max(value, min_days) for name, value in lookbacks.items()}
        )


DEFAULTS = Settings()
