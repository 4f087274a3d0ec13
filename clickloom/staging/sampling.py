"""Deterministic user-level sampling for development datasets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import has_user
from clickloom.functions.keys import surrogate_key


def sample_users(events: DataFrame, fraction: float) -> DataFrame:
    """Return all events for approximately `fraction` of users, rounded up to a multiple of 1/256.

    Users are bucketed by the first byte of their surrogate key, so membership is stable as data
    grows, and a larger sample is always a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie from 0 to 1, not {fraction}")
    first_byte = F.conv(
        F.substring(surrogate_key("user_pseudo_id"), 1, 2), 16, 10
    ).cast("int")
    return events.filter(has_user() & (first_byte < math.ceil(fraction * 256)))
