"""Registry of built-in jobs by name. Each takes a SparkSession and a source directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickloom.core import queries as core
from clickloom.learning import queries as learning
from clickloom.marts import queries as marts
from clickloom.plans import queries as plans
from clickloom.quality import queries as quality
from clickloom.sources import queries as sources
from clickloom.staging import queries as staging
from clickloom.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (sources, staging, core, plans, quality, marts, streaming, learning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).partition("\n")[0]
