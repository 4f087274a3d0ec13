"""Shared fixtures: a local Spark session and the source data folders."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from clickloom.jobs import JOBS
from clickloom.session import start_session
from tests import rows, untidy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sources(tmp_path_factory) -> dict[str, str]:
    """Return paths to the shop's sample export, a small export of edge cases, and an empty export."""
    return {
        "shop": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "untidy": rows.write_source(
            tmp_path_factory.mktemp("untidy"), **untidy.tables()
        ),
        "empty": rows.write_source(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def large_source() -> str:
    """Return the path to an export with enough users to measure a model's accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a factory that writes events, and any other input tables passed by keyword, to a new source folder."""
    return lambda *events, **other_tables: rows.write_source(
        tmp_path_factory.mktemp("source"), raw_events=events, **other_tables
    )


@pytest.fixture(scope="module")
def job_result(request, spark, sources):
    """Yield a function that returns a job's output for one of `sources`.

    Small jobs spend most of their time in query planning, so the jobs named by the `job` and `source`
    parameters of the module's selected tests are submitted up front and run a few at a time.
    """
    pool = ThreadPoolExecutor(4)

    @cache
    def submit_job(job: str, source: str):
        return pool.submit(
            inheritable_thread_target(spark)(
                lambda: JOBS[job](spark, sources[source]).toArrow()
            )
        )

    for test in request.session.items:
        parameters = (
            test.callspec.params
            if test.path == request.path and hasattr(test, "callspec")
            else {}
        )
        if {"job", "source"} <= parameters.keys():
            submit_job(parameters["job"], parameters["source"])
    yield lambda job, source: submit_job(job, source).result()
    pool.shutdown(cancel_futures=True)
