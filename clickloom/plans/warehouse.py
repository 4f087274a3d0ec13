"""A file-based warehouse and the orchestration of its full builds and incremental updates."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from functools import cache, reduce
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.plans import models
from clickloom.plans.incremental import with_run_date
from clickloom.plans.models import MODELS, STAR_SCHEMA, VIEWS, RunContext, stored_as
from clickloom.quality import audits
from clickloom.quality.checks import CheckStore, filter_checks
from clickloom.quality.declared import WAREHOUSE_CHECKS
from clickloom.session import configure
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.export import get_latest_shard_date
from clickloom.sources.files import Folder
from clickloom.sources.tables import Table

log = logging.getLogger(__name__)

Reader = Callable[[str], DataFrame]


class RunFailed(RuntimeError):
    """Raised when one or more tables fail. `outcomes` maps each table to its status."""

    def __init__(self, outcomes: dict[str, str], errors: dict[str, Exception]):
        super().__init__(f"failed: {', '.join(errors)}; all outcomes: {outcomes}")
        self.outcomes, self.errors = outcomes, errors


class Warehouse:
    """Staging, dimension, fact and mart tables, each stored in a directory named after it under `path`.

    `select` accepts table names and `models.GROUPS` keys; `upstream` controls whether their
    dependencies also run. A run returns the status of each table, or raises `RunFailed`.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self.settings = settings
        self._attempts = Folder(spark, f"{self.path}/_builds")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}", models.get_layout(name))

    def exists(self, name: str) -> bool:
        return self.table(stored_as(name)).exists()

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table or view; later runs don't change the result."""
        return self._reader()(name)

    def register_views(self) -> None:
        """Register each existing table as a temp view of the same name for `spark.sql`."""
        read = self._reader()
        for name in filter(self.exists, models.TABLE_NAMES):
            read(name).createOrReplaceTempView(name)

    def row_counts(self) -> DataFrame:
        """Return the layer and row count of each existing table and view."""
        read = self._reader()
        count_dfs = (
            read(name).agg(F.lit(name), F.lit(layer), F.count("*"))
            for layer, names in models.LAYERS.items()
            for name in filter(self.exists, names)
        )
        return reduce(DataFrame.union, count_dfs).toDF(
            "table_name", "layer", "row_count"
        )

    def build(
        self,
        export_df: DataFrame,
        *,
        through: date | None = None,
        archive: DataFrame | None = None,
        select: Iterable[str] = STAR_SCHEMA,
        upstream: bool = True,
        fail_fast: bool = False,
    ) -> dict[str, str]:
        """Fully rebuild tables from the shards up to and including `through`, overwriting existing data."""
        plan = {
            "build": self._last_attempt().get("build", 0) + 1,
            "attempt": 1,
            "tables": models.resolve_models(select, upstream),
            "since": self.settings.start_date.isoformat(),
            "through": _format_date(
                through or get_latest_shard_date(export_df, archive)
            ),
        }
        return self._attempt(plan, export_df, archive, fail_fast)

    def resume(
        self, export_df: DataFrame, *, archive: DataFrame | None = None
    ) -> dict[str, str]:
        """Resume the last build over the same shards, without rebuilding the tables it completed."""
        plan = self._last_attempt()
        if not plan:
            raise FileNotFoundError(f"no build was started at {self.path}")
        return self._attempt(
            plan | {"attempt": plan["attempt"] + 1}, export_df, archive, fail_fast=False
        )

    def update(
        self,
        export_df: DataFrame,
        run_date: date,
        *,
        select: Iterable[str] = STAR_SCHEMA,
        upstream: bool = True,
    ) -> dict[str, str]:
        """Merge recent data into staging and fact tables; rebuild non-incremental and missing tables.

        The lookback window is extended to cover missed runs. Rerunning an earlier date never reverts newer data.
        """
        read = self._reader()

        def update_table(name: str) -> str:
            model, table = MODELS[name], self.table(name)
            if model.updates is None or not table.exists():
                return self._replace(
                    name, RunContext(export_df, run_date, self.settings), read
                )
            watermark = self._reached(name) or self.settings.start_date - timedelta(
                days=1
            )
            settings = self.settings.reaching_back((run_date - watermark).days - 1)
            run = RunContext(
                export_df,
                run_date,
                settings,
                ahead=table.read() if watermark > run_date else None,
            )
            updates_df = with_run_date(
                model.updates(run, *map(read, model.needs)), run_date
            )
            new_watermark = self._through(name, max(watermark, run_date))
            log.info(
                "%s: %s",
                name,
                table.merge(updates_df, gathered=model.gathered, through=new_watermark),
            )
            return "merged"

        return self._run_all(
            models.resolve_models(select, upstream), update_table, fail_fast=False
        )

    def test(self, select: Iterable[str] = STAR_SCHEMA) -> DataFrame:
        """Run the selected tables' data quality checks, store the failures, and return one row per check."""
        checks = filter_checks(WAREHOUSE_CHECKS, models.resolve_tables(select))
        return CheckStore(self.spark, f"{self.path}/_tests").run(checks, self._reader())

    def daily_run(
        self, export_df: DataFrame, run_date: date, marts: Iterable[str] = ()
    ) -> DataFrame:
        """Update the star schema, rebuild the selected `marts`, and run the checks. Runs are idempotent."""
        self.update(export_df, run_date, select=[*STAR_SCHEMA, *marts])
        return self.test()

    def drift(self, name: str) -> DataFrame:
        """Report daily drift between an incremental fact table and a full build from the stored staging data."""
        model, read = MODELS[name], self._reader()
        if not (model.updates and model.from_tables):
            raise ValueError(f"{name} is not an incremental fact")
        return audits.drift(
            read(name),
            model.from_tables(*map(read, model.needs)),
            models.get_layout(name),
        )

    def _reader(self) -> Reader:
        """Return a cached reader for tables and views that lists each table's files only once."""
        read_cached = cache(lambda name: self.table(name).read())
        lock = Lock()

        def read(name: str) -> DataFrame:
            with lock:
                df = read_cached(stored_as(name))
            return VIEWS[name](df) if name in VIEWS else df

        return read

    def _reached(self, name: str) -> date | None:
        """Return a table's watermark: the date of the latest shard loaded into it."""
        return _parse_date(self.table(name).labels().get("through"))

    def _through(self, name: str, end_date: date | None) -> str | None:
        """Return a table's watermark label after a run through `end_date`, capped at the staging watermark."""
        staging_watermark = (
            end_date if name == "stg_events" else self._reached("stg_events")
        )
        return _format_date(
            end_date and staging_watermark and min(end_date, staging_watermark)
        )

    def _last_attempt(self) -> dict:
        filenames = self._attempts.names()
        return self._attempts.read_json(filenames[-1]) if filenames else {}

    def _attempt(
        self,
        plan: dict,
        export_df: DataFrame,
        archive: DataFrame | None,
        fail_fast: bool,
    ) -> dict[str, str]:
        self._attempts.create_json(
            f"{plan['build']:06d}-{plan['attempt']:04d}.json", plan
        )
        settings = replace(self.settings, start_date=date.fromisoformat(plan["since"]))
        run = RunContext(export_df, _parse_date(plan["through"]), settings, archive)
        read = self._reader()

        def build_table(name: str) -> str:
            if self.table(name).labels().get("build") == plan["build"]:
                return "kept"
            return self._replace(
                name, run, read, build=plan["build"], attempt=plan["attempt"]
            )

        return self._run_all(plan["tables"], build_table, fail_fast)

    def _replace(self, name: str, run: RunContext, read: Reader, **labels) -> str:
        model = MODELS[name]
        df = model.build(run, *map(read, model.needs))
        if model.updates:
            df = with_run_date(df, run.today)
        self.table(name).replace(
            df,
            gathered=model.gathered,
            through=self._through(name, run.today),
            **labels,
        )
        return "built"

    def _run_all(
        self, names: list[str], process_table: Callable[[str], str], fail_fast: bool
    ) -> dict[str, str]:
        """Process independent tables concurrently, skipping those downstream of a failure."""
        errors: dict[str, Exception] = {}
        futures: dict[str, Future] = {}

        def run_task(name: str, dependencies: list[Future]) -> str:
            if any(
                future.result() in ("failed", "skipped") for future in dependencies
            ) or (fail_fast and errors):
                return "skipped"
            try:
                return process_table(name)
            except Exception as error:
                log.error("%s failed: %s", name, str(error).partition("\n")[0])
                errors[name] = error
                return "failed"

        with ThreadPoolExecutor(self.settings.parallel_tables) as pool:
            for name in names:
                dependencies = [
                    futures[table]
                    for table in map(stored_as, MODELS[name].needs)
                    if table in futures
                ]
                futures[name] = pool.submit(
                    inheritable_thread_target(self.spark)(run_task), name, dependencies
                )
        outcomes = {name: future.result() for name, future in futures.items()}
        if errors:
            raise RunFailed(outcomes, errors) from next(iter(errors.values()))
        return outcomes


def _format_date(day: date | None) -> str | None:
    return day and day.isoformat()


def _parse_date(text: str | None) -> date | None:
    return text and date.fromisoformat(text)
