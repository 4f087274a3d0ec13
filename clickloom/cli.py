"""Build, update, test and report on a web analytics warehouse."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import JOBS, get_job_description
from clickloom.plans.models import GROUPS, MODELS, STAR_SCHEMA
from clickloom.plans.warehouse import RunFailed, Warehouse
from clickloom.session import clear_scratch, start_session
from clickloom.settings import Settings
from clickloom.sources import archive
from clickloom.sources.export import read_export
from clickloom.sources.tables import output_table
from clickloom.streaming import daily, intraday
from clickloom.streaming.runtime import Feed

DAILY_STREAMS = {
    "stg_events": daily.stage_continuously,
    "live_sessions": daily.track_sessions,
    "order_refunds": daily.match_refunds,
    "checkout_timeouts": daily.alert_on_checkouts,
}
INTRADAY_STREAMS = {
    "hourly_events": intraday.count_hourly,
    "active_users": intraday.count_active_users,
    "live_gap_sessions": intraday.track_gap_sessions,
}

_SETTING_TYPES = {
    "int": int,
    "date": date.fromisoformat,
    "datetime | None": datetime.fromisoformat,
}


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    chosen = {
        setting.name: getattr(args, setting.name, setting.default)
        for setting in fields(Settings)
    }
    return Warehouse(spark, args.target, Settings(**chosen))


def _read_archive(spark: SparkSession, args: Namespace) -> DataFrame | None:
    loaded, _ = archive.archive_tables(spark, args.target)
    return loaded.read() if loaded.exists() else None


def _report_table_results(outcomes: dict[str, str]) -> int:
    for name, outcome in outcomes.items():
        print(f"{name:28} {outcome}")
    return int("failed" in outcomes.values())


def _report_test_results(results: DataFrame, strict: bool) -> int:
    tests = results.collect()
    failing = [test for test in tests if test.failures]
    for test in failing:
        print(
            f"{test.status}: {test.table_name}.{test.column_name} has {test.failures} failures of {test.test_name}"
        )
    print(f"{len(tests) - len(failing)} of {len(tests)} tests passed")
    return int(any(strict or test.status == "error" for test in failing))


def build(spark: SparkSession, args: Namespace) -> int:
    """Build tables in full, from the export and any archive that was loaded."""
    outcomes = _build_warehouse(spark, args).build(
        read_export(spark, args.export),
        through=args.through,
        archive=_read_archive(spark, args),
        select=args.select,
        upstream=args.upstream,
    )
    return _report_table_results(outcomes)


def resume(spark: SparkSession, args: Namespace) -> int:
    """Finish a build that stopped, keeping the tables that it completed."""
    export = read_export(spark, args.export)
    return _report_table_results(
        _build_warehouse(spark, args).resume(export, archive=_read_archive(spark, args))
    )


def daily_run(spark: SparkSession, args: Namespace) -> int:
    """Merge recent shards into staging and facts, rebuild the dimensions and run the tests."""
    results = _build_warehouse(spark, args).daily_run(
        read_export(spark, args.export), args.run_date, args.marts
    )
    return _report_test_results(results, args.strict)


def test(spark: SparkSession, args: Namespace) -> int:
    """Run the declared tests and store what fails."""
    return _report_test_results(
        _build_warehouse(spark, args).test(args.select), args.strict
    )


def load_archive(spark: SparkSession, args: Namespace) -> None:
    """Load shards that were archived as JSON, for the next build to include."""
    archive.ingest_lines(
        archive.read_lines(spark, args.folder),
        *archive.archive_tables(spark, args.target),
    )


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table uses any more."""
    warehouse = _build_warehouse(spark, args)
    for name in MODELS:
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run one ready-made job over a source folder, and store its result under its name."""
    output_table(spark, args.target, args.job).replace(
        JOBS[args.job](spark, args.source)
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from export files as they land."""
    feed = Feed(spark, args.landing, args.target, args.files_per_batch, args.interval)
    if args.table in INTRADAY_STREAMS:
        INTRADAY_STREAMS[args.table](feed, lateness=args.lateness).awaitTermination()
    else:
        DAILY_STREAMS[args.table](feed).awaitTermination()


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clickloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        action=None
    )

    def command(action: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=action.__doc__, description=action.__doc__
        )
        added.add_argument(
            "--target", required=True, help="the folder of the stored tables"
        )
        added.set_defaults(action=action)
        return added

    loading, selecting, testing = (ArgumentParser(add_help=False) for _ in range(3))
    loading.add_argument(
        "--export",
        required=True,
        help="the Parquet files or shard folders of the event export",
    )
    for setting in fields(Settings):
        flag = "--" + setting.name.replace("_", "-")
        kind = _SETTING_TYPES[setting.type]
        loading.add_argument(
            flag, type=kind, default=setting.default, help="default: %(default)s"
        )
    selecting.add_argument(
        "--select",
        nargs="+",
        default=STAR_SCHEMA,
        help=f"tables, or: {', '.join(GROUPS)}",
    )
    testing.add_argument(
        "--strict", action="store_true", help="exit with 1 on warnings too"
    )

    options = command(build, loading, selecting)
    options.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the last shard to take; default: the latest",
    )
    options.add_argument(
        "--no-upstream",
        dest="upstream",
        action="store_false",
        help="use needed tables as stored",
    )
    command(resume, loading)
    options = command(daily_run, loading, testing)
    options.add_argument(
        "--run-date",
        type=date.fromisoformat,
        required=True,
        help="the last shard to take",
    )
    options.add_argument(
        "--marts",
        nargs="+",
        default=(),
        help="marts, or groups of them, to rebuild as well",
    )
    command(test, selecting, testing)
    command(load_archive).add_argument("folder", help="holds events_yyyyMMdd/*.json")
    command(unused)
    options = command(run)
    options.add_argument(
        "job", choices=JOBS, metavar="job", help="see the jobs command"
    )
    options.add_argument(
        "--source", required=True, help="holds raw_events.parquet and the other inputs"
    )
    options = command(stream)
    options.add_argument("table", choices=DAILY_STREAMS | INTRADAY_STREAMS)
    options.add_argument(
        "--landing", required=True, help="the folder in which export files arrive"
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the job stops when it has caught up",
    )
    options.add_argument(
        "--lateness",
        help="such as '3 days'; intraday tables then forget older state and later rows",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status. Without a session, it starts one and tidies up after itself."""
    args = _parser().parse_args(argv)
    if args.action is None:
        print(*(f"{name:30} {get_job_description(name)}" for name in JOBS), sep="\n")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    session = spark or start_session()
    try:
        return args.action(session, args) or 0
    except RunFailed as failure:
        logging.getLogger(__name__).exception("the run failed")
        return _report_table_results(failure.outcomes)
    finally:
        if spark is None:
            clear_scratch(session)
