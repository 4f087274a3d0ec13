"""Scalability tests for large exports: efficient query plans, skew handling and shared storage."""

import re
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import session
from clickloom.core import activity, orders
from clickloom.core.loading import load_orders, load_sessions
from clickloom.jobs import JOBS
from clickloom.marts import sketches
from clickloom.operators import graphs, joins
from clickloom.plans import incremental
from clickloom.plans import queries as runs
from clickloom.plans.warehouse import Warehouse
from clickloom.quality.checks import Check, find_failures
from clickloom.sources import places, schemas, tables
from clickloom.sources.export import Sources, read_export
from clickloom.sources.tables import Layout, write_output_table
from clickloom.staging import events, pivots
from clickloom.staging.loading import load_staged, materialize_staged
from clickloom.streaming.queries import stream_stg_events
from tests.rows import make_event, make_df, item, parse_timestamp, values, write_rows


@pytest.fixture
def plan(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture(scope="module")
def stored_events(spark, sources):
    return write_output_table(
        events.stage_events(Sources(spark, sources["untidy"]).raw_events),
        None,
        "stg_events",
        events.LAYOUT,
    )


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_name}\b", plan, re.MULTILINE))


def test_staging_partially_deduplicates_before_single_shuffle(spark, sources, plan):
    staging_plan = plan(load_staged(spark, sources["untidy"]))
    assert count_plan_nodes(staging_plan, "Exchange") == 1
    assert re.search(r"row_number\(\), 1, Partial", staging_plan)
    assert "GreaterThanOrEqual(table_suffix,20210126)" in staging_plan


def test_staging_allows_predicate_pushdown_and_column_pruning(spark, sources, plan):
    assert "In(event_name, [purchase,refund])" in plan(
        load_orders(spark, sources["untidy"])
    )
    channels_plan = plan(
        load_sessions(spark, sources["untidy"]).select("traffic_medium")
    )
    read_schema = re.search("ReadSchema: .*", channels_plan)[0]
    assert "traffic_source" in read_schema and not re.search(
        "device|geo|ecommerce|items", read_schema
    )


def test_wildcard_path_allows_column_pruning(spark, tmp_path, plan):
    write_rows(tmp_path / "events_20210301/0.parquet", [make_event()])
    assert "device" not in plan(
        events.stage_events(read_export(spark, f"{tmp_path}/events_*")).select(
            "geo_city"
        )
    )


@pytest.mark.parametrize(
    ("build", "shuffles"),
    [(activity.fact_event, 0), (activity.fact_sessions, 2), (orders.fact_order, 1)],
)
def test_fact_plans_have_no_joins_or_event_params(stored_events, plan, build, shuffles):
    fact_plan = plan(build(stored_events))
    assert (
        count_plan_nodes(fact_plan, "Exchange"),
        count_plan_nodes(fact_plan, "Join"),
    ) == (shuffles, 0)
    assert "event_params" not in fact_plan


def test_pivot_does_not_explode_or_shuffle(stored_events, plan):
    pivot_plan = plan(
        pivots.pivot_key_values(
            stored_events, "event_params", pivots.STANDARD_EVENT_PARAMS
        )
    )
    assert (
        count_plan_nodes(pivot_plan, "Exchange")
        == count_plan_nodes(pivot_plan, "Generate")
        == 0
    )


def test_session_update_rereads_only_affected_partitions(spark, source_of):
    source = source_of(
        make_event(at="02-01", session=1),
        make_event(at="02-02", session=2),
        make_event(at="03-20", session=2),
    )
    staged_df = write_output_table(
        events.stage_events(Sources(spark, source).raw_events),
        None,
        "stg_events",
        events.LAYOUT,
    )
    updates_df = incremental.session_updates(staged_df, parse_timestamp("03-20").date())
    # Corrupt this partition after its keys have been scanned, so reading it again would fail.
    Path(
        next(
            file for file in staged_df.inputFiles() if "2021-02-01" in file
        ).removeprefix("file:")
    ).write_text("")
    assert values(updates_df, "ga_session_id", "events") == [(2, 2)]


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark, plan):
    skew_spark = session.configure(spark.newSession())
    skew_spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    skew_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    skew_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 5000)
    df = skew_spark.range(90_000, numPartitions=8).select(
        key.alias("key"), F.md5(F.col("id").cast("string"))
    )
    joined_df = joins.lookup(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize(
    ("limit", "broadcasts"), [(session.BROADCAST_BYTES, 1), (10, 0)]
)
def test_recent_keys_are_broadcast_only_within_threshold(
    spark, source_of, plan, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    source = source_of(
        make_event(at="02-02", user=None),
        make_event(at="02-02"),
        make_event(at="03-20", user=None),
    )
    affected_df = incremental.get_events_for_recent_keys(
        load_staged(spark, source),
        ["user_pseudo_id"],
        parse_timestamp("03-20").date(),
        days=7,
    )
    assert count_plan_nodes(plan(affected_df), "BroadcastExchange") == broadcasts
    assert values(affected_df, "user_pseudo_id") == [(None,), (None,)]


def test_shuffle_partition_count_scales_with_input_and_never_decreases(spark):
    isolated_spark = spark.newSession()
    for input_bytes, expected_partitions in (
        (2**20, 8),
        (2**40, 65_536),
        (2**30, 65_536),
        (100 * 2**40, session.MAX_SHUFFLE_PARTITIONS),
    ):
        session.tune_shuffle_partitions(isolated_spark, input_bytes)
        assert session.get_shuffle_partitions(isolated_spark) == expected_partitions


def test_tuning_preserves_user_config(spark):
    isolated_spark = spark.newSession()
    user_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        "spark.sql.autoBroadcastJoinThreshold": "5m",
    }
    for name, value in user_conf.items():
        isolated_spark.conf.set(name, value)
    session.tune_shuffle_partitions(session.configure(isolated_spark), 2**40)
    assert {name: isolated_spark.conf.get(name) for name in user_conf} == user_conf


def test_skewed_date_partition_is_written_by_multiple_tasks(spark):
    isolated_spark = session.configure(spark.newSession())
    isolated_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    day = F.lit(parse_timestamp("03-01").date()).alias("day")
    df = isolated_spark.range(100_000, numPartitions=8).select(
        day, F.md5(F.col("id").cast("string")).alias("key")
    )
    assert (
        len(
            write_output_table(df, None, "hot", Layout(partition_by="day")).inputFiles()
        )
        >= 4
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    row_id = F.col("id")
    page_id = (
        F.when(row_id % 100 == 0, -1).when(row_id % 130 == 1, -2).otherwise(row_id)
    )
    views_df = spark.range(260_000).select(
        F.lit("page_view").alias("event_name"),
        F.date_add(
            F.lit(parse_timestamp("03-01").date()), (row_id % 7).cast("int")
        ).alias("event_date_dt"),
        F.concat(F.lit("https://shop.example/"), page_id).alias("page_location"),
        (row_id % 100_003).cast("string").alias("user_pseudo_id"),
        F.lit("mobile").alias("device_category"),
    )
    assert values(sketches.top_pages(views_df), "approx_views") == [
        (pytest.approx(2600, abs=520),)
    ]
    weekly_df = sketches.active_users(sketches.daily_user_sketches(views_df)).filter(
        "period = 'week'"
    )
    assert (
        values(weekly_df, "approx_users") == [(pytest.approx(100_003, rel=0.03),)] * 2
    )


def test_intermediate_results_use_shared_dir_and_temp_files_are_removed(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    with session.held(spark.range(3), spark) as df:
        files = [Path(file.removeprefix("file:")) for file in df.inputFiles()]
        assert all(file.is_relative_to(shared_dir) for file in files)
    assert not any(file.exists() for file in files)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(cluster)


def test_blocked_join_distributes_all_hot_key_pairs_across_tasks(spark):
    left_df, right_df = (
        spark.range(1000).select(
            F.lit("(not set)").alias("key"), F.col("id").alias(name)
        )
        for name in "ab"
    )
    pairs_df = joins.blocked_join(
        session.checkpoint(left_df), session.checkpoint(right_df), ["key"]
    )
    rows_per_task = [
        count for _, count in values(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == pairs_df.distinct().count() == 1_000_000
    assert max(rows_per_task) <= 500_000


@pytest.fixture
def checkpointed(monkeypatch, plan):
    """Return a function that captures the query plans of the DataFrames a module checkpoints."""

    def capture_plans(module) -> list[str]:
        plans = []

        def checkpoint_spy(df):
            plans.append(plan(df))
            return session.checkpoint(df)

        monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
        return plans

    return capture_plans


def test_unaffected_history_is_filtered_before_shuffle(stored_events, checkpointed):
    plans = checkpointed(incremental)
    incremental.session_updates(stored_events, parse_timestamp("04-11").date())
    nodes_bottom_up = re.findall(
        r"^\(\d+\) (Exchange|\w+Join)\b", plans[-1], re.MULTILINE
    )
    assert nodes_bottom_up == ["BroadcastHashJoin", "Exchange"]


def test_small_merge_does_not_shuffle_existing_keys(spark, tmp_path, checkpointed):
    table = tables.Table(spark, str(tmp_path), Layout(("id",)))
    plans = checkpointed(tables)
    assert (
        table.replace(spark.range(1000)).merge(spark.range(995, 1005)).replaced_rows
        == 5
    )
    assert not re.search(r"^\(\d+\) Exchange", plans[-1], re.MULTILINE)


def get_shuffle_origins(plan: str, column: str) -> list[str]:
    """Return the shuffle origin of each Exchange node whose input includes the column."""
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*, ([A-Z_]+),",
        plan,
        re.MULTILINE,
    )
    return [
        origin for columns, origin in exchanges if re.search(rf"\b{column}#", columns)
    ]


REBALANCE_SHUFFLE_ORIGIN = "REBALANCE_PARTITIONS_BY_COL"


@pytest.fixture
def written(monkeypatch):
    """Capture the query plan of every write, keyed by table name."""
    plans, original_write = {}, tables.Table._write

    def write_spy(table, df, path):
        write_plan = table.spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        plans.setdefault(Path(table.path).name, []).append(write_plan)
        original_write(table, df, path)

    monkeypatch.setattr(tables.Table, "_write", write_spy)
    return plans


def test_backfill_deduplicates_without_shuffling_full_rows(spark, source_of, written):
    assert values(
        runs.warehouse_backfill(spark, source_of(make_event(), make_event(late=1))),
        "events",
    ) == [(1,)]
    assert [get_shuffle_origins(plan, "items") for plan in written["stg_events"]] == [
        [REBALANCE_SHUFFLE_ORIGIN]
    ] * 2


def test_write_keeps_large_same_day_runs_in_place_and_compacts_small_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(places, "MIN_FILE_ROWS", 3)
    for file in "ab":
        on_time_events = [make_event(user=file, session=i) for i in range(3)]
        write_rows(
            tmp_path / f"export/{file}.parquet",
            [*on_time_events, make_event(at="02-27", user=file, late=2)],
        )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.build(read_export(spark, str(tmp_path / "export")), select=["stg_events"])
    partition_dfs = [
        warehouse.table("stg_events").read([day])
        for day in ("2021-03-01", "2021-02-27")
    ]
    assert [(df.count(), len(df.inputFiles())) for df in partition_dfs] == [
        (6, 2),
        (2, 1),
    ]


@pytest.mark.parametrize("limit", [session.BROADCAST_BYTES, 0])
def test_deduplicate_for_write_matches_stage_events(spark, sources, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    for name, size in (("BLOCK_ROWS", 8), ("STRETCH_ROWS", 64), ("MIN_FILE_ROWS", 3)):
        monkeypatch.setattr(places, name, size)
    export_df = Sources(spark, sources["untidy"]).raw_events
    row_json = F.to_json(F.struct("*"))
    deduplicated_df = events.deduplicate_for_write(
        events.stage_deliveries_with_positions(export_df)
    )
    assert values(deduplicated_df, row_json) == values(
        events.stage_events(export_df), row_json
    )


def test_position_columns_are_omitted_when_not_unique_or_stable(spark, source_of):
    export_df = Sources(spark, source_of(make_event())).raw_events
    duplicated_df = export_df.crossJoin(spark.range(2)).drop("id")
    assert places.place_columns(export_df)
    assert not any(
        map(
            places.place_columns,
            (duplicated_df, export_df.union(export_df), export_df.dropDuplicates()),
        )
    )
    assert values(
        incremental.build_staging_rows(export_df, None, None, archive=duplicated_df),
        "from_archive",
    ) == [(False,)]


def test_large_merge_copies_unchanged_rows_without_shuffle(
    spark, tmp_path, monkeypatch, written
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    table = tables.Table(spark, str(tmp_path / "numbers"), Layout(("id",)))
    table.replace(spark.range(10_000, numPartitions=1))
    assert (
        table.merge(
            spark.range(100, 9_000).filter("id < 5000 or id % 100 = 0")
        ).replaced_rows
        == 4_940
    )
    assert values(table.read()) == [(i,) for i in range(10_000)]
    assert not get_shuffle_origins(written["numbers"][-1], "id")


def test_unique_check_groups_digests_as_binary_without_string_collisions(spark, plan):
    digest = "0a" * 16
    keys = [
        digest,
        digest,
        digest.upper(),
        digest + "\n",
        "\n" * 16,
        "",
        "",
        None,
        None,
    ]
    df = spark.range(1, numPartitions=2).select(F.explode(F.lit(keys)).alias("key"))
    failures_df = find_failures([Check("keys", "key", "unique")], lambda _: df)
    assert not get_shuffle_origins(plan(failures_df), "key")
    assert values(failures_df, "offender") == [("",), (digest,)]


def test_page_rank_iterations_do_not_broadcast(spark, monkeypatch, plan):
    plans = []

    def checkpoint_spy(df):
        checkpointed_df = session.checkpoint(df)
        plans.append(plan(df))
        return checkpointed_df

    monkeypatch.setattr(graphs, "checkpoint", checkpoint_spy)
    cycle_edges_df = spark.range(4).selectExpr(
        "id AS source", "(id + 1) % 4 AS target", "1 AS weight"
    )
    assert (
        values(graphs.page_rank(spark.range(4).toDF("node"), cycle_edges_df), "score")
        == [(pytest.approx(0.25),)] * 4
    )
    assert "isFinalPlan=true" in plans[-1] and "Broadcast" not in plans[-1]


def test_incremental_staging_deduplicates_without_shuffling_full_rows(
    spark, source_of, written
):
    source = source_of(make_event(at="03-27"), make_event(at="03-27", late=3))
    assert values(
        runs.stg_events_incremental(spark, source, runs.WEEKLY_RUNS[:2]), "table_suffix"
    ) == [("20210330",)]
    assert [get_shuffle_origins(plan, "items") for plan in written["stg_events"]] == [
        [REBALANCE_SHUFFLE_ORIGIN]
    ] * 2


def test_fact_event_is_written_from_staged_partitions_without_shuffle(
    spark, source_of, written
):
    counts_df = runs.warehouse_full_build(
        spark, source_of(make_event()), select=["fact_event"]
    )
    assert ("fact_event", "core", 1) in values(counts_df)
    assert not get_shuffle_origins(written["fact_event"][0], "event_id")


def test_stream_deduplicates_without_shuffling_full_rows(spark, source_of, written):
    assert values(
        stream_stg_events(spark, source_of(make_event(), make_event(late=1))),
        "table_suffix",
    ) == [("20210302",)]
    assert [get_shuffle_origins(plan, "items") for plan in written["stg_events"]] == [
        [REBALANCE_SHUFFLE_ORIGIN]
    ] * 2


def test_resumed_build_stages_once_and_deduplicates_without_shuffling_full_rows(
    spark, source_of, written
):
    report_df = runs.warehouse_resume(
        spark, source_of(make_event(), make_event(late=1))
    )
    assert ("stg_events", 1, True, 1, 1) in values(report_df)
    assert [get_shuffle_origins(plan, "items") for plan in written["stg_events"]] == [
        [REBALANCE_SHUFFLE_ORIGIN]
    ]


def test_load_before_partition_overwrite_deduplicates_without_shuffling_full_rows(
    spark, source_of, written
):
    assert values(
        runs.stg_events_day_overwrite(
            spark, source_of(make_event(), make_event(late=1))
        ),
        "rows_after",
    ) == [(1,)]
    assert get_shuffle_origins(written["stg_events"][0], "items") == [
        REBALANCE_SHUFFLE_ORIGIN
    ]


def test_pageview_surrogate_keys_are_added_after_last_shuffle(
    spark, source_of, written
):
    source = source_of(make_event(at="03-27"), make_event(at="03-30"))
    views_df = runs.fact_pageview_incremental(spark, source, runs.WEEKLY_RUNS[:2])
    assert values(views_df, "view_number_in_session", "is_exit") == [
        (1, False),
        (2, True),
    ]
    for plan in written["fact_pageview"]:
        assert REBALANCE_SHUFFLE_ORIGIN in get_shuffle_origins(
            plan, "event_id"
        ) and not get_shuffle_origins(plan, "session_key")


@pytest.fixture(scope="module")
def bulky_source(spark, tmp_path_factory):
    """Create three single-event files, each padded to 9 MB with random bytes in an unused column."""
    source_dir = tmp_path_factory.mktemp("bulky")
    schema = StructType(list(schemas.EVENTS)).add("noise", "binary")
    for user in "abc":
        row = make_event(user=user, noise=Random(0).randbytes(9 * 2**20))
        write_rows(source_dir / f"raw_events.parquet/{user}.parquet", [row], schema)
    return str(source_dir)


@pytest.fixture
def most_tasks(spark, request):
    """Measure a workload's maximum tasks per stage, in a session that splits scans by size only, not core count."""

    def get_max_tasks(workload) -> int:
        isolated_spark = spark.newSession()
        sc = spark.sparkContext
        isolated_spark.conf.set("spark.sql.files.minPartitionNum", "1")
        isolated_spark.conf.set("spark.sql.shuffle.partitions", "1")
        sc.setLocalProperty("spark.jobGroup.id", request.node.name)
        try:
            workload(isolated_spark)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        return max(
            stage.numTasks
            for job in jobs
            for stage in map(tracker.getStageInfo, job.stageIds)
            if stage
        )

    return get_max_tasks


def test_materialize_staged_parallelism_scales_with_export_size(
    bulky_source, most_tasks
):
    assert (
        most_tasks(lambda spark: materialize_staged(spark, bulky_source, "items")) == 3
    )


def test_custom_params_pivot_parallelism_scales_with_export_size(
    bulky_source, most_tasks
):
    assert (
        most_tasks(
            lambda spark: JOBS["custom_params_pivot"](spark, bulky_source).collect()
        )
        == 3
    )


def test_event_params_pivot_parallelism_scales_with_export_size(
    bulky_source, most_tasks
):
    assert (
        most_tasks(
            lambda spark: JOBS["event_params_pivot"](spark, bulky_source).collect()
        )
        == 3
    )


def test_stg_events_parallelism_scales_with_export_size(bulky_source, most_tasks):
    assert (
        most_tasks(lambda spark: JOBS["stg_events"](spark, bulky_source).collect()) == 3
    )


def test_resumed_build_removes_many_duplicates_without_shuffling_full_rows(
    spark, source_of, written, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4_000)
    source = source_of(*(make_event(session=i // 2, late=i % 2) for i in range(8_000)))
    report = values(runs.warehouse_resume(spark, source))
    assert {
        ("stg_events", 1, True, 4_000, 4_000),
        ("fact_sessions", 2, False, 4_000, 4_000),
    } <= set(report)
    assert [get_shuffle_origins(plan, "items") for plan in written["stg_events"]] == [
        [REBALANCE_SHUFFLE_ORIGIN]
    ]


def test_session_surrogate_keys_are_added_after_last_shuffle(spark, source_of, written):
    runs.warehouse_full_build(spark, source_of(make_event()), select=["fact_sessions"])
    [plan] = written["fact_sessions"]
    assert REBALANCE_SHUFFLE_ORIGIN in get_shuffle_origins(
        plan, "ga_session_id"
    ) and not get_shuffle_origins(plan, "session_key")


def test_position_blocks_are_lossless_at_every_density(spark):
    rng = Random(0)
    densities = (0, 0.01, 0.3, 0.7, 0.99, 1)
    rows = [
        (str(density), row_index, rng.random() < density)
        for density in densities
        for row_index in range(places.BLOCK_ROWS + 100)
    ]
    df = make_df(
        spark, rows, f"{places.FILE} string, {places.ROW} long, wanted boolean"
    )
    blocks_df = places.build_position_blocks(df.filter("wanted"))
    for how, predicate in (("left_semi", "wanted"), ("left_anti", "not wanted")):
        assert values(
            places.filter_by_position(df, F.broadcast(blocks_df), how)
        ) == values(df.filter(predicate))
    assert places.estimate_block_bytes(blocks_df) < len(rows) / 6


def test_custom_params_pivot_does_not_sort_or_shuffle_param_arrays(
    spark, source_of, plan
):
    source = source_of(
        make_event(params={"test_arm": "a"}),
        make_event(params={"test_arm": "b"}, late=1),
    )
    pivot_df = JOBS["custom_params_pivot"](spark, source)
    assert count_plan_nodes(plan(pivot_df), "Sort") == 0 and not get_shuffle_origins(
        plan(pivot_df), "event_params"
    )
    assert values(pivot_df, "test_arm") == [("b",)]


@pytest.mark.parametrize("limit", [session.BROADCAST_BYTES, 0])
def test_deduplicate_by_position_matches_stage_events(
    spark, sources, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    export_df = Sources(spark, sources["untidy"]).raw_events
    row_json = F.to_json(F.struct("*"))
    actual_df = events.deduplicate_by_position(
        events.stage_deliveries_with_positions(export_df)
    )
    expected_df = events.stage_events(export_df)
    assert actual_df.schema == expected_df.schema
    assert values(actual_df, row_json) == values(expected_df, row_json)


def test_event_params_pivot_does_not_sort_or_shuffle_param_arrays(
    spark, source_of, plan
):
    source = source_of(
        make_event(params={"page_title": "a"}),
        make_event(params={"page_title": "b"}, late=1),
    )
    pivot_df = JOBS["event_params_pivot"](spark, source)
    assert count_plan_nodes(plan(pivot_df), "Sort") == 0 and not get_shuffle_origins(
        plan(pivot_df), "event_params"
    )
    assert values(pivot_df, "page_title") == [("b",)]


def test_advisory_partition_size_is_capped_once_cores_are_saturated(spark):
    isolated_spark = spark.newSession()
    partition_sizes = set()
    for bytes_per_core in (40 * 2**20, 400 * 2**20, 2**40):
        session.tune_shuffle_partitions(
            isolated_spark, bytes_per_core * spark.sparkContext.defaultParallelism
        )
        partition_sizes.add(
            int(
                isolated_spark.conf.get(
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes"
                )
            )
        )
    assert partition_sizes == {32 * 2**20}


@pytest.mark.parametrize(
    ("name", "column"), [("stg_events", "geo_city"), ("stg_items", "product_item_id")]
)
def test_staging_does_not_sort_or_shuffle_wide_rows(
    spark, source_of, plan, name, column
):
    source = source_of(
        *(
            make_event(geo={"city": text}, items=[item(text)], late=late)
            for late, text in enumerate("ab")
        )
    )
    df = JOBS[name](spark, source)
    assert count_plan_nodes(plan(df), "Sort") == 0 and not get_shuffle_origins(
        plan(df), "event_name"
    )
    assert values(df, column) == [("b",)]
