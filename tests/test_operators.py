"""Test skew-resistant operators against brute force, on small inputs with a hot key, nulls and ties."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from clickloom.functions.times import MICROS_PER_MINUTE
from clickloom.operators import graphs, sequences
from clickloom.operators.joins import asof_join, lookup
from clickloom.operators.pairs import count_cooccurrences
from clickloom.operators.ranks import exact_median, rank_values
from clickloom.operators.sessions import assign_session_numbers, aggregate_sessions
from tests import brute_force
from tests.rows import make_df, parse_timestamp, sort_rows, values

KEYS = ("hot", "hot", "hot", "a", "b", "", None)


def timestamp_at_minute(minutes: float):
    return parse_timestamp("03-01") + timedelta(minutes=minutes)


@pytest.fixture(params=["even", "crowded"])
def any_segments(request, monkeypatch):
    """Run a test with the default skew threshold, then with one low enough to treat small segments as skewed."""
    if request.param == "crowded":
        monkeypatch.setattr(sequences, "MIN_CROWD", 3)


def test_scan_matches_single_window_per_group(spark, any_segments):
    rng = Random(1)
    rows = [
        (rng.choice(KEYS), position, rng.choice((None, None, -3, 0, 3)))
        for position in range(300)
    ]
    result_df = sequences.scan(
        make_df(
            spark, [*rows, ("single", 5, None)], "key string, position long, value long"
        ),
        by=["key"],
        segment=F.least(F.floor(F.col("position") / 7), F.lit(20)),
        order=["position"],
        number=sequences.RowNumber(),
        so_far=sequences.RunningSum("value"),
        overall=sequences.GroupSum("value"),
        previous=sequences.Lag("value"),
        following=sequences.Lead("value"),
        last_known=sequences.ForwardFill("value"),
        known_before=sequences.PreviousNonNull("value"),
        next_known=sequences.BackwardFill("value"),
        next_position=sequences.Lead("position", rising=True),
    )

    def first_non_null(candidates):
        return next((value for value in candidates if value is not None), None)

    expected = [("single", 5, None, 1, 0, 0, *[None] * 6)]
    for key in set(KEYS):
        _, positions, series = zip(*(row for row in rows if row[0] == key))
        for i, value in enumerate(series):
            preceding = series[:i][::-1]
            following = series[i + 1 :]
            sums = sum(filter(None, (value, *preceding))), sum(filter(None, series))
            nearest_values = map(
                first_non_null,
                (
                    preceding[:1],
                    following[:1],
                    (value, *preceding),
                    preceding,
                    (value, *following),
                    positions[i + 1 :],
                ),
            )
            expected.append((key, positions[i], value, i + 1, *sums, *nearest_values))
    assert values(result_df) == sort_rows(expected)


def test_scan_distributes_identical_hot_key_rows_across_partitions(spark):
    row_count = 8 * sequences.MIN_CROWD
    skewed_df = spark.range(row_count).select(
        F.lit("hot").alias("key"), (F.col("id") * 0).alias("time")
    )
    result_df = sequences.scan(
        skewed_df,
        by=["key"],
        segment=F.col("time"),
        order=["time"],
        number=sequences.RowNumber(),
    )
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("number"))
        .collect()
    )
    assert max(stats[1] for stats in partition_stats) < row_count / 2
    assert (
        sum(stats[2] for stats in partition_stats) == row_count * (row_count + 1) // 2
    )


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row(spark, forward, strict):
    rng = Random(2)
    left_rows = [
        (row_id, rng.choice(KEYS), timestamp_at_minute(rng.randrange(40) * 10))
        for row_id in range(80)
    ]
    right_rows = [
        (rng.choice(KEYS), timestamp_at_minute(rng.randrange(40) * 10))
        for _ in range(50)
    ]
    left_rows, right_rows = [*left_rows, (80, "hot", None)], [
        *right_rows,
        ("hot", None),
    ]
    joined_df = asof_join(
        make_df(spark, left_rows, "number long, key string, time timestamp"),
        make_df(spark, right_rows, "key string, found timestamp"),
        ["key"],
        "time",
        "found",
        forward=forward,
        strict=strict,
    )

    def find_nearest(key, left_ts):
        timestamps = [
            right_ts
            for right_key, right_ts in right_rows
            if right_key == key and None not in (key, left_ts, right_ts)
        ]
        candidates = [
            right_ts
            for right_ts in timestamps
            if (not strict if right_ts == left_ts else (right_ts > left_ts) == forward)
        ]
        return (min if forward else max)(candidates, default=None)

    assert values(joined_df) == [
        (row_id, key, left_ts, find_nearest(key, left_ts))
        for row_id, key, left_ts in left_rows
    ]


def test_lookup_is_null_safe(spark):
    input_df = make_df(spark, [("a",), ("",), (None,), (None,)], "key string")
    lookup_df = make_df(spark, [("a", 1), (None, 2)], "key string, value long")
    assert values(lookup(input_df, lookup_df, ["key"])) == [
        (None, 2),
        (None, 2),
        ("", None),
        ("a", 1),
    ]


def test_ranks_and_medians_are_exact(spark, any_segments):
    rng = Random(3)
    numbers = (
        None,
        -1e9,
        -2.5,
        0.0,
        0.0,
        1e-9,
        *(1000 + n / 100 for n in range(40)),
        1e15,
    )
    rows = [(rng.choice(KEYS), rng.choice(numbers)) for _ in range(200)] + [
        ("two", 1.0),
        ("two", 2.0),
    ]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    input_df = make_df(spark, [*rows, ("none", None)], "key string, value double")

    assert values(exact_median(input_df, ["key"], "value", "median")) == sort_rows(
        (k, median(v)) for k, v in groups.items()
    )
    assert values(rank_values(input_df, ["key"], "value")) == sort_rows(
        (
            key,
            value,
            sum(other < value for other in group),
            sum(other > value for other in group),
            len(group),
        )
        for key, group in groups.items()
        for value in set(group)
    )


@pytest.mark.parametrize(
    ("small_group", "sizes"),
    [
        (100, (0, 1, 2, 3, 12)),
        (4, (0, 1, 2, 3, 12)),
        (20, (0, 1, 2, 3, 12)),
        (4, (2, 9, 10, 11)),
    ],
    ids=["none large", "a few large", "one large", "many large that overlap"],
)
def test_cooccurrence_counts_are_exact_for_any_group_size_threshold(
    spark, small_group, sizes
):
    rng = Random(4)
    groups = [{0, *rng.sample(range(25), rng.choice(sizes))} for _ in range(40)] + [
        set(range(60))
    ]
    pair_counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    memberships = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    result_df = count_cooccurrences(
        make_df(spark, memberships, "group long, member long"), small_group
    )
    assert values(result_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    minutes = (0, 0, 30, 60, 90.0001, 119, 1440)
    intervals = [
        ("ann", timestamp_at_minute(minute), timestamp_at_minute(minute), 1)
        for minute in minutes
    ] + [("ann", timestamp_at_minute(100), timestamp_at_minute(1410), 5)]
    input_df = make_df(
        spark,
        intervals,
        "user string, start_ts timestamp, end_ts timestamp, events long",
    )
    sessions_df = aggregate_sessions(
        assign_session_numbers(input_df, "user", 30 * MICROS_PER_MINUTE, ["events"]),
        "user",
        ["events"],
    )
    assert values(sessions_df) == [
        ("ann", 1, timestamp_at_minute(0), timestamp_at_minute(60), 4),
        ("ann", 2, timestamp_at_minute(90.0001), timestamp_at_minute(1440), 8),
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain_nodes = Random(5).sample(range(200), 200)
    hub_edges = [(400, leaf) for leaf in range(300, 400)]
    edges = [
        *pairwise(chain_nodes),
        *hub_edges,
        *hub_edges,
        (500, 500),
        (601, 600),
        (600, 602),
        (602, 601),
    ]
    result_df = graphs.connected_components(
        make_df(spark, edges, "source long, target long")
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in range(301, 401)
    ]
    assert values(result_df) == [*expected, (601, 600), (602, 600)]


def test_page_rank_matches_exact_solution_within_tolerance(spark):
    chain_edges = [(source, target, 1) for source, target in pairwise(range(12))]
    edges = [
        *chain_edges,
        (11, 10, 1),
        (3, 20, 50),
        *((leaf, 0, leaf) for leaf in range(21, 40)),
    ]
    nodes_df = make_df(spark, [(node,) for node in range(40)], "node long")
    result_df = graphs.page_rank(
        nodes_df, make_df(spark, edges, "source long, target long, weight long")
    )
    assert dict(values(result_df)) == pytest.approx(
        brute_force.page_rank(range(40), edges), rel=1e-3
    )


def test_shortest_paths_has_no_hop_limit_and_prefers_smallest_predecessor(spark):
    chain_length = 2 * graphs.HOPS_PER_PASS + 1
    edges = [
        *pairwise(range(chain_length + 1)),
        (chain_length, 0),
        (50, 52),
        (0, 52),
        (60, 0),
    ]
    nodes_df = make_df(spark, [(node,) for node in range(61)], "node long")
    result_df = graphs.shortest_paths(
        nodes_df.filter("node in (0, 50)"),
        nodes_df,
        make_df(spark, edges, "source long, target long"),
    )
    expected_chain = [(node, node, node - 1) for node in range(1, chain_length + 1)]
    assert values(result_df) == [
        (0, 0, None),
        *expected_chain,
        (50, 0, None),
        (52, 1, 0),
    ]
