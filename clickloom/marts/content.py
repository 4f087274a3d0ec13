"""Content marts: page performance and site navigation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import alias_columns
from clickloom.functions.events import SESSION_KEY_COLUMNS, has_session
from clickloom.functions.numbers import total
from clickloom.operators import graphs
from clickloom.operators.joins import lookup
from clickloom.operators.picking import top_per_key
from clickloom.operators.ranks import exact_median
from clickloom.operators.sequences import Lead, scan, time_segment
from clickloom.session import checkpoint, run_concurrently


def page_performance(pageviews: DataFrame) -> DataFrame:
    """Aggregate views, users, entrances, exits and time on page for each canonical page.

    Views without a session count as views but are excluded from entrances, exits and time on page.
    """
    in_session = F.col("tracked")
    views = checkpoint(
        pageviews.filter(F.col("page_key").isNotNull()).select(
            "page_key",
            "page_domain",
            "page_path",
            "user_pseudo_id",
            "is_entrance",
            "is_exit",
            has_session().alias("tracked"),
            F.when(has_session(), F.col("time_on_page_sec")).alias("seconds"),
        )
    )
    exit_count = F.count_if(in_session & F.col("is_exit"))
    page_metrics = views.groupBy("page_key", "page_domain", "page_path").agg(
        F.count("*").alias("views"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if(in_session).alias("session_views"),
        F.count_if(in_session & F.col("is_entrance")).alias("entrances"),
        exit_count.alias("exits"),
        F.try_divide(exit_count, F.count_if(in_session)).alias("exit_rate"),
        F.avg("seconds").alias("avg_time_on_page_sec"),
    )
    return page_metrics.join(
        exact_median(views, ["page_key"], "seconds", "median_time_on_page_sec"),
        "page_key",
        "left",
    )


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """Count transitions between consecutive page views within a session, excluding self-transitions."""
    time_column = "event_timestamp_utc"
    page = F.struct("page_key", "page_path")
    views = pageviews.filter(has_session()).select(
        *SESSION_KEY_COLUMNS, time_column, "event_id", page.alias("left")
    )
    view_pairs = scan(
        views,
        by=SESSION_KEY_COLUMNS,
        segment=time_segment(time_column),
        order=[time_column, "event_id"],
        entered=Lead("left"),
    )
    transition_columns = {
        "from_page_key": "left.page_key",
        "to_page_key": "entered.page_key",
        "from_path": "left.page_path",
        "to_path": "entered.page_path",
    }
    transitions = view_pairs.filter(F.col("left.page_key") != F.col("entered.page_key"))
    return transitions.groupBy(*alias_columns(transition_columns)).agg(
        F.count("*").alias("moves")
    )


def next_pages(pageviews: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` next pages for each page, with their share of its outgoing transitions."""
    transitions = checkpoint(page_transitions(pageviews))
    outgoing_totals = transitions.groupBy("from_page_key").agg(
        F.sum("moves").alias("all_moves")
    )
    top_transitions = top_per_key(
        transitions,
        ["from_page_key"],
        [F.desc("moves"), "to_page_key"],
        limit,
        "next_rank",
    )
    return top_transitions.join(outgoing_totals, "from_page_key").select(
        *transitions.columns,
        (F.col("moves") / F.col("all_moves")).alias("share"),
        "next_rank",
    )


def _site_graph(pageviews: DataFrame) -> list[DataFrame]:
    """Return the site graph's nodes (viewed pages, as in `dim_page`) and weighted edges (page transitions)."""
    pages = pageviews.filter(F.col("page_key").isNotNull())
    nodes = pages.select(
        F.col("page_key").alias("node"), "page_domain", "page_path", "page_query_clean"
    ).distinct()
    edges = (
        page_transitions(pageviews)
        .select("from_page_key", "to_page_key", "moves")
        .toDF("source", "target", "weight")
    )
    return run_concurrently(
        pageviews.sparkSession, lambda: checkpoint(nodes), lambda: checkpoint(edges)
    )


def page_importance(pageviews: DataFrame) -> DataFrame:
    """Compute each page's PageRank over the observed transitions."""
    nodes, edges = _site_graph(pageviews)
    weighted_degrees = (
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            total(F.when(F.col("end") == "target", F.col("weight"))).alias("in_moves"),
            total(F.when(F.col("end") == "source", F.col("weight"))).alias("out_moves"),
        )
    )
    ranked_pages = (
        nodes.join(weighted_degrees, "node", "left")
        .fillna(0)
        .join(graphs.page_rank(nodes, edges), "node")
    )
    return ranked_pages.select(
        F.col("node").alias("page_key"), "page_path", "in_moves", "out_moves", "score"
    )


def click_depth(pageviews: DataFrame) -> DataFrame:
    """Compute each page's shortest-path distance from a home page over observed transitions; null if unreachable."""
    nodes, edges = _site_graph(pageviews)
    home_pages = nodes.filter(
        (F.col("page_domain") != "")
        & (F.col("page_path") == "/")
        & (F.col("page_query_clean") == "")
    )
    return lookup(
        nodes, graphs.shortest_paths(home_pages, nodes, edges), ["node"]
    ).select(
        F.col("node").alias("page_key"),
        "page_domain",
        "page_path",
        "depth",
        F.col("via").alias("via_page_key"),
    )
