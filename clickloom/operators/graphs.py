"""Graph algorithms implemented as iterative joins and aggregations.

Edges are (source, target) rows. All state is checkpointed to shared storage between passes, so losing
an executor costs at most one pass, and only counts and sums are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup
from clickloom.session import checkpoint, materialize

# Hops planned as one job. Higher values need fewer checkpoints but may run further past convergence.
HOPS_PER_PASS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each non-root node, where `component` is the root: its smallest node.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which collapse a chain in a logarithmic number of passes.
    """
    links = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    links = materialize(links.filter(F.col("high") != F.col("low")).distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)).distinct(), "links")
    return links.toDF("node", "component")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.toDF("node", "other").union(links.select("low", "high"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        _symmetrize_edges(links)
        .groupBy(F.col("node").alias("low"))
        .agg(F.min("other").alias("least"))
    )
    return lookup(links, min_neighbours, ["low"], "inner").select(
        "high", F.least("low", "least").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup(links, min_neighbours, ["high"], "inner").select(
        new_high.alias("high"), F.col("least").alias("low")
    )


def _add_self_loops(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a self-loop, flagged `stay`, to each node so that each hop's join preserves the node's own state."""
    loops = nodes.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(True).alias("stay"),
    )
    return materialize(
        edges.withColumn("stay", F.lit(False)).unionByName(
            loops, allowMissingColumns=True
        ),
        "edges",
    )


def _propagate_state(edges: DataFrame, state: DataFrame) -> GroupedData:
    """Join each edge to its source node's state and group by target node.

    Neither side is broadcast, however small, because it would go through the driver again on every pass.
    """
    messages = lookup(
        edges,
        state.withColumnRenamed("node", "source").hint("merge"),
        ["source"],
        "inner",
    )
    return messages.groupBy(F.col("target").alias("node"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each node's normalised, weighted PageRank to within `tolerance` of its exact value.

    Scores are proportional to the solution of x = teleport + damping * inflow, for any teleport term.
    Iteration stops once no score changes by more than a fraction of that term, which bounds the
    relative error by the same fraction. Rescaling between passes only speeds up convergence.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = lookup(edges, out_weights, ["source"]).withColumn(
        "share", F.col("weight") / F.col("outflow")
    )
    graph = _add_self_loops(nodes, transitions.select("source", "target", "share"))
    dangling_flags = graph.groupBy(F.col("source").alias("node")).agg(
        F.every("stay").alias("dead_end")
    )
    scores = checkpoint(
        dangling_flags.withColumns({"score": F.lit(1.0), "change": F.lit(float("inf"))})
    )

    def get_previous(column: str) -> Column:
        return F.max(F.when(F.col("stay"), F.col(column)))

    teleport = 0.0
    while True:
        num_nodes, total_mass, dangling_mass, max_delta = scores.agg(
            F.count("*"),
            F.sum("score"),
            F.sum(F.when(F.col("dead_end"), F.col("score"))),
            F.max("change"),
        ).first()
        if num_nodes == 0 or max_delta <= 0.45 * tolerance * teleport:
            return scores.select(
                "node", (F.col("score") / (total_mass or 1.0)).alias("score")
            )
        teleport = (1 - damping) + damping * (dangling_mass or 0.0) / total_mass
        scores = scores.withColumn("score", F.col("score") * (num_nodes / total_mass))
        inflow = F.coalesce(F.sum(F.col("share") * F.col("score")), F.lit(0.0))
        score = teleport + damping * inflow
        aggs = [
            get_previous("dead_end").alias("dead_end"),
            score.alias("score"),
            F.abs(score - get_previous("score")).alias("change"),
        ]
        for _ in range(HOPS_PER_PASS):
            scores = _propagate_state(graph, scores).agg(*aggs)
        scores = checkpoint(scores)


def shortest_paths(
    start_nodes: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each reachable node's minimum hop count (`depth`) and smallest shortest-path predecessor (`via`)."""
    graph = _add_self_loops(nodes, edges.select("source", "target"))
    null_node = F.lit(None).cast(nodes.schema["node"].dataType)
    visited = start_nodes.select(
        "node", F.struct(F.lit(0).alias("depth"), null_node.alias("via")).alias("route")
    )
    extended_route = F.struct(
        (F.col("route.depth") + 1).alias("depth"), F.col("source").alias("via")
    )
    shortest_route = F.min(
        F.when(F.col("stay"), F.col("route")).otherwise(extended_route)
    ).alias("route")
    hops = 0
    while True:
        for _ in range(HOPS_PER_PASS):
            visited = _propagate_state(graph, visited).agg(shortest_route)
        visited = checkpoint(visited)
        hops = hops + HOPS_PER_PASS
        if visited.filter(F.col("route.depth") == hops).isEmpty():
            return visited.select("node", "route.*")
