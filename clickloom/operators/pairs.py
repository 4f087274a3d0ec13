"""Co-occurrence counts for pairs of group members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup
from clickloom.session import checkpoint

# An event has at most about 200 items, so only outlier baskets exceed this.
SMALL_GROUP_THRESHOLD = 256

_NUM_SALTS = 16


def count_cooccurrences(
    memberships: DataFrame, small_group_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Count shared groups for each member pair a < b with at least two, given distinct (group, member) rows.

    Small groups enumerate all their pairs, which bounds the work per input row. Large groups are usually
    only checked for candidate pairs, which come from small groups or from intersections with other
    large groups (every pair in such an intersection is in the result). The counts are exact.
    """
    frequent_members = (
        memberships.groupBy("member").count().filter(F.col("count") > 1).drop("count")
    )
    memberships = lookup(memberships, frequent_members, ["member"], "left_semi")
    with_group_size = checkpoint(
        lookup(memberships, memberships.groupBy("group").count(), ["group"])
    )
    small_groups = with_group_size.filter(
        F.col("count").between(2, small_group_threshold)
    )
    large_groups = with_group_size.filter(
        F.col("count") > small_group_threshold
    ).select("group", "member")

    members = small_groups.groupBy("group").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    following_members = F.slice("members", F.col("position") + 2, F.size("members"))
    small_group_pairs = (
        members.select("members", F.posexplode("members").alias("position", "a"))
        .select("a", F.explode(following_members).alias("b"))
        .groupBy("a", "b")
        .count()
    )
    if large_groups.isEmpty():
        return small_group_pairs.filter(F.col("count") > 1)

    small_group_pairs = checkpoint(small_group_pairs)
    pair_counts = small_group_pairs.union(
        _count_large_group_pairs(large_groups, small_group_pairs.select("a", "b"))
    )
    return (
        pair_counts.groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 1)
    )


def _count_large_group_pairs(
    large_groups: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count the large groups containing each candidate pair and each pair shared by multiple large groups."""

    def estimate_self_join_cost(column: str) -> float:
        return (
            large_groups.groupBy(column)
            .count()
            .agg(F.sum(F.pow("count", 2)))
            .first()[0]
        )

    # When large groups overlap heavily, enumerating their pairs is cheaper than searching the overlaps.
    if estimate_self_join_cost("group") <= estimate_self_join_cost("member"):
        return _generate_pairs(large_groups).groupBy("a", "b").count()
    overlaps = _generate_pairs(
        large_groups.select("member", "group").toDF("group", "member")
    )
    shared_pairs = _generate_pairs(
        overlaps.select(F.struct("a", "b"), "group").toDF("group", "member")
    )
    matched_on_a = (
        candidates.union(shared_pairs.select("a", "b"))
        .distinct()
        .join(large_groups.toDF("group", "a"), "a")
    )
    return (
        matched_on_a.join(large_groups.toDF("group", "b"), ["group", "b"], "left_semi")
        .groupBy("a", "b")
        .count()
    )


def _generate_pairs(memberships: DataFrame) -> DataFrame:
    """Generate all member pairs a < b per group. The self-join is salted to spread each group across tasks."""
    left = memberships.toDF("group", "a").withColumn(
        "salt", F.pmod(F.hash("a"), F.lit(_NUM_SALTS))
    )
    right = memberships.toDF("group", "b").withColumn(
        "salt", F.explode(F.lit(list(range(_NUM_SALTS))))
    )
    return (
        left.join(right, ["group", "salt"])
        .filter(F.col("a") < F.col("b"))
        .select("group", "a", "b")
    )
