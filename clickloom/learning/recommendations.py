"""Product recommendations based on each user's category affinity.

A product's score is the probability that the user interacts with its category, times the product's
recent share of that category. Both are estimated from counts. Because the ranking within a category
is the same for all users, a small candidate set per user is guaranteed to contain the top products,
which avoids scoring each user against the whole catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import (
    event_sort_key,
    has_user,
    is_event,
    latest_non_empty,
)
from clickloom.functions.text import normalize_label
from clickloom.operators.joins import lookup
from clickloom.operators.picking import top_per_key
from clickloom.operators.sequences import GroupSum, RowNumber, magnitude_segment, scan
from clickloom.session import checkpoint

INTERACTION_EVENTS = ("view_item", "add_to_cart", "purchase")

# Half-life of the exponential time decay applied to product interest.
HALF_LIFE_DAYS = 21

# Weight of the global popularity prior, as a pseudo-count of products in a user's history.
PRIOR_PRODUCTS = 3

_USER = "user_pseudo_id"
_PRODUCT = "product_item_id"
_RANK_BLOCK_SIZE = 10_000


def _aggregate_interactions(items: DataFrame, before: date) -> DataFrame:
    """Aggregate to one row per user and product, so repeated clicks never count as more than one user."""
    sort_key = event_sort_key("item_index")
    return (
        items.filter(
            is_event(*INTERACTION_EVENTS)
            & has_user()
            & (F.col("event_date_dt") < F.lit(before))
        )
        .groupBy(_USER, _PRODUCT)
        .agg(
            F.pow(
                0.5, F.datediff(F.lit(before), F.max("event_date_dt")) / HALF_LIFE_DAYS
            ).alias("interest"),
            latest_non_empty("item_category", sort_key).alias("category"),
            F.max(F.when(F.col("item_category") != "", sort_key)).alias(
                "category_order"
            ),
        )
    )


def _rank_products(interactions: DataFrame) -> DataFrame:
    """Return each product's rank and share in two rows: per category (`shelf` = category) and global (null `shelf`)."""
    products = interactions.groupBy(_PRODUCT).agg(
        normalize_label(F.max_by("category", "category_order")).alias("category"),
        F.greatest(F.round(F.sum("interest"), 9), F.lit(1e-9)).alias("interest"),
    )
    exploded = checkpoint(
        products.withColumn("shelf", F.explode(F.array("category", F.lit(None))))
    )
    negated_interest = -F.col("interest")
    ranked = scan(
        exploded.withColumn("falling", negated_interest),
        by=["shelf"],
        segment=magnitude_segment(negated_interest * 1000),
        order=["falling", _PRODUCT],
        rank=RowNumber(),
        shelf_interest=GroupSum("interest"),
    )
    share = F.col("interest") / F.col("shelf_interest")
    return ranked.select(_PRODUCT, "category", "shelf", "rank", share.alias("share"))


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Repeat each row for `rank` 1 to `max_rank`, repartitioning by block to avoid skew from crawlers."""
    blocks = df.withColumn(
        "block", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANK_BLOCK_SIZE)))
    ).repartition(_USER, "block")
    return blocks.withColumn(
        "rank",
        F.explode(
            F.sequence(
                "block", F.least(F.col("block") + _RANK_BLOCK_SIZE - 1, max_rank)
            )
        ),
    )


def recommend(items: DataFrame, before: date, top_k: int = 10) -> DataFrame:
    """Return the `top_k` highest-scoring unseen products per user, based on interactions before the given date."""
    interactions = checkpoint(_aggregate_interactions(items, before))
    products = checkpoint(_rank_products(interactions))
    categories = products.filter(F.col("shelf").isNull()).select(_PRODUCT, "category")
    seen = lookup(interactions.select(_USER, _PRODUCT), categories, [_PRODUCT])
    seen_counts = checkpoint(
        seen.select(_USER, F.explode(F.array("category", F.lit(None))).alias("shelf"))
        .groupBy(_USER, "shelf")
        .agg(F.count("*").alias("met"))
    )

    # Over-fetch each ranking by the user's seen count, so `top_k` candidates remain after the anti join.
    candidate_ranks = _explode_ranks(seen_counts, F.col("met") + top_k)
    candidates = (
        lookup(candidate_ranks, products, ["shelf", "rank"], "inner")
        .select(_USER, _PRODUCT)
        .distinct()
    )
    unseen = candidates.join(interactions, [_USER, _PRODUCT], "left_anti")

    is_category_level = F.col("shelf").isNotNull()
    shares = products.groupBy(_PRODUCT, "category").agg(
        F.max(F.when(is_category_level, F.col("share"))).alias("of_category"),
        F.max(F.when(~is_category_level, F.col("share"))).alias("of_shop"),
    )
    affinities = seen_counts.filter(is_category_level).select(
        _USER, F.col("shelf").alias("category"), "met"
    )
    score = F.coalesce(
        F.col("met") * F.col("of_category"), F.lit(0.0)
    ) + PRIOR_PRODUCTS * F.col("of_shop")
    scored = lookup(
        lookup(unseen, shares, [_PRODUCT]), affinities, [_USER, "category"]
    ).withColumn("score", score)
    top_products = top_per_key(
        scored, [_USER], [F.desc("score"), _PRODUCT], top_k, "rec_rank"
    )
    return top_products.select(_USER, "rec_rank", _PRODUCT, "score")
