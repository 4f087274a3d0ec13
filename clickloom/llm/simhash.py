"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Fingerprints are bucketed with the bit masks from Pagh, "Locality-sensitive Hashing without False
Negatives" (2016): any pair within the Hamming distance threshold collides under at least one mask, so
the search is exact. Fingerprints are deduplicated first, and oversized buckets are split recursively on
the bits outside their mask, so no task ever holds more than `bucket_size` fingerprints of one bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickloom.llm.batches import map_batches, map_column, to_utf8_bytes
from clickloom.llm.columns import array_literal, make_struct, unused_column_name
from clickloom.operators.graphs import connected_components
from clickloom.operators.joins import broadcast_if_small, lookup
from clickloom.session import materialize

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 3, 3, 42
BUCKET_SIZE = 2048

# The number of masks doubles with each additional bit of Hamming distance.
_MAX_SUPPORTED_DISTANCE = 8
_VOTE_BATCH_SIZE = 2**15


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Replace `text` with `fingerprint`, a long containing the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words forms
    a single shingle. Null texts and texts without words get a fingerprint of zero.
    """
    return map_column(
        docs, "text", partial(_fingerprint_batch, shingle_words), "fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and `component_id`, the minimum doc_id in its connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits, so all texts without words form
    one cluster. Duplicate rows are preserved. `component_id` is null only if all the cluster's ids are null.
    """
    fingerprints = materialize(
        compute_fingerprints(docs.select("doc_id", "text"), shingle_words),
        "fingerprints",
    )
    clusters = _cluster_fingerprints(
        fingerprints, F.col("doc_id"), max_distance, bucket_size
    )
    component_ids = clusters.groupBy("class").agg(F.min("first").alias("component_id"))
    labeled = lookup(clusters, component_ids, ["class"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, labeled, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` cluster, the one with the minimum doc_id, with all its columns.

    Null ids sort last, and ties are broken by a content hash. Texts are shuffled only if
    the keys of the dropped rows are too large to broadcast.
    """
    key_col = unused_column_name(docs, "identity")
    rank_col = unused_column_name(docs, "rank")
    keyed_docs = docs.withColumn(
        key_col,
        make_struct(
            unnamed=F.isnull("doc_id"), doc_id=F.col("doc_id"), text=F.xxhash64("text")
        ),
    )
    fingerprints = materialize(
        compute_fingerprints(keyed_docs.select(key_col, "text"), shingle_words),
        "fingerprints",
    )
    canonical_keys = (
        _cluster_fingerprints(fingerprints, F.col(key_col), max_distance, bucket_size)
        .groupBy("class")
        .agg(F.min("first").alias(key_col))
    )
    keep_flags = fingerprints.select(key_col, F.lit(False).alias("stays")).union(
        canonical_keys.select(key_col, F.lit(True))
    )
    key_stats = keep_flags.groupBy(key_col).agg(
        F.max("stays").alias("stays"), F.count_if(~F.col("stays")).alias("rows")
    )
    duplicate_keys = materialize(
        key_stats.filter(~F.col("stays") | (F.col("rows") > 1)), "contested-rows"
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays").select(key_col)
    if not tied_keys.isEmpty():
        tiebreaker = F.xxhash64(F.struct("*").dropFields("text").cast("string"))
        tied_rows = keyed_docs.join(
            broadcast_if_small(tied_keys), key_col, "left_semi"
        ).withColumn(rank_col, tiebreaker)
        ranked = tied_rows.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        deduplicated = deduplicated.unionByName(
            ranked.filter(F.col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(key_col)


def build_covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks extending `base_mask`, such that some mask excludes any `max_distance` other bits.

    With d = `max_distance`, each free bit is assigned a nonzero (d + 1)-bit vector. Each such vector v defines
    a mask of the bits whose vectors have an odd dot product with v. For any d vectors, some v is orthogonal to all.
    """
    # Unit vectors come first, so that every mask gains a bit as long as more than d bits are free.
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not base_mask & bit
    ]
    assignments = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return sorted(
        {
            base_mask
            | sum(bit for bit, vector in assignments if (vector & v).bit_count() % 2)
            for v in vectors
        }
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return (source, target) edges that preserve connectivity of distinct fingerprints: a spanning forest per bucket."""
    if (
        not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE
        or bucket_size < 2**max_distance
    ):
        raise ValueError(
            f"max_distance must be 0 to {_MAX_SUPPORTED_DISTANCE}, and bucket_size at least 2 ** max_distance"
        )
    bucket_cols, final_buckets = ["mask", "key"], []
    entries = _explode_covering_masks(
        fingerprints.withColumn("mask", F.lit(0).cast("long")), [0], max_distance
    )
    while True:
        sizes = entries.groupBy(*bucket_cols).count()
        oversized = materialize(
            sizes.filter(F.col("count") > bucket_size).select(*bucket_cols),
            "crowded-buckets",
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        within_limit = (
            lookup(entries, oversized, bucket_cols, "left_anti") if masks else entries
        )
        final_buckets.append(
            within_limit.groupBy(*bucket_cols).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )
        if not masks:
            break
        rebucketed = _explode_covering_masks(
            lookup(entries, oversized, bucket_cols, "left_semi"), masks, max_distance
        )
        entries = materialize(rebucketed.distinct(), "finer-buckets")
    candidate_buckets = (
        reduce(DataFrame.union, final_buckets)
        .select("members")
        .filter(F.size("members") > 1)
    )
    return map_batches(
        candidate_buckets,
        partial(_find_bucket_edges, max_distance),
        "source long, target long",
    )


def _explode_covering_masks(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each entry into one row per covering mask that extends its current mask, which must be in `masks`."""
    families = array_literal(
        [build_covering_masks(max_distance, mask) for mask in masks],
        "array<array<long>>",
    )
    family = F.map_from_arrays(array_literal(masks, "array<long>"), families)[
        F.col("mask")
    ]
    exploded = entries.select("fingerprint", F.explode(family).alias("mask"))
    return exploded.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum `sort_key` as `first` and its cluster id as `class`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance, bucket_size)
    )
    clustered = distinct.join(
        components.toDF("fingerprint", "class"), "fingerprint", "left"
    )
    return materialize(
        clustered.withColumn("class", F.coalesce("class", "fingerprint")), "classes"
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = np.zeros((len(texts), 64), bool)
    for fingerprint, text in zip(fingerprints, to_utf8_bytes(texts)):
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        votes = np.zeros(64, np.int64)
        while len(hash_batch := np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), "<u8")):
            bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hash_batch
            )
        fingerprint[:] = votes > 0
    return pa.array(np.packbits(fingerprints, bitorder="little").view("<i8"))


def _find_bucket_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket, vectorized per batch, and link each member to its union-find root."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        bits = members.view(np.uint64)
        ends = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(members))
        parents, left = indices.copy(), indices
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < ends[left]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            _union_sets(parents, matches, matches + offset)
        roots = _find_roots(parents, indices)
        is_child = roots != indices
        yield pa.record_batch(
            {"source": members[is_child], "target": members[roots[is_child]]}
        )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parents[np.maximum(left, right)] = np.minimum(left, right)
