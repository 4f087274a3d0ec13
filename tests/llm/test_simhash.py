import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clickloom.llm import queries, simhash
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, prose, generate_words


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_pairs_brute_force(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def signed(value):
    return value - (value >> 63 << 64)


def test_sample_components_match_brute_force(spark, corpus_source, sample_texts):
    fingerprints = [plain_fingerprint(text) for text in sample_texts]
    rows = collect_sorted_by_id(queries.near_duplicate_groups(spark, corpus_source))
    assert [row.fingerprint for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in rows] == find_connected_components(
        len(fingerprints), find_pairs_brute_force(fingerprints)
    )


def test_edge_cases_and_incremental_edits_match_brute_force(documents):
    base_words = generate_words(400, seed=1)
    edited_texts = [
        " ".join(base_words[: 400 - 2 * step] + generate_words(2 * step, seed=2))
        for step in range(40)
    ]
    texts = [*EDGE_CASE_TEXTS, "two words", prose(70_000, seed=3), *edited_texts]
    fingerprints = [*map(plain_fingerprint, texts)]
    rows = collect_sorted_by_id(
        simhash.find_near_duplicates(documents(texts, fingerprint="own"))
    )
    assert [row.fingerprint for row in rows] == [*map(signed, fingerprints)]
    assert [row.component_id for row in rows] == find_connected_components(
        len(fingerprints), find_pairs_brute_force(fingerprints)
    )
    assert [row.component_id for row in rows[:4]] == [0] * 4


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_distance(distance):
    for fixed_bits in (0, simhash.build_covering_masks(3)[0]):
        masks = simhash.build_covering_masks(distance, fixed_bits)
        assert len(masks) == 2 ** (distance + 1) - 1 and all(
            mask & fixed_bits == fixed_bits != mask for mask in masks
        )
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], distance
        ):
            assert any(not mask & sum(flipped_bits) for mask in masks)


@pytest.mark.parametrize("bucket_size", [16, simhash.BUCKET_SIZE])
def test_skewed_buckets_preserve_connected_components(spark, bucket_size):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 21)]
    fingerprints = sorted(
        {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(8)))
            for _ in range(700)
        }
    )
    index_by_fingerprint = {signed(value): i for i, value in enumerate(fingerprints)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in index_by_fingerprint], "fingerprint long"
    )
    edges = [
        (index_by_fingerprint[a], index_by_fingerprint[b])
        for a, b in simhash.find_spanning_edges(fingerprints_df, 3, bucket_size)
        .distinct()
        .collect()
    ]
    component_ids = find_connected_components(len(fingerprints), edges)
    assert component_ids == find_connected_components(
        len(fingerprints), find_pairs_brute_force(fingerprints)
    ) and 1 < len(set(component_ids)) < len(fingerprints)


def test_deduplication_keeps_one_row_per_component(documents):
    text_a, text_b, text_c = (prose(60, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
        (9, None),
    ]
    docs_df = documents(
        [text for _, text in rows] + [""] * 3000,
        [doc_id for doc_id, _ in rows] + [*range(10, 3010)],
        identity="own",
        rank=1,
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(5, text_a), (None, text_b), (5, text_c), (9, None)]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        ((*row, "own", 1) for row in expected), key=str
    )


def test_empty_input_returns_no_rows(documents):
    assert simhash.find_near_duplicates(documents([])).collect() == []
