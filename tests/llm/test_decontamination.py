import random
import re

import numpy as np
import pyarrow.parquet as pq

from clickloom.llm import queries
from clickloom.llm.cgk import (
    FIRST_WORD,
    PassageIndex,
    PackedSequences,
    min_substring_edit_distance,
)
from clickloom.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    generate_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_symbol in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def test_bit_vector_edit_distance_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(500):
        item = rng.choices(range(4), k=rng.randint(1, 80))
        text = rng.choices(range(4), k=rng.randrange(90))
        assert min_substring_edit_distance(item, text) == reference_min_edit_distance(
            item, text
        )


def make_contaminated_texts(rng, items, count):
    """Yield texts that each contain an item with the maximum allowed edits, sometimes at the very start or end."""

    def generate_symbols(length):
        return [FIRST_WORD + int(3_000 ** rng.random()) for _ in range(length)]

    for _ in range(count):
        passage = list(item := rng.choice(items))
        for position in sorted(
            rng.sample(range(len(item)), len(item) // 5), reverse=True
        ):
            passage[position : position + 1] = rng.choice(
                [[], generate_symbols(1), [*generate_symbols(1), passage[position]]]
            )
        yield generate_symbols(rng.choice([0, 1, 30])) + passage + generate_symbols(
            rng.choice([0, 1, 30])
        )


def test_recall_at_max_edit_distance_against_brute_force():
    rng = random.Random(1)
    items = [
        [FIRST_WORD + int(3_000 ** rng.random()) for _ in range(length)]
        for length in range(5, 100, 3)
    ]
    texts = list(make_contaminated_texts(rng, items, 500))
    distances = {
        (t, i): min_substring_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) // 5
    }
    index = PassageIndex(
        [np.array(item, np.int32) for item in items], edit_rate=0.2, recall=0.95
    )
    matches = index.search(PackedSequences.of([*map(np.array, texts)]))
    assert (
        matches.items() <= expected.items()
        and len(matches) >= 0.95 * len(expected) >= 475
    )


def test_leak_report_flags_only_sample_documents_containing_benchmark_items(
    spark, corpus_source, sample_texts
):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = [
        normalize(text)
        for text in pq.read_table(f"{corpus_source}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    expected_counts = [
        sum(item in text for item in items) for text in map(normalize, sample_texts)
    ]
    rows = collect_sorted_by_id(queries.benchmark_leaks(spark, corpus_source))
    assert [(row.n_items, row.contaminated) for row in rows] == [
        (n, n > 0) for n in expected_counts
    ] and any(expected_counts)


def test_find_leaks_handles_edge_cases_with_single_and_multiple_blocks(
    spark, documents
):
    item_words = generate_words(30, seed=1, vocabulary=10**6)
    other_item = " ".join(generate_words(12, seed=2, vocabulary=10**6))
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, other_item),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    cases = {
        f"{LONG_TEXT} {' '.join(item_words)}": [(0, 1)],
        "!!\n".join(item_words).upper(): [(0, 1)],
        f"{prose(40, 3)} {' '.join(item_words[:9] + ['new'] + item_words[10:])}. {other_item}": [
            (0, None),
            (0, 2),
            (1, 1),
        ],
        f"{other_item} " * 3_000: [(0, None), (0, 2)],
        " ".join(item_words[:15]): [],
        " ".join(item_words[15:]): [],
    } | {text: [] for text in EDGE_CASE_TEXTS}
    docs = documents([*cases], leaks="replaced", all_leaks="own")
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    for block_characters in (10**6, 200):
        rows = collect_sorted_by_id(
            find_leaks(docs, benchmark, block_characters=block_characters)
        )
        assert [(row.leaks, row.all_leaks) for row in rows] == [
            (leaks, "own") for leaks in cases.values()
        ]


def test_drop_contaminated_preserves_clean_rows(spark, documents):
    item = prose(20, seed=1)
    benchmark = spark.createDataFrame([(1, item)], BENCHMARK_SCHEMA)
    docs = documents(
        [item, item, None, "clean", "clean"], [1, None, None, 2, 2], leaks="own"
    )
    assert collect_sorted_by_id(drop_contaminated(docs, benchmark)) == [
        (None, None, "own"),
        (2, "clean", "own"),
        (2, "clean", "own"),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert drop_contaminated(documents([]), benchmark).collect() == []
