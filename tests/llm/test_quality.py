import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from clickloom.llm import quality, queries
from clickloom.llm.decision_lists import DecisionList, Threshold, learn_decision_list
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_fuzz_texts,
    prose,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, quality int"


def compute_reference_base_metrics(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference(documents):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_texts = [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words,
            unique_words + ["x"] * 50,
            unique_words + ["x"] * 51,
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        LONG_TEXT,
        "a b\n" * 100_000,
        *generate_fuzz_texts([*"ab  \n\n\r#😀", "a ", "b "], 1000, 60),
    ]
    evaluated_df = quality.evaluate_quality(
        documents(texts, n_words="replaced", fields="own"), DecisionList()
    )
    assert [
        row[1:]
        for row in collect_sorted_by_id(evaluated_df.select("doc_id", *BASE_COLUMNS))
    ] == [compute_reference_base_metrics(text) for text in texts]
    assert evaluated_df.filter(F.col("kept") == F.col("base_failed")).isEmpty()


def test_sample_report_matches_reference(spark, corpus_source, sample_texts):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, corpus_source))
    assert [row[1:7] for row in rows] == [
        compute_reference_base_metrics(text) for text in sample_texts
    ]
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in rows
    )


def test_learned_rules_generalize_to_held_out_documents(spark, large_source):
    docs_df, labels_df = (
        queries.read_table(spark, large_source, name)
        for name in ("documents", "labels")
    )
    rules = quality.fit_quality_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_documents=1_000
    )
    holdout_df = quality.evaluate_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    ).filter("not base_failed")
    pass_rate_by_label = dict(
        holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05, str(rules)


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6_000) for name in "abcd"}
    should_reject = (features["a"] > 0.8) | (features["b"] > 0.6) & (
        features["c"] <= 0.3
    )
    rules = learn_decision_list(
        features, should_reject ^ (rng.random(6_000) < 0.03)
    ).rules
    rejected = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert np.mean(rejected == should_reject) > 0.99 and sum(map(len, rules)) <= 8
    assert learn_decision_list(features, rng.random(6_000) < 0.1).rules == ()


def test_rejects_by_first_matching_rule_and_preserves_extra_columns(documents):
    symbol_threshold = Threshold("symbols_per_word", True, 0.5)
    capital_threshold = Threshold("capital_share", True, 0.5)
    rules = DecisionList(((symbol_threshold, capital_threshold), (capital_threshold,)))
    clean_text = prose(80, seed=0)
    texts = [
        clean_text,
        clean_text.upper().replace(" ", "# "),
        clean_text.upper(),
        None,
        clean_text,
        clean_text,
    ]
    docs_df = documents(texts, [None, 1, 2, 3, 4, 4], kept="own", fields="own")
    reasons = [
        row.rejected_by
        for row in collect_sorted_by_id(quality.evaluate_quality(docs_df, rules))
    ]
    assert reasons[:3] == [
        None,
        "symbols_per_word > 0.5 and capital_share > 0.5",
        "capital_share > 0.5",
    ]
    assert collect_sorted_by_id(quality.filter_by_quality(docs_df, rules)) == [
        (doc_id, clean_text, "own", "own") for doc_id in (None, 4, 4)
    ]


def test_learns_no_rules_from_uninformative_labels_or_empty_input(spark, documents):
    docs_df = documents(
        [prose(80, seed) for seed in range(20)], bad="own", quality="own"
    )
    for labels in (
        [],
        [(None, 0), (1, None), (99, 0), (2, 1), (2, 0)],
        [(i, 0) for i in range(20)],
    ):
        assert (
            quality.fit_quality_rules(
                docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
            )
            == DecisionList()
        )
    rules = quality.fit_quality_rules(
        documents([]), spark.createDataFrame([(1, 0)], LABEL_SCHEMA)
    )
    assert quality.evaluate_quality(documents([]), rules).collect() == []
