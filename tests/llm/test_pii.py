"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm import pii, queries
from clickloom.llm.boosting import fit_trees
from clickloom.llm.pii_examples import generate_training_snippets
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_fuzz_texts,
)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def find_reference_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def spans_to_tuples(spans):
    return [(span.kind, span.start, span.end) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_training_snippets(spark))


def test_base_spans_match_reference_and_are_always_retained(documents, model):
    fragments = [
        "a",
        "Z_",
        "@",
        ".",
        ".",
        "b.co",
        "-",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "1",
        "25",
        "256",
        "0001",
        "4111",
        "1111",
        "😀",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(fragments, 2500, 30)
        + generate_fuzz_texts(["1.", "22", "300.", "0000000000007."], 300, 12)
    )
    texts += [
        "a@b.co_c@d.co",
        "1.2.3.4.5.6.7.8",
        "4111 1111 1111 1111",
        LONG_TEXT + " last@example.com",
    ]
    rows = collect_sorted_by_id(
        pii.find_personal_data(documents(texts), model).drop("text")
    )
    assert [spans_to_tuples(row.base_spans) for row in rows] == [
        find_reference_spans(text) for text in texts
    ]
    assert {
        span.kind for row in rows for span in row.base_spans
    } == REFERENCE_RULES.keys()
    assert all(
        set(row.base_spans) <= set(row.spans) and row.spans == sorted(set(row.spans))
        for row in rows
    )


def test_report_counts_and_hashes_base_spans(spark, corpus_source, sample_texts):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data_findings(spark, corpus_source)),
        sample_texts,
        strict=True,
    ):
        spans = find_reference_spans(text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        card_spans = [
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b[0-9]{16}\b", text)
        ]
        assert {*formatted_spans, *card_spans} <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            formatted_spans or card_spans or "@" in text or "555-" in text
        )


REDACTION_CASES = {
    "Write to jo [at] example [dot] org today.": "Write to [EMAIL] today.",
    "Von müß.12@mail.example.com kam Post": "Von [EMAIL] kam Post",
    "😀 ring (202) 555-0143, or +1 (202) 555-0199.": "😀 ring [PHONE], or [PHONE].",
    "both 1234567812345678 8765432187654321 leaked": "both [CARD] [CARD] leaked",
    "at +1 (202) 555-0199 10.20.30.40 now": "at [PHONE] [IP] now",
    "a@example.com﻿mark": "[EMAIL]﻿mark",
    "my phone is 2025550143": "my phone is [PHONE]",
    "filed as 123-45-6789 there": "filed as [SSN] there",
}
NON_PII_TEXTS = [
    "It happened on 2021-03-04 at 12:30:45.",
    "Your order 1234567812345678 has shipped.",
    "Pi is 3.1415926535897932 or so.",
    "We counted 2025550143 stars.",
    "commit 9f1234567812345678ab was reverted",
    "Licensed under the Apache License, Version 2.0.",
]


def test_model_redacts_pii_missed_by_rules_and_preserves_other_numbers(
    documents, model
):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    docs_df = documents(texts, n_chars=-1, findings="own", spans="own")
    redacted_df = pii.redact_personal_data(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(text, len(text)) for text in REDACTION_CASES.values()] + [
        (text, -1) for text in NON_PII_TEXTS + EDGE_CASE_TEXTS
    ]
    assert [row[1:] for row in collect_sorted_by_id(redacted_df)] == [
        (*pair, "own", "own") for pair in expected
    ]


def test_model_is_accurate_and_calibrated_on_held_out_candidates(spark, model):
    holdout_df = generate_training_snippets(spark, per_case=11).join(
        generate_training_snippets(spark), "text", "left_anti"
    )
    rows = pii.build_labelled_candidates(holdout_df).collect()
    labels = np.array([row.label for row in rows])
    probabilities = model.trees.probabilities(np.array([r.features for r in rows]))
    predictions = probabilities >= [model.thresholds[row.kind] for row in rows]
    assert predictions[labels].mean() > 0.97 and labels[predictions].mean() > 0.95
    assert np.mean((probabilities - labels) ** 2) < 0.03


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(
    documents, model
):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "x@" + "a." * 100_000 + "a",
        "é a@b.co " * 20_000,
    ]
    redacted = [
        row.text
        for row in collect_sorted_by_id(
            pii.redact_personal_data(documents(texts), model)
        )
    ]
    assert redacted == [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]


def test_handles_duplicate_rows_null_ids_and_empty_input(documents, model):
    assert (
        pii.redact_personal_data(documents(["a@b.co"] * 2, [None] * 2), model).collect()
        == [(None, "[EMAIL]")] * 2
    )
    assert pii.find_personal_data(documents([]), model).collect() == []


def test_boosted_trees_learn_feature_interaction_and_match_sql_scores(spark):
    features = np.random.default_rng(0).random((1500, 2))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:800], labels[:800], trees=15).calibrated(
        features[800:1200], labels[800:1200]
    )
    probabilities = trees.probabilities(features[1200:])
    assert np.mean((probabilities > 0.5) == labels[1200:]) > 0.93
    scored_df = spark.createDataFrame(
        features[1200:].tolist(), "a double, b double"
    ).select(F.expr(trees.probability_sql("ab")))
    assert [probability for (probability,) in scored_df.collect()] == pytest.approx(
        probabilities.tolist()
    )
