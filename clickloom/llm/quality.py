"""Evaluate document quality with text statistics, two base rules and a learned decision list.

Words are delimited by ASCII whitespace. All statistics are computed in a single column expression
using only DataFrame functions, in O(n log n) for n words, so evaluating a corpus needs no shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.columns import (
    bind,
    make_struct,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from clickloom.llm.decision_lists import DecisionList, learn_decision_list

MAX_TRAINING_DOCUMENTS = 20_000

LEAST_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def fit_quality_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> DecisionList:
    """Fit rules that predict `quality` 0 in `labels_df` (doc_id, quality) for documents passing the base rules.

    Features for at most `max_documents` labelled documents, sampled by hash, are collected to the
    driver. Null labels and ids are ignored, and a document with multiple labels gets the lowest.
    Without enough examples of both classes, the decision list keeps every document.
    """
    doc_labels_df = (
        labels_df.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
    )
    matched_labels_df = doc_labels_df.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(F.xxhash64("doc_id")).limit(
        max_documents
    )
    examples_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    features_df = with_struct_fields(
        examples_df,
        bind(
            _counts(text_or_empty()),
            lambda counts: make_struct(
                n=counts, shares=_compute_ratio_features(counts)
            ),
        ),
    )
    training_df = features_df.filter(~_fails_base_rules(F.col("n"))).select(
        F.xxhash64("doc_id", "text").alias("draw"), "bad", "shares"
    )
    sample = training_df.orderBy("draw").limit(max_documents).collect()
    feature_names = training_df.schema["shares"].dataType.names
    features = np.array([row["shares"] for row in sample], float).reshape(
        -1, len(feature_names)
    )
    return learn_decision_list(
        dict(zip(feature_names, features.T)),
        np.array([row["bad"] for row in sample], bool),
    )


def evaluate_quality(docs_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics, `base_failed`, `kept` and `rejected_by` (the matching learned rule, if any).

    A text fails the base rules if it has fewer than 50 words, or if over half of its words are in
    repeated trigrams. Null and empty texts therefore fail, with all counts zero. Each row is
    evaluated independently and in full, so duplicate rows are preserved.
    """
    return with_struct_fields(docs_df, _evaluate_text(text_or_empty(), rules))


def filter_by_quality(docs_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with the input columns unchanged."""
    kept_col = unused_column_name(docs_df, "kept")
    return (
        with_struct_fields(
            docs_df,
            make_struct(**{kept_col: _evaluate_text(text_or_empty(), rules)["kept"]}),
        )
        .filter(F.col(kept_col))
        .drop(kept_col)
    )


def _evaluate_text(text: Column, rules: DecisionList) -> Column:
    def apply_rules(counts: Column) -> Column:
        base_failed = _fails_base_rules(counts)
        rejected_by = bind(_compute_ratio_features(counts), rules.rejection)
        result = counts.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & rejected_by.isNull()
        )
        return result.withField("rejected_by", rejected_by)

    return bind(_counts(text), apply_rules)


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < LEAST_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _counts(text: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
            "n_exclamations": count_matches("[!?]"),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return bind(
        all_words,
        lambda words: bind(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def make_ngram(_: Column, start: Column) -> Column:
        return make_struct(
            words=F.concat_ws(" ", *(words[start + k] for k in range(REPEAT_WINDOW))),
            start=start,
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1)["words"] == ngram["words"]) | (
                F.get(sorted_ngrams, i + 1)["words"] == ngram["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))),
        make_ngram,
    )
    return bind(bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)


def _compute_ratio_features(counts: Column) -> Column:
    """Compute the features available to learned rules. All are largely independent of text length."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return make_struct(
        symbols_per_word=safe_ratio("n_symbols", "n_words"),
        capital_share=safe_ratio("n_capitals", "word_chars"),
        digit_share=safe_ratio("n_digits", "word_chars"),
        exclamations_per_word=safe_ratio("n_exclamations", "n_words"),
        repeated_word_share=safe_ratio("n_repeat_words", "n_words"),
        duplicate_line_share=safe_ratio("n_dup_lines", "n_lines"),
        distinct_word_share=safe_ratio("n_distinct_words", "n_words"),
        mean_word_length=safe_ratio("word_chars", "n_words"),
        words_per_line=safe_ratio("n_words", "n_lines"),
    )
