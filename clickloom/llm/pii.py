"""Detect and redact PII with boosted trees over candidate spans, using only DataFrame functions.

Spans matched by the strict base rules are always redacted. High-recall patterns generate many more
candidates, which may overlap. The trees score each candidate on its format and context, and a
calibrated threshold per PII kind determines whether it is redacted. Scoring is a single column
expression over the text, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.boosting import BoostedTrees, fit_trees
from clickloom.llm.columns import (
    bind,
    make_struct,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from clickloom.llm.spans import (
    find_matches,
    max_preceding_ends,
    redact_spans,
    make_span,
)

MAX_TRAINING_CANDIDATES = 30_000

# Cost of a false negative (missed span) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 2.0


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# Strict patterns and the validators their matches must pass. The lookbehinds and possessive quantifiers
# don't affect what matches; they ensure linear time and avoid stack overflows on long alphanumeric runs.
BASE_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.contains("@"),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
}

PII_KINDS = (*BASE_RULES, "ipv6", "ssn", "iban")

# High-recall patterns for candidate generation. Their matches may overlap.
CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++\x20?(?:@|[\[(]at[\])])\x20?[\p{L}0-9-]++"
        r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\p{L}0-9-]++)++",
    ),
    ("ip", r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ("card", r"[0-9](?<![0-9]{2})[0-9]{11,18}(?![0-9])"),
    (
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}([\x20.-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
    ),
    (
        "phone",
        r"(?=[+(0-9])(?<![0-9])(?:\+?1[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
    ),
    ("phone", r"[+0](?<![0-9]0)[0-9]{1,4}(?:[\x20./-]?[0-9]){6,11}(?![0-9])"),
    ("ipv6", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
    ("ssn", r"[0-9](?<![0-9]{2})[0-9]{2}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    (
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4})(?:\x20?[0-9]{4}){2,6}(?:\x20?[0-9]{1,3})?(?!\w)",
    ),
)

# Only search for these kinds if the text contains one of their substrings, which is much cheaper to check.
_PREFILTER_SUBSTRINGS = {"email": ("@", "[at", "(at"), "ipv6": (":",)}

# Context keywords that indicate PII, and those that indicate other numbers and codes.
_PII_CONTEXT_KEYWORDS = (
    "call",
    "phone",
    "tel",
    "telefon",
    "téléphone",
    "teléfono",
    "mobile",
    "cell",
    "fax",
    "contact",
    "mail",
    "email",
    "card",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
    "account",
    "iban",
    "ssn",
    "security",
    "ip",
    "host",
)
_NON_PII_CONTEXT_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "ean",
    "sku",
    "part",
    "ref",
    "ticket",
    "build",
    "version",
    "release",
    "section",
    "timestamp",
    "total",
    "count",
    "checksum",
    "bestellung",
    "commande",
    "pedido",
)


def _build_context_pattern(keywords: tuple[str, ...]) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"


# Features that count a pattern's matches in a candidate's value, or in the text before or after it.
_COUNT_FEATURE_PATTERNS = (
    *(
        ("value", pattern)
        for pattern in (
            "[0-9]",
            r"\p{L}",
            r"\x20",
            r"\.",
            "-",
            ":",
            "/",
            r"[(\[]",
            r"^\+",
            "::",
        )
    ),
    *(
        ("value", pattern)
        for pattern in (
            "^0",
            "^1",
            "[0-9]{5,}",
            r"\p{L}{2}$",
            r"\.(?:png|jpg|gif|svg|css|js)$",
        )
    ),
    *(
        ("before", pattern)
        for pattern in (
            r"[\p{L}0-9_]\z",
            r"\w[.,/-]\z",
            r"[0-9]\x20\z",
            r"[#$€£=]\x20?\z",
        )
    ),
    *(
        ("after", pattern)
        for pattern in (r"^[\p{L}0-9_]", r"^[.,/:-][0-9]", r"^\x20[0-9]")
    ),
    ("before", _build_context_pattern(_PII_CONTEXT_KEYWORDS)),
    ("before", _build_context_pattern(_NON_PII_CONTEXT_KEYWORDS)),
)


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees and, per PII kind, the minimum probability at which a candidate is redacted."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_span_model(
    annotated_df: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> SpanModel:
    """Fit a model on rows of `text` and `spans`, the (kind, start, end) of all PII in the text.

    At most `max_candidates` labelled candidates, sampled by hash, are collected to the driver.
    Candidates from 75% of the texts train the trees; the rest are held out for calibration and
    threshold tuning.
    """
    sample = (
        build_labelled_candidates(annotated_df)
        .orderBy("draw", "label")
        .limit(max_candidates)
        .collect()
    )
    features, labels, kinds, held_out = (
        np.array([row[name] for row in sample]) for name in _SAMPLE_COLUMNS
    )
    if len(set(zip(labels, held_out))) < 4:
        raise ValueError(
            "the annotated texts hold too few right and wrong candidates to learn from"
        )
    trees = fit_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probs = trees.probabilities(features)

    def tune_threshold(kind: str) -> float:
        """Return the lowest-cost threshold, breaking ties by distance to the optimum under perfect calibration."""
        mask = held_out & (kinds == kind)
        thresholds = sorted(
            np.arange(5, 96) / 100, key=lambda t: abs(t - 1 / (1 + false_negative_cost))
        )
        positive_probs = probs[mask & labels]
        negative_probs = probs[mask & ~labels]
        return float(
            min(
                thresholds,
                key=lambda t: false_negative_cost * (positive_probs < t).sum()
                + (negative_probs >= t).sum(),
            )
        )

    return SpanModel(trees, {kind: tune_threshold(kind) for kind in PII_KINDS})


_SAMPLE_COLUMNS = ("features", "label", "kind", "held_out")


def build_labelled_candidates(annotated_df: DataFrame) -> DataFrame:
    """Return one row per candidate with its features, labelled true if it exactly matches an annotated span."""
    text = text_or_empty()
    candidate_span = F.col("candidate.span")
    candidates_df = annotated_df.select(
        "spans",
        F.xxhash64(text).alias("source"),
        F.explode(_generate_candidates(text)).alias("candidate"),
    )

    def is_exact_match(span: Column) -> Column:
        return (
            (span["start"] == candidate_span["start"])
            & (span["end"] == candidate_span["end"])
            & (span["kind"] == candidate_span["kind"])
        )

    return candidates_df.select(
        "candidate.features",
        F.coalesce(F.exists("spans", is_exact_match), F.lit(False)).alias("label"),
        candidate_span["kind"].alias("kind"),
        (F.col("source") % 4 == 0).alias("held_out"),
        F.xxhash64("source", candidate_span).alias("draw"),
    )


def find_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Add `base_spans` (base rule matches) and `spans` (those plus the candidates selected by the model).

    Both are sorted by start and kind. Selected candidates contained in another span are dropped.
    Each row is scanned independently and in full, so duplicate rows are preserved. Null and
    empty texts have no spans.
    """
    findings_df, findings_col = _with_findings(docs_df, model)
    return with_struct_fields(findings_df, F.col(findings_col)).drop(findings_col)


def redact_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as [EMAIL], preserving all rows and columns.

    Texts without spans, including nulls, are unchanged. If present, `n_chars` is recomputed for redacted texts.
    """
    df, findings_col = _with_findings(docs_df, model)
    spans = F.col(findings_col)["spans"]
    df = df.withColumn("text", redact_spans(F.col("text"), spans))
    if "n_chars" in docs_df.columns:
        redacted_length = F.length("text").cast(docs_df.schema["n_chars"].dataType)
        df = df.withColumn(
            "n_chars",
            F.when(F.size(spans) > 0, redacted_length).otherwise(F.col("n_chars")),
        )
    return df.drop(findings_col)


def _with_findings(docs_df: DataFrame, model: SpanModel) -> tuple[DataFrame, str]:
    """Add a struct column of `base_spans` and `spans`, and return the DataFrame and the new column's name."""
    findings_col = unused_column_name(docs_df, "findings")
    probability_sql = model.trees.probability_sql(
        [
            f"c.features[{i}]"
            for i in range(len(PII_KINDS) + 2 + len(_COUNT_FEATURE_PATTERNS))
        ]
    )
    thresholds_sql = ", ".join(f"{model.thresholds[kind]!r}D" for kind in PII_KINDS)
    predicted_spans = F.expr(
        f"transform(filter({findings_col}, c -> {probability_sql} >= array({thresholds_sql})[c.span.rank]), c -> c.span)"
    )
    findings = bind(
        _find_base_spans(text_or_empty()),
        lambda base_spans: make_struct(
            base_spans=base_spans, spans=_merge_spans(base_spans, predicted_spans)
        ),
    )
    candidates_df = docs_df.withColumn(
        findings_col, _generate_candidates(text_or_empty())
    )
    return (
        with_struct_fields(candidates_df, make_struct(**{findings_col: findings})),
        findings_col,
    )


def _find_prefiltered_matches(text: Column, kind: str, pattern: str) -> Column:
    if kind in _PREFILTER_SUBSTRINGS:
        text = F.when(
            F.exists(
                F.lit(list(_PREFILTER_SUBSTRINGS[kind])),
                lambda substring: text.contains(substring),
            ),
            text,
        ).otherwise("")
    return find_matches(text, pattern)


def _find_base_spans(text: Column) -> Column:
    def find_spans_for_kind(kind: str) -> Column:
        pattern, validator = BASE_RULES[kind]
        valid_matches = F.filter(
            _find_prefiltered_matches(text, kind, pattern),
            lambda match: validator(match["value"]),
        )
        return F.transform(
            valid_matches, lambda match: make_span(match, kind, PII_KINDS.index(kind))
        )

    return F.sort_array(F.concat(*map(find_spans_for_kind, BASE_RULES)))


def _generate_candidates(text: Column) -> Column:
    """Return the matches of all candidate patterns as structs of `span` and `features`."""

    def find_candidates(kind: str, pattern: str) -> Column:
        matches = _find_prefiltered_matches(text, kind, pattern)
        return F.transform(
            matches,
            lambda match: match.withField(
                "span", make_span(match, kind, PII_KINDS.index(kind))
            ),
        )

    def extract_features(match: Column) -> Column:
        kind = match["span"]["kind"]
        value = match["value"]
        is_valid = F.coalesce(
            *(
                F.when(kind == rule_kind, validator(value))
                for rule_kind, (_, validator) in BASE_RULES.items()
            ),
            F.lit(False),
        )
        counts = (
            F.size(F.regexp_extract_all(match[field], F.lit(pattern), 0))
            for field, pattern in _COUNT_FEATURE_PATTERNS
        )
        features = [
            *(kind == pii_kind for pii_kind in PII_KINDS),
            F.length(value),
            is_valid,
            *counts,
        ]
        return make_struct(
            span=match["span"],
            features=F.array(*(feature.cast("double") for feature in features)),
        )

    return F.transform(
        F.concat(
            *(
                find_candidates(*kind_and_pattern)
                for kind_and_pattern in CANDIDATE_PATTERNS
            )
        ),
        extract_features,
    )


def _merge_spans(base_spans: Column, predicted_spans: Column) -> Column:
    """Return all base spans plus the predicted spans that are not contained in another span."""

    def add_sort_keys(spans: Column, optional: bool) -> Column:
        return F.transform(
            spans,
            lambda s: make_struct(
                start=s["start"], back=-s["end"], optional=F.lit(optional), span=s
            ),
        )

    def drop_contained_spans(sorted_entries: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: ~entry["optional"]
                | (entry["span"]["end"] > max_ends[i]),
            )["span"]

        return bind(max_preceding_ends(sorted_entries["span"]), filter_spans)

    return F.sort_array(
        bind(
            F.sort_array(
                F.concat(
                    add_sort_keys(base_spans, False),
                    add_sort_keys(predicted_spans, True),
                )
            ),
            drop_contained_spans,
        )
    )
