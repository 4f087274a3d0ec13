"""Column expressions for finding, ordering and redacting text spans.

A span is a struct of `start`, `rank`, `end` and `kind`. Offsets are zero-based code points with an
exclusive end, and `rank` orders the kinds, so sorting an array of spans orders it by start and kind.
All operations are row-local and take O(n log n) time, regardless of the number of matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.llm.columns import bind, make_struct, prefix_scan

SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string>>"

# Maximum characters of context captured on each side of a match.
CONTEXT_CHARS = 32

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a Java regex, which must not produce zero-length matches.

    Each match has `start`, `end` and `value`, plus `before` and `after` context that stops at adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def make_match(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CONTEXT_CHARS))
            after = F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))
            return make_struct(
                start=end - F.length(values[i]),
                end=end,
                value=values[i],
                before=before,
                after=after,
            )

        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(end_deltas, lambda a, b: a + b), make_match)

    def locate_matches(values: Column) -> Column:
        return bind(
            F.when(F.size(values) > 0, F.split(text, pattern, -1)),
            lambda gaps: build_matches(values, gaps),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def make_span(match: Column, kind: str, rank: int) -> Column:
    return make_struct(
        start=match["start"], rank=F.lit(rank), end=match["end"], kind=F.lit(kind)
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of kind:start:end entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def max_preceding_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each sorted span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with the first span's kind, e.g. [EMAIL]. Spans must be sorted."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), label),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    # UTF-32 is fixed-width, so slicing does not require scanning the text from the start.
    redacted = bind(
        F.encode(text, "UTF-32"),
        lambda utf32: bind(
            max_preceding_ends(spans),
            lambda max_ends: build_redacted_text(utf32, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
