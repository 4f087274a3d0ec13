"""Synthetic test texts, including edge cases."""

from __future__ import annotations

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading,  double and trailing spaces  ",
    "it's we'll I'M they'd\n\n\nnext\tline\r\n",
    "no\xa0break em line\x85next\x1cseparator​zero",
    "ÄÖÜ straße İstanbul ΟΔΟΣ é ́e ﬁn",
    "漢字かな 한글 😀👍🏽 𝒳𝒴 ﻿mark �",
    "nul\x00byte ▁marker▁▁ 12345 ²³ ٣٤",
    "same same same same same",
    "x" * 5_000,
]


def generate_words(n_words: int, seed: int, vocabulary: int = 5_000) -> list[str]:
    """Generate alphabetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return [
        "".join("bakedimoru"[int(digit)] for digit in str(7919 * rank))
        for rank in ranks
    ]


def prose(n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed))


def generate_fuzz_texts(
    fragments: list[str], n_texts: int, fragment_limit: int, seed: int = 0
) -> list[str]:
    """Concatenate random fragments to exercise combinations of pattern-matching edge cases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(n_texts)
    ]


LONG_TEXT = prose(150_000, seed=99)


def collect_sorted_by_id(df) -> list:
    """Collect a DataFrame's rows, sorted by the first column with nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))
