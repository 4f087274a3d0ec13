"""Token counting for unigram tokenizers, without materializing the tokens."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from clickloom.llm.batches import BoundedCache, map_column, to_strings
from clickloom.llm.vocabularies import read_vocabulary

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0

_WORD = re.compile("▁*[^▁]+|▁+")


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace `text` with `n_tokens`, the length of its highest-scoring segmentation under a SentencePiece model.

    The model's pieces and scores are treated as a unigram vocabulary, regardless of training algorithm.
    Each row is counted independently and in full, without a shuffle, so duplicate rows are preserved.
    Null and empty texts have zero tokens.
    """
    return map_column(
        docs, "text", _TokenCounter(read_vocabulary(model_path)), "n_tokens long"
    )


class ViterbiTokenCounter:
    """Counts the pieces on the Viterbi path through a text, without a lattice or backpointers.

    Tie-breaking matches the unigram encoders of `sentencepiece` and `tokenizers`: among paths to a position
    with equal scores, the one whose last piece starts earliest wins. Scores accumulate in double precision.
    With `byte_fallback`, an out-of-vocabulary character counts as one token per UTF-8 byte; otherwise,
    consecutive out-of-vocabulary characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __call__(self, text: str) -> int:
        scores, counts, prev_unknown = [0.0], [0], False
        # The automaton yields matches ordered by end index, longest first.
        matches = self.automaton.iter(text)
        sentinel = (-1, (0, 0.0))
        match_end, (length, piece_score) = next(matches, sentinel)
        for position, character in enumerate(text):
            best_score = float("-inf")
            count = 0
            in_vocab = False
            while match_end == position:
                if (score := scores[-length] + piece_score) > best_score:
                    best_score, count = score, counts[-length] + 1
                in_vocab = length == 1
                match_end, (length, piece_score) = next(matches, sentinel)
            is_unknown = not in_vocab and scores[-1] + self.unknown_score > best_score
            if is_unknown:
                best_score = scores[-1] + self.unknown_score
                count = counts[-1] + (
                    len(character.encode()) if self.byte_fallback else not prev_unknown
                )
            scores.append(best_score)
            counts.append(count)
            prev_unknown = is_unknown
        return counts[-1]


class _TokenCounter:
    """Applies the model's normalization and counts tokens, word by word if no piece can span a word boundary."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in reserved_checks)]
        self.scores = {
            processor.id_to_piece(i): processor.get_score(i) for i in regular_ids
        }
        self.byte_fallback = any(map(processor.is_byte, ids))
        self.by_word = "▁" in self.scores and all(map(_WORD.fullmatch, self.scores))

    @cached_property
    def _counts(self) -> BoundedCache:
        return BoundedCache(ViterbiTokenCounter(self.scores, self.byte_fallback))

    def _count(self, text: str) -> int:
        normalized = self.processor.normalize(text)
        return sum(
            map(
                self._counts.__getitem__,
                _WORD.findall(normalized) if self.by_word else [normalized],
            )
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array([self._count(text) for text in to_strings(texts)], pa.int64())
