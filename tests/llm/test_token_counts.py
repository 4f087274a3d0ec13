import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from clickloom.llm import queries
from clickloom.llm.token_counts import ViterbiTokenCounter, count_tokens
from clickloom.llm.vocabularies import get_tokenizer_path
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_fuzz_texts,
)

MODEL_FILE = "piece_bpe_32k.model"


def build_reference_model(scores, byte_fallback):
    reserved_pieces = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if byte_fallback),
    ]
    return Unigram(
        [*((piece, 0.0) for piece in reserved_pieces), *scores.items()],
        0,
        byte_fallback,
    )


@pytest.fixture(scope="module")
def library_count():
    """Return a reference token counter that runs the `tokenizers` Unigram model on the full text."""
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(MODEL_FILE))
    normal_piece_ids = range(259, processor.get_piece_size())
    model = build_reference_model(
        {processor.id_to_piece(i): processor.get_score(i) for i in normal_piece_ids},
        byte_fallback=True,
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters_match_reference(byte_fallback):
    for seed in range(150):
        rng = random.Random(seed)
        # Scores close to -len(piece) make most segmentations tie.
        scores = {
            piece: -float(len(piece) + (rng.random() < 0.2))
            for piece in generate_fuzz_texts(list("abé"), 14, 5, seed)
            if piece
        }
        counter = ViterbiTokenCounter(scores, byte_fallback)
        reference_model = build_reference_model(scores, byte_fallback)
        for text in generate_fuzz_texts(list("aabbé😀"), 30, 14, seed):
            assert counter(text) == len(reference_model.tokenize(text)), (scores, text)


def test_breaks_score_ties_by_longest_final_piece():
    assert (
        ViterbiTokenCounter(
            {"a": -1.0, "b": -1.0, "c": -1.0, "d": -1.0, "abc": -3.0, "cd": -2.0}, False
        )("abcd")
        == 3
    )


def test_edge_case_token_counts_match_reference(documents, library_count):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "twice", "twice"]
    doc_ids = [None, *range(len(texts) - 2), len(texts) - 3]
    counts_df = count_tokens(
        documents(texts, doc_ids, n_tokens="replaced", **{"a.b": 1}),
        get_tokenizer_path(MODEL_FILE),
    )
    assert counts_df.columns == ["doc_id", "a.b", "n_tokens"]
    assert [row.n_tokens for row in collect_sorted_by_id(counts_df)] == [
        library_count(text) for text in texts
    ]


def test_sample_token_counts_match_reference(
    spark, corpus_source, sample_texts, library_count
):
    rows = collect_sorted_by_id(queries.unigram_token_counts(spark, corpus_source))
    assert [row.n_tokens for row in rows] == [
        library_count(text) for text in sample_texts
    ]


def test_empty_input_returns_no_rows(documents):
    assert count_tokens(documents([]), get_tokenizer_path(MODEL_FILE)).collect() == []
