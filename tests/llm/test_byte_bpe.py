import base64
import hashlib

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from clickloom.llm import batches, byte_bpe, queries
from clickloom.llm.vocabularies import get_tokenizer_path
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_fuzz_texts,
)


def make_reference_encoder(path):
    with open(path, "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(documents, name):
    fragments = [
        *"aeht =-.0é漢😀\n\t\xa0",
        "'s",
        "'LL",
        "  ",
        "<|endoftext|>",
        "<unk>",
        "▁",
        "ĀŁ",
    ]
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *generate_fuzz_texts(fragments, 1500, 40)]
    path = get_tokenizer_path(name)
    rows = collect_sorted_by_id(
        byte_bpe.decode(byte_bpe.encode(documents(texts), path), path)
    )
    reference_encoder = make_reference_encoder(path)
    assert [row.token_ids for row in rows] == [
        reference_encoder.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_round_trip_report_matches_tiktoken_on_sample_corpus(
    spark, corpus_source, sample_texts
):
    reference_encoder = make_reference_encoder(
        get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    for row, text in zip(
        collect_sorted_by_id(queries.byte_bpe_round_trip(spark, corpus_source)),
        sample_texts,
        strict=True,
    ):
        ids = reference_encoder.encode_ordinary(text)
        assert row[1:] == (
            len(ids),
            *(
                hashlib.sha256(x.encode()).hexdigest()
                for x in (" ".join(map(str, ids)), text)
            ),
        )


def test_serialized_model_scores_pieces_by_negative_rank():
    tokens = [bytes([byte]) for byte in range(256)] + [b"bc", b"ab"]
    processor = SentencePieceProcessor(
        model_proto=byte_bpe.build_sentencepiece_model(tokens)
    )
    assert [processor.get_score(rank) for rank in (0, 97, 257)] == [0, -97, -257]
    assert processor.encode("".join(processor.id_to_piece(list(b" abc")))) == [
        32,
        97,
        256,
    ]


def test_handles_duplicate_rows_null_arrays_extra_columns_and_empty_input(
    spark, documents
):
    path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(
        documents(["!", "!"], [None, None], TOKEN_IDS="replaced", _0="own"), path
    )
    assert encoded.collect() == [(None, "own", [0])] * 2
    token_ids_df = spark.createDataFrame(
        [(1, None), (2, [0, None]), (3, [])], "doc_id long, token_ids array<int>"
    )
    assert [
        row.decoded for row in collect_sorted_by_id(byte_bpe.decode(token_ids_df, path))
    ] == [b"", None, b""]
    assert byte_bpe.decode(byte_bpe.encode(documents([]), path), path).collect() == []


def test_word_cache_is_bounded_and_retains_oldest_entries(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_ENTRIES", 10)
    cache = batches.BoundedCache(str.upper)
    assert [cache[word] for word in (*"abcdefghijklmnop", "x" * 99)] == [
        *"ABCDEFGHIJKLMNOP",
        "X" * 99,
    ]
    assert "".join(cache) == "abcdep"
