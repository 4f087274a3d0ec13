import struct
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import queries
from clickloom.llm.simple8b import IDS_PER_BLOCK, pack, unpack
from clickloom.llm.token_files import TokenFile, read_token_files, write_token_files
from clickloom.llm.vocabularies import get_tokenizer_path
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_fuzz_texts,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def get_reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 300)), max_size=12))
def test_packing_round_trips_and_blocks_decode_independently(runs):
    rng = np.random.default_rng(0)
    chunks = [
        rng.integers(0, 2**bit_width, count, np.uint64) for bit_width, count in runs
    ]
    values = np.concatenate([np.empty(0, np.uint64), *chunks]).view(np.int64)
    words, offsets = pack(values)
    assert unpack(words).tolist() == values.tolist()
    for block_index, block in enumerate(np.split(words, offsets[1:])):
        assert (
            unpack(block).tolist()
            == values[block_index * IDS_PER_BLOCK :][:IDS_PER_BLOCK].tolist()
        )


def test_packs_maximum_number_of_ids_per_word():
    def pack_words(values):
        return pack(np.array(values))[0].tolist()

    assert pack_words([0] * 120 + [1] * 60) == [1 << 60, 2 << 60 | 2**60 - 1]
    assert pack_words([1, 2, 3, 30_000]) == [
        12 << 60 | 30_000 << 45 | 3 << 30 | 2 << 15 | 1
    ]
    assert pack_words([1, 2, 3, 40_000]) == [
        13 << 60 | 3 << 40 | 2 << 20 | 1,
        15 << 60 | 40_000,
    ]
    assert pack_words([2**62 + 5]) == [4, 15 << 60 | 5]


@pytest.mark.parametrize(("name", "by_word"), [(WORDS, True), (BYTES, False)])
def test_files_contain_reference_token_ids_in_doc_id_order(
    spark, documents, tmp_path, name, by_word
):
    fragments = [*"aEΣİ.1 \n\t\xa0\x1ć漢", "'s", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT[:200_000],
        *generate_fuzz_texts(fragments, 500, 30),
    ]
    expected = get_reference_token_ids(name, texts)
    output_dir = tmp_path / "odd name ä"
    docs_df = documents(
        texts[::-1], range(len(texts) - 8, -8, -1), start="own", part="own"
    )
    write_token_files(
        docs_df,
        str(output_dir),
        get_tokenizer_path(name),
        1,
        by_word=by_word,
        file_ids=1_000,
    )
    rows = collect_sorted_by_id(read_token_files(spark, str(output_dir)))
    assert [row.token_ids for row in rows] == expected
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected[:-1]))]

    files = [
        TokenFile(pa.BufferReader(path.read_bytes()))
        for path in sorted(output_dir.glob("*.s8b"))
    ]
    assert len(files) > 1
    assert [
        token_id for file in files for token_id in file.ids(0, file.doc_offsets[-1])
    ] == [*chain(*expected)]
    assert (
        files[0].ids(IDS_PER_BLOCK - 2, IDS_PER_BLOCK + 3).tolist()
        == [*chain(*expected)][IDS_PER_BLOCK - 2 : IDS_PER_BLOCK + 3]
    )


def test_sample_report_matches_reference(spark, corpus_source, sample_texts):
    expected = get_reference_token_ids(WORDS, sample_texts)
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in expected]
    rows = collect_sorted_by_id(queries.token_file_round_trip(spark, corpus_source))
    assert [row[1:] for row in rows] == [
        *zip([0, *accumulate(map(len, expected))], map(len, expected), checksums)
    ]


def test_handles_null_and_duplicate_ids_empty_input_and_existing_output(
    spark, documents, tmp_path
):
    tokenizer_path = get_tokenizer_path(WORDS)
    output_dir = str(tmp_path / "full")
    empty_output_dir = str(tmp_path / "empty")
    write_token_files(
        documents(["b b", "a", "a", None], [3, 3, 3, None]),
        output_dir,
        tokenizer_path,
        1,
    )
    actual = sorted(
        (row.start, row.doc_id, len(row.token_ids))
        for row in read_token_files(spark, output_dir).collect()
    )
    assert actual == [(0, None, 1), (1, 3, 2), (3, 3, 2), (5, 3, 3)]
    with pytest.raises(FileExistsError):
        write_token_files(documents(["c"]), output_dir, tokenizer_path, 1)
    write_token_files(documents([]), empty_output_dir, tokenizer_path, 1)
    assert read_token_files(spark, empty_output_dir).collect() == []


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(bytes(64)))
