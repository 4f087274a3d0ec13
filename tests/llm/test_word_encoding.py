"""Tests that per-word encoding produces the same token IDs as tokenizing the full text."""

from functools import partial
from string import ascii_letters, punctuation

import pyarrow as pa
from tokenizers import Tokenizer

from clickloom.llm import word_encoding
from clickloom.llm.vocabularies import read_vocabulary, get_tokenizer_path
from clickloom.llm.word_encoding import Encoder, get_normalized_letters
from clickloom.llm.word_table import WordTable
from tests.llm.texts import EDGE_CASE_TEXTS, generate_fuzz_texts


def assert_matches_full_text_encoding(texts: list) -> None:
    path = get_tokenizer_path("word_bpe_49k.json")
    reference_encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    encoder = Encoder(read_vocabulary(path), end_id=1, by_word=True)
    assert encoder(pa.array(texts)).to_pylist() == [
        [*encoding.ids, 1] for encoding in reference_encodings
    ]


def test_uppercase_and_trailing_punctuation_match_full_text_encoding(sample_texts):
    fragments = [
        *"aStZ.,;:!?'-0 éİΣ́\n",
        "'s",
        "'LL",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    assert_matches_full_text_encoding(
        [*EDGE_CASE_TEXTS, *sample_texts, *generate_fuzz_texts(fragments, 5000, 20)]
    )


def test_non_ascii_letters_with_punctuation_match_full_text_encoding():
    fragments = [*punctuation, *"aaSStZ0  éÈßñİıǅȺЖяΣªK \x1c\n", "'re", "'D"]
    code_point_texts = [
        f"{char} a{char}B {char}{char}$." for char in map(chr, range(0x500))
    ]
    assert_matches_full_text_encoding(
        [*code_point_texts, *generate_fuzz_texts(fragments, 5000, 20)]
    )


def test_combining_accents_are_composed_before_lowercasing():
    assert_matches_full_text_encoding(
        [
            f"{letter}{chr(accent)}."
            for letter in ascii_letters
            for accent in range(0x300, 0x370)
        ]
    )


def test_hash_collisions_full_pool_and_shared_prefixes_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(
        word_encoding, "WordTable", partial(WordTable, slot_bits=3, pool_bytes=4000)
    )
    monkeypatch.setattr(word_encoding, "_WORDS_AT_ONCE", 7)
    words = [
        "a" * prefix_length + suffix
        for prefix_length in (*range(18), 256, 263)
        for suffix in "ab\0"
    ]
    assert_matches_full_text_encoding(
        generate_fuzz_texts([f"{word} " for word in words], 300, 20)
    )
    assert_matches_full_text_encoding([None, " "])


def test_word_splitting_is_enabled_only_for_compatible_tokenizers():
    assert get_normalized_letters(
        Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    )
    assert not get_normalized_letters(
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    )
