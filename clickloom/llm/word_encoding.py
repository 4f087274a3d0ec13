"""Encode text with a `tokenizers` file, caching the token ids of each distinct word.

Normalization and pre-tokenization cost several times as much as subword merging, and most words
need neither. The tokenizer is probed to determine which letters can safely bypass those steps.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickloom.llm.batches import unpack_id_lists, to_utf8_bytes
from clickloom.llm.word_table import KEY_BYTES, WordTable

# Latin and Cyrillic letters, whose normalization does not depend on adjacent letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x250), *range(0x400, 0x460)))))

# Character classes, and two translation tables that map each byte to its class.
_SPACE, _LETTER, _MARK, _OTHER = range(4)
_CHAR_CLASSES = (
    dict.fromkeys(whitespace, _SPACE)
    | dict.fromkeys(ascii_letters, _LETTER)
    | dict.fromkeys(punctuation, _MARK)
)
_SPACE_AND_PUNCTUATION_TABLE = bytes(
    _CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256)
)
_SPACE_TABLE = bytes(
    char_class if char_class == _SPACE else _OTHER
    for char_class in _SPACE_AND_PUNCTUATION_TABLE
)

_WORDS_AT_ONCE = 2**15

# UTF-8 lead bytes of combining accents. Some compose with a lowercase letter but not with its uppercase form.
_ACCENT_BYTES = (b"\xcc", b"\xcd")


def get_normalized_letters(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter to the normalized form passed to the tokenizer's model.

    Return an empty dict unless the tokenizer's only preprocessing of a run of letters is to normalize
    each one to lowercase and split the run from any trailing punctuation.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    if not all(token[0] in punctuation for token in _get_added_tokens(tokenizer)):
        return {}

    def pre_tokenize(word: str) -> list[str]:
        return [
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(word)
            )
        ]

    letter_map = {
        letter: pieces[0]
        for letter in _LETTERS
        if len(pieces := pre_tokenize(letter)) == 1
    }
    letters = "".join(letter_map)
    normalized = "".join(letter_map.values())
    is_uncased = all(
        letter_map.get(letter) == letter.lower() for letter in ascii_letters
    )
    return (
        letter_map
        if is_uncased
        and all(
            pre_tokenize(letters + char) == [normalized, char] for char in punctuation
        )
        else {}
    )


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _find_word_boundaries(char_classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets from per-byte character classes, padded with one `_SPACE` on each side."""
    codes = np.frombuffer(char_classes, np.uint8)
    is_space = codes == _SPACE
    is_split = (codes[:-1] == _LETTER) & (codes[1:] == _MARK)
    return np.flatnonzero(is_space[:-1] & ~is_space[1:] | is_split), np.flatnonzero(
        ~is_space[:-1] & is_space[1:] | is_split
    )


class Encoder:
    """Encodes texts to token ids and appends `end_id`. The tokenizer is shipped serialized and loaded lazily."""

    def __init__(self, definition: bytes, end_id: int, by_word: bool):
        self.definition = definition
        self.end_id = end_id
        self.by_word = by_word

    @cached_property
    def _words(self) -> _WordEncoder:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return _WordEncoder(tokenizer)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids = (
            self._words.word_by_word(to_utf8_bytes(texts))
            if self.by_word
            else unpack_id_lists([*map(self._words.in_full, to_utf8_bytes(texts))])
        )
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), terminated_ids
        )


class _WordEncoder:
    """Encodes UTF-8 bytes to 32-bit token ids."""

    def __init__(self, tokenizer: Tokenizer):
        letter_map = get_normalized_letters(tokenizer)
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.respelling = str.maketrans(letter_map)
        self.leading_run = (
            letter_map
            and re.compile(
                rf"[{''.join(letter_map)}]++(?=[{re.escape(punctuation)}]|\Z)"
            ).match
        )
        self.case_sensitive = (
            *_ACCENT_BYTES,
            *(token.encode().lower() for token in _get_added_tokens(tokenizer)),
        )
        self.table = WordTable(self._word if letter_map else self.in_full)

    def in_full(self, text: bytes) -> bytes:
        return array(
            "i", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        ).tobytes()

    def word_by_word(self, texts: list[bytes]) -> pa.ListArray:
        prepared = [self._prepared(text) for text in texts]
        data = b" ".join([*(text for text, _ in prepared), bytes(KEY_BYTES)])
        starts, ends = _find_word_boundaries(
            bytes([_SPACE]).join([b"", *(classes for _, classes in prepared), b""])
        )
        batches = [
            slice(start, start + _WORDS_AT_ONCE)
            for start in range(0, len(starts) or 1, _WORDS_AT_ONCE)
        ]
        ids, counts = zip(
            *(self.table.lookup(data, starts[batch], ends[batch]) for batch in batches)
        )
        word_offsets = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        token_offsets = np.cumsum(np.concatenate([[0], *counts]))[word_offsets]
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), np.concatenate(ids)
        )

    def _prepared(self, text: bytes) -> tuple[bytes, bytes]:
        """Return the text and its byte classes. Lowercase and flag punctuation only if token ids are unaffected."""
        lowercased = text.lower()
        if self.respelling and not any(
            map(lowercased.__contains__, self.case_sensitive)
        ):
            return lowercased, lowercased.translate(_SPACE_AND_PUNCTUATION_TABLE)
        return text, text.translate(_SPACE_TABLE)

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():
            return self._merged(word.lower().decode())
        if not (match := self.leading_run(word.decode())):
            return self.in_full(word)
        if match.end() == match.endpos:
            return self._merged(match[0].translate(self.respelling))
        prefix = match[0].encode()
        return self.table.memo[prefix] + self.table.memo[word[len(prefix) :]]

    def _merged(self, piece: str) -> bytes:
        return array("i", [token.id for token in self.merge(piece)]).tobytes()
