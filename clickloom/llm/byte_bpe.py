"""Byte-level BPE using a SentencePiece model built directly from a list of ranked tokens.

SentencePiece merges the adjacent pair whose concatenation scores highest, taking the leftmost on a
tie. With one character per byte, the negated rank as the score and no normalization, this is exactly
the merge rule of byte-level BPE.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Sequence
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickloom.llm.batches import BoundedCache, unpack_id_lists, map_column, to_strings
from clickloom.llm.columns import unused_column_name
from clickloom.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Re-encoding a rare pre-token is cheap, so only frequent ones are worth caching.
_PRE_TOKEN_CACHE_SIZE = 300_000

# Map byte b to code point U+0100 + b, so no piece contains a space, a control character or a reserved name.
_BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace `text` with `token_ids`, using the ranks in a `.tiktoken` file and no special tokens.

    Rows are encoded independently, with no truncation or shuffle, so duplicate rows are preserved.
    Null and empty texts produce an empty list. The pattern's letter and digit classes follow the
    Unicode version of the `regex` package.
    """
    return map_column(
        docs, "text", _Encoder(_load_model(ranks_path), pattern), "token_ids array<int>"
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. A partial sequence may end mid-character.

    A null list produces empty bytes, and a list containing a null id produces null. Out-of-vocabulary ids raise an error.
    """
    return map_column(
        encoded,
        "token_ids",
        _Decoder(_load_model(ranks_path)),
        "decoded binary",
        keep_source=True,
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return the result of `encode` followed by `decode`, using one Python worker per task instead of two."""
    model = _load_model(ranks_path)
    struct_col = unused_column_name(docs, "round_trip")
    encode_and_decode = partial(
        _round_trip_batch, _Encoder(model, pattern), _Decoder(model)
    )
    result = map_column(
        docs,
        "text",
        encode_and_decode,
        f"{struct_col} struct<token_ids: array<int>, decoded: binary>",
    )
    return result.withColumns(
        {name: F.col(struct_col)[name] for name in ("token_ids", "decoded")}
    ).drop(struct_col)


def read_tokens(ranks_path: str) -> list[bytes]:
    """Read a file of "base64 rank" lines and return its tokens in rank order."""
    lines = map(bytes.split, read_vocabulary(ranks_path).splitlines())
    tokens = {int(rank): base64.b64decode(token) for token, rank in filter(None, lines)}
    if (
        sorted(tokens) != list(range(len(tokens)))
        or sum(len(token) == 1 for token in set(tokens.values())) < 256
    ):
        raise ValueError(
            f"{ranks_path} must rank all 256 bytes, and leave no gap in its ranks"
        )
    return [tokens[rank] for rank in range(len(tokens))]


def build_sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Build a serialized BPE model in which each token's id is its rank."""
    # Field numbers and enum values from SentencePiece's ModelProto.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe, unk_id = 3, 2, 40
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    mapped_tokens = (
        token.decode("latin-1").translate(_BYTE_TO_CODEPOINT).encode()
        for token in tokens
    )
    entries = [
        _encode_protobuf_field(piece, token)
        + _encode_protobuf_field(score, -float(rank))
        for rank, token in enumerate(mapped_tokens)
    ]
    entries.append(
        _encode_protobuf_field(piece, b"<unk>")
        + _encode_protobuf_field(piece_type, unknown)
    )
    disabled_options = (
        _encode_protobuf_field(option, 0)
        for option in (add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces)
    )
    return (
        b"".join(_encode_protobuf_field(pieces, entry) for entry in entries)
        + _encode_protobuf_field(
            trainer_spec,
            _encode_protobuf_field(model_type, bpe)
            + _encode_protobuf_field(unk_id, len(tokens)),
        )
        + _encode_protobuf_field(
            normalizer_spec,
            _encode_protobuf_field(name, b"identity") + b"".join(disabled_options),
        )
    )


def _load_model(ranks_path: str) -> bytes:
    return build_sentencepiece_model(read_tokens(ranks_path))


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


class _Encoder:
    def __init__(self, model: bytes, pattern: str):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.splitter = regex.compile(pattern)

    @cached_property
    def _ids(self) -> BoundedCache:
        return BoundedCache(self._merged, _PRE_TOKEN_CACHE_SIZE)

    def _merged(self, pre_token: str) -> bytes:
        piece = pre_token.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        # A pre-token in the vocabulary is emitted as one token, even if no merge sequence produces it.
        piece_id = self.processor.piece_to_id(piece)
        return array(
            "i",
            (
                self.processor.encode(piece)
                if self.processor.is_unknown(piece_id)
                else [piece_id]
            ),
        ).tobytes()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return unpack_id_lists(
            [
                b"".join(map(self._ids.__getitem__, self.splitter.findall(text)))
                for text in to_strings(texts)
            ]
        )


class _Decoder:
    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        self.tokens = pa.array(
            [piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1") for piece in pieces]
        )

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        ids = ids.fill_null([])
        tokens = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), self.tokens.take(ids.flatten())
        )
        return pc.binary_join(tokens, b"")


def _round_trip_batch(
    encoder: _Encoder, decoder: _Decoder, texts: pa.Array
) -> pa.Array:
    ids = encoder(texts)
    return pa.StructArray.from_arrays([ids, decoder(ids)], ["token_ids", "decoded"])
