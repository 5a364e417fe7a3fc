"""Byte-level BPE tokenization using a SentencePiece model built directly from a rank table.

SentencePiece merges the highest-scoring adjacent pair, breaking ties leftmost first. With one character
per byte, negated ranks as scores and normalization disabled, this reproduces the rank table's merge order.
"""

from __future__ import annotations

import base64
import codecs
import struct
from array import array
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyflow.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
)
from tallyflow.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from tallyflow.llm.tasks import BLOCK_BYTES, Columns, prepare, with_computed
from tallyflow.llm.vocabulary import BoundedCache, TransientCacheMixin

# Map byte b to the character U+0100 + b. None of these characters is special to SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = codecs.charmap_build(_BYTE_TO_CHAR)


def _bytes_to_chars(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_TO_CHAR)[0]


def _chars_to_bytes(chars: str) -> bytes:
    return codecs.charmap_encode(chars, "strict", _CHAR_TO_BYTE)[0]


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized BPE model with one piece per token in rank order, followed by the required `<unk>` piece."""
    # Field numbers and enum values from sentencepiece_model.proto.
    pieces_field = 1
    trainer_field = 2
    normalizer_field = 3
    text_field = 1
    score_field = 2
    type_field = 3
    unknown_type = 2
    model_type_field, bpe_type = 3, 2
    name_field, whitespace_fields = 1, (3, 4, 5)

    sorted_tokens = sorted(ranks, key=ranks.get)
    pieces = [
        _encode_protobuf_field(text_field, _bytes_to_chars(token).encode())
        + _encode_protobuf_field(score_field, -float(ranks[token]))
        for token in sorted_tokens
    ]
    pieces.append(
        _encode_protobuf_field(text_field, b"<unk>")
        + _encode_protobuf_field(type_field, unknown_type)
    )
    normalizer_spec = _encode_protobuf_field(name_field, b"identity") + b"".join(
        _encode_protobuf_field(field, 0) for field in whitespace_fields
    )
    specs = _encode_protobuf_field(
        trainer_field, _encode_protobuf_field(model_type_field, bpe_type)
    ) + _encode_protobuf_field(normalizer_field, normalizer_spec)
    return (
        b"".join(_encode_protobuf_field(pieces_field, piece) for piece in pieces)
        + specs
    )


class ByteBpe(TransientCacheMixin):
    """Byte-level BPE tokenizer that uses ranks as token ids and has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if max(ranks.values()) > 1 << 24:
            raise ValueError("ranks above 2**24 cannot be told apart as scores")
        self.model = build_sentencepiece_model(ranks)
        self._ranks = sorted(ranks.values())
        self._pretokenizer = PreTokenizer(pattern)

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a tokenizer from a file with a base64-encoded token and its rank on each line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        ranks.pop(b"", None)
        return cls(ranks, pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Null texts are treated as empty."""
        get_packed_ids = self._known_pretokens.__getitem__
        packed = [
            b"".join(map(get_packed_ids, pretokens))
            for pretokens in self._pretokenizer.split(texts)
        ]
        return build_list_array(
            np.fromiter(map(len, packed), np.int64) // 4,
            np.frombuffer(b"".join(packed), np.int32),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists are treated as empty; out-of-vocabulary ids raise."""
        tokens = self._tokens.take(token_ids.flatten())
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return build_binary_array(
            data,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        ).cast(pa.binary())

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by rank, reconstructed from the model's pieces."""
        tokens = {
            rank: _chars_to_bytes(self._processor.id_to_piece(piece_id))
            for piece_id, rank in enumerate(self._ranks)
        }
        return pa.array(map(tokens.get, range(self._ranks[-1] + 1)), pa.large_binary())

    @cached_property
    def _whole_tokens(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self._tokens.to_pylist())}

    @cached_property
    def _known_pretokens(self) -> BoundedCache:
        return BoundedCache(self._packed_ids, capacity=300_000)

    def _packed_ids(self, pretoken: str) -> bytes:
        data = pretoken.encode()
        # A pre-token in the vocabulary encodes as a single token, even if no merge sequence produces it.
        if (rank := self._whole_tokens.get(data)) is not None:
            return array("i", [rank]).tobytes()
        return array(
            "i",
            [
                self._ranks[piece_id]
                for piece_id in self._processor.encode(_bytes_to_chars(data))
            ],
        ).tobytes()


def encode_documents(
    documents: DataFrame, tokenizer: ByteBpe, decode: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens`. If `decode` is set, also add the decoded bytes as `decoded`.

    Null and empty texts produce no tokens, and no text is truncated. Rows are encoded independently of `doc_id`.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> Columns:
        token_ids = broadcast_tokenizer.value.encode(texts)
        return [
            token_ids,
            token_ids.value_lengths(),
            *([broadcast_tokenizer.value.decode(token_ids)] if decode else []),
        ]

    schema = "token_ids array<int>, n_tokens bigint" + ", decoded binary" * decode
    return with_computed(documents, encode, schema, block_bytes=BLOCK_BYTES // 4)


def decode_documents(
    encoded_df: DataFrame, tokenizer: ByteBpe, ids_col: Column | str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column, which may not be valid UTF-8. Null lists give empty bytes."""
    prepare(encoded_df.sparkSession)
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(token_ids)

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_col))
