"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

SentencePiece merges the adjacent pair whose concatenation scores highest, taking the leftmost on
ties. With one character per byte, the negative rank as the score and no normalisation, this is
equivalent to rank-based byte-pair encoding. No training is involved.
"""

import struct
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillflow.llm.arrays import to_list_array, sizes_to_offsets, slice_by_size
from tillflow.llm.tasks import CHUNK_BYTES, Batches, map_batches, map_texts
from tillflow.llm.vocabulary import SPLIT_PATTERN, PreTokenizer
from tillflow.operators.skew import ensure_parallelism

# Map byte b to the character U+0100 + b so that no piece contains whitespace or a control character.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

# Per-worker memory budget for the pre-token cache, and the Python overhead per cache entry.
_MEMO_BYTES, _BYTES_PER_ENTRY = 64 << 20, 160


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each (doc_id, text) row into (doc_id, n_tokens, token_ids) without a shuffle.

    Each match of `pattern` is encoded separately, and there are no special tokens. Null or empty
    text yields no tokens. Duplicate rows and null ids are preserved; other columns are ignored.
    `and_decode` adds the `decoded` column of `decode` in the same worker, avoiding a second one per task.
    """
    codec = documents.sparkSession.sparkContext.broadcast(Codec(ranks, pattern))

    def encode_chunk(chunk: pa.RecordBatch, texts: list[str]) -> Iterator[list]:
        ids, token_counts = codec.value.encode(texts)
        token_ids = to_list_array(ids, token_counts)
        yield [
            chunk["doc_id"],
            token_counts,
            token_ids,
            *([codec.value.decode(token_ids)] if and_decode else []),
        ]

    schema = "doc_id long, n_tokens long, token_ids array<int>" + (
        ", decoded binary" if and_decode else ""
    )
    return map_texts(
        ensure_parallelism(documents.select("doc_id", "text")), encode_chunk, schema
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each (doc_id, token_ids) row into (doc_id, token_ids, decoded).

    `decoded` is binary because a token sequence may end in the middle of a character. It is null
    if the array is null or contains a null or out-of-vocabulary id.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(Codec(ranks))

    def decode_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for chunk in slice_by_size(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
            ):
                ids = batch["token_ids"][chunk]
                yield batch["doc_id"][chunk], ids, codec.value.decode(ids)

    schema = "doc_id long, token_ids array<int>, decoded binary"
    return map_batches(encoded.select("doc_id", "token_ids"), decode_batches, schema)


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Return a serialised model whose pieces are the byte-mapped tokens in rank order, followed by `<unk>`."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    pieces = [
        _encode_field(_PIECE, _bytes_to_chars(token).encode())
        + _encode_field(_SCORE, -float(ranks[token]))
        for token in sorted(ranks, key=ranks.get)
    ]
    pieces.append(
        _encode_field(_PIECE, b"<unk>") + _encode_field(_PIECE_TYPE, _UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer = _encode_field(_NAME, b"identity") + b"".join(
        _encode_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_field(_PIECES, piece) for piece in pieces)
        + _encode_field(_TRAINER_SPEC, _encode_field(_MODEL_TYPE, _BPE))
        + _encode_field(_NORMALIZER_SPEC, normalizer)
    )


class Codec:
    """BPE encoder and decoder, broadcast with a serialised model that each worker loads lazily."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._model = build_sentencepiece_model(ranks)
        self._rank_of_piece = sorted(ranks.values())
        self._pre_tokenize = PreTokenizer(pattern)
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        pre_tokens = list(map(self._pre_tokenize, texts))
        self._remember(set().union(*pre_tokens))
        encoded = [
            b"".join(map(self._memo.__getitem__, text_pre_tokens))
            for text_pre_tokens in pre_tokens
        ]
        return np.frombuffer(b"".join(encoded), np.int32), np.array(
            [len(ids) // 4 for ids in encoded]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = pa.array(
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _remember(self, pre_tokens: set[str]) -> None:
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        uncached = list(pre_tokens.difference(self._memo))
        byte_mapped = [_bytes_to_chars(pre_token.encode()) for pre_token in uncached]
        merged = self._processor.encode(byte_mapped, num_threads=1)
        unk_id = self._processor.unk_id()
        for pre_token, exact_id, pieces in zip(
            uncached, self._processor.piece_to_id(byte_mapped), merged
        ):
            # An in-vocabulary pre-token is encoded as a single token, even if no merge sequence produces it.
            ids = array(
                "i",
                map(
                    self._rank_of_piece.__getitem__,
                    pieces if exact_id == unk_id else [exact_id],
                ),
            ).tobytes()
            self._memo[pre_token] = ids
            self._memo_bytes += _BYTES_PER_ENTRY + len(pre_token) + len(ids)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from token id to bytes, built by reversing the byte mapping of each piece."""
        tokens = [None] * (self._rank_of_piece[-1] + 1)
        for piece_id, rank in enumerate(self._rank_of_piece):
            tokens[rank] = (
                self._processor.id_to_piece(piece_id)
                .translate(_CHAR_TO_BYTE)
                .encode("latin-1")
            )
        return pa.array(tokens, pa.binary())


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in protobuf wire format."""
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
