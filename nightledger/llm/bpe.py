"""Byte-level BPE encoding and decoding from a rank file.

The ranks are converted to a SentencePiece BPE model: each byte maps to one character, each piece's
score is its negated rank, and normalisation is disabled. SentencePiece always merges the leftmost
highest-scoring pair, which is therefore the pair with the lowest rank.
"""

from __future__ import annotations

import struct
from array import array
from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nightledger.llm.arrays import lengths_to_offsets, pack_runs, to_python_list
from nightledger.llm.frames import map_last_column, map_texts
from nightledger.llm.pretokens import PretokenCache, Pretokenizer

# Map bytes to U+0100 through U+01FF, a range with no special meaning to SentencePiece.
_BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))
# Enum values from the SentencePiece model format.
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2
# Scores are float32, which can represent only this many consecutive ranks exactly.
_MAX_RANKS = 1 << 24
_PRETOKENS_PER_CALL = 20_000
_ROWS_PER_DECODE = 1_000


def _encode_varint(value: int) -> bytes:
    low, high = value & 0x7F, value >> 7
    return bytes([low | 0x80]) + _encode_varint(high) if high else bytes([low])


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field of a protobuf message."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_CHARACTERS)


def _piece_to_token(piece: str) -> bytes:
    return bytes(map(_BYTE_CHARACTERS.index, piece))


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised SentencePiece model with ranks as ids and the unknown piece last."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(min(len(tokens), _MAX_RANKS))):
        raise ValueError(
            f"ranks must count from 0 without gaps, and stay below {_MAX_RANKS}"
        )
    if b"" in ranks or any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary holds every single byte and no empty token"
        )
    pieces = [
        _encode_field(1, _token_to_piece(token).encode())
        + _encode_field(2, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_field(1, b"<unk>") + _encode_field(3, _UNKNOWN_PIECE))
    trainer_spec = _encode_field(3, _BPE_MODEL)
    # Disable fields 3 to 5: add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, False)
        + _encode_field(4, False)
        + _encode_field(5, False)
    )
    encoded_pieces = b"".join(_encode_field(1, piece) for piece in pieces)
    return (
        encoded_pieces
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normalizer_spec)
    )


class ByteBpe:
    """Broadcastable byte-level BPE tokenizer. Each worker loads the model once."""

    def __init__(self, ranks: Mapping[bytes, int], cache_size: int = 400_000):
        self._model = build_sentencepiece_model(ranks)
        self._cache_size = cache_size
        self._splitter = Pretokenizer()

    @classmethod
    def from_rank_file(cls, path: str | Path) -> ByteBpe:
        """Load a file with one base64 token and rank per line. Executors don't need the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({b64decode(token): int(rank) for token, rank in filter(None, lines)})

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name] for name in ("_model", "_cache_size", "_splitter")
        }

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        """Token bytes indexed by id, recovered from the model's pieces."""
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(map(_piece_to_token, pieces), pa.binary())

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(to_python_list(self._tokens))}

    @cached_property
    def _cache(self) -> PretokenCache[bytes]:
        return PretokenCache(self._merge, self._cache_size)

    def _merge(self, pretokens: list[bytes]) -> list[bytes]:
        """Apply BPE merges and return the packed token ids of each pre-token.

        A pre-token that is in the vocabulary maps to its own id, even if no merges produce it.
        """
        packed, ranks = [], self._ranks
        for start in range(0, len(pretokens), _PRETOKENS_PER_CALL):
            batch = pretokens[start : start + _PRETOKENS_PER_CALL]
            batch_ids = self._processor.encode(
                list(map(_token_to_piece, batch)), num_threads=1
            )
            packed += [
                array("i", [ranks[pretoken]] if pretoken in ranks else ids).tobytes()
                for pretoken, ids in zip(batch, batch_ids)
            ]
        return packed

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        pretokens = self._splitter.split(texts)
        packed = self._cache.get(to_python_list(pretokens.distinct))
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = np.frombuffer(b"".join(packed), np.int32)
        ordered_ids = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
            pretokens.codes
        )
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(pretokens.offsets), ordered_ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_vocab, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    return pack_runs(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy())


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteBpe,
    *,
    text: str = "text",
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids`` and ``n_tokens`` without a shuffle.

    The ids are an array or, if ``packed``, a binary value of little-endian uint32s. With
    ``decode``, the same pass also decodes them into a binary ``decoded`` column.

    No special tokens are used, and null or empty text has no ids. Rows are encoded independently,
    so duplicates are preserved and empty input returns an empty result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.StringArray) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts)
        columns = [
            _pack_token_ids(ids) if packed else ids,
            ids.value_lengths().cast(pa.int64()),
        ]
        return [*columns, broadcast_vocab.value.decode(ids)] if decode else columns

    added_ddl = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return map_texts(
        docs,
        text,
        encode_batch,
        f"{added_ddl}, decoded binary" if decode else added_ddl,
    )


def decode_tokens(
    df: DataFrame, vocabulary: ByteBpe, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a binary ``decoded`` column.

    The output is binary because a partial token sequence may end in the middle of a character.
    An array that is null, or contains a null or unknown id, decodes to null.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_DECODE):
                *passthrough_cols, token_ids = batch.slice(
                    start, _ROWS_PER_DECODE
                ).columns
                yield [*passthrough_cols, broadcast_vocab.value.decode(token_ids)]

    return map_last_column(df, F.col(ids), decode_batches, "decoded binary")
