"""A byte-level BPE tokeniser backed by SentencePiece and built from a file of token ranks.

SentencePiece merges the adjacent pair with the highest score, while byte-level BPE merges the pair with the lowest
rank. A model that maps bytes to characters and scores pieces by negative rank therefore produces the same ids. The
model is serialised directly from the ranks, with no training.
"""

import base64
import struct
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from footfall.llm.columns import map_texts
from footfall.llm.ragged import sizes_to_offsets
from footfall.llm.tokens import (
    TokenCache,
    to_arrow_id_lists,
    concat_lists,
    cache_per_worker,
)
from footfall.llm.words import (
    WHITESPACE,
    split_at_offsets,
    concat_text_bytes,
    byte_membership_mask,
)

# The pre-tokenisation pattern of the GPT-2 family. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to U+0100 + b. These code points are all letters, so they have no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

_CACHE_BYTES = 32 * 1024 * 1024
_PRINTABLE = bytes(range(0x21, 0x7F))
# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = WHITESPACE + b"\xc2\xe1\xe2\xe3"

# Enum values of SentencePiece's model schema.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3
_BPE_MODEL_TYPE = 2


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    keep: Sequence[str] | None = None,
    decode: bool = False,
) -> DataFrame:
    """Tokenise each full text without a shuffle, returning the ``keep`` columns (all by default) plus ``token_ids``.

    If ``decode`` is set, the same pass also adds ``decoded``, the ids decoded back to bytes. Null text is treated as
    empty and yields no ids, special token names are encoded as ordinary text, and rows are encoded regardless of id.
    """
    get_tokeniser = cache_per_worker(
        docs.sparkSession, ByteBpe, serialise_model(read_ranks(ranks_path))
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = get_tokeniser().encode(texts)
        return [token_ids, get_tokeniser().decode(token_ids)] if decode else [token_ids]

    schema = "token_ids array<int>" + (", decoded binary" if decode else "")
    return map_texts(docs, encode_batch, schema, keep=keep)


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is null for a null list or a null or unknown id."""
    get_tokeniser = cache_per_worker(
        df.sparkSession, ByteBpe, serialise_model(read_ranks(ranks_path))
    )

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_tokeniser().decode, batches)

    return df.withColumn("decoded", decode("token_ids"))


def read_ranks(path: str) -> dict[int, bytes]:
    """Read a rank-to-token mapping from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {int(rank): base64.b64decode(token) for token, rank in filter(None, lines)}


def serialise_model(tokens: dict[int, bytes]) -> bytes:
    """Serialise a SentencePiece BPE model that uses ranks as token ids and has normalisation disabled."""
    if len({token for token in tokens.values() if len(token) == 1}) < 256:
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    pieces = [
        (
            (_token_to_piece(tokens[rank]), _NORMAL_PIECE)
            if tokens.get(rank)
            else (f"<free{rank}>", _CONTROL_PIECE)
        )
        for rank in range(max(tokens) + 1)
    ]
    pieces.append(("<unk>", _UNKNOWN_PIECE))
    entries = (
        _encode_protobuf_message({1: piece.encode(), 2: -float(rank), 3: piece_type})
        for rank, (piece, piece_type) in enumerate(pieces)
    )
    trainer_spec = _encode_protobuf_message({3: _BPE_MODEL_TYPE, 4: len(pieces)})
    # Set the name, and disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normaliser_spec = _encode_protobuf_message({1: b"identity", 3: 0, 4: 0, 5: 0})
    return b"".join(
        _encode_protobuf_message({1: entry}) for entry in entries
    ) + _encode_protobuf_message({2: trainer_spec, 3: normaliser_spec})


class ByteBpe:
    """A tokeniser that encodes and decodes Arrow arrays using a model from :func:`serialise_model`."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        tokens = [
            (
                None
                if piece.isascii()
                else piece.translate(_CHAR_TO_BYTE).encode("latin-1")
            )
            for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.binary())
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._memo = TokenCache(self._encode_words, _CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        Texts are first split into words at guaranteed pre-token boundaries: before whitespace that follows a printable
        character, and before a space that is not followed by whitespace. Only uncached words are then pre-tokenised.
        """
        data, text_offsets = concat_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            byte_membership_mask(data, _PRINTABLE)[:-1]
            & byte_membership_mask(data, WHITESPACE)[1:]
        )
        is_boundary[:-2] |= (
            byte_membership_mask(data, b" ")[:-1]
            & ~byte_membership_mask(data, _WHITESPACE_LEAD_BYTES)[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return concat_lists(
            self._memo(split_at_offsets(data, word_offsets)),
            np.searchsorted(word_offsets, text_offsets),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=token_ids.is_null()), b""
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        pre_tokens = list(map(self._split, words))
        mapped_pre_tokens = [
            _token_to_piece(pre_token.encode())
            for pre_token in chain.from_iterable(pre_tokens)
        ]
        token_ids = to_arrow_id_lists(
            self._processor.encode(mapped_pre_tokens, num_threads=1)
        )
        return concat_lists(
            token_ids, sizes_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
