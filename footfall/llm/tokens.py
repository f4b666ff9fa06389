"""Tokenize texts, using a per-worker cache to encode each distinct word once."""

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from footfall.llm.ragged import sizes_to_offsets
from footfall.llm.words import Words, split_at_offsets, byte_membership_mask

Tool = TypeVar("Tool")

_CACHE_BYTES = 48 * 1024 * 1024
_PIECES_PER_CALL = 4096
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_LETTERS = string.ascii_letters.encode()
# Punctuation that never appears in a contraction, compound word or special token.
_PUNCTUATION = b'.,;:!?")#$%&*'


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Tool], source: bytes
) -> Callable[[], Tool]:
    """Return a getter that lazily calls ``factory(source)`` and caches the result across a Python worker's tasks."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_resource() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(broadcast.value["source"])
        return broadcast.value["tool"]

    return get_resource


def to_arrow_id_lists(lists: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert Python lists of token ids to an Arrow list array."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), np.fromiter(chain.from_iterable(lists), np.int32)
    )


def concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


class TokenCache:
    """Size-bounded cache of token ids, keyed by text piece.

    When full, it evicts the newest entries, since frequent pieces tend to be seen first.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int = _CACHE_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = to_arrow_id_lists([])

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        id_chunks = [self._ids]
        for start in range(n_cached, len(encoded.dictionary), _PIECES_PER_CALL):
            cache_misses = encoded.dictionary[
                start : start + _PIECES_PER_CALL
            ].to_numpy(zero_copy_only=False)
            id_chunks.append(
                self._encode([piece.decode(errors="replace") for piece in cache_misses])
            )
        self._pieces, self._ids = encoded.dictionary, pa.concat_arrays(id_chunks)
        result = self._ids.take(encoded.indices[n_cached:])
        while self._pieces.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._pieces
        ):
            n_retained = len(self._pieces) * 3 // 4
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        return result


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` tokenizer that adds no special tokens, never truncates and treats null as empty.

    ``by_word`` is many times faster, but is only correct for tokenizers that discard whitespace and split both on
    whitespace and between a letter and trailing punctuation, such as those of CLIP and BERT.
    """

    def __init__(self, tokenizer_json: bytes, by_word: bool = False):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = TokenCache(self._encode_words) if by_word else None
        self._spellings = _build_letter_mapping(self._tokenizer)
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._memo is None:
            return self._encode(texts.fill_null("").to_pylist())
        words = Words(texts)
        # Use a leading space so a word has the same cache key whether or not punctuation follows it.
        data = b" " + words.spaced
        is_boundary = byte_membership_mask(
            b" " + data, _LETTERS
        ) & byte_membership_mask(data + b" ", _PUNCTUATION)
        is_boundary[words.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return concat_lists(
            self._memo(split_at_offsets(data, offsets)),
            np.searchsorted(offsets, words.offsets[words.bounds]),
        )

    def _encode(self, texts: list[str]) -> pa.ListArray:
        return to_arrow_id_lists(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    def _encode_words(self, pieces: list[str]) -> pa.ListArray:
        """Encode each piece. Words with only mapped letters go directly to the model, at a quarter of the full cost."""
        letters = set(self._spellings)
        table = str.maketrans(self._spellings)
        model = self._tokenizer.model

        def encode_word(word: str) -> list[int]:
            if letters.issuperset(word):
                return [token.id for token in model.tokenize(word.translate(table))]
            return self._tokenizer.encode(word, add_special_tokens=False).ids

        return to_arrow_id_lists(
            [encode_word(piece.removeprefix(" ")) for piece in pieces]
        )


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each Latin letter to its normalized, pre-tokenized form, omitting letters whose form depends on position."""

    def preprocess(word: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(word)
            if tokenizer.normalizer is not None
            else word
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.isalpha() for token in added_tokens
    ):
        return {}
    isolated_forms = {letter: "".join(preprocess(letter)) for letter in _LATIN_LETTERS}
    return {
        letter: form
        for letter, form in isolated_forms.items()
        if preprocess(f"{letter}a{letter}a") == [f"{form}a{form}a"]
    }
