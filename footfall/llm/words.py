"""Vectorised word tokenisation and span removal for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    octet_length,
    size,
    substring,
    when,
    zip_with,
)

from footfall.llm.columns import let
from footfall.llm.ragged import sizes_to_offsets, interval_coverage_mask, owners

# Word separator bytes. Both sets are ASCII, so tokenising never splits a multi-byte UTF-8 character.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Spans of consecutive words (0-indexed), each with its half-open UTF-8 byte range in the source text.
SPANS_SCHEMA = (
    "array<struct<first_word: int, n_words: int, start_byte: int, end_byte: int>>"
)


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by ``terminator``, and their offsets. Nulls count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", terminator
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return bytes(memoryview(terminated.buffers()[2] or b"")[: offsets[-1]]), offsets


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.translate(bytes(code in members for code in range(256))), bool
    )


class Words:
    """A tokenised batch of texts with batch-wide word indices. Nulls have no words; ``lower`` affects ASCII only."""

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data, self._text_bounds = concat_text_bytes(texts, b" ")
        translation = bytes.maketrans(separators, b" " * len(separators))
        codes = np.frombuffer(
            data.translate(translation.lower() if lower else translation), np.uint8
        )
        byte_mask = codes != ord(" ")
        edges = np.flatnonzero(np.diff(byte_mask, prepend=False))
        self._starts, self._ends = edges[::2], edges[1::2]
        byte_mask[self._ends] = True
        # ``spaced`` holds every word followed by one space; ``offsets`` gives each word's start position in it.
        self.spaced = codes[byte_mask].tobytes()
        self.offsets = sizes_to_offsets(self._ends - self._starts + 1)
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the source text of each word."""
        return owners(self.counts)

    def array(self) -> pa.Array:
        """Return all words as a binary array, each with one trailing space."""
        return split_at_offsets(self.spaced, self.offsets)

    def runs(self, first_words: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the runs of ``lengths`` words starting at ``first_words``, with one space after each word."""
        starts = self.offsets[first_words].tolist()
        ends = self.offsets[first_words + lengths].tolist()
        return pa.array(
            [self.spaced[start:end] for start, end in zip(starts, ends)], pa.binary()
        )

    def inside(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words covered by their text's (``first_word``, ``n_words``) spans."""
        flat_spans = spans.flatten()
        first_words = (
            np.repeat(self.bounds[:-1], spans.value_lengths().fill_null(0))
            + flat_spans.field("first_word").to_numpy()
        )
        return interval_coverage_mask(
            first_words, first_words + flat_spans.field("n_words").to_numpy(), len(self)
        )

    def marked_runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of words selected by ``mask``. Runs never cross texts."""
        word_indices = np.flatnonzero(mask)
        run_starts = np.flatnonzero(
            np.diff(word_indices + self.text_of[word_indices], prepend=-2) != 1
        )
        return word_indices[run_starts], np.diff(run_starts, append=len(word_indices))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by ``mask``, in :data:`SPANS_SCHEMA` format."""
        first_words, lengths = self.marked_runs(mask)
        text_indices = self.text_of[first_words]
        fields = {
            "first_word": first_words - self.bounds[text_indices],
            "n_words": lengths,
            "start_byte": self._starts[first_words] - self._text_bounds[text_indices],
            "end_byte": self._ends[first_words + lengths - 1]
            - self._text_bounds[text_indices],
        }
        flat_spans = pa.StructArray.from_arrays(
            [values.astype(np.int32) for values in fields.values()], list(fields)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_indices, minlength=len(self.counts))),
            flat_spans,
        )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint ``spans`` (:data:`SPANS_SCHEMA`) from ``text``, leaving all other bytes unchanged."""
    starts = array_prepend(spans["end_byte"], 0)
    ends = array_append(spans["start_byte"], octet_length(text))

    def extract_remaining(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return when(
        size(spans) > 0, array_join(let(text.cast("binary"), extract_remaining), "")
    ).otherwise(text)
