"""Detect and remove benchmark contamination in training documents.

The normalised words of the benchmark items are indexed in a generalised suffix automaton. Documents are scanned
against it map-side, with no shuffle, to find the length of the longest match with any item at each word.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    col,
    expr,
    floor,
    lit,
    octet_length,
    struct,
)

from footfall.llm.automaton import UNKNOWN, SuffixAutomaton
from footfall.llm.columns import map_texts, unique_column_name
from footfall.llm.ragged import (
    sizes_to_offsets,
    interval_coverage_mask,
    owners,
    concat_ranges,
)
from footfall.llm.words import NOT_ALPHANUMERIC, SPANS_SCHEMA, Words, remove_spans
from footfall.operators.scans import with_prefix_sum
from footfall.sources.scratch import checkpoint_rows

# Bytes of item text per automaton. Its arrays need about 12x this much memory, and building them about 80x.
BLOCK_BYTES = 8 * 1024 * 1024

_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, longest_match bigint, spans {SPANS_SCHEMA}, item_ids array<string>"
_NO_MATCH_DEFAULTS = [
    "0",
    f"cast(array() as {SPANS_SCHEMA})",
    "cast(array() as array<string>)",
    "false",
]


class MatchThresholds(NamedTuple):
    """A match qualifies if it has at least ``words`` words or covers at least a ``coverage`` fraction of its item."""

    words: int = 10
    coverage: float = 1.0


class _MatchWindows(NamedTuple):
    """The distinct item n-grams (windows) just long enough to meet a threshold, and the items that contain each.

    ``longest`` maps each state to the longest window that can end there, and ``shorter`` links each window to the
    next shorter window that is a suffix of it. Both use -1 for none.
    """

    longest: np.ndarray
    shorter: np.ndarray
    size: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add each document's overlap with ``items`` (``item_id``, ``text``) to its ``keep`` columns (all by default).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The new columns are
    ``n_words``, ``n_hit`` (words in matches that meet a threshold), the ``spans`` of those matches, their sorted
    distinct ``item_ids`` as strings, and ``longest_match`` in words, whether or not it meets a threshold.

    Rows are processed independently regardless of id, and null text has no words. Items without words never match;
    items with a null id match but are omitted from ``item_ids``. Items are broadcast in blocks of ``block_bytes``
    plus at most one item, and each additional block costs one more pass over the documents.
    """
    closes_up = unique_column_name(docs, "closes_up")
    annotated = _scan_documents(
        docs, _broadcast_indexes(items, limits, block_bytes), closes_up, keep
    ).drop(closes_up)
    return annotated.withColumn(
        "item_ids", array_sort(array_distinct(array_compact("item_ids")))
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination` from each document's text, without adding columns.

    A document is dropped if the removal leaves no words, or joins the remaining words into a new match. All other
    rows are kept, including duplicates and rows with null or empty text.
    """
    indexes = _broadcast_indexes(items, limits, block_bytes)
    packed = docs.select(struct("*").withField("text", lit("")).alias("doc"), "text")
    # Matches created by the removal can only be detected once all spans are known, so rescan the earlier blocks.
    annotated = _scan_documents(packed, [*indexes, *indexes[:-1]], "closes_up")
    retained = annotated.filter(
        ~col("closes_up") & ((col("n_hit") == 0) | (col("n_hit") < col("n_words")))
    )
    cleaned_doc = col("doc").withField("text", remove_spans(col("text"), col("spans")))
    return retained.select(cleaned_doc.alias("doc")).select("doc.*")


def _broadcast_indexes(
    items: DataFrame, limits: MatchThresholds, block_bytes: int
) -> list[Broadcast]:
    """Build and broadcast one index per block of items. At least one is returned, even if there are no items."""
    if limits.words < 1 or not 0 < limits.coverage <= 1:
        raise ValueError(
            f"a match needs at least one word and a coverage above 0 and up to 1, got {limits}"
        )
    distinct_items = (
        items.select(col("item_id").cast("string"), "text")
        .filter(col("text") != "")
        .distinct()
    )
    with_offsets = with_prefix_sum(
        distinct_items, "offset", octet_length("text"), ["item_id", "text"]
    )
    block_col = floor(col("offset") / block_bytes)
    block_ids = sorted(
        block_id for (block_id,) in with_offsets.select(block_col).distinct().collect()
    ) or [0]
    sc = items.sparkSession.sparkContext
    return [
        sc.broadcast(
            _build_index(with_offsets.filter(block_col == block_id).toArrow(), limits)
        )
        for block_id in block_ids
    ]


def _build_index(items: pa.Table, limits: MatchThresholds) -> tuple:
    """Return the vocabulary, item ids, automaton and match windows for a block of items, as plain arrays."""
    words = Words(items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True)
    encoded = words.array().dictionary_encode()
    word_ids = encoded.indices.to_numpy() + 1
    automaton = SuffixAutomaton.of(
        item.tolist() for item in np.split(word_ids, words.bounds[1:-1])
    )
    windows = _build_match_windows(
        automaton, words, _run_automaton(automaton, word_ids, words.text_of)[0], limits
    )
    return (
        encoded.dictionary,
        items["item_id"].combine_chunks(),
        tuple(automaton),
        tuple(windows),
    )


def _build_match_windows(
    automaton: SuffixAutomaton,
    words: Words,
    states: np.ndarray,
    limits: MatchThresholds,
) -> _MatchWindows:
    min_lengths = (
        np.ceil(words.counts * limits.coverage - 1e-9)
        .astype(np.int64)
        .clip(1, limits.words)
    )
    window_counts = words.counts - min_lengths + 1
    item_idx = owners(window_counts)
    end_states = states[
        concat_ranges(words.bounds[:-1] + min_lengths - 1, window_counts)
    ]
    while (
        too_deep := automaton.depth[automaton.link[end_states]] >= min_lengths[item_idx]
    ).any():
        end_states[too_deep] = automaton.link[end_states[too_deep]]
    keys, window_idx = np.unique(
        end_states << 32 | min_lengths[item_idx], return_inverse=True
    )
    window_states = keys >> 32
    window_sizes = keys & 0xFFFFFFFF

    window_by_state = np.full(len(automaton.link), -1, np.int32)
    np.maximum.at(window_by_state, window_states, np.arange(len(keys), dtype=np.int32))
    ancestors = np.where(
        window_by_state >= 0, np.arange(len(window_by_state)), automaton.link.clip(0)
    )
    while (ancestors != ancestors[ancestors]).any():
        ancestors = ancestors[ancestors]
    longest = window_by_state[ancestors]
    shorter = np.where(
        np.diff(window_states, prepend=-1) == 0,
        np.arange(len(keys)) - 1,
        longest[automaton.link[window_states]],
    )
    return _MatchWindows(
        longest,
        shorter,
        window_sizes,
        sizes_to_offsets(np.bincount(window_idx)),
        item_idx[np.argsort(window_idx)],
    )


def _scan_documents(
    docs: DataFrame,
    indexes: list[Broadcast],
    closes_up: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Scan the texts against each index in turn, checkpointing between passes so a task loads only one index."""
    accumulator_cols = list(map(expr, _NO_MATCH_DEFAULTS))
    schema = f"{_CONTAMINATION_SCHEMA}, {closes_up} boolean"
    for index in indexes[:-1]:
        docs = checkpoint_rows(
            map_texts(
                docs, partial(_match_block, index), schema, ["text", *accumulator_cols]
            )
        )
        accumulator_cols = ["longest_match", "spans", "item_ids", closes_up]
    return map_texts(
        docs,
        partial(_match_block, indexes[-1]),
        schema,
        ["text", *accumulator_cols],
        keep,
    )


def _run_automaton(
    automaton: SuffixAutomaton, word_ids: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and match length at every word, resetting the automaton between texts."""
    positions = np.arange(len(word_ids)) + text_idx
    delimited_ids = np.full(positions.max(initial=0) + 1, UNKNOWN)
    delimited_ids[positions] = word_ids
    states, lengths = automaton.stream(delimited_ids)
    return states[positions], lengths[positions]


def _find_window_matches(
    windows: _MatchWindows, states: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 2 x N array holding the index of the last word and the window index of each match."""
    word_idx = np.arange(len(states))
    window_idx = windows.longest[states]
    matches = [np.empty((2, 0), np.int64)]
    while (has_window := window_idx >= 0).any():
        word_idx = word_idx[has_window]
        window_idx = window_idx[has_window]
        matches.append(
            np.stack([word_idx, window_idx])[
                :, windows.size[window_idx] <= lengths[word_idx]
            ]
        )
        window_idx = windows.shorter[window_idx]
    return np.hstack(matches)


def _match_block(
    index: Broadcast,
    texts: pa.Array,
    longest: pa.Array,
    spans: pa.Array,
    item_ids: pa.Array,
    closes_up: pa.Array,
) -> tuple:
    """Match the texts against one block of items and merge the results with those of earlier blocks.

    The last column, ``closes_up``, flags texts whose remaining words form a new match once matched words are removed.
    """
    vocabulary, block_item_ids, automaton, windows = index.value
    automaton = SuffixAutomaton(*automaton)
    windows = _MatchWindows(*windows)
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    word_ids = (
        pc.index_in(words.array(), vocabulary).fill_null(UNKNOWN - 1).to_numpy() + 1
    )
    states, lengths = _run_automaton(automaton, word_ids, words.text_of)
    longest = longest.to_numpy().astype(np.int64)
    np.maximum.at(longest, words.text_of, lengths)

    match_ends, window_idx = _find_window_matches(windows, states, lengths)
    was_hit = words.inside(spans)
    is_hit = (
        interval_coverage_mask(
            match_ends + 1 - windows.size[window_idx], match_ends + 1, len(words)
        )
        | was_hit
    )
    n_hit = np.bincount(words.text_of[is_hit], minlength=len(texts))
    item_ids = _add_matched_item_ids(
        item_ids,
        block_item_ids,
        windows,
        np.stack([words.text_of[match_ends], window_idx]),
    )

    remaining_idx = np.flatnonzero(np.repeat(n_hit > 0, words.counts) & ~is_hit)
    closes_up = np.array(closes_up)
    closes_up[words.text_of[is_hit & ~was_hit]] = False
    match_ends, _ = _find_window_matches(
        windows,
        *_run_automaton(
            automaton, word_ids[remaining_idx], words.text_of[remaining_idx]
        ),
    )
    closes_up[words.text_of[remaining_idx[match_ends]]] = True
    return words.counts, n_hit, longest, words.spans(is_hit), item_ids, closes_up


def _add_matched_item_ids(
    item_ids: pa.ListArray,
    block_item_ids: pa.Array,
    windows: _MatchWindows,
    matches: np.ndarray,
) -> pa.ListArray:
    """Extend each text's ``item_ids`` with the ids of the items that contain a window matched in that text."""
    text_idx, window_idx = np.unique(matches, axis=1)
    item_counts = windows.item_bounds[window_idx + 1] - windows.item_bounds[window_idx]
    pairs = np.stack(
        [
            np.repeat(text_idx, item_counts),
            windows.items[concat_ranges(windows.item_bounds[window_idx], item_counts)],
        ]
    )
    text_idx, item_idx = np.unique(pairs, axis=1)
    text_idx = np.concatenate([text_idx, owners(item_ids.value_lengths().to_numpy())])
    merged_ids = pa.concat_arrays(
        [block_item_ids.take(item_idx), item_ids.flatten()]
    ).take(np.argsort(text_idx))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_idx, minlength=len(item_ids))), merged_ids
    )
