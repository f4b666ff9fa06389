"""Exact substring deduplication against earlier documents, using matching statistics from one FM-index per shard.

Querying every shard with every document would take quadratic time, so the data is sharded by content. The *anchor*
(minimizer) of a window of words is the minimum hash of its shorter n-grams, so identical windows have the same anchor.
Consecutive windows with the same anchor form a *piece*, which is routed to that anchor's shard.

1. Deduplicate identical texts, keeping the smallest id. The other copies count as fully repeated.
2. Count the anchors. A piece whose anchor appears in no other text cannot match, so it is not shuffled.
3. In each shard, index the distinct pieces, query the index with all pieces, and emit the intervals that match a
   document with a smaller id for at least one full window.
4. Merge each document's intervals.

Full texts are compared by hash. Repeated substrings are matched on the actual words.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    rank,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from footfall.llm.columns import map_texts, iter_text_slices, unique_column_name
from footfall.llm.fm_index import ABSENT, FmIndex
from footfall.llm.ragged import (
    sizes_to_offsets,
    interval_coverage_mask,
    owners,
    concat_ranges,
    run_start_mask,
)
from footfall.llm.words import SPANS_SCHEMA, Words, remove_spans
from footfall.operators.joins import broadcast_if_small, join_lookup, union_by_name
from footfall.sources.scratch import checkpoint_rows

WINDOW_WORDS = 13

# Roughly one million words per shard, which takes about 100 MB to index.
PIECES_PER_SHARD = 60_000

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = 48
_BATCHES_PER_SEARCH = 3
_INTERVAL_COLUMNS = ["key", "doc_id", "first_word", "n_words"]
_INTERVAL_SCHEMA = "key bigint, doc_id bigint, first_word int, n_words int"


class _Pieces(NamedTuple):
    """The first word index, length and anchor of each piece. Word indices are relative to the whole slice of texts."""

    first: np.ndarray
    size: np.ndarray
    anchor: np.ndarray


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    keep: Sequence[str] | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``n_words``, ``n_repeated`` and the ``spans`` of repeated words.

    A word is repeated if it is part of ``window`` consecutive words that also occur in a document with a smaller
    ``doc_id``. Words are split on ASCII whitespace and compared without normalization; a null text has no words.
    Repeats within a document or between rows with the same id are ignored. Rows with a null id are excluded from both
    sides of the match.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    key_col = unique_column_name(docs, "row_key")
    matches_col = unique_column_name(docs, "intervals")
    content_hash = xxhash64("text")
    doc_id = col("doc_id").cast("bigint")
    keyed = docs.withColumn(key_col, xxhash64(content_hash, doc_id))
    texts = docs.filter(isnotnull("doc_id")).select(
        content_hash.alias("key"), doc_id, "text"
    )
    canonical_docs = _select_canonical_documents(texts)
    shared_anchors = _find_shared_anchors(
        texts, window, hot_pieces=pieces_per_shard // 4
    )
    n_pieces = shared_anchors.select(
        F.sum(col("pieces") * when(col("is_hot"), window).otherwise(1))
    ).first()[0]

    hot_anchor = when(col("is_hot"), col("anchor"))
    anchor_aggs = collect_set("anchor").alias("shared"), collect_set(hot_anchor).alias(
        "hot"
    )
    anchors_by_text = shared_anchors.groupBy(col("key").alias("content")).agg(
        struct(*anchor_aggs).alias(matches_col)
    )
    anchors_by_row = anchors_by_text.join(canonical_docs, "content").select(
        col("key").alias(key_col), matches_col
    )
    candidates = join_lookup(keyed, anchors_by_row, [key_col], "inner").select(
        key_col, doc_id, "text", matches_col
    )
    shards = max(1, math.ceil((n_pieces or 0) / pieces_per_shard))
    intervals = _find_repeated_intervals(
        candidates.toDF("key", "doc_id", "text", "anchors"), window, shards
    )

    # Give each canonical document an empty sentinel interval. Exact duplicates are then the rows with no intervals,
    # so they can be identified without shuffling all copies of a text together.
    sentinels = canonical_docs.select(
        "key", "doc_id", lit(0).alias("first_word"), lit(0).alias("n_words")
    )
    intervals_agg = collect_set(struct(*_INTERVAL_COLUMNS[1:])).alias(matches_col)
    intervals_by_row = (
        union_by_name(intervals, sentinels)
        .groupBy(col("key").alias(key_col))
        .agg(intervals_agg)
    )
    doc_intervals = F.filter(matches_col, lambda interval: interval["doc_id"] == doc_id)
    is_copy = isnotnull(doc_id) & isnull(get(doc_intervals, 0))
    schema = f"n_words bigint, n_repeated bigint, spans {SPANS_SCHEMA}"
    keep = docs.columns if keep is None else keep
    return map_texts(
        join_lookup(keyed, intervals_by_row, [key_col]),
        partial(_merge_repeated_intervals, window),
        schema,
        ["text", doc_intervals, is_copy],
        keep,
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, keep: Sequence[str] | None = None
) -> DataFrame:
    """Run :func:`find_repeats` and remove the repeated spans from ``text``. All rows and null texts are preserved."""
    annotated = find_repeats(
        docs, window, None if keep is None else list(dict.fromkeys([*keep, "text"]))
    )
    return annotated.withColumn("text", remove_spans(col("text"), col("spans")))


def _select_canonical_documents(texts: DataFrame) -> DataFrame:
    """Return one row per distinct text with its ``content`` hash, smallest ``doc_id`` and that row's ``key``."""
    grouped = texts.groupBy(unhex(sha2("text", 256)), col("key").alias("content"))
    canonical_docs = grouped.agg(F.min("doc_id").alias("doc_id"))
    return checkpoint_rows(
        canonical_docs.select(
            "content", "doc_id", xxhash64("content", "doc_id").alias("key")
        )
    )


def _find_shared_anchors(texts: DataFrame, window: int, hot_pieces: int) -> DataFrame:
    """Return the anchors each text shares with another text. ``is_hot`` flags those with over ``hot_pieces`` pieces."""
    schema = "anchor bigint, key bigint, pieces int, is_shared boolean"
    anchors = _map_sorted_slices(texts, partial(_count_anchors, window=window), schema)
    # Rows with a piece count of 0 are already known to be shared, so they need not be co-located by anchor.
    anchor_window = Window.partitionBy("anchor", when(col("pieces") == 0, col("key")))
    is_shared = F.max("is_shared").over(anchor_window) | (
        F.min("key").over(anchor_window) != F.max("key").over(anchor_window)
    )
    flagged = anchors.withColumns(
        {
            "is_shared": is_shared,
            "is_hot": F.sum("pieces").over(anchor_window) > hot_pieces,
        }
    )
    shared_anchors = checkpoint_rows(flagged.filter("is_shared").drop("is_shared"))
    hot_anchors = shared_anchors.filter("is_hot").select("anchor", "is_hot").distinct()
    return join_lookup(
        shared_anchors.drop("is_hot"), broadcast_if_small(hot_anchors), ["anchor"]
    )


def _find_repeated_intervals(
    candidates: DataFrame, window: int, shards: int
) -> DataFrame:
    """Partition the shared pieces by shard, sort the earliest copy of each piece first, and search every shard."""
    split_pieces = partial(_split_into_pieces, window=window, shards=shards)
    pieces = _map_sorted_slices(
        candidates, split_pieces, f"{_INTERVAL_SCHEMA}, shard int, piece binary"
    )
    piece_window = Window.partitionBy("piece", "shard").orderBy("doc_id")
    is_indexed = isnotnull("piece") & (row_number().over(piece_window) == 1)
    return (
        pieces.repartitionById(shards, "shard")
        .withColumns(
            {"is_indexed": is_indexed, "is_later": rank().over(piece_window) > 1}
        )
        .sortWithinPartitions(desc("is_indexed"))
        .mapInArrow(partial(_search_shard, window=window), _INTERVAL_SCHEMA)
    )


def _map_sorted_slices(texts: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply a function whose output depends on slice boundaries, sorting first so task retries are deterministic."""
    return texts.sortWithinPartitions("key", "doc_id").mapInArrow(func, schema)


def _iter_distinct_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Yield each slice's rows, words and word hashes, after dropping null ids and deduplicating by key and text."""
    for rows in iter_text_slices(batches, "text"):
        rows = rows.filter(rows["doc_id"].is_valid())
        dedup_keys = np.stack(
            [rows["key"], rows["text"].fill_null("").dictionary_encode().indices]
        )
        rows = rows.take(np.unique(dedup_keys, axis=1, return_index=True)[1])
        words = Words(rows["text"])
        encoded = words.array().dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        yield rows, words, hashes[encoded.indices]


def _compute_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Hashes of n-grams that extend past the end are not meaningful."""
    padded = np.pad(hashes, (0, ngram_size))
    ngram_hashes = np.zeros_like(hashes)
    for offset in range(ngram_size):
        ngram_hashes += padded[offset : offset + len(hashes)]
        ngram_hashes *= _ODD_MULTIPLIER
    return (ngram_hashes >> (64 - _HASH_BITS)).view(np.int64)


def _pieces(words: Words, hashes: np.ndarray, window: int) -> _Pieces:
    """Split texts into pieces of at most ``window`` windows. Every window belongs to exactly one piece."""
    anchor_words = window // 3 + 1
    min_hashes = _compute_ngram_hashes(hashes, anchor_words)
    for _ in range(window - anchor_words):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    window_counts = (words.counts - window + 1).clip(0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    anchors = min_hashes[starts]
    run_starts = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(owners(window_counts))
    )
    split_idx = np.flatnonzero(
        concat_ranges(0, np.diff(run_starts, append=len(starts))) % window == 0
    )
    return _Pieces(
        starts[split_idx],
        np.diff(split_idx, append=len(starts)) + window - 1,
        anchors[split_idx],
    )


def _count_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text and anchor, with ``is_shared`` set if another text in the slice has the same anchor.

    Within a slice, an anchor's first row holds its total piece count and the remaining rows hold 0.
    """
    for rows, words, hashes in _iter_distinct_texts(batches):
        pieces = _pieces(words, hashes, window)
        text_idx = words.text_of[pieces.first]
        _, first_idx, anchor_idx, anchor_counts = np.unique_all(pieces.anchor)
        counts = np.zeros(len(text_idx), np.int32)
        counts[first_idx] = anchor_counts
        distinct_idx = np.unique(text_idx << 32 | anchor_idx, return_index=True)[1]
        is_shared = np.bincount(anchor_idx[distinct_idx])[anchor_idx] > 1
        columns = {
            "anchor": pieces.anchor,
            "key": rows["key"].take(text_idx),
            "pieces": counts,
            "is_shared": is_shared,
        }
        yield pa.record_batch(columns).take(distinct_idx)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces that have a shared anchor, with their positions and target shards.

    A hot anchor would skew one shard, so its pieces are split into single windows and sharded by window hash.
    Duplicates within a slice are combined map-side: a piece that an earlier document also emits is a known repeat, so
    it is sent to an arbitrary shard without its text.
    """
    for rows, words, hashes in _iter_distinct_texts(batches):
        starts, sizes, anchors = _pieces(words, hashes, window)
        shared_anchors, hot_anchors = (
            lists.flatten() for lists in rows["anchors"].flatten()
        )
        is_hot = np.isin(anchors, hot_anchors)
        is_unsplit = np.isin(anchors, shared_anchors) & ~is_hot
        hot_starts = concat_ranges(starts[is_hot], sizes[is_hot] - window + 1)
        starts = np.append(starts[is_unsplit], hot_starts)
        sizes = np.append(sizes[is_unsplit], np.full(len(hot_starts), window))
        shard_keys = np.append(
            anchors[is_unsplit], _compute_ngram_hashes(hashes, window)[hot_starts]
        )

        pieces = words.runs(starts, sizes)
        doc_ids = rows["doc_id"].to_numpy()[words.text_of[starts]]
        piece_ids = pieces.dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(pieces), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, piece_ids, doc_ids)
        is_earliest = doc_ids == min_doc_ids[piece_ids]
        yield _build_piece_batch(
            rows,
            words,
            starts[is_earliest],
            sizes[is_earliest],
            shard_keys[is_earliest] % shards,
            pieces.filter(is_earliest),
        )
        starts, sizes = words.marked_runs(
            interval_coverage_mask(
                starts[~is_earliest], (starts + sizes)[~is_earliest], len(words)
            )
        )
        yield _build_piece_batch(
            rows,
            words,
            starts,
            sizes,
            starts % shards,
            pa.nulls(len(starts), pa.binary()),
        )


def _build_piece_batch(
    rows: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    sizes: np.ndarray,
    shard_ids: np.ndarray,
    pieces: pa.Array,
) -> pa.RecordBatch:
    text_idx = words.text_of[starts]
    int_columns = [
        values.astype(np.int32)
        for values in (starts - words.bounds[text_idx], sizes, shard_ids)
    ]
    columns = [
        rows["key"].take(text_idx),
        rows["doc_id"].take(text_idx),
        *int_columns,
        pieces,
    ]
    return pa.record_batch(columns, names=[*_INTERVAL_COLUMNS, "shard", "piece"])


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Build an FM-index from the leading rows (the shard's distinct pieces), then query it with all rows."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["is_indexed"].false_count:
            break
    if not buffered:
        return
    indexed = pa.concat_batches(
        [batch.filter(batch["is_indexed"]) for batch in buffered]
    )
    words = Words(indexed["piece"])
    encoded = words.array().dictionary_encode()
    index = FmIndex(
        encoded.indices.to_numpy() + 1, words.counts, indexed["doc_id"].to_numpy()
    )
    for batch in map(
        pa.concat_batches, batched(chain(buffered, batches), _BATCHES_PER_SEARCH)
    ):
        yield batch.filter(batch["piece"].is_null()).select(_INTERVAL_COLUMNS)
        yield _find_matching_intervals(
            index, encoded.dictionary, batch.filter(batch["piece"].is_valid()), window
        )


def _find_matching_intervals(
    index: FmIndex, vocabulary: pa.Array, rows: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Return the intervals of at least ``window`` words in each piece that also occur in an earlier document.

    All copies of a piece outside its earliest document have the same matching statistics, so only one is searched.
    """
    query_keys = 2 * rows["piece"].dictionary_encode().indices.to_numpy() + np.asarray(
        rows["is_later"]
    )
    _, distinct_idx, query_idx, _ = np.unique_all(query_keys)
    matched_queries, offsets, lengths = _find_long_matches(
        index, vocabulary, rows.take(distinct_idx), window
    )
    counts = np.bincount(matched_queries, minlength=len(distinct_idx))
    row_idx = owners(counts[query_idx])
    match_idx = np.argsort(matched_queries)[
        concat_ranges(sizes_to_offsets(counts)[query_idx], counts[query_idx])
    ]
    spans = [
        rows["first_word"].to_numpy()[row_idx] + offsets[match_idx],
        lengths[match_idx],
    ]
    return pa.record_batch(
        [rows["key"].take(row_idx), rows["doc_id"].take(row_idx), *spans],
        names=_INTERVAL_COLUMNS,
    )


def _find_long_matches(
    index: FmIndex, vocabulary: pa.Array, rows: pa.RecordBatch, window: int
) -> np.ndarray:
    """Return a ``(3, n)`` array of piece index, word offset and length for matches of at least ``window`` words."""
    words = Words(rows["piece"])
    doc_ids = rows["doc_id"].to_numpy()
    symbols = (
        pc.index_in(words.array(), vocabulary).fill_null(ABSENT - 1).to_numpy() + 1
    )
    starts = words.bounds[:-1]
    stops = words.bounds[1:]
    # Later copies match in full, so probe them at their end. Probe other pieces at the end of their first window.
    probes = np.where(rows["is_later"], stops, starts + window)
    lengths = index.matching_statistics(symbols, starts, probes, doc_ids)
    # Match length grows by at most one per word, so skip end positions that cannot reach a full window.
    next_probes = probes + (window - lengths).clip(1)
    n_remaining = (stops - next_probes + 1).clip(0)
    piece_idx = owners(n_remaining)
    ends = concat_ranges(next_probes, n_remaining)
    lengths = np.append(
        lengths,
        index.matching_statistics(symbols, starts[piece_idx], ends, doc_ids[piece_idx]),
    )
    piece_idx = np.append(np.arange(len(rows)), piece_idx)
    ends = np.append(probes, ends)
    return np.stack(
        [piece_idx, ends - lengths - starts[piece_idx], lengths], dtype=np.int32
    )[:, lengths >= window]


def _merge_repeated_intervals(
    window: int, texts: pa.Array, intervals: pa.ListArray, is_copy: pa.Array
) -> tuple:
    words = Words(texts)
    is_repeated = words.inside(intervals) | np.repeat(
        np.asarray(is_copy) & (words.counts >= window), words.counts
    )
    return (
        words.counts,
        np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.bounds)),
        words.spans(is_repeated),
    )
