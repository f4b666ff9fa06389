"""Near-duplicate detection with SimHash (Charikar, 2002), using single-wildcard segment variants as join keys.

If two fingerprints within Hamming distance d are each split into d // 2 + 1 segments, at least one segment differs by
at most one bit. Both then share a variant of that segment with one wildcard bit, so an equi-join on the variants
finds every candidate pair. Fingerprints and segment values are deduplicated before the join.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    isnull,
    lit,
    md5,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from footfall.llm.columns import map_texts, unique_column_name
from footfall.llm.ragged import owners, slice_by_budget, concat_ranges
from footfall.llm.words import Words
from footfall.operators.components import connected_components
from footfall.operators.joins import join_lookup
from footfall.operators.ranks import top_n_by_row_number
from footfall.sources.scratch import checkpoint_rows

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

# Fingerprints that share a segment are split into tiles of roughly this size. Each tile pair is compared independently.
TILE_SIZE = 1024

_FINGERPRINT_BITS = 64
_SEED = 42
_COMPARISON_BATCH_SIZE = 1_000_000


def add_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus a signed 64-bit SimHash ``fingerprint`` of each full text.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, including duplicates. Words are
    split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` is a single shingle. Null
    texts and texts without words get fingerprint 0.
    """
    return map_texts(
        docs,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint bigint",
        keep=keep,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts without words
    form one group. Sharing an id does not connect two rows. Rows with a null id are clustered like any other, and
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = checkpoint_rows(add_fingerprints(docs, shingle_words, ["doc_id"]))
    clustered = _cluster_fingerprints(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        max_distance,
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = join_lookup(clustered, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, component_lookup, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`near_duplicate_groups` group, chosen by smallest id, nulls last."""
    key_col = unique_column_name(docs, "row_key")
    keyed = docs.withColumn(
        key_col, md5(concat_ws(" ", isnull("doc_id").cast("string"), "doc_id", "text"))
    )
    fingerprints = add_fingerprints(keyed, shingle_words, ["doc_id", key_col])
    first_rows = fingerprints.groupBy("fingerprint").agg(
        F.min(struct(isnull("doc_id"), "doc_id", key_col)).alias("first")
    )
    canonical_keys = (
        _cluster_fingerprints(first_rows, max_distance)
        .groupBy("component")
        .agg(F.min("first")[key_col].alias(key_col))
    )
    rank_col = unique_column_name(keyed, "copy")
    return (
        top_n_by_row_number(keyed, [key_col], [key_col], 1, rank_col)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values that preserve the near-duplicate components.

    A dense cluster has a quadratic number of edges, so each task returns only a spanning forest of those it finds.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}, got {max_distance}"
        )
    bucket_keys = ["mask", "value"]
    segments = fingerprints.select(
        "fingerprint", explode(lit(_segment_masks(max_distance))).alias("mask")
    )
    segments = segments.withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
    buckets = checkpoint_rows(segments.groupBy(*bucket_keys).count())
    tiles = checkpoint_rows(
        join_lookup(segments, buckets, bucket_keys)
        .groupBy(
            *bucket_keys,
            pmod(xxhash64("fingerprint"), ceil(col("count") / tile)).alias("tile"),
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    self_pairs = buckets.filter(col("count") > 1).select(
        *bucket_keys, col("value").alias("other_value")
    )
    other_tiles = tiles.toDF("mask", "other_value", "other_tile", "other_members")
    candidates = (
        join_lookup(
            _find_adjacent_values(buckets).union(self_pairs),
            tiles,
            bucket_keys,
            "inner",
        )
        .join(other_tiles, ["mask", "other_value"])
        .filter(
            (col("value") != col("other_value")) | (col("tile") <= col("other_tile"))
        )
        .repartition(*bucket_keys, "tile", "other_value", "other_tile")
    )
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    # A retried task may produce a different forest. Checkpoint so a later shuffle cannot mix output from two attempts.
    return checkpoint_rows(
        candidates.select("members", "other_members").mapInArrow(
            verify, "a bigint, b bigint"
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a connected ``component`` label to each row. The input fingerprints must be distinct."""
    fingerprints = checkpoint_rows(fingerprints)
    components = connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    labeled = fingerprints.join(components, "fingerprint", "left")
    return checkpoint_rows(
        labeled.withColumn("component", coalesce("component", "fingerprint"))
    )


def _segment_masks(max_distance: int) -> np.ndarray:
    """Return the bitmask of each fingerprint segment."""
    n_segments = max_distance // 2 + 1
    bounds = [_FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)]
    return np.array(
        [(1 << high) - (1 << low) for low, high in pairwise(bounds)], np.uint64
    ).view(np.int64)


def _find_adjacent_values(buckets: DataFrame) -> DataFrame:
    """Return pairs of segment values that differ by exactly one bit. At most two values can share a variant."""
    bits = lit(
        (np.uint64(1) << np.arange(_FINGERPRINT_BITS, dtype=np.uint64)).view(np.int64)
    )
    value = col("value")
    wildcard = col("wildcard")
    variants = buckets.withColumn("wildcard", explode(bits)).filter(
        wildcard.bitwiseAND(col("mask")) != 0
    )
    join_keys = [
        value.bitwiseAND(bitwise_not(wildcard)).alias("variant"),
        "wildcard",
        "mask",
    ]
    is_set = value.bitwiseAND(wildcard) != 0
    unset_variants = variants.filter(~is_set).select(*join_keys)
    set_variants = variants.filter(is_set).select(*join_keys)
    return unset_variants.join(set_variants, set_variants.columns).select(
        "mask",
        col("variant").alias("value"),
        col("variant").bitwiseOR(wildcard).alias("other_value"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(texts, lower=True)
    shingle_counts = (words.counts - shingle_words + 1).clip(words.counts > 0)
    first_word = concat_ranges(words.bounds[:-1], shingle_counts)
    text_idx = owners(shingle_counts)
    starts = words.offsets[first_word]
    ends = (
        words.offsets[
            np.minimum(first_word + shingle_words, words.bounds[text_idx + 1])
        ]
        - 1
    )
    text_bytes = words.spaced
    hashes = (
        xxh64_intdigest(text_bytes[start:end], _SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(first_word)).view(np.uint8).reshape(-1, 8)
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    histograms = (
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ byte_to_bits for histogram in histograms])
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprints across each tile pair, vectorized, and yield a spanning forest of the matches."""
    for batch in batches:
        left_sizes, right_sizes = (
            tiles.value_lengths().to_numpy().astype(np.int64) for tiles in batch.columns
        )
        forests = []
        for row_slice in slice_by_budget(
            left_sizes * right_sizes, _COMPARISON_BATCH_SIZE
        ):
            left, right = (
                tiles.flatten().to_numpy() for tiles in batch[row_slice].columns
            )
            pair_idx = owners(left_sizes[row_slice])
            candidate_counts = right_sizes[row_slice][pair_idx]
            a = np.repeat(left, candidate_counts)
            b = right[
                concat_ranges(
                    np.cumsum(right_sizes[row_slice])[pair_idx] - candidate_counts,
                    candidate_counts,
                )
            ]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            forests.append(_reduce_to_star_edges(np.stack([a[is_match], b[is_match]])))
        if forests:
            yield pa.record_batch(
                list(_reduce_to_star_edges(np.hstack(forests))), names=["a", "b"]
            )


def _reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge from each node to its component's minimum, without self-loops."""
    encoded = pa.array(edges.ravel()).dictionary_encode()
    nodes, (a, b) = encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
        edges.shape
    )
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, root, nodes)
    return np.stack([nodes, min_nodes[root]])[:, nodes != min_nodes[root]]
