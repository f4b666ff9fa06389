"""Score document quality with an additive model over text features.

The features need no word list, so one model supports multiple languages. They are computed over the full text, and a
score depends on the text alone.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from footfall.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from footfall.llm.columns import map_texts, unique_column_name
from footfall.llm.ragged import run_start_mask
from footfall.llm.words import (
    WHITESPACE,
    Words,
    split_at_offsets,
    concat_text_bytes,
    byte_membership_mask,
)
from footfall.sources.scratch import checkpoint_rows

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.3

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "exclamations": b"!?",
    "symbols": bytes(
        ord(char)
        for char in string.punctuation
        if char not in _PROSE_PUNCTUATION + "!?"
    ),
    "white_space": WHITESPACE,
    "non_ascii": bytes(range(128, 256)),
}

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "repeated_pairs",
    "log_line_length",
    "finished_lines",
    "repeated_lines",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Up to ``max_rows`` labelled documents are sampled by id hash; their features, not their text, are collected to the
    driver. Other label values and null ids are ignored, conflicting labels for a document are averaged, and rows are
    deduplicated. With no labelled documents, every score is 0.5. The model's terms refer to :data:`FEATURES`.
    """
    valid_labels_df = checkpoint_rows(
        labels.filter(col("quality").cast("double").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    # Downsample first so that the single task running the limit receives only about 2 * max_rows rows.
    sampled_labels_df = (
        valid_labels_df.filter(sample_key * valid_labels_df.count() < 2 * max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = map_texts(
        labelled_df,
        lambda texts: extract_text_features(texts).T,
        schema,
        keep=["doc_id", "label"],
    )
    sample = (
        features_df.distinct().orderBy(sample_key, *FEATURES).limit(max_rows).toArrow()
    )
    feature_matrix = np.stack([sample[name].to_numpy() for name in FEATURES]).T
    return fit_additive_model(feature_matrix, sample["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus ``score``, the probability of good quality, without a shuffle.

    Every row is scored. Identical texts get identical scores, and null is scored as an empty string.
    """
    return map_texts(
        docs,
        lambda texts: [model.probability(extract_text_features(texts))],
        "score double",
        keep=keep,
    )


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their original columns."""
    score_col = unique_column_name(docs, "score")
    scored_df = map_texts(
        docs,
        lambda texts: [model.probability(extract_text_features(texts))],
        f"{score_col} double",
    )
    return scored_df.filter(col(score_col) >= threshold).drop(score_col)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. Most are fractions of the text's bytes, words or lines."""
    data, offsets = concat_text_bytes(texts, b"\n")
    features = {
        name: np.diff(
            np.searchsorted(
                np.flatnonzero(byte_membership_mask(data, byte_class)), offsets
            )
        )
        / np.diff(offsets)
        for name, byte_class in _BYTE_CLASSES.items()
    }
    features |= _extract_word_features(
        Words(texts, lower=True)
    ) | _extract_line_features(data, offsets)
    return np.stack([features[name] for name in FEATURES]).T


def _extract_word_features(words: Words) -> dict[str, np.ndarray]:
    text_idx = words.text_of
    word_counts = words.counts.clip(1)

    def word_fraction(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(word_counts)) / word_counts

    encoded = words.array().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = max(1, len(encoded.dictionary))
    unigram_keys = text_idx * vocab_size + word_ids
    distinct_keys, frequencies = np.unique(unigram_keys, return_counts=True)
    max_frequency = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_frequency, distinct_keys // vocab_size, frequencies)
    bigram_keys = np.sort(
        (unigram_keys[:-1] * vocab_size + word_ids[1:])[text_idx[:-1] == text_idx[1:]]
    )
    lengths = np.diff(words.offsets) - 1
    return {
        "log_words": np.log1p(words.counts),
        "word_length": (np.diff(words.offsets[words.bounds]) - words.counts)
        / word_counts,
        "short_words": word_fraction(text_idx[lengths <= 3]),
        "long_words": word_fraction(text_idx[lengths >= 20]),
        "distinct_words": word_fraction(distinct_keys // vocab_size),
        "commonest_word": max_frequency / word_counts,
        "repeated_pairs": word_fraction(
            bigram_keys[~run_start_mask(bigram_keys)] // vocab_size**2
        ),
    }


def _extract_line_features(
    data: bytes, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    line_offsets = np.flatnonzero(byte_membership_mask(b"\n" + data, b"\n"))
    is_non_empty = np.diff(line_offsets) > 1
    lines = split_at_offsets(data, line_offsets).filter(is_non_empty)
    text_idx = (
        np.searchsorted(text_offsets, line_offsets[:-1][is_non_empty], "right") - 1
    )
    line_counts = np.bincount(text_idx, minlength=len(text_offsets) - 1).clip(1)
    has_end_punctuation = pc.match_substring_regex(lines, r"[.!?\"']\s*$").to_numpy(
        zero_copy_only=False
    )
    line_keys = np.sort(text_idx << 32 | lines.dictionary_encode().indices.to_numpy())
    return {
        "log_line_length": np.log(np.diff(text_offsets) / line_counts),
        "finished_lines": np.bincount(
            text_idx[has_end_punctuation], minlength=len(line_counts)
        )
        / line_counts,
        "repeated_lines": np.bincount(
            line_keys[~run_start_mask(line_keys)] >> 32, minlength=len(line_counts)
        )
        / line_counts,
    }
