"""Tests for substring deduplication and the FM-index, checked against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.fm_index import FmIndex, WaveletTree
from footfall.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from footfall.llm.substrings import find_repeats, remove_repeats
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    digest,
    make_documents,
    split_words,
    random_text,
    collect_sorted_rows,
    texts_by_id,
    with_clashing_columns,
)
from tests.measures import measure_shuffle
from tests.settings import temporary_settings


def brute_force_repeated_positions(rows, window=13):
    """Return each row's word positions covered by an n-gram that also occurs under a lower doc_id."""

    def extract_ngrams(doc_id, text):
        words = [] if doc_id is None else split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(doc_id, text):
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    return [
        {
            start + offset
            for start, ngram in enumerate(extract_ngrams(*row))
            if min_id_by_ngram[ngram] < row[0]
            for offset in range(window)
        }
        for row in rows
    ]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 40), min_size=1, max_size=200),
    st.randoms(),
)
def test_wavelet_tree_rank_and_range_minimum_match_brute_force(symbols, rng):
    tree = WaveletTree(np.array(symbols))
    cases = [
        (rng.choice(symbols), *sorted(rng.sample(range(len(symbols) + 1), 2)))
        for _ in range(10)
    ]
    query_symbols = np.array(cases).T[0]
    bounds = np.array(cases).T[1:]
    assert tree.smallest(bounds).tolist() == [
        min(symbols[low:high]) for _, low, high in cases
    ]
    expected_ranks = [
        [symbols[:position].count(symbol) for position in endpoints]
        for symbol, *endpoints in cases
    ]
    assert tree.rank(query_symbols, bounds).T.tolist() == expected_ranks


def test_wavelet_tree_bits_per_symbol_is_close_to_entropy():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.5, 100_000), return_inverse=True
    )[1]
    probs = np.bincount(symbols) / len(symbols)
    assert (
        WaveletTree(symbols).bits_per_symbol()
        < -(probs * np.log2(probs)).sum() + 2
        < np.log2(len(probs))
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.text("123", max_size=20))),
    st.text("0123", min_size=1),
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(
    indexed_docs, pattern, doc_id
):
    indexed_docs = [*indexed_docs, (4, "123")]
    ids, texts = zip(*indexed_docs)
    index = FmIndex(
        np.array(list("".join(texts)), int),
        np.array(list(map(len, texts))),
        np.array(ids),
    )
    stops = np.arange(1, len(pattern) + 1)
    actual = index.matching_statistics(
        np.array(list(pattern), int), 0 * stops, stops, np.full(len(stops), doc_id)
    )
    earlier_text = "|".join(
        text for indexed_id, text in indexed_docs if indexed_id < doc_id
    )
    assert actual.tolist() == [
        max(n for n in range(stop + 1) if pattern[stop - n : stop] in earlier_text)
        for stop in stops
    ]


@pytest.mark.parametrize(
    ("window", "pieces_per_shard"), [(13, 60_000), (13, 600), (4, 10_000), (1, 60_000)]
)
def test_repeats_match_brute_force_on_edge_cases_and_skewed_data(
    spark, window, pieces_per_shard
):
    rng = random.Random(window)
    passage = random_text(rng, 30)
    long_text = random_text(rng, 20_000, 10**6)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[50_000:51_000],
        "a " * 500,
        "a\n" * 40,
    ]
    texts += [random_text(rng, rng.randrange(60), 2) for _ in range(60)]
    texts += [
        f"{random_text(rng, 5)} {passage[rng.randrange(30) :]}\t{random_text(rng, 5)}"
        for _ in range(200)
    ]
    unique_text = random_text(rng, 20, 10**9)
    rows = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        (None, passage),
        (900, unique_text),
        (900, unique_text),
    ]
    docs = with_clashing_columns(
        make_documents(
            spark, [*rows, (900, f"{unique_text} {passage}"), (None, unique_text)]
        )
    )
    # Use small Arrow batches so most duplicates are found by the index rather than the map-side combine.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        actual = collect_sorted_rows(
            find_repeats(docs, window, pieces_per_shard=pieces_per_shard)
        )
    assert len(actual) == len(rows) + 2
    for row, expected in zip(
        actual,
        brute_force_repeated_positions(
            [(row["doc_id"], row["text"]) for row in actual], window
        ),
    ):
        assert {
            span["first_word"] + offset
            for span in row["spans"]
            for offset in range(span["n_words"])
        } == expected
        assert (row["n_words"], row["n_repeated"]) == (
            len(split_words(row["text"])),
            len(expected),
        )
    assert_clashing_columns_kept(actual)


def test_later_duplicates_are_marked_fully_repeated(spark):
    text, short_text = "a b c d e f", "x y"
    rows = [
        (None, text),
        (1, "z a b c"),
        (2, text),
        (2, text),
        (3, text),
        (3, text),
        (4, short_text),
        (5, short_text),
    ]
    actual = collect_sorted_rows(
        find_repeats(make_documents(spark, [*rows, (6, None), (7, None)]), window=3)
    )
    assert [row["n_repeated"] for row in actual] == [0, 0, 3, 3, 6, 6, 0, 0, 0, 0]


def test_repeated_texts_and_passages_are_deduplicated_before_shuffle(spark):
    text = f"{random_text(random.Random(0), 100)} " * 200
    assert (
        max(measure_shuffle(find_repeats, make_documents(spark, [text] * 6)).written)
        < 200
    )


def test_remove_repeats_preserves_first_occurrence_and_surrounding_text(spark):
    texts = [
        "über den Fluß und weiter",
        "Süß:\n über  den\tFluß \nEnde",
        "Über den Fluß",
        "den Fluß und",
        None,
    ]
    actual = collect_sorted_rows(remove_repeats(make_documents(spark, texts), window=3))
    assert [row["text"] for row in actual] == [
        texts[0],
        "Süß:\n  \nEnde",
        texts[2],
        "",
        None,
    ]


@pytest.mark.parametrize("texts", [[], [None, "too short"], [(None, "a " * 20)]])
def test_finds_no_repeats_without_eligible_ngrams(spark, texts):
    assert [
        row["n_repeated"]
        for row in collect_sorted_rows(find_repeats(make_documents(spark, texts)))
    ] == [0] * len(texts)


def test_query_matches_brute_force(spark, small_shop):
    texts = texts_by_id(small_shop)
    actual = collect_sorted_rows(repeated_passages(spark, small_shop))
    for row, text, repeated_positions in zip(
        actual,
        texts.values(),
        brute_force_repeated_positions(texts.items()),
        strict=True,
    ):
        words = split_words(text)
        expected_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in repeated_positions
        )
        assert list(row.values())[1:] == [
            len(words),
            len(repeated_positions),
            digest(expected_text),
        ]


def test_query_matches_sql_on_duplicates_and_edge_cases(spark, tiny_shop, tmp_path):
    rows = [*texts_by_id(tiny_shop).items(), *enumerate(EDGE_CASE_TEXTS)]
    duplicates = [
        (duplicate_id, text)
        for doc_id, text in rows[::9]
        for duplicate_id in (None, doc_id, -doc_id)
    ]
    make_documents(spark, [*rows, *duplicates]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_matches_sql(
        repeated_passages(spark, str(tmp_path)), str(tmp_path), REPEATED_PASSAGES_SQL
    )
