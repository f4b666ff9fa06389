"""Tests for decontamination, checked against a brute-force search for each benchmark item's n-grams."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.automaton import UNKNOWN, SuffixAutomaton
from footfall.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from footfall.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    digest,
    make_documents,
    normalised_words,
    random_text,
    collect_sorted_rows,
    read_table_rows,
    texts_by_id,
    with_clashing_columns,
)


def make_benchmark_items(spark, rows):
    return make_documents(spark, rows).toDF("item_id", "text")


def build_ngram_index(items, limits=MatchThresholds()):
    ngram_index = {}
    for item_id, text in items:
        words = normalised_words(text)
        size = min(limits.words, math.ceil(len(words) * limits.coverage))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(size, {}).setdefault(
                tuple(words[start : start + size]), set()
            ).add(item_id)
    return ngram_index


def brute_force_contamination(text, ngram_index):
    words, hit_positions, item_ids = normalised_words(text), set(), set()
    for size, item_ids_by_ngram in ngram_index.items():
        for start in range(len(words)):
            if matched_ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abc", max_size=100), max_size=4), st.text("abcd", max_size=100)
)
def test_automaton_finds_longest_match_at_each_position(items, noise):
    text = noise + "".join(items)
    symbol_ids = {
        char: symbol_id for symbol_id, char in enumerate(sorted(set("".join(items))), 1)
    }
    automaton = SuffixAutomaton.of(
        [symbol_ids[char] for char in item] for item in items
    )
    _, lengths = automaton.stream(
        np.array([symbol_ids.get(char, UNKNOWN) for char in text], np.int64)
    )
    for end, length in enumerate(lengths, 1):
        assert length == 0 or any(text[end - length : end] in item for item in items)
        assert length == end or not any(
            text[end - length - 1 : end] in item for item in items
        )


@pytest.mark.parametrize(
    ("limits", "block_bytes"),
    [
        (MatchThresholds(), 10**6),
        (MatchThresholds(), 500),
        (MatchThresholds(7, 0.5), 10**6),
    ],
)
def test_contamination_matches_brute_force_on_edge_cases(spark, limits, block_bytes):
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, rng.randint(6, 25), 3)) for item_id in range(30)
    ]
    items += [
        (30, None),
        (31, " ?! "),
        (32, "École"),
        (None, "two WORDS"),
        (5, "one"),
        (33, items[0][1]),
        items[1],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(200), 3) for _ in range(40)),
        random_text(rng, 60_000, 4),
    ]
    docs = make_documents(
        spark, [*texts, (None, items[0][1]), (3, "one"), (3, "ONE, two words")]
    )
    actual = collect_sorted_rows(
        find_contamination(
            docs, make_benchmark_items(spark, items), limits, block_bytes=block_bytes
        )
    )
    assert len(actual) == len(texts) + 3
    ngram_index = build_ngram_index(items, limits)
    for row in actual:
        hit_positions = [
            span["first_word"] + offset
            for span in row["spans"]
            for offset in range(span["n_words"])
        ]
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
        ) == brute_force_contamination(row["text"], ngram_index)
        assert row["n_hit"] == len(hit_positions)


def test_reports_longest_match_above_and_below_threshold(spark):
    words = random_text(random.Random(2), 300).split()
    docs = make_documents(
        spark, [" ".join(["x", *words[5:205], "x"]), " ".join(words[:9]), "x"]
    )
    actual = collect_sorted_rows(
        find_contamination(docs, make_benchmark_items(spark, [" ".join(words)]))
    )
    assert [(row["longest_match"], row["n_hit"]) for row in actual] == [
        (200, 200),
        (9, 0),
        (0, 0),
    ]


@pytest.mark.parametrize("block_bytes", [1000, 1])
def test_removes_contaminated_spans_and_preserves_other_content(spark, block_bytes):
    items = make_benchmark_items(spark, ["red herring", "the quick brown fox"])
    texts = [
        "Ça va? The quick,\nbrown FOX! Süß. Red herring",
        "red herring.",
        "red the quick brown fox herring",
    ]
    docs = with_clashing_columns(
        make_documents(
            spark, [*texts, None, "", (9, "a quick fox"), (9, "a quick fox")]
        )
    )
    clean_df = decontaminate(docs, items, block_bytes=block_bytes)
    actual = collect_sorted_rows(clean_df)
    assert clean_df.columns == docs.columns
    assert [row["text"] for row in actual] == [
        "Ça va? ! Süß. ",
        None,
        "",
        "a quick fox",
        "a quick fox",
    ]
    assert_clashing_columns_kept(actual)


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents(spark, []), make_benchmark_items(spark, ["an item"])
        ).count()
        == 0
    )
    assert (
        collect_sorted_rows(
            find_contamination(
                make_documents(spark, ["a text"]), make_benchmark_items(spark, [])
            )
        )[0]["n_hit"]
        == 0
    )


def test_query_matches_brute_force(spark, small_shop):
    ngram_index = build_ngram_index(
        [
            (row["item_id"], row["text"])
            for row in read_table_rows(small_shop, "benchmark")
        ]
    )
    actual = collect_sorted_rows(benchmark_contamination(spark, small_shop))
    assert any(row["contaminated"] for row in actual)
    for row, text in zip(actual, texts_by_id(small_shop).values(), strict=True):
        n_words, hit_positions, item_ids = brute_force_contamination(text, ngram_index)
        assert list(row.values())[1:6] == [
            n_words,
            len(hit_positions),
            len(item_ids),
            digest(",".join(item_ids)),
            bool(hit_positions),
        ]
