"""Tests for SimHash fingerprints and near-duplicate groups, checked against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from footfall.llm.queries import simhash_groups
from footfall.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    ascii_lower,
    split_words,
    random_text,
    collect_sorted_rows,
    texts_by_id,
    with_clashing_columns,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def expected_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, pairs_within_distance(set(fingerprints), 3)
    )
    ids_by_component = {}
    for (doc_id, _), simhash in zip(rows, fingerprints):
        ids_by_component.setdefault(components[simhash], set()).add(doc_id)
    return [
        (simhash, min(ids_by_component[components[simhash]] - {None}, default=None))
        for simhash in fingerprints
    ]


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_connected_components_match_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    # Introduce skew: a third of the fingerprints have the same upper 32 bits.
    fingerprints = {
        *fingerprints,
        *(0xABCD << 48 | rng.getrandbits(17) for _ in range(200)),
    }
    df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in link_fingerprints(df, distance, tile=16).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    words = random_text(rng, 400).split()
    overlapping_texts = [
        " ".join(words[start : start + 300]) for start in range(0, 100, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two\nWORDS",
        *overlapping_texts,
        *["The same text"] * 30,
        random_text(rng, 100_000),
    ]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts),
        (None, "one"),
        (None, "alone"),
        *[(-1, "twice")] * 2,
    ]


def test_groups_match_all_pairs_comparison_on_edge_cases(spark, odd_rows):
    actual = near_duplicate_groups(
        with_clashing_columns(make_documents(spark, odd_rows))
    ).collect()
    expected = [
        (doc_id, *group)
        for (doc_id, _), group in zip(odd_rows, expected_groups(odd_rows))
    ]
    assert sorted(
        (
            (doc_id, simhash % 2**64, component_id)
            for doc_id, simhash, component_id in actual
        ),
        key=repr,
    ) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    docs = with_clashing_columns(make_documents(spark, odd_rows))
    deduplicated = collect_sorted_rows(drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduplicated] == [
        None,
        *sorted(
            {component_id for _, component_id in expected_groups(odd_rows)} - {None}
        ),
    ]
    assert list(deduplicated[0]) == docs.columns and {
        (row["doc_id"], row["text"]) for row in deduplicated
    } <= set(odd_rows)
    assert_clashing_columns_kept(deduplicated)


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        near_duplicate_groups(docs).count() == drop_near_duplicates(docs).count() == 0
    )


def test_query_matches_all_pairs_comparison(spark, small_shop):
    expected = [
        (f"{simhash:016x}", component_id)
        for simhash, component_id in expected_groups(texts_by_id(small_shop).items())
    ]
    assert [
        (row["fingerprint"], row["component_id"])
        for row in collect_sorted_rows(simhash_groups(spark, small_shop))
    ] == expected
