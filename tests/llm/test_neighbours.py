"""Tests for approximate nearest-neighbour search, checked against exact cosine similarity."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.neighbours import (
    CollisionIndex,
    SearchConfig,
    find_nearest_neighbours,
)
from footfall.llm.queries import embedding_neighbours
from tests.llm.corpora import read_table_rows, with_clashing_columns


def make_embeddings(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def collect_rankings(df):
    rankings = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(df.collect()):
        rankings[query_id].append((vec_id, score))
        assert rank == len(rankings[query_id])
    return rankings


def recall(rankings, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id, neighbours in rankings.items():
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        ids, scores = zip(*neighbours)
        assert (
            list(scores)
            == sorted(scores, reverse=True)
            == pytest.approx(similarities[list(ids)], abs=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / (5 * len(rankings))


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(64, None), (64, 0.05), (3, None), (300, 1.0)]
)
def test_recall_across_multiple_blocks(spark, dimensions, spread):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_normal((2000, dimensions))
    if spread is not None:
        vectors = (
            spread * vectors
            + rng.standard_normal((30, dimensions))[rng.integers(30, size=2000)]
        )
    vectors *= rng.uniform(0.1, 50, (2000, 1))
    embeddings = make_embeddings(spark, list(enumerate(vectors)))
    config = SearchConfig(vectors_per_block=700, queries_per_block=60)
    rankings = collect_rankings(
        find_nearest_neighbours(
            embeddings.filter("vec_id % 20 = 0"), embeddings, search=config
        )
    )
    assert len(rankings) == 100 and recall(rankings, vectors) >= 0.95


def test_index_verifies_small_fraction_of_vectors():
    vectors = np.random.default_rng(1).standard_normal((4096 + 64, 64))
    scores = CollisionIndex(vectors[64:]).verified_scores(
        vectors[:64], np.ones((64, 4096), bool), 5
    )
    assert np.isfinite(scores).mean() < 0.2


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (7, [3, 4]),
        (5, [3, 4]),
        (5, [3, 4]),
        (6, [-1e300, 0]),
        (8, [1e-300, 0]),
        (9, [1, 0, 0]),
    ]
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [1, math.nan]),
        (15, [math.inf, 1]),
    ]
    embeddings = with_clashing_columns(
        make_embeddings(spark, [*valid_rows, *invalid_rows, (None, [1, 0])])
    )
    rankings = collect_rankings(find_nearest_neighbours(embeddings, embeddings))
    assert rankings.keys() == {0, 5, 6, 7, 8}
    assert rankings[0] == [(8, 1.0), (5, 0.6), (7, 0.6), (6, -1.0)]


def test_handles_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 16))
    vectors[::3] = vectors[0]
    embeddings = make_embeddings(spark, list(enumerate(vectors)))
    rankings = collect_rankings(
        find_nearest_neighbours(
            embeddings.filter("vec_id = 6"),
            embeddings,
            search=SearchConfig(vectors_per_block=100),
        )
    )
    assert [vec_id for vec_id, _ in rankings[6]] == [0, 3, 9, 12, 15]


def test_handles_empty_inputs(spark):
    non_empty_df = make_embeddings(spark, [(1, [1.0])])
    empty_df = make_embeddings(spark, [])
    assert (
        find_nearest_neighbours(non_empty_df, empty_df).count()
        == find_nearest_neighbours(empty_df, non_empty_df).count()
        == 0
    )


def test_query_meets_recall_threshold(spark, small_shop):
    rows = sorted(
        read_table_rows(small_shop, "embeddings"), key=lambda row: row["vec_id"]
    )
    rankings = collect_rankings(embedding_neighbours(spark, small_shop))
    assert list(rankings) == list(range(0, len(rows), 50))
    assert recall(rankings, np.array([row["embedding"] for row in rows])) >= 0.95
