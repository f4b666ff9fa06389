"""Tests for graph operators on edge-case topologies and for mining operators on input split into many small blocks."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import collect_set, count, left, lit

from footfall.operators.components import connected_components
from footfall.operators.cooccurrence import find_cooccurring_products
from footfall.operators.itemsets import mine_frequent_itemsets
from footfall.operators.pagerank import page_rank
from footfall.plans.inputs import category_events
from footfall.plans.journeys import (
    FREQUENT_PRODUCT_SETS_SQL,
    PRODUCTS_SEEN_TOGETHER_SQL,
)
from footfall.sources.files import Folder
from footfall.sources.scratch import get_checkpoint_folder, temporary_pins
from footfall.sources.tables import read_table
from tests.builders import event, events, values
from tests.comparison import assert_matches_sql


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)]
    star = [("star-hub", f"star{n}") for n in range(200)]
    cycle = [(f"ring{n}", f"ring{(n + 1) % 30}") for n in range(30)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, *cycle, ("solo", "solo")], "a string, b string"
    )
    grouped = connected_components(edges_df).groupBy("component")
    components_df = grouped.agg(
        collect_set(left("node", lit(4))).alias("kinds"), count("*").alias("nodes")
    )
    assert values(components_df, "kinds", "nodes") == [
        (["chai"], 301),
        (["ring"], 30),
        (["solo"], 1),
        (["star"], 201),
    ]
    assert values(components_df, "component") == [
        ("chain000",),
        ("ring0",),
        ("solo",),
        ("star-hub",),
    ]


def test_page_rank_with_dangling_nodes_matches_direct_solution(spark):
    rng = random.Random(0)
    num_nodes = 30
    damping = 0.5
    weights = {
        (rng.randrange(num_nodes - 8), target): rng.randint(1, 9)
        for target in list(range(num_nodes)) * 3
    }
    adjacency = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = damping * adjacency / adjacency.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - damped_transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )

    rows = [
        (str(source), str(target), weight)
        for (source, target), weight in weights.items()
    ]
    edges_df = spark.createDataFrame(
        rows, "source string, target string, weight bigint"
    )
    scores = dict(page_rank(edges_df, damping).collect())
    assert (
        sum(abs(scores[str(node)] - score) for node, score in enumerate(expected))
        < 1e-12
    )


@pytest.mark.parametrize(
    "algorithm",
    [connected_components, lambda edges_df: page_rank(edges_df, damping=0.2)],
)
def test_only_final_iteration_checkpoints_are_retained(spark, algorithm):
    chain_df = spark.range(20).selectExpr(
        "id AS a", "id + 1 AS b", "id AS source", "id + 1 AS target", "1 AS weight"
    )
    get_checkpoint_folder(spark)
    parent, _, name = spark.sparkContext.getCheckpointDir().rpartition("/")
    existing_checkpoints = set(Folder(spark, parent).entries(name))
    with temporary_pins(spark):
        assert len(algorithm(chain_df).collect()) == 21
        assert len(set(Folder(spark, parent).entries(name)) - existing_checkpoints) == 3
    assert set(Folder(spark, parent).entries(name)) == existing_checkpoints


@pytest.mark.parametrize("block_size", [3, 14])
def test_cooccurrence_matches_sql_across_tiles_and_shards(
    spark, awkward_shop, block_size
):
    cooccurrence_df = find_cooccurring_products(
        category_events(spark, awkward_shop), block_size=block_size
    )
    assert_matches_sql(cooccurrence_df, awkward_shop, PRODUCTS_SEEN_TOGETHER_SQL)


def test_cooccurrence_handles_large_sessions(spark):
    crawler_events = [
        event(0, f"p{i:04}", user=user) for i in range(3000) for user in "ab"
    ]
    counts_df = (
        find_cooccurring_products(events(spark, *crawler_events))
        .groupBy("other_product", "shared_sessions")
        .count()
    )
    assert values(counts_df) == [
        *((f"p000{i}", 2, 2999) for i in range(5)),
        ("p0005", 2, 5),
    ]


def test_frequent_itemsets_match_sql_across_shards(spark, awkward_shop):
    events_df = read_table(spark, awkward_shop, "shop_events").dropna(
        subset=["user_id", "product"]
    )
    assert_matches_sql(
        mine_frequent_itemsets(events_df, users_per_shard=3),
        awkward_shop,
        FREQUENT_PRODUCT_SETS_SQL,
    )


def test_large_basket_counts_toward_itemset_support(spark):
    crawler_events = [event(0, f"p{i}", user="crawler") for i in range(3000)]
    visitor_events = [event(0, f"p{i}", user=f"u{i // 2}") for i in range(3000)]
    itemsets_df = mine_frequent_itemsets(
        events(spark, *crawler_events, *visitor_events), min_users=2, min_share=0
    )
    assert values(itemsets_df.groupBy("set_size", "users").count()) == [
        (1, 2, 3000),
        (2, 2, 1500),
    ]
