"""Exact frequent itemset mining with the two-pass partition algorithm of Savasere, Omiecinski and Navathe (1995).

Users are hashed into shards. A globally frequent itemset must be locally frequent in at least one shard, so
the first pass mines each shard, and the second counts each candidate in the shards that did not report it.

Within a task, each product is a bitmap over the shard's users. A crawler that viewed every product adds only one bit
per product, whereas in ``pyspark.ml.fpm.FPGrowth`` it makes the tree deep enough to overflow the stack.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from footfall.operators.joins import join_lookup
from footfall.operators.python_tasks import runs_on_executors
from footfall.sources.scratch import checkpoint_rows

USERS_PER_SHARD = 65_536

# Below this per-shard support, chance alone would produce many candidates.
_MIN_SHARD_SUPPORT = 16

_SUPPORT_SCHEMA = "products array<string>, users bigint"


def mine_frequent_itemsets(
    events: DataFrame,
    min_users: int = 5,
    min_share: float = 0.003,
    users_per_shard: int = USERS_PER_SHARD,
) -> DataFrame:
    """Return every sorted set of ``products`` supported by at least ``min_users`` and ``min_share`` of all users."""
    user_products = checkpoint_rows(events.select("user_id", "product").distinct())
    num_users = user_products.select("user_id").distinct().count()
    min_support = max(min_users, math.ceil(Fraction(str(min_share)) * num_users))
    parallelism = min(
        user_products.sparkSession.sparkContext.defaultParallelism,
        min_support // _MIN_SHARD_SUPPORT,
    )
    num_shards = max(1, parallelism, math.ceil(num_users / users_per_shard))

    frequent_products = (
        user_products.groupBy("product").count().filter(col("count") >= min_support)
    )
    sharded = (
        join_lookup(user_products, frequent_products, ["product"], "left_semi")
        .withColumn("shard", pmod(xxhash64("user_id"), lit(num_shards)).cast("int"))
        .groupBy("shard")
    )
    shard_support = math.ceil(min_support / num_shards)
    local_itemsets = sharded.applyInArrow(
        lambda shard: _mine_shard(shard, shard_support), f"{_SUPPORT_SCHEMA}, shard int"
    )
    counted_shards = collect_list("shard").alias("known")
    candidates = checkpoint_rows(
        local_itemsets.groupBy("products").agg(
            F.sum("users").alias("users"), counted_shards
        )
    )

    uncounted_shards = array_except(sequence(lit(0), lit(num_shards - 1)), "known")
    candidates_to_count = candidates.select(
        "products", explode(uncounted_shards).alias("shard")
    ).groupBy("shard")
    return (
        candidates.select("products", "users")
        .unionByName(
            sharded.cogroup(candidates_to_count).applyInArrow(
                _count_shard_support, _SUPPORT_SCHEMA
            )
        )
        .groupBy("products")
        .agg(size("products").alias("set_size"), F.sum("users").alias("users"))
        .filter(col("users") >= min_support)
    )


@runs_on_executors
def _mine_shard(seen: pa.Table, support: int) -> pa.Table:
    """Find itemsets with at least ``support`` users in one shard by depth-first bitmap intersection."""

    def extend_prefix(
        prefix: list[str], names: np.ndarray, bitmaps: np.ndarray
    ) -> Iterator[tuple[list[str], int]]:
        user_counts = np.bitwise_count(bitmaps).sum(axis=1)
        names = names[user_counts >= support]
        bitmaps = bitmaps[user_counts >= support]
        user_counts = user_counts[user_counts >= support]
        for index, name in enumerate(names):
            yield [*prefix, name], user_counts[index]
            nonzero_words = np.flatnonzero(bitmaps[index])
            intersections = (
                bitmaps[index + 1 :, nonzero_words] & bitmaps[index, nonzero_words]
            )
            yield from extend_prefix([*prefix, name], names[index + 1 :], intersections)

    itemsets = list(extend_prefix([], *_build_user_bitmaps(seen)))
    support_table = _build_support_table(
        [products for products, _ in itemsets],
        [user_count for _, user_count in itemsets],
    )
    return support_table.append_column(
        "shard", pa.repeat(seen["shard"][0], len(itemsets))
    )


@runs_on_executors
def _count_shard_support(seen: pa.Table, questions: pa.Table) -> pa.Table:
    """Count the support of candidate itemsets in one shard, skipping those with a product missing from the shard."""
    bitmap_by_product = dict(zip(*_build_user_bitmaps(seen)))
    itemsets = [
        products
        for products in questions["products"].to_pylist()
        if bitmap_by_product.keys() >= set(products)
    ]
    intersections = (
        np.bitwise_and.reduce([bitmap_by_product[name] for name in products])
        for products in itemsets
    )
    return _build_support_table(
        itemsets, [np.bitwise_count(bitmap).sum() for bitmap in intersections]
    )


def _build_user_bitmaps(seen: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's products in code point order, and for each a row of 64-bit words with one bit per user."""
    products = pc.unique(seen["product"]).sort()
    users = pc.unique(seen["user_id"])
    word_index, bit_index = np.divmod(
        pc.index_in(seen["user_id"], users).to_numpy().astype(np.uint64), 64
    )
    bitmaps = np.zeros((len(products), math.ceil(len(users) / 64)), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (pc.index_in(seen["product"], products).to_numpy(), word_index),
        np.uint64(1) << bit_index,
    )
    return products.to_numpy(zero_copy_only=False), bitmaps


def _build_support_table(itemsets: list[list[str]], user_counts: list[int]) -> pa.Table:
    return pa.table(
        {
            "products": pa.array(itemsets, pa.list_(pa.string())),
            "users": pa.array(user_counts, pa.int64()),
        }
    )
