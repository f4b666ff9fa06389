"""Exact top-N product co-occurrence by session, without materializing each session's product pairs.

The counts are the matrix product A'A of a category's session-by-product matrix, computed in tiles. Products are hashed
into blocks and sessions into shards, and each task multiplies two blocks over one shard. If a category has a single
shard, a task's counts are final and it emits only each product's top N. Otherwise it emits partial counts, whose
number is roughly bounded by its input rows. Neither a huge session nor a hot product therefore creates an oversized
task. Computation is still quadratic in the number of products per session, as exact counts require.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, desc, pmod, xxhash64

from footfall.operators.gaps import aggregate_session_groups
from footfall.operators.joins import join_lookup
from footfall.operators.python_tasks import runs_on_executors
from footfall.operators.ranks import top_n_by_row_number
from footfall.schema import DEFAULT_GAP
from footfall.sources.scratch import checkpoint_rows

PRODUCTS_PER_BLOCK = 1024

_SESSION_GROUP_KEYS = ("category", "user_id", "session_number")
_COUNTS_SCHEMA = (
    "category string, product string, other_product string, shared_sessions bigint"
)


def find_cooccurring_products(
    events: DataFrame,
    n: int = 5,
    min_shared_sessions: int = 2,
    gap: int = DEFAULT_GAP,
    block_size: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return each product's top ``n`` co-occurring products in its category by ``shared_sessions``, with ``lift``."""
    session_products = checkpoint_rows(
        aggregate_session_groups(events, ["product"], gap=gap)
        .select(*_SESSION_GROUP_KEYS, "product")
        .distinct()
    )
    product_counts = checkpoint_rows(
        session_products.dropna(subset=["product"])
        .groupBy("category", "product")
        .agg(count("*").alias("sessions"))
        .filter(col("sessions") >= min_shared_sessions)
    )
    pairs = (
        _build_tiles(session_products, product_counts, block_size)
        .groupBy("category", "shard", "block", "other_block")
        .applyInArrow(lambda tile: _count_tile_cooccurrences(tile, n), _COUNTS_SCHEMA)
        .groupBy("category", "product", "other_product")
        .agg(F.sum("shared_sessions").alias("shared_sessions"))
        .filter(col("shared_sessions") >= min_shared_sessions)
    )
    top_pairs = top_n_by_row_number(
        pairs,
        ["category", "product"],
        [desc("shared_sessions"), "other_product"],
        n,
        "pair_rank",
    )
    category_totals = (
        session_products.select(*_SESSION_GROUP_KEYS)
        .distinct()
        .groupBy("category")
        .agg(count("*").alias("all_sessions"))
    )
    lift = (
        col("shared_sessions")
        / col("sessions")
        * col("all_sessions")
        / col("other_sessions")
    )
    return (
        join_lookup(top_pairs, category_totals, ["category"])
        .join(product_counts, ["category", "product"])
        .join(
            product_counts.toDF("category", "other_product", "other_sessions"),
            ["category", "other_product"],
        )
        .select(
            "category",
            "product",
            "pair_rank",
            "other_product",
            "shared_sessions",
            lift.alias("lift"),
        )
    )


def _build_tiles(
    session_products: DataFrame, product_counts: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per session and tile it appears in, with its ``products`` and ``others`` from the two blocks."""
    num_blocks = ceil(count("*") / block_size)
    layout = product_counts.groupBy("category").agg(
        num_blocks.alias("blocks"),
        ceil(F.sum("sessions") / num_blocks / block_size**2).alias("shards"),
    )
    product_blocks = join_lookup(product_counts, layout, ["category"]).select(
        "category",
        "product",
        "shards",
        pmod(xxhash64("product"), "blocks").alias("block"),
    )
    session_blocks = (
        session_products.join(product_blocks, ["category", "product"])
        .groupBy(*_SESSION_GROUP_KEYS, "shards", "block")
        .agg(collect_list("product").alias("products"))
    )
    return session_blocks.join(
        session_blocks.toDF(*_SESSION_GROUP_KEYS, "shards", "other_block", "others"),
        [*_SESSION_GROUP_KEYS, "shards"],
    ).select(
        "category",
        pmod(xxhash64(*_SESSION_GROUP_KEYS), "shards").alias("shard"),
        (col("shards") == 1).alias("is_final"),
        "block",
        "other_block",
        "products",
        "others",
    )


@runs_on_executors
def _count_tile_cooccurrences(tile: pa.Table, n: int) -> pa.Table:
    """Count shared sessions one product at a time to keep memory bounded by the tile size."""
    names, codes = _dictionary_encode(tile["products"])
    other_names, other_codes = _dictionary_encode(tile["others"])
    list_lengths = pc.list_value_length(tile["others"]).to_numpy()
    end_offsets = np.cumsum(list_lengths)
    row_indices = pc.list_parent_indices(tile["products"]).to_numpy()
    rows_by_product = np.split(
        row_indices[np.argsort(codes)], np.cumsum(np.bincount(codes))[:-1]
    )
    is_final = tile["is_final"][0].as_py()

    paired_codes, counts = [], []
    for session_rows, self_code in zip(
        rows_by_product, pc.index_in(names, other_names).to_pylist()
    ):
        cumulative_lengths = np.cumsum(list_lengths[session_rows])
        positions = np.repeat(
            end_offsets[session_rows] - cumulative_lengths, list_lengths[session_rows]
        ) + np.arange(cumulative_lengths[-1])
        shared_counts = np.bincount(other_codes[positions], minlength=len(other_names))
        if self_code is not None:
            shared_counts[self_code] = 0
        matched_codes = np.flatnonzero(shared_counts)
        paired_codes.append(
            matched_codes[np.argsort(-shared_counts[matched_codes], kind="stable")[:n]]
            if is_final
            else matched_codes
        )
        counts.append(shared_counts[paired_codes[-1]])

    products = names.take(
        np.repeat(
            np.arange(len(names)),
            [len(matched_codes) for matched_codes in paired_codes],
        )
    )
    return pa.table(
        {
            "category": pa.repeat(tile["category"][0], len(products)),
            "product": products,
            "other_product": other_names.take(np.concatenate(paired_codes)),
            "shared_sessions": np.concatenate(counts),
        }
    )


def _dictionary_encode(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct list values in code point order, and each value's index into that dictionary."""
    values = pc.list_flatten(lists)
    dictionary = pc.unique(values).sort()
    return dictionary, pc.index_in(values, dictionary).to_numpy()
