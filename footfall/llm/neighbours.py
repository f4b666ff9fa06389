"""Approximate cosine nearest neighbour search using query-aware LSH (QALSH; Huang et al., VLDB 2015).

Unit vectors are projected onto random directions, and each projection is stored as a sorted array. A vector collides
with a query on a projection if it falls in a window centred on the query's projected value. Vectors with enough
collisions become candidates and are scored exactly. The windows then expand (virtual rehashing) until the k-th best
candidate is within the search radius.

All vectors are indexed in blocks of bounded size, and every query block is searched against every vector block.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.operators.ranks import top_n_by_row_number
from footfall.sources.scratch import checkpoint_rows

_QUERY_BATCH_SIZE = 64
_MAX_TASKS = 100_000
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class SearchConfig(NamedTuple):
    """Search parameters. Radii are Euclidean distances between unit vectors.

    ``lines`` is the number of random projections, and ``reach`` is the window half-width as a multiple of the radius.
    The collision threshold is ``margin`` standard deviations below the expected count at the radius; 1.65 gives 95%
    recall even for a neighbour at that distance.
    """

    lines: int = 128
    reach: float = 1.36
    margin: float = 1.65
    first_radius: float = 0.25
    growth: float = 2.0
    vectors_per_block: int = 4096
    queries_per_block: int = 8192
    seed: int = 0

    def threshold(self) -> int:
        """Return the minimum collision count for a vector to become a candidate."""
        collision_prob = math.erf(self.reach / math.sqrt(2))
        return max(
            0,
            math.floor(
                self.lines * collision_prob
                - self.margin
                * math.sqrt(self.lines * collision_prob * (1 - collision_prob))
            ),
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need an integer ``vec_id`` and an array ``embedding``. The output has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact cosine similarity ``score``. Ties are broken by the smaller id.

    A query never matches its own id or vectors of a different dimension, and returns all its candidates if there are
    fewer than ``k``. Rows are dropped if the id is null, or the vector is null, zero, or contains a null or non-finite
    value. Input rows are deduplicated, and queries with the same id share one ranking.
    """
    if k < 1 or search.growth <= 1 or search.first_radius <= 0:
        raise ValueError(
            f"k and the first radius must be positive and the growth above 1, got {k} and {search}"
        )
    queries = checkpoint_rows(_filter_valid_vectors(queries))
    vectors = checkpoint_rows(_filter_valid_vectors(vectors))
    num_query_blocks = max(1, math.ceil(queries.count() / search.queries_per_block))
    num_vector_blocks = max(1, math.ceil(vectors.count() / search.vectors_per_block))

    def group_by_tile(
        df: DataFrame,
        num_blocks: int,
        block_stride: int,
        num_replicas: int,
        replica_stride: int,
    ):
        block_id = pmod(xxhash64("vec_id", "embedding"), lit(num_blocks))
        replicated_df = df.withColumn(
            "visit", explode(sequence(lit(0).cast("bigint"), lit(num_replicas - 1)))
        )
        tiled_df = replicated_df.select(
            "vec_id",
            "embedding",
            (block_id * block_stride + col("visit") * replica_stride).alias("tile"),
        )
        return tiled_df.repartition(
            min(num_query_blocks * num_vector_blocks, _MAX_TASKS), "tile"
        ).groupBy("tile")

    candidates_df = (
        group_by_tile(
            queries, num_query_blocks, num_vector_blocks, num_vector_blocks, 1
        )
        .cogroup(
            group_by_tile(
                vectors, num_vector_blocks, 1, num_query_blocks, num_vector_blocks
            )
        )
        .applyInArrow(
            lambda query_block, vector_block: _search_tile(
                query_block, vector_block, k, search
            ),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    ranked_df = top_n_by_row_number(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class CollisionIndex:
    """LSH index over one block of vectors, with a sorted array per random projection."""

    def __init__(self, vectors: np.ndarray, search: SearchConfig = SearchConfig()):
        self._search = search
        self._vectors, self._norms = _rescale_with_norms(vectors)
        self._lines = _generate_random_projections(
            search.lines, vectors.shape[1], search.seed
        )
        projections = self._lines @ self._vectors.T / self._norms
        order = np.argsort(projections, axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._places, order, np.arange(len(vectors)), axis=1)

    def verified_scores(
        self, queries: np.ndarray, eligible: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a query-by-vector matrix of cosine similarities for ``eligible`` candidates, with -inf elsewhere."""
        queries, norms = _rescale_with_norms(queries)
        centres = self._lines @ queries.T / norms
        k = min(k, len(self._vectors))
        scores = np.full(eligible.shape, -np.inf)
        active = np.arange(len(queries))
        radius = np.full(len(queries), self._search.first_radius)
        while len(active):
            counts = np.where(
                eligible[active],
                self._collisions(centres[:, active], radius).astype(np.int32),
                -1,
            )
            # Always score the top k vectors by collision count, which gives an upper bound on the radius.
            min_collisions = np.partition(counts, -k)[:, -k].clip(
                0, self._search.threshold()
            )
            for query_idx, candidates in zip(
                active,
                (counts >= min_collisions[:, None]) & np.isneginf(scores[active]),
            ):
                dot_products = (self._vectors[candidates] * queries[query_idx]).sum(
                    axis=1
                )
                scores[query_idx, candidates] = dot_products / (
                    self._norms[candidates] * norms[query_idx]
                )
            kth_distance = np.sqrt(
                2 - 2 * np.partition(scores[active], -k)[:, -k].clip(-1, 1)
            )
            needs_expansion = radius < kth_distance
            active = active[needs_expansion]
            radius = np.minimum(radius * self._search.growth, kth_distance)[
                needs_expansion
            ]
        return scores

    def _collisions(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Count the projections on which each vector falls within each query's window."""
        counts = np.zeros(
            (len(radius), len(self._vectors)), np.min_scalar_type(len(centres))
        )
        half_width = self._search.reach * radius
        for projection, ranks, centre in zip(self._sorted, self._places, centres):
            low, high = np.searchsorted(
                projection, [centre - half_width, centre + half_width]
            ).astype(ranks.dtype)[:, :, None]
            # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
            counts += (ranks - low < high - low).view(np.uint8)
        return counts


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return (
        df.filter(isnotnull("vec_id") & is_valid)
        .select(col("vec_id").cast("bigint"), "embedding")
        .distinct()
    )


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors rescaled by powers of two, and their norms.

    Rescaling preserves cosine similarity and avoids overflow and underflow when squaring.
    """
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _generate_random_projections(
    num_projections: int, dimensions: int, seed: int
) -> np.ndarray:
    """Generate random directions, orthogonalised in groups and scaled to preserve distances.

    Orthogonality reduces the variance of the collision counts.
    """
    gaussian = np.random.default_rng(seed).standard_normal(
        (num_projections, dimensions)
    )
    groups = [
        np.linalg.qr(gaussian[start : start + dimensions].T).Q.T
        for start in range(0, num_projections, dimensions)
    ]
    return np.vstack(groups) * math.sqrt(dimensions)


def _to_embedding_matrix(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    table = table.filter(
        pc.equal(pc.list_value_length(table["embedding"]), dimensions)
    ).sort_by("vec_id")
    return table["vec_id"].to_numpy(), pc.list_flatten(
        table["embedding"]
    ).to_numpy().reshape(-1, dimensions)


def _search_tile(
    query_block: pa.Table, vector_block: pa.Table, k: int, search: SearchConfig
) -> pa.Table:
    """Return the approximate nearest neighbours for one query block within one vector block."""
    batches = []
    for dimensions in np.intersect1d(
        *(
            pc.list_value_length(table["embedding"]).to_numpy()
            for table in (query_block, vector_block)
        )
    ):
        (query_ids, queries), (vec_ids, vectors) = _to_embedding_matrix(
            query_block, dimensions
        ), _to_embedding_matrix(vector_block, dimensions)
        index = CollisionIndex(vectors, search)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
            scores = index.verified_scores(
                queries[start : start + len(batch_ids)],
                batch_ids[:, None] != vec_ids,
                k,
            )
            for _ in range(k):
                query_idx = np.arange(len(batch_ids))
                best_idx = scores.argmax(axis=1)
                batch = pa.record_batch(
                    [batch_ids, vec_ids[best_idx], scores[query_idx, best_idx]],
                    schema=_NEIGHBOURS_SCHEMA,
                )
                batches.append(batch.filter(np.isfinite(scores[query_idx, best_idx])))
                scores[query_idx, best_idx] = -np.inf
    return pa.Table.from_batches(batches, _NEIGHBOURS_SCHEMA).combine_chunks()
