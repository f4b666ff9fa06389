"""Collapse duplicate rows before a window operation and expand them afterwards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.operators.scans import SLICE, time_slice

COPIES_PER_CHUNK = 10_000

# Slices are counted in a fixed number of hash buckets, so the collected result stays small at any table size.
_NUM_HASH_BUCKETS = 4096


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their ``copies``. Duplicates are combined map-side, before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def detect_skewed_slices(
    events: DataFrame, keys: Sequence[str] = ("user_id",)
) -> Column | bool:
    """Scan the keys and timestamps once, and return a predicate for events whose slice may overload a task.

    It matches every hash bucket whose row count exceeds twice the mean plus ``COPIES_PER_CHUNK``.
    """
    bucket = pmod(xxhash64(*keys, time_slice("event_time")), lit(_NUM_HASH_BUCKETS))
    bucket_sizes = dict(events.groupBy(bucket).count().collect())
    skew_threshold = (
        2 * sum(bucket_sizes.values()) / _NUM_HASH_BUCKETS + COPIES_PER_CHUNK
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else False


def repartition_by_time_slice(
    events: DataFrame, keys: Sequence[str], skew_condition: Column | bool = True
) -> DataFrame:
    """Repartition events by key and time slice, adding a ``copies`` count.

    Collapsing duplicates costs an extra shuffle, so it applies only to events matching ``skew_condition``.
    Every other row counts as one copy.
    """
    uncollapsed = events.withColumn("copies", lit(1).cast("bigint"))
    if isinstance(skew_condition, bool):
        df = collapse_duplicates(events) if skew_condition else uncollapsed
    else:
        is_skewed = skew_condition.eqNullSafe(True)
        df = uncollapsed.filter(~is_skewed).union(
            collapse_duplicates(events.filter(is_skewed))
        )
    event_slice = time_slice("event_time")
    return df.repartition(*keys, event_slice).withColumn(SLICE, event_slice)


def is_heavily_duplicated(chunk_size: int = COPIES_PER_CHUNK) -> Column:
    """Return whether a collapsed row has more copies than a single task should expand."""
    return col("copies") > chunk_size


def expand_duplicates(
    df: DataFrame,
    heavy_hitters: DataFrame | None = None,
    chunk_size: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy_number``.

    A row's first chunk of copies is expanded in its current partition; only the remaining chunks are repartitioned.
    Those are read from ``heavy_hitters`` if given: a DataFrame that is cheaper to recompute than ``df`` and contains
    at least the heavily duplicated rows.
    """

    def explode_chunks(chunks: DataFrame, chunk_start: Column) -> DataFrame:
        copy_numbers = sequence(
            chunk_start, least(chunk_start + (chunk_size - 1), "copies")
        )
        return chunks.select(
            *df.drop("copies").columns, explode(copy_numbers).alias("copy_number")
        )

    one = lit(1).cast("bigint")
    heavy_hitters = (
        (df if heavy_hitters is None else heavy_hitters)
        .filter(is_heavily_duplicated(chunk_size))
        .select(*df.columns)
    )
    # When ``copies`` is a constant, Spark evaluates the sequence at planning time, before any row is filtered out.
    chunk_starts = sequence(
        one + chunk_size, greatest("copies", one + chunk_size), lit(chunk_size)
    )
    remaining_chunks = heavy_hitters.withColumn("_first_copy", explode(chunk_starts))
    return explode_chunks(df, one).union(
        explode_chunks(
            remaining_chunks.repartition(*remaining_chunks.columns), col("_first_copy")
        )
    )
