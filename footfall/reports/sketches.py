"""Approximate metrics from fixed-size, mergeable sketches, so long periods can be rolled up without rescanning events."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    map_from_arrays,
    sequence,
    stack,
    xxhash64,
)

from footfall.functions.clock import truncate_to_day, truncate_to_week
from footfall.functions.sessions import session_duration
from footfall.operators.scans import with_prefix_sum
from footfall.schema import START

# HyperLogLog with 2^14 registers: at most 16 KiB, with a standard error of 0.8%. An overlap accumulates the errors of
# three estimates, so its sketches are four times as large.
USER_SKETCH_BITS = 14
OVERLAP_SKETCH_BITS = 16

# KLL with k = 800: at most about 20 KiB, with a rank error below 0.4%.
DURATION_SKETCH_K = 800


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of distinct users per category and ``day``."""
    return _user_sketches(
        events.withColumn("day", truncate_to_day("event_time")),
        ["category", "day"],
        USER_SKETCH_BITS,
    )


def distinct_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each category's distinct users per ``day``, per ``week`` and over ``all`` time."""
    periods = stack(
        lit(3),
        lit("day"),
        col("day"),
        lit("week"),
        truncate_to_week("day"),
        lit("all"),
        lit(None).cast("date"),
    )
    return (
        daily_sketches.select(
            "category", "sketch", periods.alias("period", "period_start")
        )
        .groupBy("category", "period", "period_start")
        .agg(_estimate(hll_union_agg("sketch")).alias("users"))
    )


def daily_duration_sketches(sessions: DataFrame) -> DataFrame:
    """Build a KLL ``sketch`` of session durations and an exact ``sessions`` count per category and start ``day``."""
    return sessions.groupBy("category", truncate_to_day(START).alias("day")).agg(
        count("*").alias("sessions"),
        kll_sketch_agg_bigint(session_duration(), DURATION_SKETCH_K).alias("sketch"),
    )


def duration_quantiles(
    daily_sketches: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate session duration percentiles per category and week, and over all time (null ``week_start``)."""
    merged = (
        daily_sketches.withColumn(
            "week_start", explode(array(truncate_to_week("day"), lit(None)))
        )
        .groupBy("category", "week_start")
        .agg(
            F.sum("sessions").alias("sessions"),
            kll_merge_agg_bigint("sketch", DURATION_SKETCH_K).alias("sketch"),
        )
    )
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), estimates)).alias(
        "percentile", "seconds"
    )
    return merged.select("*", by_percentile).select(
        "category", "week_start", "percentile", "sessions", "seconds"
    )


def dominant_users(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all users with at least ``min_share`` of a category's events, and none below half of that.

    Each task shuffles one frequent-items sketch per category instead of a count per user. The error of a sketch that
    tracks m users is at most 3.5 / m of the events, which is kept below a tenth of ``min_share``.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    top_users = call_function(
        "approx_top_k", col("user_id"), lit(k), lit(max_items_tracked)
    )
    return (
        events.groupBy("category")
        .agg(top_users.alias("leaders"), count("*").alias("category_events"))
        .select(
            "category", inline("leaders").alias("user_id", "events"), "category_events"
        )
        .filter(col("events") >= 0.75 * min_share * col("category_events"))
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of categories.

    The result inherently has one row per pair. Only per-category sketches are joined, never users or events.
    """
    category_sketches = _user_sketches(events, ["category"], OVERLAP_SKETCH_BITS)
    indexed = with_prefix_sum(category_sketches, "position", lit(1), ["category"])

    def with_suffix(suffix: str) -> DataFrame:
        return indexed.toDF(*(f"{name}_{suffix}" for name in indexed.columns))

    preceding_position = explode(sequence(lit(0), col("position") - 1)).alias(
        "position_a"
    )
    pairs = indexed.filter(col("position") > 0).select(
        preceding_position, col("position").alias("position_b")
    )
    size_a = _estimate("sketch_a")
    size_b = _estimate("sketch_b")
    union_size = col("either_users")
    intersection_size = greatest(
        least(size_a + size_b - union_size, union_size), lit(0)
    )
    return (
        pairs.join(with_suffix("a"), "position_a")
        .join(with_suffix("b"), "position_b")
        .withColumn("either_users", _estimate(hll_union("sketch_a", "sketch_b")))
        .select(
            "category_a",
            "category_b",
            union_size,
            intersection_size.alias("shared_users"),
        )
    )


def _estimate(sketch: Column | str) -> Column:
    # After a union, the estimate uses only the sketch's registers, so it does not depend on insertion order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _user_sketches(
    events: DataFrame, keys: Sequence[str], lg_config_k: int
) -> DataFrame:
    # Hash the IDs first because the sketch ignores empty strings.
    return events.groupBy(*keys).agg(
        hll_sketch_agg(xxhash64("user_id"), lg_config_k).alias("sketch")
    )
