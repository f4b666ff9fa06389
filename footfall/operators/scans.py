"""Order-dependent calculations that stay parallel under key skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task. These operators split each key's rows into
consecutive blocks, process the blocks independently, and pass only a small amount of state between them.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from footfall.functions.clock import time_bucket
from footfall.functions.frames import preceding_rows_frame
from footfall.operators.joins import union_by_name
from footfall.sources.scratch import checkpoint_rows

SLICE = "_slice"

# Long enough for most visits to fit in one slice, and short enough to spread an hour-long burst over several tasks.
SLICE_SECONDS = 600

_RANGE_OFFSETS = pa.schema({"_range": pa.int32(), "_offset": pa.int64()})
_AGGREGATES = {
    "sum": (
        F.sum,
        lambda current, preceding: zeroifnull(current) + zeroifnull(preceding),
    ),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


class LagSpec(NamedTuple):
    """A ``column`` to lag by one row, with ``within`` as additional window partition columns."""

    column: str
    within: Sequence[str] = ()


def time_slice(time_col: Column | str) -> Column:
    """Return the time slice that contains the timestamp."""
    return time_bucket(time_col, SLICE_SECONDS)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    aggregate: Literal["sum", "min", "max"],
    value_col: str,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add a running aggregate of ``value_col`` per key, including the current row and its ties.

    ``block`` must be non-decreasing along ``order``. A task processes one block of a key, or one row per block.
    """
    agg_func, combine = _AGGREGATES[aggregate]
    with_blocks = df.withColumn("_block", block)
    preceding_blocks = preceding_rows_frame(Window.partitionBy(*keys).orderBy("_block"))
    prefix_aggregates = (
        with_blocks.groupBy(*keys, "_block")
        .agg(agg_func(value_col).alias("_carried"))
        .withColumn("_carried", agg_func("_carried").over(preceding_blocks))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    return (
        with_blocks.join(prefix_aggregates, [*keys, "_block"], "left")
        .withColumn(
            output_col, combine(agg_func(value_col).over(block_window), col("_carried"))
        )
        .drop("_block", "_carried")
    )


def with_prefix_sum(
    df: DataFrame, output_col: str, value_col: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` over the whole table. ``order`` must have no ties.

    The table is range-partitioned. The range bounds come from sampling, so the result is checkpointed to keep them
    stable across both reads. Only one total per partition is collected to the driver.
    """
    partitioned = checkpoint_rows(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    totals = sorted(partitioned.groupBy("_range").agg(F.sum(value_col)).collect())
    offsets = [0, *accumulate(total for _, total in totals)][:-1]
    # One row per shuffle partition, so its size does not depend on the data.
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(
            [[partition_id for partition_id, _ in totals], offsets],
            schema=_RANGE_OFFSETS,
        )
    )
    local_sum = F.sum(value_col).over(
        preceding_rows_frame(Window.partitionBy("_range").orderBy(*order))
    )
    prefix_sum = col("_offset") + zeroifnull(local_sum)
    return partitioned.join(broadcast(offsets_df), "_range").select(
        *df.columns, prefix_sum.alias(output_col)
    )


def with_lag_columns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **lag_specs: LagSpec
) -> DataFrame:
    """Add a per-key lag column for each keyword argument. ``order`` must start with a timestamp and have no ties.

    Only the first row of a slice has its predecessor in another slice, so only each slice's first and last rows
    go through a second shuffle and window. All other rows are resolved within their slice.
    """
    slice_windows = {
        name: Window.partitionBy(*keys, SLICE, *spec.within).orderBy(*order)
        for name, spec in lag_specs.items()
    }
    is_boundary = lit(False)
    for window in slice_windows.values():
        is_boundary |= (
            lag(SLICE).over(window).isNull() | lead(SLICE).over(window).isNull()
        )
    # Wrap values in a struct to distinguish a missing predecessor from one whose value is null.
    value_structs = {
        name: struct(col(spec.column).alias("value"))
        for name, spec in lag_specs.items()
    }
    slice_lags = (
        df.withColumn(SLICE, time_slice(order[0]))
        .repartition(*keys, SLICE)
        .select(
            *df.columns,
            is_boundary.alias("_at_edge"),
            *(
                lag(value_structs[name]).over(window).alias(name)
                for name, window in slice_windows.items()
            ),
        )
    )
    key_windows = {
        name: Window.partitionBy(*keys, *spec.within).orderBy(*order)
        for name, spec in lag_specs.items()
    }
    boundary_lag_cols = {
        name: coalesce(name, lag(value_structs[name]).over(window))
        for name, window in key_windows.items()
    }
    combined = slice_lags.filter(~col("_at_edge")).union(
        slice_lags.filter("_at_edge").repartition(*keys).withColumns(boundary_lag_cols)
    )
    return combined.select(
        *df.columns, *(col(name)["value"].alias(name) for name in lag_specs)
    )


def with_range_window_columns(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    keys: Sequence[str],
    time_col: str,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` seconds back and ``after`` seconds ahead within a key.

    ``build_columns`` receives a partitioned window and returns the new columns by name. Rows near a boundary are
    replicated into the adjacent slice, so one shuffle is enough. Slices are widened to limit this overhead to about 20%.
    """
    slice_seconds = max(SLICE_SECONDS, 5 * (before + after))
    slices = sequence(
        time_bucket(time_col, slice_seconds, -after),
        time_bucket(time_col, slice_seconds, before),
    )
    return (
        df.withColumn(SLICE, explode(slices))
        .withColumns(build_columns(Window.partitionBy(*keys, SLICE)))
        .filter(col(SLICE) == time_bucket(time_col, slice_seconds))
        .drop(SLICE)
    )


def forward_asof_join_min(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Forward as-of join: add the minimum ``value_col`` of same-key right rows at or after each left row's time.

    Left rows never fan out: each is matched to a single running minimum.
    """
    combined = union_by_name(
        right.select(*keys, time_col, value_col), left.select(*keys, time_col)
    )
    min_by_time = combined.groupBy(*keys, time_col).agg(
        F.min(value_col).alias(value_col)
    )
    running_min = with_running_aggregate(
        min_by_time,
        value_col,
        "min",
        value_col,
        keys,
        [desc(time_col)],
        -time_slice(time_col),
    )
    return left.join(running_min, [*keys, time_col], "left")
