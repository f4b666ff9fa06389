"""Exact medians and top-N ranking for large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, when

from footfall.functions.frames import full_partition_frame, cumulative_frame


def compute_lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    medians: Mapping[str, Column],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact weighted lower medians of an integer ``value`` per group, and any ``sums`` in the same pass.

    ``medians`` maps each output column to its row weight; the median is null if no row has any weight. Rows are
    aggregated into a histogram first, so only each group's distinct values are sorted. Positive integers that sum
    to S have fewer than sqrt(2 S) distinct values.
    """
    sums = sums or {}
    histogram = df.groupBy(*keys, value.alias("_value")).agg(
        *(F.sum(column).alias(name) for name, column in {**medians, **sums}.items())
    )
    value_window = Window.partitionBy(*keys).orderBy("_value")

    def is_in_upper_half(weight_col: str) -> Column:
        cumulative_weight = F.sum(weight_col).over(cumulative_frame(value_window))
        total_weight = F.sum(weight_col).over(full_partition_frame(value_window))
        return (cumulative_weight > 0) & (2 * cumulative_weight >= total_weight)

    return (
        histogram.withColumns(
            {name: when(is_in_upper_half(name), col("_value")) for name in medians}
        )
        .groupBy(*keys)
        .agg(
            *(F.min(name).alias(name) for name in medians),
            *(F.sum(name).alias(name) for name in sums)
        )
    )


def top_n_by_dense_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the rows with each group's ``n`` highest distinct values, including ties, ranked in ``rank_col``.

    Spark also applies a literal rank limit map-side, so only each task's local top rows are shuffled.
    """
    rank = dense_rank().over(Window.partitionBy(*keys).orderBy(desc(value_col)))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def top_n_by_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_cols``, numbered from 1 in ``rank_col``.

    Spark also applies this limit map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
