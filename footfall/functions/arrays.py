"""Comparisons between adjacent array elements."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, concat, lit, when, zip_with


def map_adjacent_pairs(
    array: Column | str, func: Callable[[Column, Column], Column]
) -> Column:
    """Return the non-null results of ``func(previous, current)`` over the array, padded with null at both ends.

    Indexing the array inside a lambda would recompute it for every element wherever Spark inlines the expression.
    """
    return array_compact(zip_with(concat(F.array(lit(None)), array), array, func))


def remove_consecutive_duplicates(array: Column | str) -> Column:
    """Collapse consecutive duplicates in an array of non-null values."""
    return map_adjacent_pairs(
        array, lambda previous, current: when(~current.eqNullSafe(previous), current)
    )
