"""Join and union helpers shared across operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from footfall.sources.scratch import checkpoint_rows

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize and measure a derived lookup table, and add a broadcast hint only if it fits in ``max_bytes``.

    Spark cannot estimate such a table's size until it has also shuffled the large side of the join. A larger lookup
    is returned without a hint and uses a shuffle join, where adaptive query execution (AQE) splits hot keys.
    """
    lookup = checkpoint_rows(lookup)
    size_bytes = (
        lookup.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return broadcast(lookup) if size_bytes <= max_bytes else lookup


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality so that hot keys can be split.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies
    on their partitioning. A plain join with an aggregate on the same keys reuses that aggregate's shuffle and so is
    never split; a null-safe join is shuffled on its own derived keys.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
