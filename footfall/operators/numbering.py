"""Assign session ids by counting session starts, either per key or globally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    size,
    struct,
    when,
)

from footfall.functions.sessions import readable_session_id
from footfall.operators.copies import repartition_by_time_slice, expand_duplicates
from footfall.operators.scans import SLICE, with_running_aggregate, with_prefix_sum
from footfall.operators.spans import (
    CELL,
    cell_of,
    event_spans,
    join_labels,
    aggregate_spans_by_cell,
)
from footfall.schema import DEFAULT_GAP, END, EVENT_ORDER, SESSION_KEYS, START


def keyed_session_ids(
    flagged_events: DataFrame,
    flag_col: str,
    keys: Sequence[str] = SESSION_KEYS,
    ties: Sequence[str] = EVENT_ORDER[1:],
    gathered: bool = False,
) -> DataFrame:
    """Add ``session_id`` for a custom rule, given as a 0/1 column that flags the events that start a session.

    The id is the keys and the running count of starts, joined by underscores. Events in the same second are
    ordered by ``ties``; those still tied share a number. Set ``gathered`` for rows already partitioned by
    ``repartition_by_time_slice``: they are numbered in place, and each row's flag applies only to its first copy.
    """
    partitioned = (
        flagged_events if gathered else repartition_by_time_slice(flagged_events, keys)
    )
    start_count = col(flag_col) if gathered else col(flag_col) * col("copies")
    order_cols = ["event_time", *ties]
    output_cols = partitioned.drop(SLICE, "copies").columns
    numbered = with_running_aggregate(
        partitioned.withColumn("_starts", start_count),
        "session_number",
        "sum",
        "_starts",
        keys,
        order_cols,
        col(SLICE),
    )
    return expand_duplicates(numbered).select(
        *output_cols, readable_session_id(keys).alias("session_id")
    )


def global_session_ids(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Label events with session bounds and a global session counter, ordered by user and time.

    Sessions start per user and category, but the counter increments on a start in any category. Events in categories
    A, B, A therefore get the numbers n, n + 1, n + 1, and bounds are computed per user, category and number.
    Only the starts are counted globally. A cell's distinct timestamps are joined only to that cell's few starts.
    """
    event_time = col("event_time")
    cell_timestamps = events.groupBy("user_id", cell_of("event_time", gap)).agg(
        collect_set(struct("category", event_time)).alias("_seconds")
    )
    session_number = col("_before") + size(
        F.filter("_starts", lambda start: start <= event_time)
    )
    session_window = Window.partitionBy(*SESSION_KEYS, "session_id")
    session_segments = (
        cell_timestamps.join(
            _aggregate_starts_by_bucket(events, gap).hint("merge"), ["user_id", CELL]
        )
        .select("user_id", CELL, "_before", "_starts", inline("_seconds"))
        .groupBy(*SESSION_KEYS, CELL, session_number.alias("session_id"))
        .agg(F.min(event_time).alias("_since"), F.max(event_time).alias("_until"))
        .withColumns(
            {
                START: F.min("_since").over(session_window),
                END: F.max("_until").over(session_window),
            }
        )
    )
    return (
        join_labels(
            events.select("*", cell_of("event_time", gap)),
            session_segments,
            SESSION_KEYS,
        )
        .filter(event_time.between(col("_since"), col("_until")))
        .select(*events.columns, "session_id", START, END)
    )


def _aggregate_starts_by_bucket(events: DataFrame, gap: int) -> DataFrame:
    """Collect ``_starts`` per user and cell (at most one per category) and count all preceding ones as ``_before``."""
    cells = aggregate_spans_by_cell(event_spans(events), SESSION_KEYS, gap, {})
    starts = cells.select(
        *SESSION_KEYS, CELL, when(col("opens_session"), col(START)).alias("_start")
    )
    return (
        with_prefix_sum(
            starts,
            "_before",
            isnotnull("_start").cast("int"),
            ["user_id", CELL, "category"],
        )
        .groupBy("user_id", CELL)
        .agg(F.min("_before").alias("_before"), collect_list("_start").alias("_starts"))
    )
