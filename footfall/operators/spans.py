"""Merge time spans that overlap or lie within a gap of each other. All inactivity-based session rules build on this.

A span is a row with ``session_start_time`` and ``session_end_time``; an event is a one-second span. Time is
bucketed into cells of ``gap + 1`` seconds. Spans with the same key that start in the same cell always merge, so they
can be reduced by a regular aggregation with map-side combining. This leaves at most one row per key and cell to
sort (287 per day at the default gap), regardless of how many events the key has.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from footfall.functions.clock import seconds_between, time_bucket
from footfall.functions.frames import preceding_rows_frame, cumulative_frame
from footfall.schema import END, START

CELL = "_cell"

# Maps each column kept in the merged rows to a function that supports partial aggregation (sum, min or max).
Aggregations = Mapping[str, Callable[[str], Column]]


def event_spans(events: DataFrame) -> DataFrame:
    """Convert each event to a one-second span with an ``event_count`` of 1."""
    event_time = col("event_time")
    return events.withColumns(
        {START: event_time, END: event_time, "event_count": lit(1).cast("bigint")}
    )


def span_aggregates(aggregations: Aggregations) -> list[Column]:
    """Return the aggregate expressions that merge a group of spans into one."""
    return [
        F.min(START).alias(START),
        F.max(END).alias(END),
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
    ]


def aggregate_spans_by_cell(
    spans: DataFrame, keys: Sequence[str], gap: Column | int, aggregations: Aggregations
) -> DataFrame:
    """Aggregate spans to one row per key and cell, and assign session numbers.

    ``gap`` is in seconds and may be an expression over the keys.
    """
    return number_cells(
        spans.groupBy(*keys, cell_of(START, gap)).agg(*span_aggregates(aggregations)),
        keys,
        gap,
    )


def number_cells(cells: DataFrame, keys: Sequence[str], gap: Column | int) -> DataFrame:
    """Add an ``opens_session`` flag and a one-based ``session_number`` to each cell."""
    key_window = Window.partitionBy(*keys).orderBy(CELL)
    # Use the running maximum end rather than the previous row's end: a long span can contain later spans.
    max_previous_end = F.max(END).over(preceding_rows_frame(key_window))
    is_session_start = coalesce(
        seconds_between(max_previous_end, START) > gap, lit(True)
    )
    session_number = count_if("opens_session").over(cumulative_frame(key_window))
    return cells.withColumn("opens_session", is_session_start).withColumn(
        "session_number", session_number
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: Column | int, aggregations: Aggregations
) -> DataFrame:
    """Merge spans into one row per session with its keys, earliest start, latest end and aggregated columns."""
    cells = aggregate_spans_by_cell(spans, keys, gap, aggregations)
    return (
        cells.groupBy(*keys, "session_number")
        .agg(*span_aggregates(aggregations))
        .drop("session_number")
    )


def cell_labels(
    spans: DataFrame,
    keys: Sequence[str],
    gap: Column | int,
    row_count: Column | int = 1,
) -> DataFrame:
    """Label each key and cell with its ``session_number``, session bounds and total ``row_count`` (``session_rows``)."""
    session_window = Window.partitionBy(*keys, "session_number")
    return aggregate_spans_by_cell(
        spans.withColumn("session_rows", lit(row_count)),
        keys,
        gap,
        {"session_rows": F.sum},
    ).select(
        *keys,
        CELL,
        "opens_session",
        "session_number",
        F.min(START).over(session_window).alias(START),
        F.max(END).over(session_window).alias(END),
        F.sum("session_rows").over(session_window).alias("session_rows"),
    )


def sessions_from_labels(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a session table from the output of :func:`cell_labels`, without a shuffle."""
    return labels.filter("opens_session").select(
        *keys, START, END, col("session_rows").alias("event_count")
    )


def join_labels(df: DataFrame, labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join session labels on key and cell, then drop the cell. Adaptive execution splits the join if a cell is skewed."""
    # The labels grow with the table, so force a sort-merge join to prevent a broadcast regardless of Spark's size estimate.
    return df.join(
        labels.drop("opens_session").hint("merge"), [*keys, CELL], "left"
    ).drop(CELL)


def label_spans(
    df: DataFrame, keys: Sequence[str], gap: Column | int, start_col: str, end_col: str
) -> DataFrame:
    """Treat each row as a span from ``start_col`` to ``end_col`` and add the :func:`cell_labels` of its session."""
    labels = cell_labels(
        df.select(*keys, col(start_col).alias(START), col(end_col).alias(END)),
        keys,
        gap,
    )
    return join_labels(df.select("*", cell_of(start_col, gap)), labels, keys)


def cell_of(time_col: str, gap: Column | int) -> Column:
    """Return the cell (time bucket of ``gap + 1`` seconds) that contains the timestamp."""
    if not isinstance(gap, Column) and gap < 0:
        raise ValueError(f"gap must not be negative, got {gap}")
    return time_bucket(time_col, lit(gap).cast("bigint") + 1).alias(CELL)
