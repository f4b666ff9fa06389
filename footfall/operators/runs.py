"""Sessionization by value change: a session is a maximal run of a user's consecutive events on one product.

Runs are first computed within time slices, producing segments (numbered by ``_piece``). Only the first and last
segments of a slice can cross a slice boundary, so only those are shuffled by user and merged.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from footfall.functions.clock import seconds_between
from footfall.functions.frames import (
    full_partition_frame,
    preceding_rows_frame,
    cumulative_frame,
)
from footfall.functions.sessions import readable_session_id, session_weight
from footfall.operators.copies import (
    repartition_by_time_slice,
    is_heavily_duplicated,
    expand_duplicates,
)
from footfall.operators.joins import union_by_name
from footfall.operators.scans import SLICE, time_slice
from footfall.operators.spans import Aggregations, span_aggregates
from footfall.schema import END, EVENT_ORDER, START

# A task holds its rows in several sort buffers and hash tables at once, so it needs many times more memory than
# the shuffle size that Spark uses to size partitions.
STEPS_PER_TASK = 250_000


def count_steps(events: DataFrame, *detail: str) -> DataFrame:
    """Aggregate events into steps: one ``event_count`` per user, second, product and any ``detail`` columns."""
    return events.groupBy("user_id", "event_time", "product", *detail).agg(
        count("*").alias("event_count")
    )


def run_table(
    steps: DataFrame,
    keys: Sequence[str] = ("user_id",),
    by: Sequence[str] = ("product",),
    detail: Sequence[str] = (),
    timeout: int | None = None,
    folds: Aggregations | None = None,
    step_count: int = 0,
) -> DataFrame:
    """Return one row per run and ``detail`` value, with the bounds of the whole run.

    Each key's steps are ordered by ``event_time``, then ``by``. A run ends when a ``by`` column changes or is null,
    or after more than ``timeout`` seconds of inactivity. ``folds`` maps columns to aggregate functions and defaults
    to summing ``event_count``. ``step_count`` is the number of steps or an upper bound; it only sets the partition count.
    """
    folds = {"event_count": F.sum} if folds is None else folds
    segments = _aggregate_run_segments(
        steps, keys, by, detail, timeout, folds, step_count
    )
    return _merge_segments_into_runs(
        _repartition_by_keys(segments, [*keys, "_lane"], step_count),
        keys,
        by,
        detail,
        timeout,
        folds,
    )


def product_session_table(events: DataFrame, *detail: str) -> DataFrame:
    """Aggregate events into product sessions, split by any ``detail`` columns. No timeout applies.

    Events with a null product never extend a run; those in the same second share one row spanning that second.
    """
    return run_table(
        count_steps(events, *detail), detail=detail, step_count=events.count()
    )


def product_time(events: DataFrame, *detail: str) -> DataFrame:
    """Compute ``session_duration`` per product and ``detail`` value by summing the duration of each event's run.

    Interior runs of a slice are aggregated locally. Only boundary segments are shuffled again.
    """
    keys = ["user_id"]
    by = ["product"]
    folds = {"event_count": F.sum}
    step_count = events.count()
    segments = _aggregate_run_segments(
        count_steps(events, *detail), keys, by, detail, None, folds, step_count
    )
    interior_runs = _with_run_bounds(
        segments.filter(isnotnull("_lane")), [*keys, SLICE, "_piece"]
    )
    boundary_runs = _merge_segments_into_runs(
        _repartition_by_keys(
            segments.filter(isnull("_lane")), [*keys, "_lane"], step_count
        ),
        keys,
        by,
        detail,
        None,
        folds,
    )
    return (
        union_by_name(interior_runs, boundary_runs)
        .groupBy(*by, *detail)
        .agg(F.sum(session_weight()).alias("session_duration"))
    )


def product_sessions(
    events: DataFrame,
    keys: Sequence[str] = ("user_id",),
    column: str = "product",
    crowded: Column | bool = True,
) -> DataFrame:
    """Label each event with its run's bounds and a session id built from the keys and the per-key run number.

    An event whose ``column`` is null always starts a new run; duplicates of it share the highest of their run numbers.
    The events are scanned once and shuffled twice. If rescanning is cheap, pass the result of ``detect_skewed_slices``
    as ``crowded``: the output is the same, and events outside the skewed slices are shuffled only once.
    """
    event_time = col("event_time")
    order_cols = ["event_time", column, *EVENT_ORDER]
    window_with_ties = Window.partitionBy(*keys, SLICE).orderBy(
        *dict.fromkeys(order_cols)
    )
    # Ordering by every column makes all downstream branches require the same columns, so Spark can reuse the shuffles.
    full_order = list(
        dict.fromkeys([*order_cols, *events.drop(*keys).columns, "copies"])
    )
    slice_window = window_with_ties.orderBy(*full_order)
    previous_time = lag(event_time).over(slice_window)
    next_time = lead(event_time).over(slice_window)
    run_starts = when(isnull(column), col("copies")).otherwise(
        col("opens_run").cast("int")
    )
    segmented = (
        repartition_by_time_slice(events, keys, crowded)
        .withColumns(
            {
                "opens_run": ~_continues_run([column], slice_window),
                "_reached": previous_time,
                "_next": next_time,
            }
        )
        .withColumns(
            {
                "_piece": F.sum(run_starts).over(window_with_ties),
                **_run_bounds(slice_window, "event_time", "event_time"),
            }
        )
        .withColumns({"_is_first": isnull("_reached"), "_is_last": isnull("_next")})
    )
    # Treat heavily duplicated rows as boundary rows so they can be expanded without a second pass over the slice.
    is_boundary = col("_is_first") | col("_is_last") | is_heavily_duplicated()
    # Among the boundary rows, only the heavily duplicated ones need their payload columns.
    payload_cols = {
        name: when(is_heavily_duplicated(), col(name))
        for name in events.drop(*keys, "event_time", column).columns
    }
    boundary_order = [desc("_is_first"), "_is_last", *full_order]
    boundary_rows = _label_boundary_rows(
        segmented.filter(is_boundary).withColumns(payload_cols),
        keys,
        column,
        boundary_order,
    )
    labelled = segmented.join(
        _slice_offsets_and_bounds(boundary_rows, keys), [*keys, SLICE], "left"
    ).select(
        *events.columns,
        "copies",
        (col("_offset") + col("_piece")).alias("session_number"),
        when(col("_piece") == col("_first_piece"), col("_first_start"))
        .otherwise(col(START))
        .alias(START),
        when(col("_piece") == col("_last_piece"), col("_last_end"))
        .otherwise(col(END))
        .alias(END),
    )
    session_id = readable_session_id(keys).alias("session_id")
    return expand_duplicates(labelled, boundary_rows).select(
        *events.columns, session_id, START, END
    )


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], step_count: int
) -> DataFrame:
    """Repartition by key, with one partition per ``STEPS_PER_TASK`` steps and at least one per core.

    Input that fits in a single task is returned unchanged.
    """
    num_partitions = math.ceil(step_count / STEPS_PER_TASK)
    return (
        df.repartition(
            max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
        )
        if num_partitions > 1
        else df
    )


def _pieces(
    steps: DataFrame, keys: Sequence[str], by: Sequence[str], timeout: int | None
) -> DataFrame:
    """Convert steps to spans with a per-slice segment number (``_piece``) and a merge partition key (``_lane``).

    Interior segments are complete runs and use their slice as ``_lane``. Boundary segments get a null ``_lane``,
    which places all those of a key in the same partition.
    """
    event_time = col("event_time")
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(event_time, *by)
    is_run_start = ~_continues_run(
        by,
        slice_window,
        timeout,
        seconds_between(lag(event_time).over(slice_window), event_time),
    )
    run_start_count = count_if("_opens")
    is_interior = (col("_piece") > 1) & (col("_piece") < col("_last_piece"))
    return (
        steps.withColumn("_opens", is_run_start)
        .withColumns(
            {
                "_piece": run_start_count.over(cumulative_frame(slice_window)),
                "_last_piece": run_start_count.over(full_partition_frame(slice_window)),
            }
        )
        .withColumns(
            {START: event_time, END: event_time, "_lane": when(is_interior, col(SLICE))}
        )
    )


def _aggregate_run_segments(
    steps: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    detail: Sequence[str],
    timeout: int | None,
    folds: Aggregations,
    step_count: int,
) -> DataFrame:
    sliced = _repartition_by_keys(
        steps.withColumn(SLICE, time_slice("event_time")), [*keys, SLICE], step_count
    )
    return (
        _pieces(sliced, keys, by, timeout)
        .groupBy(*keys, SLICE, "_lane", "_piece", *by, *detail)
        .agg(*span_aggregates(folds))
    )


def _merge_segments_into_runs(
    segments: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    detail: Sequence[str],
    timeout: int | None,
    folds: Aggregations,
) -> DataFrame:
    run_keys = [*keys, "_lane", "_run"]
    runs = (
        _with_run_numbers(segments, keys, by, timeout)
        .groupBy(*run_keys, *by, *detail)
        .agg(*span_aggregates(folds))
    )
    return (_with_run_bounds(runs, run_keys) if detail else runs).drop("_lane", "_run")


def _with_run_bounds(df: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    run_window = Window.partitionBy(*run_keys)
    return df.withColumns(
        {START: F.min(START).over(run_window), END: F.max(END).over(run_window)}
    )


def _with_run_numbers(
    segments: DataFrame, keys: Sequence[str], by: Sequence[str], timeout: int | None
) -> DataFrame:
    """Add each segment's ``_run`` number within its ``_lane``. Two segments of the same slice never share a run."""
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(SLICE, "_piece", START)
    idle_seconds = seconds_between(
        F.max(END).over(preceding_rows_frame(merge_window)), START
    )
    in_same_slice = col(SLICE) == lag(SLICE).over(merge_window)
    is_new_segment = col("_piece") != lag("_piece").over(merge_window)
    is_run_start = when(in_same_slice, is_new_segment).otherwise(
        ~_continues_run(by, merge_window, timeout, idle_seconds)
    )
    return segments.withColumn("_opens", is_run_start).withColumn(
        "_run", count_if("_opens").over(cumulative_frame(merge_window))
    )


def _label_boundary_rows(
    boundary_rows: DataFrame,
    keys: Sequence[str],
    column: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add ``session_number`` and run bounds to each slice's first and last rows, and any supplied rows between them."""
    key_window = Window.partitionBy(*keys).orderBy(SLICE, *order)
    is_first = col("_is_first")
    is_last = col("_is_last")
    is_continuation = is_first & _continues_run([column], key_window)
    flagged = boundary_rows.withColumns(
        {
            "opens_run": when(is_first, ~is_continuation).otherwise(
                col("_piece") != lag("_piece").over(key_window)
            ),
            "_reached": lag(END).over(key_window),
            "_new_runs": when(is_last, col("_piece")).otherwise(0)
            - is_continuation.cast("int"),
        }
    )
    session_number = F.sum("_new_runs").over(cumulative_frame(key_window)) + when(
        is_last, 0
    ).otherwise(col("_piece"))
    return flagged.withColumns(
        {"session_number": session_number, **_run_bounds(key_window)}
    )


def _slice_offsets_and_bounds(
    boundary_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each slice's offset from segment numbers to session numbers, and the bounds of its first and last runs."""
    return boundary_rows.groupBy(*keys, SLICE).agg(
        F.max(col("session_number") - col("_piece")).alias("_offset"),
        F.min("_piece").alias("_first_piece"),
        F.max("_piece").alias("_last_piece"),
        F.min(START).alias("_first_start"),
        F.max(END).alias("_last_end"),
    )


def _run_bounds(
    window: WindowSpec, start_col: str = START, end_col: str = END
) -> dict[str, Column]:
    """Return expressions for each row's run bounds, using ``opens_run`` and ``_reached`` (the latest preceding end).

    Deriving the bounds from the nearest run starts avoids the second sort that a per-run window would need.
    """
    end_before_next_run = expr(
        "lead(CASE WHEN opens_run THEN _reached END) IGNORE NULLS"
    ).over(window)
    return {
        START: F.max(when(col("opens_run"), col(start_col))).over(
            cumulative_frame(window)
        ),
        END: coalesce(
            end_before_next_run, F.max(end_col).over(full_partition_frame(window))
        ),
    }


def _continues_run(
    by: Sequence[str],
    window: WindowSpec,
    timeout: int | None = None,
    idle_seconds: Column | None = None,
) -> Column:
    """Return whether a row continues the previous row's run."""
    is_same_run = lit(True) if timeout is None else idle_seconds <= timeout
    for name in by:
        is_same_run &= col(name) == lag(name).over(window)
    return coalesce(is_same_run, lit(False))
