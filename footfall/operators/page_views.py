"""Page views: a user's activity on a product page from opening it until leaving, reloading or timing out.

Events are shuffled once, into time slices, and labelled within their partitions. One summary row per slice is then
shuffled by user to resolve views that cross slice boundaries.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    struct,
    when,
)

from footfall.functions.clock import seconds_between
from footfall.functions.frames import (
    full_partition_frame,
    preceding_rows_frame,
    cumulative_frame,
)
from footfall.operators.copies import detect_skewed_slices, repartition_by_time_slice
from footfall.operators.numbering import keyed_session_ids
from footfall.operators.scans import SLICE
from footfall.schema import DEFAULT_GAP, END, OPEN_PAGE, START

_KEYS = ["user_id"]
_STEP_COLUMNS = ["event_time", "product"]


def page_views(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Label each event with its page view's id and bounds, and whether an ``open_page`` event started that view.

    A view also starts when the product changes (including to or from null) or after more than ``gap`` seconds of
    inactivity; then ``page_was_opened`` is false. A user's events in the same second are ordered by product and share
    one view per product.
    """
    # Ordering by every column makes all downstream branches require the same columns, so they reuse one shuffle.
    order_cols = [
        *_STEP_COLUMNS,
        desc("_opens"),
        *events.drop(*_KEYS, *_STEP_COLUMNS).columns,
        "copies",
    ]
    slice_window = Window.partitionBy(*_KEYS, SLICE).orderBy(*order_cols)
    marked_events = (
        repartition_by_time_slice(events, _KEYS, detect_skewed_slices(events, _KEYS))
        .withColumn("_opens", col("event_type").eqNullSafe(OPEN_PAGE))
        .withColumns(
            {
                "_reached": lag("event_time").over(slice_window),
                "_page": lag("product").over(slice_window),
            }
        )
        .withColumn("_begins", isnotnull("_reached") & _is_view_start(gap))
        .withColumns(
            {
                "_opening": _view_start_marker(),
                "_closing": when(col("_begins"), col("_reached")),
            }
        )
    )
    locally_labelled = marked_events.withColumns(
        {
            "_view": last("_opening", ignorenulls=True).over(
                cumulative_frame(slice_window)
            ),
            END: _next_view_end(slice_window),
        }
    )
    view_start = coalesce("_view", "_first_view")
    flagged_events = locally_labelled.join(
        _resolve_slice_boundaries(marked_events, gap).hint("merge"),
        [*_KEYS, SLICE],
        "left",
    ).select(
        *events.columns,
        SLICE,
        "copies",
        when(isnull("_reached"), col("_first_begins"))
        .otherwise(col("_begins"))
        .cast("int")
        .alias("_flag"),
        view_start["event_time"].alias(START),
        coalesce(END, "_last_end").alias(END),
        view_start["_opens"].alias("page_was_opened"),
    )
    numbered = keyed_session_ids(
        flagged_events, "_flag", _KEYS, ties=["product"], gathered=True
    )
    return numbered.select(*events.columns, "session_id", START, END, "page_was_opened")


def _resolve_slice_boundaries(marked_events: DataFrame, gap: int) -> DataFrame:
    """Return, per slice, whether its first event starts a view, that view's start marker, and its last view's end."""
    last_view_start = F.max(when(col("_begins"), struct(*_STEP_COLUMNS, "_opening")))
    slice_summaries = marked_events.groupBy(*_KEYS, SLICE).agg(
        *(
            F.max(when(isnull("_reached"), col(name))).alias(name)
            for name in (*_STEP_COLUMNS, "_opens")
        ),
        F.max("event_time").alias("_last_time"),
        F.max(struct(*_STEP_COLUMNS))["product"].alias("_last_page"),
        last_view_start["_opening"].alias("_last_opening"),
        F.min("_closing").alias("_closing"),
    )
    user_window = Window.partitionBy(*_KEYS).orderBy(SLICE)
    previous_view_start = last(
        coalesce("_last_opening", _view_start_marker()), ignorenulls=True
    ).over(preceding_rows_frame(user_window))
    lag_cols = {
        "_reached": lag("_last_time").over(user_window),
        "_page": lag("_last_page").over(user_window),
    }
    return (
        slice_summaries.withColumns(lag_cols)
        .withColumn("_begins", isnull("_reached") | _is_view_start(gap))
        .withColumn(
            "_closing", when(col("_begins"), col("_reached")).otherwise(col("_closing"))
        )
        .select(
            *_KEYS,
            SLICE,
            col("_begins").alias("_first_begins"),
            coalesce(_view_start_marker(), previous_view_start).alias("_first_view"),
            coalesce(
                _next_view_end(user_window),
                F.max("_last_time").over(full_partition_frame(user_window)),
            ).alias("_last_end"),
        )
    )


def _is_view_start(gap: int) -> Column:
    """Return whether an event starts a view, given the previous event's time (``_reached``) and product (``_page``)."""
    idle_seconds = seconds_between("_reached", "event_time")
    return ~(
        col("product").eqNullSafe(col("_page"))
        & ((idle_seconds == 0) | ((idle_seconds <= gap) & ~col("_opens")))
    )


def _view_start_marker() -> Column:
    return when(col("_begins"), struct("event_time", "_opens"))


def _next_view_end(window: WindowSpec) -> Column:
    return expr("lead(_closing) IGNORE NULLS").over(window)
