"""Alternative sessionization rules and comparisons between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lag,
    lead,
    lit,
    try_divide,
    when,
)

from footfall.functions.clock import seconds_between
from footfall.functions.frames import cumulative_frame
from footfall.functions.sessions import session_duration
from footfall.operators.gaps import (
    gap_session_table,
    aggregate_session_groups,
    aggregate_session_details,
)
from footfall.operators.ranks import compute_lower_medians
from footfall.operators.spans import CELL, event_spans, aggregate_spans_by_cell
from footfall.schema import DEFAULT_GAP, END, SESSION_COLUMNS, SESSION_KEYS, START
from footfall.sources.events import usable_events

TRIAL_GAPS = (30, 60, 300, 900, 1800, 18000, 86400)


def with_category_setting(
    df: DataFrame, settings: DataFrame, setting_name: str, default: int
) -> DataFrame:
    """Add a per-category setting as a column, falling back to ``default`` when it is missing or not positive."""
    overrides = settings.filter(col(setting_name) > 0).select("category", setting_name)
    return df.join(overrides, "category", "left").withColumn(
        setting_name, coalesce(setting_name, lit(default))
    )


def sessions_by_category_gap(
    events: DataFrame, settings: DataFrame, default_gap: int = DEFAULT_GAP
) -> DataFrame:
    """Sessionize events using each category's ``gap_seconds`` as the inactivity gap."""
    with_gap = with_category_setting(events, settings, "gap_seconds", default_gap)
    sessions = gap_session_table(
        with_gap, [*SESSION_KEYS, "gap_seconds"], col("gap_seconds")
    )
    return sessions.select(*SESSION_COLUMNS, "gap_seconds")


def sessions_with_repaired_categories(
    raw_events: DataFrame, catalog: DataFrame, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Fill in or correct categories from the catalog, then sessionize and count ``repaired_events`` per session.

    Expects unfiltered events, because repairing the category can make an invalid event valid.
    """
    catalog_categories = catalog.select(
        "product", col("category").alias("listed_category")
    )
    category = coalesce("listed_category", "category")
    repaired = raw_events.join(catalog_categories, "product", "left").withColumns(
        {
            "category": category,
            "repaired_events": (~category.eqNullSafe(col("category"))).cast("int"),
        }
    )
    return gap_session_table(
        usable_events(repaired), gap=gap, folds={"repaired_events": F.sum}
    )


def site_visits(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Return site-wide sessions numbered per user, with category and product counts and time since the previous one."""
    visits = (
        aggregate_session_groups(
            events, ["category", "product"], keys=["user_id"], gap=gap
        )
        .groupBy("user_id", col("session_number").alias("visit_number"), START, END)
        .agg(
            F.sum("event_count").alias("event_count"),
            count_distinct("category").alias("categories"),
            count_distinct("product").alias("products"),
        )
    )
    previous_end = lag(END).over(Window.partitionBy("user_id").orderBy("visit_number"))
    with_idle_time = visits.withColumn(
        "seconds_since_previous", seconds_between(previous_end, START)
    )
    return with_idle_time.withColumnsRenamed(
        {START: "visit_start_time", END: "visit_end_time"}
    )


def gap_sensitivity(events: DataFrame, gaps: Sequence[int] = TRIAL_GAPS) -> DataFrame:
    """Return session counts and durations per category for each inactivity gap in ``gaps``.

    A cell (time bucket) sized to the smallest gap belongs to a single session for every gap. Events are therefore
    aggregated once, and one pass over the cells finds the session starts and ends for all gaps.
    """
    gaps = sorted(set(gaps))
    key_window = Window.partitionBy(*SESSION_KEYS).orderBy(CELL)
    cells = aggregate_spans_by_cell(
        event_spans(events), SESSION_KEYS, gaps[0], {"event_count": F.sum}
    ).withColumns(
        {
            "pause_before": seconds_between(lag(END).over(key_window), START),
            "pause_after": seconds_between(END, lead(START).over(key_window)),
        }
    )

    def is_session_boundary(idle_col: str, gap: Column | int) -> Column:
        return isnull(idle_col) | (col(idle_col) > gap)

    session_starts = [
        F.max(when(is_session_boundary("pause_before", gap), col(START))).over(
            cumulative_frame(key_window)
        )
        for gap in gaps
    ]
    sessions = (
        cells.withColumn("openings", arrays_zip(lit(gaps), array(*session_starts)))
        .select(
            "category",
            END,
            "event_count",
            "pause_after",
            inline("openings").alias("gap_seconds", START),
        )
        .filter(is_session_boundary("pause_after", col("gap_seconds")))
    )
    sum_exprs = {
        "sessions": lit(1),
        "single_event_sessions": (
            (col(START) == col(END)) & (col("event_count") == 1)
        ).cast("int"),
        "total_seconds": session_duration(),
    }
    keys = ["category", "gap_seconds"]
    summary = compute_lower_medians(
        sessions, keys, session_duration(), {"median_seconds": lit(1)}, sum_exprs
    )
    return summary.select(*keys, *sum_exprs, "median_seconds")


def compare_tracker_sessions(
    tracker_events: DataFrame, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Measure agreement between the tracker-assigned ``session_id`` and gap-based sessions, per category.

    Pairwise precision and recall are computed from overlap sizes, without materializing event pairs.
    """

    def count_pairs(row_count: Column, group_size: Column) -> Column:
        return row_count.cast("double") * (group_size - 1) / 2

    overlap_size = col("event_count")
    gap_session_size = col("session_rows")
    tracker_session_size = col("tracker_rows")
    overlaps = aggregate_session_details(tracker_events, "session_id", gap=gap)
    tracker_sessions = overlaps.groupBy(*SESSION_KEYS, "session_id").agg(
        F.sum(overlap_size).alias("tracker_rows"),
        F.max("session_number").alias("session_number"),
        ((count("*") == 1) & bool_and(overlap_size == gap_session_size)).alias(
            "is_identical"
        ),
        F.sum(count_pairs(overlap_size, overlap_size)).alias("common_pairs"),
        F.sum(count_pairs(overlap_size, gap_session_size)).alias("gap_pairs"),
    )
    user_stats = tracker_sessions.groupBy(*SESSION_KEYS).agg(
        F.max("session_number").alias("gap_sessions"),
        count("*").alias("tracker_sessions"),
        count_if("is_identical").alias("identical_sessions"),
        F.sum("common_pairs").alias("common_pairs"),
        F.sum("gap_pairs").alias("gap_pairs"),
        F.sum(count_pairs(tracker_session_size, tracker_session_size)).alias(
            "tracker_pairs"
        ),
    )
    return user_stats.groupBy("category").agg(
        *(
            F.sum(name).alias(name)
            for name in ("gap_sessions", "tracker_sessions", "identical_sessions")
        ),
        try_divide(F.sum("common_pairs"), F.sum("tracker_pairs")).alias(
            "pair_precision"
        ),
        try_divide(F.sum("common_pairs"), F.sum("gap_pairs")).alias("pair_recall"),
    )
