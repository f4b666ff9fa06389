"""Data quality checks for the event feed and stored sessions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    bool_or,
    col,
    count,
    count_if,
    exists,
    greatest,
    isnull,
    lit,
    sort_array,
    transform,
    zeroifnull,
)

from footfall.functions.arrays import map_adjacent_pairs
from footfall.functions.clock import (
    truncate_to_day,
    add_seconds,
    seconds_between,
    whole_seconds,
)
from footfall.operators.joins import union_by_name
from footfall.operators.scans import with_running_aggregate, time_slice
from footfall.operators.session_tables import usable_sessions
from footfall.operators.spans import label_spans
from footfall.schema import DEFAULT_GAP, END, EVENT_COLUMNS, SESSION_KEYS, START


def distinct_events(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, adding each event's ``first_received_at`` time and number of ``copies``."""
    return feed.groupBy(*EVENT_COLUMNS).agg(
        F.min("received_at").alias("first_received_at"), count("*").alias("copies")
    )


def fault_counts(allowed_lateness: int = DEFAULT_GAP) -> list[Column]:
    """Return aggregate expressions that count total rows and rows failing each row-level quality check."""
    event_time = col("event_time")
    received_at = col("received_at")
    return [
        count("*").alias("row_count"),
        count_if(isnull("user_id") | isnull("category") | isnull(event_time)).alias(
            "unusable_rows"
        ),
        count_if(isnull("product")).alias("null_product_rows"),
        count_if(received_at > add_seconds(event_time, allowed_lateness)).alias(
            "late_rows"
        ),
        count_if(received_at < event_time).alias("early_rows"),
    ]


def event_quality_by_day(
    feed: DataFrame, allowed_lateness: int = DEFAULT_GAP
) -> DataFrame:
    """Count invalid, null-product, duplicate, late, early and out-of-order rows per arrival day."""
    event_time = col("event_time")
    received_at = col("received_at")
    day = truncate_to_day(received_at).alias("received_day")
    row_level_counts = feed.groupBy(day).agg(*fault_counts(allowed_lateness))
    first_arrivals = distinct_events(feed).select(
        truncate_to_day("first_received_at").alias("received_day"), lit(1).alias("new")
    )

    # Rows with the same arrival time are sorted by event time, so they are never out of order relative to each other.
    valid_events = feed.dropna(subset=[*SESSION_KEYS, "event_time"])
    arrivals = valid_events.groupBy(*SESSION_KEYS, received_at, event_time).agg(
        count("*").alias("rows")
    )
    with_latest = with_running_aggregate(
        arrivals,
        "latest",
        "max",
        "event_time",
        SESSION_KEYS,
        [received_at, event_time],
        time_slice(received_at),
    )
    out_of_order = with_latest.filter(col("latest") > event_time).select(
        day, col("rows").alias("out_of_order_rows")
    )

    def sum_or_zero(col_name: str) -> Column:
        return zeroifnull(F.sum(col_name)).alias(col_name)

    return (
        union_by_name(row_level_counts, first_arrivals, out_of_order)
        .groupBy("received_day")
        .agg(
            *map(sum_or_zero, ["row_count", "unusable_rows", "null_product_rows"]),
            (sum_or_zero("row_count") - sum_or_zero("new")).alias("repeated_rows"),
            *map(sum_or_zero, ["late_rows", "early_rows", "out_of_order_rows"]),
        )
    )


def audit_sessions(sessions: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Return stored sessions that fail validation, with one row per session ID and one flag per check.

    ``no_events``: no event has a timestamp. ``wrong_bounds``: the bounds do not match the first and last event times.
    ``inner_gap``: consecutive events are more than ``gap`` apart. ``foreign_event``: an event has a different user or
    category. ``unmerged``: another session for the same user and category is within ``gap``.
    """

    def has_key_mismatch(event: Column) -> Column:
        return reduce(or_, (~event[key].eqNullSafe(col(key)) for key in SESSION_KEYS))

    event_times = sort_array(
        transform(array_compact("events.event_time"), whole_seconds)
    )
    checks = {
        "no_events": array_min("times").isNull(),
        "wrong_bounds": (array_min("times") != whole_seconds(START))
        | (array_max("times") != whole_seconds(END)),
        "inner_gap": array_max(map_adjacent_pairs("times", seconds_between)) > gap,
        "foreign_event": exists("events", has_key_mismatch),
    }
    row_flags = (
        sessions.withColumn("times", event_times)
        .withColumns(checks)
        .select("session_id", *checks)
    )

    spans = (
        usable_sessions(sessions)
        .select(*SESSION_KEYS, "session_id", START, END)
        .distinct()
    )
    labelled_spans = label_spans(
        spans.withColumnsRenamed({START: "since", END: "until"}),
        SESSION_KEYS,
        gap,
        "since",
        "until",
    )
    unmerged = labelled_spans.select(
        "session_id", (col("session_rows") > 1).alias("unmerged")
    )

    flag_cols = [*checks, "unmerged"]
    session_flags = (
        union_by_name(row_flags, unmerged)
        .groupBy("session_id")
        .agg(*(bool_or(flag).alias(flag) for flag in flag_cols))
    )
    return session_flags.filter(greatest(*flag_cols)).fillna(False, flag_cols)
