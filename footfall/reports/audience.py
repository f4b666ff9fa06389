"""Audience reports: engagement, retention, active users, burst detection and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from footfall.functions.clock import (
    truncate_to_day,
    epoch_seconds,
    seconds_between,
    truncate_to_week,
)
from footfall.functions.frames import preceding_rows_frame
from footfall.functions.sessions import session_duration
from footfall.operators.scans import with_range_window_columns
from footfall.schema import END, START

_SAMPLE_RESOLUTION = 1 << 32


def user_engagement(sessions: DataFrame) -> DataFrame:
    """Return engagement metrics per user. ``active_seconds`` counts time that overlaps across categories only once."""
    preceding_window = preceding_rows_frame(
        Window.partitionBy("user_id").orderBy(START, "category")
    )
    seconds_after_prior_end = seconds_between(F.max(END).over(preceding_window), END)
    category_stats = (
        sessions.withColumn(
            "new_seconds",
            greatest(least(session_duration(), seconds_after_prior_end), lit(0)),
        )
        .groupBy("user_id", "category")
        .agg(
            count("*").alias("sessions"),
            F.min(START).alias("first_seen"),
            F.max(END).alias("last_seen"),
            F.sum(session_duration()).alias("seconds"),
            F.sum("new_seconds").alias("new_seconds"),
        )
    )
    return category_stats.groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        count("*").alias("categories"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("seconds").alias("summed_seconds"),
        F.sum("new_seconds").alias("active_seconds"),
        min_by("category", struct(-col("seconds"), "category")).alias("top_category"),
    )


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Return weekly retention and time spent, with users assigned to cohorts by their first active week."""
    weekly_activity = sessions.groupBy(
        "user_id", truncate_to_week(START).alias("week")
    ).agg(count("*").alias("sessions"), F.sum(session_duration()).alias("seconds"))
    cohorts = (
        weekly_activity.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(
            count("*").alias("users"),
            F.sum("sessions").alias("sessions"),
            F.sum("seconds").alias("total_seconds"),
        )
    )
    cohort_size = first("users").over(
        Window.partitionBy("cohort_week").orderBy("weeks_since")
    )
    return cohorts.withColumn("retention", col("users") / cohort_size)


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact distinct user counts per category over the trailing ``window_days``, for every day with events.

    Each active day counts a user until the window expires or they are active again. A running sum of these entry
    and exit deltas gives all the rolling counts without exploding each user to one row per day of the window.
    """
    day = col("event_day")
    next_active_day = lead(day).over(
        Window.partitionBy("category", "user_id").orderBy(day)
    )
    active_days = events.select(
        "category", "user_id", truncate_to_day("event_time").alias("event_day")
    ).distinct()
    intervals = (
        active_days.withColumn(
            "days_to_next", least(datediff(next_active_day, day), lit(max(window_days)))
        )
        .groupBy("category", day, "days_to_next")
        .agg(count("*").alias("users"))
    )
    # Span 0 represents the entry delta, which is shared by all window sizes.
    span = col("span")
    boundaries = intervals.withColumn("span", explode(lit([0, *window_days])))
    deltas = boundaries.groupBy(
        "category", date_add(day, least(span, "days_to_next")).alias("event_day")
    ).agg(
        *(
            F.sum(when(span == days, col("users")).otherwise(0)).alias(f"at_{days}")
            for days in (0, *window_days)
        )
    )
    running_window = Window.partitionBy("category").orderBy(day)
    counts = {
        f"users_{days}d": F.sum(col("at_0") - col(f"at_{days}")).over(running_window)
        for days in window_days
    }
    return (
        deltas.withColumns(counts)
        .filter(col("at_0") > 0)
        .select("category", day, *counts)
    )


def flag_bursty_users(
    events: DataFrame, seconds: int = 60, threshold: int = 12
) -> DataFrame:
    """Return users with at least ``threshold`` events in any sliding window of ``seconds``, with their peak rate."""

    def build_rate_column(user_window: WindowSpec) -> dict[str, Column]:
        return {
            "rate": F.sum("events").over(
                user_window.orderBy(epoch_seconds("event_time")).rangeBetween(
                    1 - seconds, 0
                )
            )
        }

    per_second = events.groupBy("user_id", "event_time").agg(count("*").alias("events"))
    return (
        with_range_window_columns(
            per_second, build_rate_column, ["user_id"], "event_time", before=seconds - 1
        )
        .groupBy("user_id")
        .agg(
            F.max("rate").alias("peak_events"),
            min_by("event_time", struct(-col("rate"), "event_time")).alias("peak_time"),
            F.sum(when(col("rate") >= threshold, col("events"))).alias("burst_events"),
            F.sum("events").alias("event_count"),
        )
        .filter(col("peak_events") >= threshold)
    )


def sample_users(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for a ``fraction`` of users, sampled deterministically by hashing the user ID and seed."""
    hash_bucket = pmod(xxhash64(lit(seed), "user_id"), lit(_SAMPLE_RESOLUTION))
    return df.filter(hash_bucket < fraction * _SAMPLE_RESOLUTION)
