"""Traffic reports: hourly, daily and weekly session metrics, and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

from footfall.functions.clock import (
    DAY,
    HOUR,
    truncate_to_day,
    epoch_seconds,
    from_epoch_seconds,
    time_bucket,
    truncate_to_week,
)
from footfall.functions.sessions import session_duration, session_weight
from footfall.operators.joins import join_lookup
from footfall.operators.ranks import compute_lower_medians
from footfall.schema import END, START
from footfall.sources.scratch import checkpoint_rows


def hourly_time_spent(sessions: DataFrame) -> DataFrame:
    """Return active ``seconds``, ``sessions`` and distinct ``users`` per category and clock hour."""
    return (
        _split_by_period(sessions, HOUR)
        .groupBy("category", "period_start")
        .agg(
            F.sum(col("until") - col("since")).alias("seconds"),
            F.count("*").alias("sessions"),
            count_distinct("user_id").alias("users"),
        )
        .select(
            "category",
            from_epoch_seconds("period_start").alias("hour_start"),
            "seconds",
            "sessions",
            "users",
        )
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions per category and day, and the first second it is reached.

    Sessions are split at midnight and their deltas summed per second, so each window partition is bounded by the
    seconds in one day.
    """
    start_delta = struct(col("since").alias("second"), lit(1).alias("change"))
    end_delta = struct(col("until").alias("second"), lit(-1).alias("change"))
    deltas = (
        _split_by_period(sessions, DAY)
        .select("category", "period_start", inline(array(start_delta, end_delta)))
        .groupBy("category", "period_start", "second")
        .agg(F.sum("change").alias("change"))
    )
    open_sessions = F.sum("change").over(
        Window.partitionBy("category", "period_start").orderBy("second")
    )
    peak_time = from_epoch_seconds(min_by("second", struct(-col("open"), "second")))
    return (
        deltas.withColumn("open", open_sessions)
        .groupBy("category", "period_start")
        .agg(F.max("open").alias("peak_sessions"), peak_time.alias("peak_time"))
        .select(
            "category",
            truncate_to_day("peak_time").alias("session_day"),
            "peak_sessions",
            "peak_time",
        )
    )


def daily_report(sessions: DataFrame) -> DataFrame:
    """Return session, user and event counts and the event-weighted median per category and session start day."""
    keys = ["session_day", "category"]
    sessions_with_day = sessions.withColumn("session_day", truncate_to_day(START))
    sums = {"sessions": lit(1), "event_count": col("event_count")}
    metrics = compute_lower_medians(
        sessions_with_day, keys, session_weight(), {"median": lit(1)}, sums
    )
    user_counts = sessions_with_day.groupBy(*keys).agg(
        count_distinct("user_id").alias("users")
    )
    return metrics.join(user_counts, keys).select(
        *keys, "sessions", "users", "event_count", "median"
    )


def session_summary_cube(sessions: DataFrame) -> DataFrame:
    """Return a cube of session metrics by category and week. A null in either column marks a subtotal."""
    keys = ["category", "week_start"]
    weekly = checkpoint_rows(
        sessions.withColumns(
            {"week_start": truncate_to_week(START), "seconds": session_duration()}
        ).drop(START, END)
    )
    histogram = weekly.groupBy(*keys, "seconds").agg(
        F.count("*").alias("sessions"),
        count_if(col("event_count") == 1).alias("bounces"),
    )
    # Subtotals replicate only the histogram and the distinct users, not the session rows.
    for key in keys:
        histogram = histogram.withColumn(key, explode(array(key, lit(None))))
    count = col("sessions")
    sums = {
        "sessions": count,
        "total_seconds": count * col("seconds"),
        "bounces": col("bounces"),
    }
    metrics = compute_lower_medians(
        histogram, keys, col("seconds"), {"median_seconds": count}, sums
    )
    user_counts = (
        weekly.select(*keys, "user_id")
        .distinct()
        .cube(*keys)
        .agg(count_distinct("user_id").alias("users"))
    )
    return join_lookup(metrics, user_counts, keys).select(
        *keys,
        "sessions",
        "users",
        "total_seconds",
        "median_seconds",
        (col("bounces") / count).alias("bounce_rate")
    )


def _split_by_period(sessions: DataFrame, period: int) -> DataFrame:
    """Split each session into one row per clock period it overlaps, covering epoch seconds [``since``, ``until``)."""
    period_starts = sequence(
        time_bucket(START, period) * period, epoch_seconds(END), lit(period)
    )
    return sessions.withColumn("period_start", explode(period_starts)).withColumns(
        {
            "since": greatest(epoch_seconds(START), "period_start"),
            "until": least(epoch_seconds(END) + 1, col("period_start") + period),
        }
    )
