"""Compute session anomaly scores relative to other sessions in the same category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from footfall.functions.clock import seconds_between
from footfall.functions.sessions import session_duration
from footfall.operators.gaps import aggregate_session_details
from footfall.operators.joins import join_lookup
from footfall.schema import DEFAULT_GAP, END, SESSION_COLUMNS, SESSION_KEYS, START
from footfall.sources.scratch import checkpoint_rows

# Minimum standard deviation per category, so tiny differences between near-identical sessions are not outliers.
MIN_SPREAD = 0.1

_SESSION_FEATURES = ("length", "pace", "mix")


def score_session_anomalies(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Return each session with three per-category z-scores, their combined ``score`` and the main ``reason``.

    ``length_z`` scores the log duration. ``pace_z`` scores the log mean pause, and is 0 for single-event sessions.
    ``mix_z`` scores the square root of the G-statistic comparing the session's event types with the category's.
    It is clipped at 0, since a typical event type distribution is not an anomaly.
    """
    sessions = checkpoint_rows(_extract_session_features(events, gap))
    category_stats = sessions.groupBy("category").agg(
        *(avg(feature).alias(f"{feature}_mean") for feature in _SESSION_FEATURES),
        *(
            greatest(stddev_pop(feature), lit(MIN_SPREAD)).alias(f"{feature}_spread")
            for feature in _SESSION_FEATURES
        ),
    )

    def z_score(feature: str) -> Column:
        return zeroifnull(
            (col(feature) - col(f"{feature}_mean")) / col(f"{feature}_spread")
        )

    length_z = z_score("length")
    pace_z = z_score("pace")
    mix_z = greatest(z_score("mix"), lit(0.0))
    reason = (
        when(greatest(F.abs(length_z), F.abs(pace_z), mix_z) < 2, "typical")
        .when(mix_z >= greatest(F.abs(length_z), F.abs(pace_z)), "odd_mix")
        .when(
            F.abs(pace_z) >= F.abs(length_z), when(pace_z < 0, "fast").otherwise("slow")
        )
        .otherwise(when(length_z < 0, "short").otherwise("long"))
    )
    return join_lookup(sessions, category_stats, ["category"]).select(
        *SESSION_COLUMNS,
        length_z.alias("length_z"),
        pace_z.alias("pace_z"),
        mix_z.alias("mix_z"),
        sqrt(length_z**2 + pace_z**2 + mix_z**2).alias("score"),
        reason.alias("reason"),
    )


def _extract_session_features(events: DataFrame, gap: int) -> DataFrame:
    count_columns = [
        col("session_rows").alias("event_count"),
        col("event_count").alias("observed"),
    ]
    details = aggregate_session_details(events, "event_type", gap=gap)
    session_counts = checkpoint_rows(
        details.select(*SESSION_KEYS, START, END, "event_type", *count_columns)
    )
    type_counts = session_counts.groupBy("category", "event_type").agg(
        F.sum("observed").alias("of_type")
    )
    baseline = type_counts.join(
        type_counts.groupBy("category").agg(F.sum("of_type").alias("of_any_type")),
        "category",
    )
    expected = col("of_type") / col("of_any_type") * col("event_count")
    g_statistic = 2 * F.sum(col("observed") * log(col("observed") / expected))
    mean_pause = try_divide(seconds_between(START, END), col("event_count") - 1)
    return (
        join_lookup(session_counts, baseline, ["category", "event_type"])
        .groupBy(*SESSION_COLUMNS)
        .agg(sqrt(greatest(g_statistic, lit(0.0))).alias("mix"))
        .withColumns({"length": log(session_duration()), "pace": log1p(mean_pause)})
    )
