"""Time-spent reports per category: median session duration, user buckets and top products.

The reports take a session table, that is, rows with session bounds and an ``event_count``. Use
:func:`footfall.operators.bounds.session_bounds` to build one from labelled events. By default a session's duration is
weighted by its event count; ``weighting="session"`` counts it once.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, percentile_approx, zeroifnull

from footfall.functions.sessions import Weighting, session_duration, session_weight
from footfall.operators.joins import union_by_name
from footfall.operators.ranks import compute_lower_medians, top_n_by_dense_rank
from footfall.operators.spans import (
    CELL,
    cell_labels,
    cell_of,
    event_spans,
    span_aggregates,
    join_labels,
    sessions_from_labels,
)
from footfall.schema import DEFAULT_GAP, DEFAULT_TOP_N, END, SESSION_KEYS, START
from footfall.sources.scratch import checkpoint_rows

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 20_000


class Buckets(NamedTuple):
    """Three duration buckets, in seconds: below ``low``, [``low``, ``high``), and ``high`` or above."""

    low: int
    high: int
    names: tuple[str, str, str]

    def tests(self, seconds: Column) -> dict[str, Column]:
        """Map each bucket name to a predicate that checks whether ``seconds`` falls in that bucket."""
        predicates = [
            seconds < self.low,
            (seconds >= self.low) & (seconds < self.high),
            seconds >= self.high,
        ]
        return dict(zip(self.names, predicates))


# Bucket boundaries and column names for the standard report. The last bucket starts at 90 seconds, despite its name.
STANDARD_BUCKETS = Buckets(60, 90, ("less_1_min", "from_1_to_1_5_min", "more_5_min"))
ELAPSED_BUCKETS = Buckets(60, 301, ("under_1_min", "from_1_to_5_min", "over_5_min"))


def time_spent(
    sessions: DataFrame, by: Sequence[str], weighting: Weighting = "event"
) -> DataFrame:
    """Return the total weighted seconds per group as ``session_duration``."""
    return sessions.groupBy(*by).agg(
        F.sum(session_weight(weighting)).alias("session_duration")
    )


def median_session_duration(
    sessions: DataFrame, weighting: Weighting = "event", exact: bool = True
) -> DataFrame:
    """Return the ``median`` weighted session duration per category, using the lower middle value for even counts."""
    if exact:
        return compute_lower_medians(
            sessions, ["category"], session_weight(weighting), {"median": lit(1)}
        )
    median = percentile_approx(session_weight(weighting), 0.5, MEDIAN_ACCURACY)
    return sessions.groupBy("category").agg(median.alias("median"))


def user_time_buckets(
    sessions: DataFrame,
    buckets: Buckets = STANDARD_BUCKETS,
    weighting: Weighting = "event",
) -> DataFrame:
    """Count each category's users per bucket of total time spent."""
    predicates = buckets.tests(col("session_duration"))
    totals = time_spent(sessions, ["category", "user_id"], weighting)
    return totals.groupBy("category").agg(
        *(count_if(pred).alias(name) for name, pred in predicates.items())
    )


def top_products(
    sessions: DataFrame, n: int = DEFAULT_TOP_N, weighting: Weighting = "event"
) -> DataFrame:
    """Return the products with the ``n`` highest time totals in each category, including ties.

    Expects product sessions that are split by category.
    """
    return top_products_from_totals(
        time_spent(sessions, ["product", "category"], weighting), n
    )


def top_products_from_totals(totals: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Build the :func:`top_products` report from precomputed totals per product and category."""
    top_ranked = top_n_by_dense_rank(
        totals, ["category"], "session_duration", n, "time_rank"
    )
    return top_ranked.select("product", "category", "session_duration")


def time_spent_by_level(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Return each category's time spent per session, user and product under both weightings, tagged by ``level``.

    Events are scanned once and pre-aggregated into one span per cell and product. All three levels use these spans.
    """
    by_product = event_spans(events).groupBy(
        *SESSION_KEYS, cell_of(START, gap), "product"
    )
    spans = checkpoint_rows(by_product.agg(*span_aggregates({"event_count": F.sum})))
    labels = cell_labels(spans.drop(CELL), SESSION_KEYS, gap, col("event_count"))
    sessions = sessions_from_labels(labels, SESSION_KEYS)
    session_products = (
        join_labels(spans.drop(START, END), labels, SESSION_KEYS)
        .groupBy(*SESSION_KEYS, START, END, "session_rows", "product")
        .agg(F.sum("event_count").alias("event_count"))
    )

    def aggregate_level(level: str, df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(lit(level).alias("level"), "category", *by).agg(
            F.sum(session_weight("event")).alias("event_weighted_seconds"),
            F.sum(session_weight("session")).alias("session_seconds"),
        )

    return union_by_name(
        aggregate_level("session", sessions, "user_id", START),
        aggregate_level("user", sessions, "user_id"),
        aggregate_level("product", session_products, "product"),
    ).select(
        "level",
        "category",
        "user_id",
        START,
        "product",
        "event_weighted_seconds",
        "session_seconds",
    )


def elapsed_time_report(
    sessions: DataFrame, buckets: Buckets = ELAPSED_BUCKETS
) -> DataFrame:
    """Return the session count, median duration and user buckets per category, using unweighted elapsed time."""
    weight = lit(1)
    duration_stats = compute_lower_medians(
        sessions,
        ["category"],
        session_duration(),
        {"median_seconds": weight},
        {"sessions": weight},
    )
    user_counts = user_time_buckets(sessions, buckets, "session")
    return duration_stats.join(user_counts, "category").select(
        "category", "sessions", "median_seconds", *buckets.names
    )


def robot_share_report(sessions: DataFrame, robot_flags: DataFrame) -> DataFrame:
    """Return each category's share of time from users flagged ``is_robot``, and the median with and without them."""
    robots = robot_flags.filter("is_robot").select("user_id", lit(1).alias("robot"))
    flagged_sessions = sessions.join(robots, "user_id", "left")
    is_robot = zeroifnull("robot")
    seconds = session_weight()
    summary = compute_lower_medians(
        flagged_sessions,
        ["category"],
        seconds,
        medians={"median": lit(1), "median_without_robots": 1 - is_robot},
        sums={
            "sessions": lit(1),
            "robot_sessions": is_robot,
            "seconds": seconds,
            "robot_seconds": seconds * is_robot,
        },
    )
    share = (col("robot_seconds") / col("seconds")).alias("robot_time_share")
    return summary.select(
        "category",
        "sessions",
        "robot_sessions",
        share,
        "median",
        "median_without_robots",
    )
