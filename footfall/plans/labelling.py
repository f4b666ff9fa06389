"""Queries that label each event with its session."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.sessions import session_duration
from footfall.operators import boundaries, bounds, gaps, numbering, runs
from footfall.operators.copies import detect_skewed_slices
from footfall.operators.page_views import page_views
from footfall.plans.inputs import category_events, tracked_events, user_events
from footfall.plans.sql_parts import (
    BOUNDS,
    DURATION,
    EVENT,
    GLOBALLY_LABELLED,
    LABELLED,
    RUN_LABELLED,
    WITHIN_GAP,
    session_bounds_sql,
    usable_rows_sql,
)
from footfall.schema import DEFAULT_GAP, EVENT_COLUMNS
from footfall.sources.csv_exports import export_csv
from footfall.sources.scratch import scratch_folder

GAP_SESSIONS_SQL = f"SELECT {EVENT}, concat_ws('_', user_id, category, n) AS session_id, {BOUNDS} FROM {LABELLED}"


def gap_sessions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    gap: int = DEFAULT_GAP,
    single_file: bool = False,
) -> DataFrame:
    """Sessionize events by inactivity gap per user and category, and export them to CSV with session ID and bounds."""
    labelled_events = gaps.gap_sessions(
        category_events(spark, data_dir).select(*EVENT_COLUMNS), gap=gap
    )
    return export_csv(
        labelled_events, folder or scratch_folder(spark, "gap_sessions"), single_file
    )


GAP_SESSIONS_GLOBAL_IDS_SQL = f"SELECT * FROM {GLOBALLY_LABELLED}"


def gap_sessions_global_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    gap: int = DEFAULT_GAP,
    single_file: bool = False,
) -> DataFrame:
    """Export events to CSV with globally sequential session IDs, assigned in user and time order."""
    labelled_events = numbering.global_session_ids(
        category_events(spark, data_dir).select(*EVENT_COLUMNS), gap=gap
    )
    return export_csv(
        labelled_events,
        folder or scratch_folder(spark, "gap_sessions_global_ids"),
        single_file,
    )


PRODUCT_SESSIONS_SQL = f"SELECT {EVENT}, concat_ws('_', user_id, n) AS session_id, {BOUNDS} FROM {RUN_LABELLED}"


def product_sessions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export events to CSV with the ID and bounds of their product session (consecutive events on one product)."""
    events = user_events(spark, data_dir).select(*EVENT_COLUMNS)
    labelled_events = runs.product_sessions(
        events, crowded=detect_skewed_slices(events)
    )
    return export_csv(
        labelled_events,
        folder or scratch_folder(spark, "product_sessions"),
        single_file,
    )


_PAGE_VIEWS = f"""(
    WITH events AS {usable_rows_sql(required="user_id")},
    steps AS (
        SELECT user_id, event_time, product, count(*) FILTER (event_type = 'open_page') > 0 AS opens
        FROM events GROUP BY ALL),
    flagged AS (
        SELECT *, CASE WHEN (product IS NOT DISTINCT FROM lag(product) OVER w) AND {WITHIN_GAP} AND NOT opens
                       THEN 0 ELSE 1 END AS starts
        FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY event_time, product NULLS FIRST)),
    numbered AS (
        SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, product NULLS FIRST) AS n FROM flagged)
    SELECT e.*, e.user_id || '_' || n AS session_id, bool_or(opens) OVER (PARTITION BY e.user_id, n) AS page_was_opened
    FROM events e JOIN numbered s
      ON s.user_id = e.user_id AND s.event_time = e.event_time AND (s.product IS NOT DISTINCT FROM e.product))"""
PAGE_VIEW_SESSIONS_SQL = f"""
SELECT {EVENT}, session_id, {BOUNDS}, page_was_opened FROM {session_bounds_sql(_PAGE_VIEWS, "user_id, session_id")}"""


def page_view_sessions(
    spark: SparkSession, data_dir: str, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Label events with their page view's ID and bounds. A reload, product change or inactivity ends a page view."""
    return page_views(user_events(spark, data_dir).select(*EVENT_COLUMNS), gap)


SESSION_BOUNDARIES_SQL = f"""
WITH ordered AS (
    SELECT *, row_number() OVER (
        ORDER BY event_time, product NULLS FIRST, category NULLS FIRST, event_type NULLS FIRST) AS place
    FROM {usable_rows_sql(required="user_id")})
SELECT {EVENT},
       CASE WHEN category IS NOT NULL THEN date_diff(
           'second', lag(event_time) OVER (PARTITION BY user_id, category ORDER BY place), event_time)
       END AS pause_seconds,
       CASE WHEN pause_seconds <= 300 THEN 0 WHEN category IS NOT NULL THEN 1 END AS starts_gap_session,
       CASE WHEN product = lag(product) OVER (PARTITION BY user_id ORDER BY place) THEN 0 ELSE 1
       END AS starts_product_session
FROM ordered"""


def session_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with the time since the previous event and flags for gap session and product session starts."""
    return boundaries.session_boundaries(
        user_events(spark, data_dir).select(*EVENT_COLUMNS)
    )


_TAGGED = session_bounds_sql(
    usable_rows_sql("tagged_events", "user_id, category, session_id"),
    "user_id, category, session_id",
)
ATTACH_SESSION_BOUNDS_SQL = f"SELECT {EVENT}, session_id, {BOUNDS}, {DURATION} AS session_duration FROM {_TAGGED}"


def attach_session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the session start, end and duration to events that have a tracker-assigned session ID."""
    labelled_events = bounds.attach_bounds(
        tracked_events(spark, data_dir).select(*EVENT_COLUMNS, "session_id")
    )
    return labelled_events.withColumn("session_duration", session_duration())


SESSION_BOUNDS_SQL = f"""
SELECT user_id, category, session_id, {BOUNDS}, session_duration, count(*) AS event_count
FROM ({ATTACH_SESSION_BOUNDS_SQL}) GROUP BY ALL"""


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, duration and event count of each tracker session."""
    return bounds.session_bounds(tracked_events(spark, data_dir))
