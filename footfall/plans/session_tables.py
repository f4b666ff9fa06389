"""Queries on session tables that store their events as nested arrays."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import session_tables as tables
from footfall.plans.inputs import category_events
from footfall.plans.sql_parts import BOUNDS, BUFFERS, EVENT, LABELLED, usable_rows_sql
from footfall.reports.quality import audit_sessions
from footfall.sources.events import usable_events
from footfall.sources.tables import read_table

OPAQUE_ID = """md5(to_json(
    {'user_id': user_id, 'category': category, 'start': epoch(session_start_time)::BIGINT})::VARCHAR)"""

_MEMBERS = """list({'event_time': event_time, 'product': product, 'event_type': event_type}
                   ORDER BY event_time NULLS FIRST, product NULLS FIRST, event_type NULLS FIRST)"""


def _merge_parts_sql(parts: str) -> str:
    """Build SQL that merges partial sessions within the inactivity gap. A row with no session ID is a new event."""
    return f"""(
        WITH flagged AS (
            SELECT *, CASE WHEN session_start_time <= INTERVAL 300 SECOND + max(session_end_time) OVER (
                PARTITION BY user_id, category ORDER BY session_start_time
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
            FROM {parts}),
        numbered AS (
            SELECT *, sum(opens) OVER (PARTITION BY user_id, category ORDER BY session_start_time) AS n FROM flagged),
        members AS (
            SELECT user_id, category, n, {_MEMBERS} AS members
            FROM (SELECT user_id, category, n, date_trunc('second', e.event_time) AS event_time, e.product, e.event_type
                  FROM (SELECT *, unnest(events) AS e FROM numbered))
            GROUP BY ALL),
        outlines AS (
            SELECT user_id, category, n, min(session_start_time) AS first_time, max(session_end_time) AS last_time,
                   first(session_id ORDER BY {BOUNDS}, session_id) FILTER (session_id IS NOT NULL) AS first_id,
                   count(session_id) AS buffer_count, count(*) - count(session_id) AS added_events
            FROM numbered GROUP BY ALL)
        SELECT *, first_time AS session_start_time, last_time AS session_end_time, coalesce(members, []) AS events
        FROM outlines LEFT JOIN members USING (user_id, category, n))"""


def _read_session_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.usable_sessions(read_table(spark, data_dir, "session_buffers"))


def _read_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_events(read_table(spark, data_dir, "late_events"))


COLLECT_SESSIONS_SQL = f"""
SELECT user_id, category, {OPAQUE_ID} AS session_id, {BOUNDS}, count(*) AS event_count, {_MEMBERS} AS events
FROM {LABELLED} GROUP BY ALL"""


def collect_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per gap session with a hashed ID, the session bounds and an array of its events."""
    return tables.collect_sessions(category_events(spark, data_dir))


COLLECT_SESSION_PAGES_SQL = f"""
SELECT user_id, category, {OPAQUE_ID} AS session_id, {BOUNDS}, page, part, count(*) AS event_count, {_MEMBERS} AS events
FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_id, category, n, page
                                  ORDER BY event_time, product NULLS FIRST, event_type NULLS FIRST) - 1) // 1000 AS part
    FROM (SELECT *, date_diff('second', session_start_time, event_time) // 900 AS page FROM {LABELLED}))
GROUP BY ALL"""


def collect_session_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each session's events into 15-minute pages, with at most 1,000 events per row to limit row size."""
    return tables.collect_session_pages(category_events(spark, data_dir))


MERGE_SESSIONS_SQL = f"""
SELECT user_id, category, first_id AS session_id, {BOUNDS}, buffer_count, events FROM {_merge_parts_sql(BUFFERS)}"""


def merge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collectors' partial sessions that overlap or are within the inactivity gap of each other."""
    return tables.merge_sessions(_read_session_buffers(spark, data_dir))


_BUFFERS_AND_EVENTS = f"""(
    SELECT * FROM {BUFFERS}
    UNION ALL BY NAME
    SELECT user_id, category, event_time AS session_start_time, event_time AS session_end_time,
           [struct_pack({EVENT})] AS events
    FROM {usable_rows_sql("late_events")})"""
EXTEND_SESSIONS_SQL = f"""
SELECT user_id, category, {BOUNDS}, first_id AS stored_session_id, buffer_count, added_events, events
FROM {_merge_parts_sql(_BUFFERS_AND_EVENTS)}"""


def extend_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add late events to the stored sessions. Each event can extend a session, merge several or start a new one."""
    return tables.extend_sessions(
        _read_session_buffers(spark, data_dir), _read_late_events(spark, data_dir)
    )


MATCH_SESSIONS_SQL = f"""
SELECT e.* EXCLUDE (place), session_id, {BOUNDS}
FROM (SELECT *, row_number() OVER () AS place FROM {usable_rows_sql("late_events")}) e
LEFT JOIN {BUFFERS} b ON b.user_id = e.user_id AND b.category = e.category
    AND event_time BETWEEN session_start_time - INTERVAL 300 SECOND AND session_end_time + INTERVAL 300 SECOND
QUALIFY row_number() OVER (PARTITION BY place ORDER BY {BOUNDS}, session_id) = 1"""


def match_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each late event with its matching stored session, if any."""
    return tables.match_sessions(
        _read_late_events(spark, data_dir), _read_session_buffers(spark, data_dir)
    )


EXPLODE_SESSIONS_SQL = f"""
SELECT e.*, session_id, {BOUNDS} FROM (SELECT *, unnest(events) AS e FROM (SELECT DISTINCT * FROM session_buffers))"""


def explode_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored sessions into one labelled row per event, without correcting invalid values."""
    return tables.explode_sessions(read_table(spark, data_dir, "session_buffers"))


AUDIT_SESSION_BUFFERS_SQL = f"""
WITH stored AS (SELECT DISTINCT * FROM session_buffers),
entries AS (
    SELECT session_id, date_trunc('second', e.event_time) AS time,
           (e.user_id IS DISTINCT FROM user_id) OR (e.category IS DISTINCT FROM category) AS is_foreign
    FROM (SELECT *, unnest(events) AS e FROM stored)),
content AS (
    SELECT session_id, min(time) AS first_time, max(time) AS last_time, max(pause) AS longest_pause,
           bool_or(is_foreign) AS has_foreign
    FROM (SELECT *, date_diff('second', lag(time) OVER (PARTITION BY session_id ORDER BY time), time) AS pause
          FROM entries)
    GROUP BY ALL),
crowded AS (
    SELECT a.session_id FROM {BUFFERS} a JOIN {BUFFERS} b USING (user_id, category)
    WHERE a.session_id <> b.session_id AND a.session_start_time <= b.session_end_time + INTERVAL 300 SECOND
      AND b.session_start_time <= a.session_end_time + INTERVAL 300 SECOND)
SELECT * FROM (
    SELECT session_id, first_time IS NULL AS no_events,
           coalesce(first_time <> date_trunc('second', session_start_time)
                    OR last_time <> date_trunc('second', session_end_time), false) AS wrong_bounds,
           coalesce(longest_pause > 300, false) AS inner_gap, coalesce(has_foreign, false) AS foreign_event,
           session_id IN (SELECT session_id FROM crowded) AS unmerged
    FROM stored LEFT JOIN content USING (session_id))
WHERE no_events OR wrong_bounds OR inner_gap OR foreign_event OR unmerged"""


def audit_session_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sessions that fail data quality checks on their bounds, events or inactivity gaps."""
    return audit_sessions(read_table(spark, data_dir, "session_buffers"))
