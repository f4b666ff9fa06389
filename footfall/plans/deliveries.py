"""Queries that incrementally load or delete rows in stored tables. Rerunning on the same folder resumes the job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.deliveries import RestatedReport, SessionUpserts, WeeklySessions
from footfall.jobs.retention import ErasableHistory, ExpiringHistory
from footfall.plans.sql_parts import (
    BOUNDS,
    LABELLED,
    SESSIONS,
    gap_labels_sql,
    session_table_sql,
    usable_rows_sql,
)
from footfall.schema import DEFAULT_GAP
from footfall.sources.scratch import scratch_folder
from footfall.sources.tables import read_table

EXPIRY_CUTOFF = date(2025, 3, 24)

INCREMENTAL_SESSION_TABLE_SQL = f"""
SELECT user_id, category, {BOUNDS}, count(*) AS event_count, date_trunc('week', max(received_at))::DATE AS last_delivery
FROM {LABELLED} GROUP BY ALL"""


def incremental_session_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge shop events into a stored session table in batches by arrival week, and return the table."""
    table = WeeklySessions(spark, folder or scratch_folder(spark, "weekly_sessions"))
    table.catch_up(read_table(spark, data_dir, "shop_events"))
    return table.sessions()


_OLD_AND_LATE = gap_labels_sql(
    f"""(
    SELECT user_id, category, event_time, n AS old_session FROM {LABELLED}
    UNION ALL
    SELECT user_id, category, event_time, NULL FROM {usable_rows_sql("late_events")})"""
)
UPSERT_LATE_SESSIONS_SQL = f"""
SELECT *, CASE replaced_sessions WHEN 0 THEN 'new' WHEN 1 THEN 'grown' ELSE 'fused' END AS change
FROM (
    SELECT user_id, category, {BOUNDS}, count(*) AS event_count, count(*) - count(old_session) AS added_events,
           count(DISTINCT old_session) AS replaced_sessions
    FROM {_OLD_AND_LATE} GROUP BY ALL)
WHERE added_events > 0"""


def upsert_late_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert late-arriving events into the session table, and return the new, extended and merged sessions."""
    table = SessionUpserts(spark, folder or scratch_folder(spark, "upserted_sessions"))
    table.load(read_table(spark, data_dir, "shop_events"))
    table.upsert("late_events", read_table(spark, data_dir, "late_events"))
    return table.changes("late_events")


def _daily_report_sql(sessions: str) -> str:
    return f"""(
        SELECT session_start_time::DATE AS session_day, category, count(*) AS sessions,
               count(DISTINCT user_id) AS users, sum(event_count)::BIGINT AS event_count,
               quantile_disc(total, 0.5) AS median
        FROM {sessions} GROUP BY ALL)"""


RESTATE_DAILY_REPORT_SQL = f"""
SELECT r.*, unchanged IS NULL AS restated FROM {_daily_report_sql(session_table_sql(_OLD_AND_LATE))} r
NATURAL LEFT JOIN (SELECT *, true AS unchanged FROM {_daily_report_sql(SESSIONS)})"""


def restate_daily_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the daily session report, rewrite only the days that the late delivery changes, and return the report."""
    report = RestatedReport(spark, folder or scratch_folder(spark, "daily_report"))
    report.load(read_table(spark, data_dir, "shop_events"))
    report.restate("late_events", read_table(spark, data_dir, "late_events"))
    return report.report()


ERASE_USERS_SQL = f"""
SELECT table_name, stored_day, count(*) FILTER (is_robot) AS erased_rows,
       count(DISTINCT user_id) FILTER (is_robot) AS erased_users, count(*) - erased_rows AS remaining_rows
FROM (
    SELECT 'events' AS table_name, event_time::DATE AS stored_day, user_id FROM shop_events
    UNION ALL
    SELECT 'sessions', session_start_time::DATE, user_id FROM {SESSIONS})
LEFT JOIN robot_reviews USING (user_id) GROUP BY table_name, stored_day"""


def erase_users(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store events and sessions partitioned by day, delete known bots from both, and return the deletion counts."""
    history = ErasableHistory(
        spark, folder or scratch_folder(spark, "erasable_history")
    )
    history.load(read_table(spark, data_dir, "shop_events"))
    _require_cleared(
        history.erase(
            "robots", read_table(spark, data_dir, "robot_reviews").filter("is_robot")
        )
    )
    return history.account("robots")


EXPIRE_OLD_EVENTS_SQL = f"""
SELECT category, count(*) FILTER (expired) AS archived_sessions,
       sum(expired::INT * event_count)::BIGINT AS deleted_events,
       count(*) FILTER (NOT expired) AS kept_sessions, sum((NOT expired)::INT * event_count)::BIGINT AS kept_events,
       min(session_start_time) FILTER (NOT expired) AS oldest_kept_time, quantile_disc(total, 0.5) AS median
FROM (SELECT *, session_end_time < TIMESTAMP '{EXPIRY_CUTOFF}' - INTERVAL 300 SECOND AS expired FROM {SESSIONS})
GROUP BY ALL"""


def expire_old_events(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoff: date = EXPIRY_CUTOFF,
    gap: int = DEFAULT_GAP,
) -> DataFrame:
    """Store the events, roll up each expired session into one archive row, and report on archived and retained data."""
    history = ExpiringHistory(
        spark, folder or scratch_folder(spark, "expiring_history"), gap
    )
    history.load(read_table(spark, data_dir, "shop_events"))
    _require_cleared(history.expire(cutoff))
    return history.report()


def _require_cleared(stale_folders: list[str]) -> None:
    if stale_folders:
        raise RuntimeError(
            f"removed rows remain in folders of an earlier run; clear them and run again: {stale_folders}"
        )
