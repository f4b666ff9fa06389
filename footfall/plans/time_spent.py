"""Queries on the time that users spend in each category."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.bounds import session_bounds
from footfall.operators.numbering import global_session_ids
from footfall.operators.runs import product_time
from footfall.plans.inputs import category_events, shop_sessions, user_events
from footfall.plans.sql_parts import (
    DURATION,
    GLOBALLY_LABELLED,
    LABELLED,
    RUN_LABELLED,
    SESSIONS,
    session_table_sql,
)
from footfall.reports import time_spent as reports
from footfall.schema import DEFAULT_GAP, DEFAULT_TOP_N
from footfall.sources.csv_exports import export_csv
from footfall.sources.scratch import checkpoint_rows, scratch_folder
from footfall.sources.tables import read_table


def _median_sql(sessions: str) -> str:
    return f"SELECT category, quantile_disc(total, 0.5) AS median FROM {sessions} GROUP BY ALL"


def _buckets_sql(sessions: str) -> str:
    return f"""
        SELECT category, count(*) FILTER (total < 60) AS less_1_min,
               count(*) FILTER (total BETWEEN 60 AND 89) AS from_1_to_1_5_min,
               count(*) FILTER (total >= 90) AS more_5_min
        FROM (SELECT category, user_id, sum(total) AS total FROM {sessions} GROUP BY ALL) GROUP BY ALL"""


MEDIAN_SESSION_DURATION_SQL = _median_sql(SESSIONS)


def median_session_duration(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    gap: int = DEFAULT_GAP,
    single_file: bool = False,
) -> DataFrame:
    """Export the median event-weighted session duration (duration times event count) per category."""
    report = reports.median_session_duration(shop_sessions(spark, data_dir, gap))
    return export_csv(
        report, folder or scratch_folder(spark, "median_session_duration"), single_file
    )


def approx_median_session_duration(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    gap: int = DEFAULT_GAP,
    single_file: bool = False,
) -> DataFrame:
    """Export the approximate event-weighted median per category, using a bounded-size sketch (rank error <= 0.005%)."""
    report = reports.median_session_duration(
        shop_sessions(spark, data_dir, gap), exact=False
    )
    return export_csv(
        report,
        folder or scratch_folder(spark, "approx_median_session_duration"),
        single_file,
    )


USER_TIME_BUCKETS_SQL = _buckets_sql(SESSIONS)


def user_time_buckets(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    gap: int = DEFAULT_GAP,
    single_file: bool = False,
) -> DataFrame:
    """Export user counts per category, bucketed by short, medium or long event-weighted time spent."""
    report = reports.user_time_buckets(shop_sessions(spark, data_dir, gap))
    return export_csv(
        report, folder or scratch_folder(spark, "user_time_buckets"), single_file
    )


_GLOBAL_SESSIONS = session_table_sql(GLOBALLY_LABELLED)
REPORT_BY_GLOBAL_IDS_SQL = f"""
SELECT * FROM ({_median_sql(_GLOBAL_SESSIONS)}) JOIN ({_buckets_sql(_GLOBAL_SESSIONS)}) USING (category)"""


def report_by_global_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and user buckets when a new session in any category splits the user's other open sessions."""
    sessions = checkpoint_rows(
        session_bounds(global_session_ids(category_events(spark, data_dir)))
    )
    return reports.median_session_duration(sessions).join(
        reports.user_time_buckets(sessions), "category"
    )


TOP_PRODUCTS_SQL = f"""
SELECT product, category, sum({DURATION})::BIGINT AS session_duration FROM {RUN_LABELLED} GROUP BY product, category
QUALIFY dense_rank() OVER (PARTITION BY category ORDER BY session_duration DESC) <= 10"""


def top_products(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    single_file: bool = False,
) -> DataFrame:
    """Export the ``top_n`` products per category by event-weighted dwell time, including ties."""
    report = reports.top_products_from_totals(
        product_time(user_events(spark, data_dir), "category"), top_n
    )
    return export_csv(
        report, folder or scratch_folder(spark, "top_products"), single_file
    )


TIME_SPENT_SQL = f"""
SELECT 'session' AS level, category, user_id, session_start_time, NULL::VARCHAR AS product,
       total AS event_weighted_seconds, seconds AS session_seconds
FROM {SESSIONS}
UNION ALL
SELECT 'user', category, user_id, NULL, NULL, sum(total)::BIGINT, sum(seconds)::BIGINT FROM {SESSIONS} GROUP BY ALL
UNION ALL
SELECT 'product', category, NULL, NULL, product, sum(seconds * events)::BIGINT, sum(seconds)::BIGINT
FROM (SELECT category, user_id, n, product, {DURATION} AS seconds, count(*) AS events FROM {LABELLED} GROUP BY ALL)
GROUP BY ALL"""


def time_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-weighted and elapsed time per category at the session, user and product levels."""
    return reports.time_spent_by_level(category_events(spark, data_dir))


REPORT_BY_ELAPSED_TIME_SQL = f"""
SELECT * FROM (
    SELECT category, count(*) AS sessions, quantile_disc(seconds, 0.5) AS median_seconds FROM {SESSIONS} GROUP BY ALL)
JOIN (
    SELECT category, count(*) FILTER (seconds < 60) AS under_1_min,
           count(*) FILTER (seconds BETWEEN 60 AND 300) AS from_1_to_5_min,
           count(*) FILTER (seconds > 300) AS over_5_min
    FROM (SELECT category, user_id, sum(seconds) AS seconds FROM {SESSIONS} GROUP BY ALL) GROUP BY ALL)
USING (category)"""


def report_by_elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's median session duration and user counts by elapsed time (<1, 1-5 and >5 minutes)."""
    return reports.elapsed_time_report(shop_sessions(spark, data_dir))


REPORT_WITHOUT_ROBOTS_SQL = f"""
SELECT category, count(*) AS sessions, count(*) FILTER (is_robot) AS robot_sessions,
       coalesce(sum(total) FILTER (is_robot), 0) / sum(total) AS robot_time_share, quantile_disc(total, 0.5) AS median,
       quantile_disc(total, 0.5) FILTER (is_robot IS NOT TRUE) AS median_without_robots
FROM {SESSIONS} LEFT JOIN robot_reviews USING (user_id) GROUP BY ALL"""


def report_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of time from known bots and its median with bots excluded."""
    return reports.robot_share_report(
        shop_sessions(spark, data_dir), read_table(spark, data_dir, "robot_reviews")
    )
