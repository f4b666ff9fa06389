"""Queries on session traffic and user activity."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.gaps import gap_session_table
from footfall.plans.inputs import category_events, shop_sessions, user_events
from footfall.plans.sql_parts import SESSIONS, WEEK, usable_rows_sql
from footfall.reports import audience, traffic

_OCCUPIED_SECONDS = f"""(
    SELECT *, unnest(generate_series(session_start_time, session_end_time, INTERVAL 1 SECOND)) AS moment
    FROM {SESSIONS})"""

HOURLY_TIME_SPENT_SQL = f"""
SELECT category, date_trunc('hour', moment) AS hour_start, count(*) AS seconds,
       count(DISTINCT (user_id, session_start_time)) AS sessions, count(DISTINCT user_id) AS users
FROM {_OCCUPIED_SECONDS} GROUP BY ALL"""


def hourly_time_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session time per category and hour, splitting sessions at hour boundaries."""
    return traffic.hourly_time_spent(shop_sessions(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
SELECT category, moment::DATE AS session_day, count(*) AS peak_sessions, moment AS peak_time
FROM {_OCCUPIED_SECONDS} GROUP BY category, moment
QUALIFY row_number() OVER (PARTITION BY category, session_day ORDER BY peak_sessions DESC, moment) = 1"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per category and day."""
    return traffic.peak_concurrent_sessions(shop_sessions(spark, data_dir))


SESSION_SUMMARY_CUBE_SQL = f"""
SELECT category, week_start, count(*) AS sessions, count(DISTINCT user_id) AS users,
       sum(seconds)::BIGINT AS total_seconds, quantile_disc(seconds, 0.5) AS median_seconds,
       avg((event_count = 1)::INT) AS bounce_rate
FROM (SELECT *, {WEEK} AS week_start FROM {SESSIONS}) GROUP BY CUBE (category, week_start) HAVING count(*) > 0"""


def session_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session metrics by category and week, with subtotals for each dimension and a grand total."""
    return traffic.session_summary_cube(shop_sessions(spark, data_dir))


USER_ENGAGEMENT_SQL = f"""
SELECT user_id, count(DISTINCT (category, session_start_time)) AS sessions, count(DISTINCT category) AS categories,
       min(moment) AS first_seen, max(moment) AS last_seen, count(*) AS summed_seconds,
       count(DISTINCT moment) AS active_seconds, arg_min(category, (-in_category, category)) AS top_category
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, category) AS in_category FROM {_OCCUPIED_SECONDS}) GROUP BY ALL"""


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total session time, with and without deduplicating overlaps across categories."""
    return audience.user_engagement(shop_sessions(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
SELECT *, users / max(users) OVER (PARTITION BY cohort_week) AS retention
FROM (
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS users,
           count(*) AS sessions, sum(seconds)::BIGINT AS total_seconds
    FROM (SELECT *, {WEEK} AS week, min({WEEK}) OVER (PARTITION BY user_id) AS cohort_week FROM {SESSIONS})
    GROUP BY ALL)"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and time spent for weekly user cohorts."""
    return audience.weekly_retention(shop_sessions(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH active AS (SELECT DISTINCT category, user_id, event_time::DATE AS day FROM {usable_rows_sql()})
SELECT category, event_day, count(DISTINCT user_id) FILTER (day = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT category, day AS event_day FROM active) JOIN active USING (category)
WHERE day BETWEEN event_day - 27 AND event_day GROUP BY ALL"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per category for each day and over the trailing 7 and 28 days."""
    return audience.rolling_active_users(category_events(spark, data_dir))


FLAG_BURSTY_USERS_SQL = f"""
SELECT user_id, max(rate) AS peak_events, arg_min(event_time, (-rate, event_time)) AS peak_time,
       count(*) FILTER (rate >= 12) AS burst_events, count(*) AS event_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_time RANGE INTERVAL 59 SECOND PRECEDING) AS rate
    FROM {usable_rows_sql(required="user_id")})
GROUP BY ALL HAVING max(rate) >= 12"""


def flag_bursty_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with 12 or more events within a minute, a rate that indicates automated traffic."""
    return audience.flag_bursty_users(user_events(spark, data_dir))


def sample_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions for a deterministic 10% sample of users, for low-cost exploratory analysis."""
    return gap_session_table(audience.sample_users(category_events(spark, data_dir)))
