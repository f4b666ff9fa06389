"""Queries that sessionize events using alternatives to the default inactivity gap per user and category."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import capped, identity
from footfall.plans.inputs import category_events, tracked_events, user_events
from footfall.plans.sql_parts import (
    BOUNDS,
    LABELLED,
    SESSION,
    gap_labels_sql,
    session_table_sql,
    usable_rows_sql,
)
from footfall.reports import session_rules as rules
from footfall.sources.tables import read_table

_KEYS_AND_GAP = "user_id, category, gap_seconds"


def _category_gap_sessions_sql(events: str) -> str:
    return session_table_sql(
        gap_labels_sql(events, _KEYS_AND_GAP, "gap_seconds"), _KEYS_AND_GAP
    )


_WITH_CATEGORY_GAP = f"""(
    SELECT e.*, CASE WHEN s.gap_seconds > 0 THEN s.gap_seconds ELSE 300 END AS gap_seconds
    FROM {usable_rows_sql()} e LEFT JOIN category_settings s USING (category))"""
SESSIONS_BY_CATEGORY_GAP_SQL = f"SELECT {SESSION}, gap_seconds FROM {_category_gap_sessions_sql(_WITH_CATEGORY_GAP)}"


def sessions_by_category_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions using the inactivity gap configured for each category."""
    settings = read_table(spark, data_dir, "category_settings")
    return rules.sessions_by_category_gap(category_events(spark, data_dir), settings)


_WITH_TRIAL_GAPS = f"(SELECT *, unnest([30, 60, 300, 900, 1800, 18000, 86400]) AS gap_seconds FROM {usable_rows_sql()})"
GAP_SENSITIVITY_SQL = f"""
SELECT category, gap_seconds, count(*) AS sessions, count(*) FILTER (event_count = 1) AS single_event_sessions,
       sum(seconds)::BIGINT AS total_seconds, quantile_disc(seconds, 0.5) AS median_seconds
FROM {_category_gap_sessions_sql(_WITH_TRIAL_GAPS)} GROUP BY ALL"""


def gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and durations for inactivity gaps from 30 seconds to one day, to help tune the gap."""
    return rules.gap_sensitivity(category_events(spark, data_dir))


SITE_VISITS_SQL = f"""
SELECT *, date_diff('second', lag(visit_end_time) OVER (PARTITION BY user_id ORDER BY visit_number), visit_start_time)
          AS seconds_since_previous
FROM (
    SELECT user_id, n AS visit_number, session_start_time AS visit_start_time, session_end_time AS visit_end_time,
           count(*) AS event_count, count(DISTINCT category) AS categories, count(DISTINCT product) AS products
    FROM {gap_labels_sql(usable_rows_sql(required="user_id"), "user_id")} GROUP BY ALL)"""


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-wide visits with distinct category and product counts and the time since the user's prior visit."""
    return rules.site_visits(user_events(spark, data_dir))


CAPPED_SESSIONS_SQL = f"""
WITH RECURSIVE labelled AS (SELECT * FROM {LABELLED}),
openings AS (
    SELECT DISTINCT user_id, category, n, session_start_time AS opened,
           CASE WHEN n = 1 THEN 'first' ELSE 'gap' END AS opened_by
    FROM labelled
    UNION ALL
    SELECT user_id, category, n, min(event_time), 'cap' FROM openings JOIN labelled USING (user_id, category, n)
    WHERE event_time > opened + INTERVAL 900 SECOND GROUP BY user_id, category, n)
SELECT user_id, category, opened AS session_start_time, max(event_time) AS session_end_time, count(*) AS event_count,
       opened_by
FROM openings JOIN labelled USING (user_id, category, n)
WHERE event_time BETWEEN opened AND opened + INTERVAL 900 SECOND GROUP BY user_id, category, opened, opened_by"""


def capped_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions capped at 15 minutes, so continuous activity cannot produce an unbounded session."""
    return capped.capped_sessions(category_events(spark, data_dir))


_REPAIRED = """(
    SELECT e.* REPLACE (coalesce(c.category, e.category) AS category), e.category AS given_category
    FROM shop_events e LEFT JOIN product_catalog c USING (product))"""
SESSIONS_WITH_REPAIRED_CATEGORIES_SQL = f"""
SELECT user_id, category, {BOUNDS}, count(*) AS event_count,
       count(*) FILTER (category IS DISTINCT FROM given_category) AS repaired_events
FROM {gap_labels_sql(usable_rows_sql(_REPAIRED))} GROUP BY ALL"""


def sessions_with_repaired_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions after replacing missing or incorrect categories with values from the product catalog."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return rules.sessions_with_repaired_categories(
        read_table(spark, data_dir, "shop_events"), catalog
    )


COMPARE_TRACKER_SESSIONS_SQL = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, category, n) AS in_gap,
           count(*) OVER (PARTITION BY user_id, category, session_id) AS in_tracker,
           count(*) OVER (PARTITION BY user_id, category, n, session_id) AS in_both
    FROM {gap_labels_sql(usable_rows_sql("tagged_events", "user_id, category, session_id"))})
SELECT category, count(DISTINCT (user_id, n)) AS gap_sessions,
       count(DISTINCT (user_id, session_id)) AS tracker_sessions,
       count(DISTINCT (user_id, n)) FILTER (in_both = in_gap AND in_both = in_tracker) AS identical_sessions,
       sum(in_both - 1) / nullif(sum(in_tracker - 1), 0) AS pair_precision,
       sum(in_both - 1) / nullif(sum(in_gap - 1), 0) AS pair_recall
FROM sized GROUP BY ALL"""


def compare_tracker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between browser tracker sessions and gap sessions per category."""
    return rules.compare_tracker_sessions(tracked_events(spark, data_dir))


STITCH_USER_IDS_SQL = """
WITH RECURSIVE links AS (
    SELECT user_id AS a, linked_user_id AS b FROM user_links UNION SELECT linked_user_id, user_id FROM user_links),
reachable AS (
    SELECT a AS user_id, a AS other FROM links WHERE a IS NOT NULL
    UNION
    SELECT user_id, b FROM reachable JOIN links ON other = a WHERE b IS NOT NULL)
SELECT user_id, min(other) AS person_id, count(*) AS id_count FROM reachable GROUP BY ALL"""


def stitch_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each linked user ID to a person ID using the connected components of the identity graph."""
    return identity.stitch_user_ids(read_table(spark, data_dir, "user_links"))


_BY_PERSON = f"""(
    SELECT e.*, coalesce(p.person_id, user_id) AS person_id
    FROM {usable_rows_sql()} e LEFT JOIN ({STITCH_USER_IDS_SQL}) p USING (user_id))"""
STITCHED_SESSIONS_SQL = f"""
SELECT person_id, category, {BOUNDS}, count(*) AS event_count, count(DISTINCT user_id) AS id_count
FROM {gap_labels_sql(_BY_PERSON, "person_id, category")} GROUP BY ALL"""


def stitched_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions per person ID, so a sign-in or cookie change does not split a session."""
    return identity.stitch_sessions(
        category_events(spark, data_dir), stitch_user_ids(spark, data_dir)
    )
