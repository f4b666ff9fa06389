"""Streaming queries that process all available data. Rerunning with the same folder resumes from the checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.session_tables import MATCH_SESSIONS_SQL
from footfall.plans.sql_parts import (
    BOUNDS,
    EVENT,
    RUN_LABELLED,
    SESSION,
    SESSIONS,
    gap_labels_sql,
    session_table_sql,
    usable_rows_sql,
)
from footfall.plans.time_spent import (
    MEDIAN_SESSION_DURATION_SQL,
    TOP_PRODUCTS_SQL,
    USER_TIME_BUCKETS_SQL,
)
from footfall.sources.scratch import scratch_folder
from footfall.sources.tables import read_table, stream_table
from footfall.streaming.activity import CartCheckoutStream, CategoryActivityStream
from footfall.streaming.deadline import DeadlineSessionStream
from footfall.streaming.gap_sessions import CategoryReportStream, GapSessionStream
from footfall.streaming.intake import SessionMatchStream, match_summary
from footfall.streaming.job import StreamJob
from footfall.streaming.monitor import FeedHealthStream
from footfall.streaming.product_sessions import ProductSessionStream, TopProductStream


def _run_on_shop_events(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    job = job_type(spark, folder or scratch_folder(spark, job_type.__name__))
    return job.catch_up(stream_table(spark, data_dir, "shop_events")).result()


STREAM_GAP_SESSIONS_SQL = f"SELECT {SESSION} FROM {SESSIONS}"


def stream_gap_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update a session table from the out-of-order event stream."""
    return _run_on_shop_events(GapSessionStream, spark, data_dir, folder)


STREAM_CATEGORY_REPORT_SQL = f"""
SELECT * FROM ({MEDIAN_SESSION_DURATION_SQL}) JOIN ({USER_TIME_BUCKETS_SQL}) USING (category)"""


def stream_category_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each category's median session duration and user time buckets from the event stream."""
    return _run_on_shop_events(CategoryReportStream, spark, data_dir, folder)


_IN_TIME = f"(SELECT DISTINCT {EVENT} FROM shop_events WHERE received_at <= event_time + INTERVAL 1 HOUR)"
STREAM_SESSIONS_WITH_DEADLINE_SQL = f"SELECT {SESSION} FROM {session_table_sql(gap_labels_sql(usable_rows_sql(_IN_TIME)))}"


def stream_sessions_with_deadline(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit each session once from the event stream, dropping duplicates and events more than an hour late."""
    return _run_on_shop_events(DeadlineSessionStream, spark, data_dir, folder)


STREAM_PRODUCT_SESSIONS_SQL = f"""
SELECT user_id, product, {BOUNDS}, count(*) AS event_count FROM {RUN_LABELLED} WHERE product IS NOT NULL GROUP BY ALL"""


def stream_product_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update product sessions from the event stream. A late event can split an existing session."""
    return _run_on_shop_events(ProductSessionStream, spark, data_dir, folder)


STREAM_TOP_PRODUCTS_SQL = TOP_PRODUCTS_SQL


def stream_top_products(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each category's top ten products by dwell time from the event stream."""
    return _run_on_shop_events(TopProductStream, spark, data_dir, folder)


STREAM_CATEGORY_ACTIVITY_SQL = f"""
SELECT category, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(head_start) AS window_start,
       count(*) AS event_count, count(DISTINCT user_id) AS users, count(*) FILTER (event_type = 'checkout') AS checkouts
FROM (SELECT *, unnest([0, 15, 30, 45]) AS head_start FROM {usable_rows_sql(required="category")}) GROUP BY ALL"""


def stream_category_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count events, distinct users and checkouts per category over a one-hour sliding window."""
    return _run_on_shop_events(CategoryActivityStream, spark, data_dir, folder)


STREAM_CART_CHECKOUTS_SQL = f"""
WITH actions AS (SELECT * FROM {usable_rows_sql(required="user_id, product")})
SELECT c.user_id, c.product, c.event_time AS cart_time, min(o.event_time) AS checkout_time
FROM actions c LEFT JOIN actions o ON o.user_id = c.user_id AND o.product = c.product AND o.event_type = 'checkout'
    AND o.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 300 SECOND
WHERE c.event_type = 'cart_add' GROUP BY ALL"""


def stream_cart_checkouts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join each add-to-cart event in the stream to the next matching checkout within the inactivity gap, if any."""
    return _run_on_shop_events(CartCheckoutStream, spark, data_dir, folder)


STREAM_MATCH_SESSIONS_SQL = f"""
SELECT session_id, count(*) AS matched_events, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ({MATCH_SESSIONS_SQL}) WHERE session_id IS NOT NULL GROUP BY ALL"""


def stream_match_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Match the stream of late events to stored sessions and summarize the matched events per session."""
    sessions = read_table(spark, data_dir, "session_buffers")
    job = SessionMatchStream(
        spark, folder or scratch_folder(spark, "matched_events"), sessions
    )
    return match_summary(
        job.catch_up(stream_table(spark, data_dir, "late_events")).result()
    )


STREAM_FEED_HEALTH_SQL = """
WITH periods AS (
    SELECT unnest(generate_series(earliest, latest, INTERVAL 5 MINUTE)) AS period_start, latest
    FROM (SELECT time_bucket(INTERVAL 5 MINUTE, min(received_at)) AS earliest, max(received_at) AS latest
          FROM shop_events))
SELECT period_start, count(received_at) AS row_count,
       count(received_at) FILTER (user_id IS NULL OR category IS NULL OR event_time IS NULL) AS unusable_rows,
       count(received_at) FILTER (product IS NULL) AS null_product_rows,
       count(*) FILTER (received_at > event_time + INTERVAL 300 SECOND) AS late_rows,
       count(*) FILTER (received_at < event_time) AS early_rows, 0::BIGINT AS overdue_rows,
       period_start + INTERVAL 6 MINUTE <= latest AS is_final
FROM periods LEFT JOIN shop_events ON time_bucket(INTERVAL 5 MINUTE, received_at) = period_start GROUP BY ALL"""


def stream_feed_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the feed's row counts and data quality metrics per five-minute window. Outages appear as zero counts."""
    return _run_on_shop_events(FeedHealthStream, spark, data_dir, folder)
