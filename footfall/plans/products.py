"""Queries on product engagement and transitions between products."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.moves import product_moves
from footfall.plans.inputs import user_events
from footfall.plans.sql_parts import (
    DURATION,
    MOVES,
    RUN_LABELLED,
    WITHIN_GAP,
    run_labels_sql,
    usable_rows_sql,
)
from footfall.reports import products
from footfall.sources.tables import read_table

_SAME_STAY = f"product = lag(product) OVER w AND {WITHIN_GAP}"
_PAGE_STAYS = run_labels_sql(
    usable_rows_sql(required="user_id, category, product"),
    f"{_SAME_STAY} AND category = lag(category) OVER w",
)
TOP_PRODUCTS_WITH_TIMEOUT_SQL = f"""
SELECT category, product, stays, total_seconds,
       dense_rank() OVER (PARTITION BY category ORDER BY total_seconds DESC)::INT AS time_rank
FROM (
    SELECT category, product, count(*) AS stays, sum(seconds)::BIGINT AS total_seconds
    FROM (SELECT DISTINCT category, product, user_id, n, {DURATION} AS seconds FROM {_PAGE_STAYS}) GROUP BY ALL)
LEFT JOIN category_settings USING (category)
QUALIFY time_rank <= CASE WHEN top_n > 0 THEN top_n ELSE 10 END"""


def top_products_with_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top products by dwell time. A product change or inactivity ends a page visit."""
    settings = read_table(spark, data_dir, "category_settings")
    return products.top_products_with_timeout(
        user_events(spark, data_dir, "category", "product"), settings
    )


WEEKLY_TOP_PRODUCT_MOVES_SQL = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY category, week_start ORDER BY session_duration DESC)::INT AS time_rank
    FROM (
        SELECT category, date_trunc('week', event_time)::DATE AS week_start, product,
               sum({DURATION})::BIGINT AS session_duration
        FROM {RUN_LABELLED} WHERE category IS NOT NULL AND product IS NOT NULL GROUP BY ALL))
SELECT r.*, p.time_rank AS previous_rank FROM ranked r
LEFT JOIN ranked p ON p.category = r.category AND p.product = r.product AND p.week_start = r.week_start - 7
WHERE r.time_rank <= 10"""


def weekly_top_product_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category and week, with their rank in the previous week."""
    return products.weekly_top_product_moves(user_events(spark, data_dir))


CATALOG_ATTENTION_SQL = f"""
SELECT coalesce(v.product, c.product) AS product,
       CASE WHEN c.product IS NULL THEN 'unlisted' WHEN v.product IS NULL THEN 'unseen' ELSE 'seen' END AS status,
       c.category AS catalog_category, count(n) AS sessions, count(DISTINCT user_id) AS users,
       coalesce(sum(seconds), 0)::BIGINT AS total_seconds
FROM (SELECT DISTINCT product, user_id, n, {DURATION} AS seconds FROM {RUN_LABELLED} WHERE product IS NOT NULL) v
FULL JOIN product_catalog c ON c.product = v.product GROUP BY ALL"""


def catalog_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product dwell time with the catalog, flagging unvisited products and those missing from the catalog."""
    return products.catalog_attention(
        user_events(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )


PRODUCT_TRANSITIONS_SQL = f"""
SELECT from_product, to_product, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS share
FROM {MOVES} GROUP BY from_product, to_product"""


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and probabilities of direct transitions between product pages."""
    return products.product_transitions(
        product_moves(user_events(spark, data_dir, "product"))
    )


PRODUCT_RANK_SQL = f"""
WITH RECURSIVE routes AS MATERIALIZED ({PRODUCT_TRANSITIONS_SQL}),
walk AS (
    SELECT DISTINCT unnest([from_product, to_product]) AS product, 1::DOUBLE AS mass, 0 AS step FROM routes
    UNION ALL
    SELECT to_product, sum(0.85 * mass * share), step + 1 FROM walk JOIN routes ON from_product = product
    WHERE step < 200 GROUP BY to_product, step)
SELECT product, sum(mass) / sum(sum(mass)) OVER () AS score FROM walk GROUP BY product"""


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the product transition graph."""
    return products.product_rank(product_moves(user_events(spark, data_dir, "product")))


CHECKOUT_REACH_SQL = f"""
WITH RECURSIVE stays AS MATERIALIZED (
    SELECT product, bought, CASE WHEN date_diff('second', session_end_time, lead(session_start_time) OVER w) <= 300
                                 THEN lead(product) OVER w END AS successor
    FROM (
        SELECT user_id, n, product, session_start_time, session_end_time, bool_or(event_type = 'checkout') AS bought
        FROM {run_labels_sql(usable_rows_sql(required="user_id, product"), _SAME_STAY)} GROUP BY ALL)
    WINDOW w AS (PARTITION BY user_id ORDER BY n)),
reach AS (
    SELECT product, count(*) AS stays, avg(CASE WHEN bought THEN 1 ELSE 0 END) AS checkout_chance, 1 AS pages
    FROM stays GROUP BY product
    UNION ALL
    SELECT s.product, count(*), avg(CASE WHEN bought THEN 1 ELSE coalesce(later.checkout_chance, 0) END), own.pages + 1
    FROM stays s JOIN reach own ON own.product = s.product LEFT JOIN reach later ON later.product = successor
    WHERE own.pages < 10 GROUP BY s.product, own.pages)
SELECT product, stays, checkout_chance FROM reach WHERE pages = 10"""


def checkout_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching checkout within ten product pages, starting from each product."""
    return products.checkout_reach(user_events(spark, data_dir, "product"))
