"""Queries that analyse user behaviour within sessions."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import cooccurrence, itemsets
from footfall.plans.inputs import category_events
from footfall.plans.sql_parts import DURATION, LABELLED, SESSIONS, usable_rows_sql
from footfall.reports import attribution, journeys, paths
from footfall.sources.tables import read_table

SESSION_FUNNEL_SQL = f"""
WITH opened AS (
    SELECT *, bool_or(event_type = 'open_page') OVER (PARTITION BY user_id, category, n ORDER BY event_time) AS is_open
    FROM {LABELLED}),
carted AS (
    SELECT *, bool_or(is_open AND event_type = 'cart_add') OVER (PARTITION BY user_id, category, n ORDER BY event_time)
              AS has_cart
    FROM opened)
SELECT category, count(DISTINCT (user_id, n)) AS sessions, count(DISTINCT (user_id, n)) FILTER (is_open) AS opened,
       count(DISTINCT (user_id, n)) FILTER (has_cart) AS carted,
       count(DISTINCT (user_id, n)) FILTER (has_cart AND event_type = 'checkout') AS checked_out
FROM carted GROUP BY ALL"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per category at each funnel stage: page open, add to cart and checkout."""
    return journeys.session_funnel(category_events(spark, data_dir))


ENTRY_EXIT_PRODUCTS_SQL = f"""
SELECT category, product, count(*) AS sessions, count(*) FILTER (product = entered) AS entries,
       count(*) FILTER (product = exited) AS exits, count(*) FILTER (products = 1) AS only_product_sessions
FROM (
    SELECT DISTINCT category, user_id, n, product, arg_min(product, (event_time, product)) OVER s AS entered,
           arg_max(product, (event_time, product)) OVER s AS exited, count(DISTINCT product) OVER s AS products
    FROM {LABELLED} WHERE product IS NOT NULL WINDOW s AS (PARTITION BY user_id, category, n))
GROUP BY ALL"""


def entry_exit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and single-product sessions for each product."""
    return journeys.entry_exit_products(category_events(spark, data_dir))


TOP_SESSION_PATHS_SQL = f"""
WITH changes AS (
    SELECT * FROM {LABELLED} WHERE event_type IS NOT NULL
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER (
        PARTITION BY user_id, category, n ORDER BY event_time, event_type)),
paths AS (
    SELECT category, user_id, n, {DURATION} AS seconds,
           string_agg(event_type, '>' ORDER BY event_time, event_type) AS path
    FROM changes GROUP BY ALL)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, path)::INT AS path_rank, path,
       count(*) AS sessions, sum(seconds)::BIGINT AS total_seconds
FROM paths GROUP BY category, path QUALIFY path_rank <= 10"""


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common session paths (sequences of event types) per category."""
    return paths.top_session_paths(category_events(spark, data_dir))


ABANDONED_CARTS_SQL = f"""
WITH labelled AS (SELECT * FROM {LABELLED}),
carts AS (
    SELECT user_id, category, product, min(event_time) AS cart_time, session_end_time
    FROM labelled WHERE event_type = 'cart_add' AND product IS NOT NULL GROUP BY ALL)
SELECT c.*, list_price FROM carts c LEFT JOIN product_catalog USING (product)
WHERE session_end_time + INTERVAL 1 DAY <= (SELECT max(event_time) FROM labelled) AND NOT EXISTS (
    SELECT 1 FROM labelled e WHERE e.user_id = c.user_id AND e.product = c.product AND event_type = 'checkout'
    AND event_time BETWEEN cart_time AND c.session_end_time + INTERVAL 1 DAY)"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products added to the cart but not purchased within a day of the session end, with their list price."""
    return journeys.abandoned_carts(
        category_events(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )


PRODUCTS_SEEN_TOGETHER_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY category, product) AS sessions,
           count(DISTINCT (user_id, n)) OVER (PARTITION BY category) AS all_sessions
    FROM (SELECT DISTINCT category, user_id, n, product FROM {LABELLED})),
pairs AS (
    SELECT category, a.product, b.product AS other_product, count(*) AS shared_sessions,
           count(*) * any_value(a.all_sessions) / any_value(a.sessions * b.sessions) AS lift
    FROM members a JOIN members b USING (category, user_id, n) WHERE a.product <> b.product GROUP BY ALL)
SELECT category, product,
       row_number() OVER (PARTITION BY category, product ORDER BY shared_sessions DESC, other_product)::INT
       AS pair_rank, other_product, shared_sessions, lift
FROM pairs WHERE shared_sessions >= 2 QUALIFY pair_rank <= 5"""


def products_seen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring products for each product, ranked by shared session count."""
    return cooccurrence.find_cooccurring_products(category_events(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT user_id, product FROM shop_events WHERE user_id IS NOT NULL AND product IS NOT NULL),
needed AS (SELECT greatest(5, (3 * count(DISTINCT user_id) + 999) // 1000) AS support FROM seen),
holders AS (
    SELECT [product] AS products, user_id FROM seen
    QUALIFY count(*) OVER (PARTITION BY product) >= (SELECT support FROM needed)
    UNION ALL
    SELECT list_append(products, product), user_id FROM holders JOIN seen USING (user_id) WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product) >= (SELECT support FROM needed))
SELECT products, len(products)::INT AS set_size, count(*) AS users FROM holders GROUP BY ALL"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of viewed products with a support of at least five users and 0.3% of all users."""
    events = read_table(spark, data_dir, "shop_events").dropna(
        subset=["user_id", "product"]
    )
    return itemsets.mine_frequent_itemsets(events)


ATTRIBUTE_CHECKOUTS_SQL = f"""
WITH sales AS (
    SELECT DISTINCT user_id, product, event_time, event_time - INTERVAL 7 DAY AS since, list_price
    FROM {usable_rows_sql()} JOIN product_catalog USING (product) WHERE event_type = 'checkout' AND list_price IS NOT NULL),
touches AS (
    SELECT *, date_diff('second', greatest(session_start_time, since), least(session_end_time, event_time)) + 1 AS held
    FROM sales JOIN {SESSIONS} USING (user_id) WHERE session_start_time <= event_time AND session_end_time >= since),
placed AS (
    SELECT *, row_number() OVER (sale ORDER BY session_start_time, category) AS place, count(*) OVER sale AS places,
           held / sum(held) OVER sale AS share
    FROM touches WINDOW sale AS (PARTITION BY user_id, product, event_time))
SELECT category, count(DISTINCT (user_id, product, event_time)) AS sales,
       sum(CASE WHEN place = 1 THEN list_price ELSE 0 END)::DECIMAL(20, 2) AS first_touch_value,
       sum(CASE WHEN place = places THEN list_price ELSE 0 END)::DECIMAL(20, 2) AS last_touch_value,
       sum(list_price::DOUBLE * share) AS time_weighted_value
FROM placed GROUP BY ALL"""


def attribute_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and time-weighted revenue attribution per category with a seven-day lookback."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return attribution.attribute_checkouts(category_events(spark, data_dir), catalog)
