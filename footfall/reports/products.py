"""Product reports: dwell time, rankings, transitions and checkout probability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from footfall.functions.clock import truncate_to_week
from footfall.functions.sessions import session_duration
from footfall.operators.joins import join_lookup
from footfall.operators.moves import add_product_transitions
from footfall.operators.pagerank import page_rank
from footfall.operators.ranks import top_n_by_dense_rank
from footfall.operators.runs import product_session_table, run_table
from footfall.operators.scans import LagSpec, with_lag_columns
from footfall.reports.session_rules import with_category_setting
from footfall.reports.time_spent import time_spent
from footfall.schema import CHECKOUT, DEFAULT_GAP, DEFAULT_TOP_N
from footfall.sources.scratch import checkpoint_rows


def top_products_with_timeout(
    events: DataFrame,
    settings: DataFrame,
    gap: int = DEFAULT_GAP,
    default_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each category's ``top_n`` products by dwell time. A product session ends on page change or inactivity."""
    steps = events.select("user_id", "event_time", "product", "category").distinct()
    totals = (
        run_table(
            steps,
            by=["product", "category"],
            timeout=gap,
            folds={},
            step_count=events.count(),
        )
        .groupBy("category", "product")
        .agg(
            count("*").alias("stays"), F.sum(session_duration()).alias("total_seconds")
        )
    )
    max_top_n = max(default_n, settings.select(F.max("top_n")).first()[0] or 0)
    ranked = top_n_by_dense_rank(
        totals, ["category"], "total_seconds", max_top_n, "time_rank"
    )
    with_limits = with_category_setting(ranked, settings, "top_n", default_n)
    return with_limits.filter(col("time_rank") <= col("top_n")).drop("top_n")


def weekly_top_product_moves(events: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` products per category and week with their prior-week rank, even if outside the top ``n``."""
    sessions = product_session_table(
        events.withColumn("week_start", truncate_to_week("event_time")),
        "category",
        "week_start",
    )
    totals = time_spent(
        sessions.dropna(subset=["category", "product"]),
        ["category", "week_start", "product"],
    )
    # A full ranking is required, so sort only the distinct totals rather than every product in the category.
    rank_keys = ["category", "week_start", "session_duration"]
    rank = row_number().over(
        Window.partitionBy("category", "week_start").orderBy(desc("session_duration"))
    )
    prior_week_window = (
        Window.partitionBy("category", "product")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        join_lookup(
            totals,
            totals.select(*rank_keys).distinct().withColumn("time_rank", rank),
            rank_keys,
        )
        .withColumn("previous_rank", F.max("time_rank").over(prior_week_window))
        .filter(col("time_rank") <= n)
    )


def catalog_attention(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return dwell time and status (``seen``, ``unseen`` or ``unlisted``) for every listed or visited product."""
    metric_cols = ["sessions", "users", "total_seconds"]
    visited = (
        product_session_table(events)
        .filter(col("product").isNotNull())
        .groupBy("product")
        .agg(count("*"), count_distinct("user_id"), F.sum(session_duration()))
        .toDF("product", *metric_cols)
    )
    listed = catalog.select(
        "product",
        col("category").alias("catalog_category"),
        lit(True).alias("is_listed"),
    )
    status = (
        when(isnull("is_listed"), "unlisted")
        .when(isnull("sessions"), "unseen")
        .otherwise("seen")
    )
    joined = visited.join(listed, "product", "full")
    return joined.select(
        "product", status.alias("status"), "catalog_category", *metric_cols
    ).fillna(0, metric_cols)


def product_transitions(moves: DataFrame) -> DataFrame:
    """Count transitions and users per product pair, with the pair's ``share`` of the source's outgoing transitions."""
    counts = [count("*").alias("moves"), count_distinct("user_id").alias("users")]
    edges = checkpoint_rows(moves.groupBy("from_product", "to_product").agg(*counts))
    outgoing_totals = edges.groupBy("from_product").agg(
        F.sum("moves").alias("departures")
    )
    share = (col("moves") / col("departures")).alias("share")
    return join_lookup(edges, outgoing_totals, ["from_product"]).select(
        *edges.columns, share
    )


def product_rank(moves: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank centrality on the product transition graph, with edges weighted by transition count."""
    edges = (
        moves.groupBy("from_product", "to_product")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, damping).withColumnRenamed("node", "product")


def checkout_reach(
    events: DataFrame, max_pages: int = 10, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Return the probability of reaching checkout from each product within ``max_pages`` product pages.

    Product sessions form a Markov chain: each contains a checkout, transitions to another product, or ends the visit.
    """
    steps = events.groupBy("user_id", "event_time", "product").agg(
        bool_or(col("event_type").eqNullSafe(CHECKOUT)).alias("bought")
    )
    # A product session is represented by its last step. After filtering, a preceding non-final row is a checkout in it.
    ends_and_checkouts = add_product_transitions(steps, gap).filter(
        col("ends_stay") | col("bought")
    )
    sessions = (
        with_lag_columns(
            ends_and_checkouts,
            ["user_id"],
            ["event_time", "product"],
            follows_end=LagSpec("ends_stay"),
        )
        .filter("ends_stay")
        .withColumn("bought", col("bought") | col("follows_end").eqNullSafe(False))
    )
    outcomes = checkpoint_rows(
        sessions.groupBy("product", "bought", "to_product").agg(
            count("*").alias("stays")
        )
    )

    def compute_probabilities(transitions: DataFrame) -> DataFrame:
        probability = when(col("bought"), 1.0).otherwise(zeroifnull("later_chance"))
        return transitions.groupBy("product").agg(
            F.sum("stays").alias("stays"),
            (F.sum(col("stays") * probability) / F.sum("stays")).alias(
                "checkout_chance"
            ),
        )

    probabilities = compute_probabilities(outcomes.withColumn("later_chance", lit(0.0)))
    for _ in range(max_pages - 1):
        target_probabilities = probabilities.select("product", "checkout_chance").toDF(
            "to_product", "later_chance"
        )
        probabilities = compute_probabilities(
            outcomes.join(target_probabilities, "to_product", "left")
        )
    return probabilities
