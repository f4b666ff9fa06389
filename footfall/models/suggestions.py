"""Recommend unseen products to users and predict the next product they will view."""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    lag,
    least,
    lit,
    mode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from footfall.functions.clock import start_of_day, seconds_between
from footfall.operators.joins import join_lookup
from footfall.operators.ranks import top_n_by_row_number
from footfall.operators.scans import with_prefix_sum, with_range_window_columns
from footfall.sources.scratch import checkpoint_rows

# Global popularity is only a fallback for short lists, so it must not outweigh a category the user has visited.
_GLOBAL_POPULARITY_WEIGHT = 1e-6

# Maximum time since leaving a product for it to count as the user's previous product.
_LOOKBACK_SECONDS = 900

# Transition count at which a user's back-navigation rate has the same weight as the global prior.
_SHRINKAGE_PRIOR_TRANSITIONS = 30


def recommend_products(history: DataFrame, n: int = 5) -> DataFrame:
    """Return each user's top ``n`` unseen products, or all of them if fewer remain, ranked by ``pick_rank``.

    Products are ranked by popularity per category and site-wide; ``shelf`` identifies the ranking. The score is the
    user's affinity for a ranking times the product's share of its views. If a user has seen k products in a ranking,
    its top n unseen products are among the first k + n, so the result is exact without scoring the rest.
    """
    views = checkpoint_rows(
        history.groupBy("user_id", "product").agg(
            mode("category", True).alias("category")
        )
    )
    products = views.groupBy("product").agg(
        count("*").alias("users"), mode("category", True).alias("home")
    )
    ranking_keys = array(lit("site"), concat_ws(":", lit("category"), "home"))
    popularity = products.select(
        "product", "users", explode(ranking_keys).alias("shelf")
    )
    rankings = checkpoint_rows(
        with_prefix_sum(
            popularity, "place", lit(1), ["shelf", desc("users"), "product"]
        )
    )
    ranking_stats = rankings.groupBy("shelf").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.sum("users").alias("attention"),
    )

    max_rank = least(col("first_place") + col("seen") + (n - 1), "last_place")
    affinity = (
        col("seen")
        / col("attention")
        * when(col("shelf") == "site", _GLOBAL_POPULARITY_WEIGHT).otherwise(1)
    )
    seen_counts = (
        views.join(rankings, "product")
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("seen"))
    )
    candidates = (
        join_lookup(seen_counts, ranking_stats, ["shelf"])
        .select(
            "user_id",
            affinity.alias("interest"),
            explode(sequence("first_place", max_rank)).alias("place"),
        )
        .join(rankings, "place")
        .select("user_id", "product", (col("interest") * col("users")).alias("score"))
    )
    unseen = (
        candidates.unionByName(
            views.select("user_id", "product"), allowMissingColumns=True
        )
        .groupBy("user_id", "product")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_seen"))
        .filter(~col("is_seen"))
    )
    recommendations = top_n_by_row_number(
        unseen, ["user_id"], [desc("score"), "product"], n, "pick_rank"
    )
    return recommendations.select("user_id", "pick_rank", "product")


def predict_next_product(transitions: DataFrame, cutoff: date, n: int = 3) -> DataFrame:
    """Return transitions from ``cutoff`` onwards with up to ``n`` predicted destinations in ``guesses``, best first.

    Predictions are the most frequent successors of ``from_product`` before the cutoff. The last one is replaced by
    the user's previous product if that user is more likely to navigate back. Short lists are padded with the most
    frequent destinations site-wide.
    """
    lagged_df = checkpoint_rows(
        with_range_window_columns(
            transitions,
            _previous_product_columns,
            ["user_id"],
            "move_time",
            before=_LOOKBACK_SECONDS,
        )
    )
    is_train = col("move_time") < start_of_day(cutoff)
    transition_counts = (
        lagged_df.filter(is_train)
        .groupBy("from_product", "to_product")
        .agg(count("*").alias("moves"))
    )
    inbound_counts = transition_counts.groupBy("to_product").agg(
        F.sum("moves").alias("moves")
    )
    popular_products = (
        inbound_counts.orderBy(desc("moves"), "to_product")
        .limit(n + 1)
        .select(_collect_products_by_frequency())
        .scalar()
    )

    is_backtrack = (col("to_product") == col("came_from")).cast("int")
    backtrack_stats = (
        lagged_df.filter(is_train)
        .groupBy("user_id")
        .agg(F.sum(is_backtrack), count(is_backtrack))
    )
    prior_backtracks = (
        _SHRINKAGE_PRIOR_TRANSITIONS
        * lagged_df.filter(is_train).select(avg(is_backtrack)).scalar()
    )
    backtrack_rate = (zeroifnull("returns") + prior_backtracks) / (
        zeroifnull("chances") + _SHRINKAGE_PRIOR_TRANSITIONS
    )

    test_df = join_lookup(
        lagged_df.filter(~is_train),
        backtrack_stats.toDF("user_id", "returns", "chances"),
        ["user_id"],
    )
    successors = coalesce("successors", array())
    leading_successors = F.slice(
        successors, 1, when(backtrack_rate > col("last_chance"), n - 1).otherwise(n)
    )
    ranked = array_distinct(
        concat(leading_successors, array("came_from"), successors, popular_products)
    )
    predictions = F.slice(
        array_remove(array_compact(ranked), col("from_product")), 1, n
    )
    return join_lookup(
        test_df, _get_top_successors(transition_counts, n), ["from_product"]
    ).select(*transitions.columns, predictions.alias("guesses"))


def _get_top_successors(transition_counts: DataFrame, n: int) -> DataFrame:
    """Return each product's top ``n`` ``successors`` and the last one's probability, discounting its count by 1."""
    top_successors = top_n_by_row_number(
        transition_counts, ["from_product"], [desc("moves"), "to_product"], n, "rank"
    )
    outbound_counts = transition_counts.groupBy("from_product").agg(
        F.sum("moves").alias("departures")
    )
    probability = (col("moves") - 1) / col("departures")
    return (
        top_successors.join(outbound_counts, "from_product")
        .groupBy("from_product")
        .agg(
            _collect_products_by_frequency().alias("successors"),
            F.min(probability).alias("last_chance"),
        )
    )


def _collect_products_by_frequency() -> Column:
    return sort_array(collect_list(struct(-col("moves"), "to_product")))["to_product"]


def _previous_product_columns(user: WindowSpec) -> dict[str, Column]:
    previous = lag(struct("move_time", "from_product", "to_product")).over(
        user.orderBy("move_time", "to_product")
    )
    is_recent = seconds_between(previous["move_time"], "move_time").between(
        1, _LOOKBACK_SECONDS
    )
    is_contiguous = previous["to_product"] == col("from_product")
    return {"came_from": when(is_recent & is_contiguous, previous["from_product"])}
