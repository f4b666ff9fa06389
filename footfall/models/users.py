"""Detect bots and segment users by browsing behaviour."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    isnull,
    lead,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from footfall.functions.clock import start_of_day, seconds_between
from footfall.functions.sessions import session_duration
from footfall.operators.gaps import gap_session_table
from footfall.operators.scans import with_range_window_columns
from footfall.schema import CART_ADD, CHECKOUT, DEFAULT_GAP, OPEN_PAGE
from footfall.sources.scratch import checkpoint_rows

_NIGHT_ENDS_AT_HOUR = 6
_MOST_STEPS = 10_000
_SEGMENT_FEATURES = ("sessions", "mean_seconds", "products", "cart_adds")


def extract_browsing_features(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Return non-null per-user features describing activity volume, pace, regularity and event types."""

    def build_lead_columns(user_window: WindowSpec) -> dict[str, Column]:
        ordered_window = user_window.orderBy("event_time", "product")
        pause = seconds_between("event_time", lead("event_time").over(ordered_window))
        product_changes = (
            ~lead("product").over(ordered_window).eqNullSafe(col("product"))
        )
        return {
            "log_pause": when(pause <= gap, log1p(pause)),
            "switches": when(pause <= gap, product_changes),
        }

    def fraction_where(condition: Column) -> Column:
        return avg(condition.cast("double"))

    interactions = events.groupBy("user_id", "event_time", "product").agg(
        bool_or(col("event_type") == OPEN_PAGE).alias("opens"),
        bool_or(col("event_type").isin(CART_ADD, CHECKOUT)).alias("buys"),
    )
    user_features = (
        with_range_window_columns(
            interactions, build_lead_columns, ["user_id"], "event_time", after=gap
        )
        .groupBy("user_id")
        .agg(
            log(count("*")).alias("log_steps"),
            log(count("*") / count_if(isnull("log_pause"))).alias(
                "log_steps_per_visit"
            ),
            avg("log_pause").alias("mean_log_pause"),
            stddev_pop("log_pause").alias("log_pause_spread"),
            (count("log_pause") == 0).cast("double").alias("never_lingers"),
            fraction_where(col("switches")).alias("switch_share"),
            fraction_where(col("opens")).alias("open_share"),
            fraction_where(col("buys")).alias("buy_share"),
            fraction_where(hour("event_time") < _NIGHT_ENDS_AT_HOUR).alias(
                "night_share"
            ),
        )
    )
    return user_features.fillna(0.0)


def classify_bots(events: DataFrame, labels: DataFrame, cutoff: date) -> DataFrame:
    """Return a ``robot_score`` from 0 to 1 for each user, trained on labels reviewed before ``cutoff``.

    ``split`` is ``train`` for users labelled before the cutoff, ``test`` for other labelled users, else ``unlabelled``.
    """
    user_features = extract_browsing_features(events)
    # Add squared terms because bots appear at both extremes of a feature, such as very fast or very slow.
    polynomial_features = [
        user_features[name] ** power
        for name in user_features.drop("user_id").columns
        for power in (1, 2)
    ]
    split = when(isnull("is_robot"), "unlabelled").when(
        col("reviewed_at") < start_of_day(cutoff), "train"
    )
    users = checkpoint_rows(
        user_features.join(labels, "user_id", "left").select(
            "user_id",
            split.otherwise("test").alias("split"),
            col("is_robot").cast("double").alias("label"),
            array_to_vector(array(*polynomial_features)).alias("features"),
        )
    )
    train_df = users.filter(col("split") == "train")
    bot_rate = train_df.select(zeroifnull(avg("label"))).first()[0]
    score = lit(bot_rate)
    if 0 < bot_rate < 1:
        users = (
            LogisticRegression(regParam=0.003, tol=1e-4).fit(train_df).transform(users)
        )
        score = vector_to_array(col("probability"))[1]
    return users.select("user_id", "split", score.alias("robot_score"))


def segment_users(
    events: DataFrame, num_segments: int = 4, gap: int = DEFAULT_GAP, seed: int = 1
) -> DataFrame:
    """Cluster users with k-means on standardised logs of session count, mean duration, product count and cart adds.

    Segments are numbered from 0 in order of increasing engagement. Raises ``RuntimeError`` if k-means fails to converge.
    """
    session_stats = (
        gap_session_table(events, gap=gap)
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"), avg(session_duration()).alias("mean_seconds")
        )
    )
    product_stats = events.groupBy("user_id").agg(
        count_distinct("product").alias("products"),
        count_if(col("event_type") == CART_ADD).alias("cart_adds"),
    )
    users = checkpoint_rows(session_stats.join(product_stats, "user_id"))
    # KMeans fails unless initialisation finds k distinct centroids; each initialisation step adds at least one.
    k = users.select(*_SEGMENT_FEATURES).distinct().limit(num_segments).count()
    if k < 2:
        return users.withColumn("segment", lit(0))

    features_df = users.withColumn(
        "logs", array_to_vector(array(*map(log1p, _SEGMENT_FEATURES)))
    )
    features_df = (
        StandardScaler(withMean=True, inputCol="logs", outputCol="features")
        .fit(features_df)
        .transform(features_df)
    )
    model = KMeans(k=k, initSteps=k, seed=seed, maxIter=_MOST_STEPS, tol=0.01).fit(
        features_df
    )
    if model.summary.numIter >= _MOST_STEPS:
        raise RuntimeError(f"the segments have not settled after {_MOST_STEPS} steps")
    centroids = model.clusterCenters()
    clusters_by_engagement = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = (array_position(lit(clusters_by_engagement), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(*users.columns, segment.alias("segment"))
