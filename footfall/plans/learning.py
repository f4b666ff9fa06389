"""Machine learning queries. The default cutoffs hold out the last week of the shop's data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.clock import start_of_day
from footfall.models import (
    anomalies,
    forecast,
    session_gap,
    session_outcomes,
    suggestions,
    users,
)
from footfall.operators.moves import product_moves
from footfall.plans.inputs import category_events, shop_sessions, user_events
from footfall.sources.tables import read_table

EVENT_CUTOFF = date(2025, 3, 31)
VERDICT_CUTOFF = date(2025, 4, 14)


def learn_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's inactivity gap from its users' inter-event times."""
    return session_gap.learn_session_gap(category_events(spark, data_dir))


def predict_session_duration(
    spark: SparkSession, data_dir: str, cutoff: date = EVENT_CUTOFF
) -> DataFrame:
    """Predict the duration of each session from the cutoff onward, using features known at its first second."""
    return session_outcomes.predict_session_duration(
        category_events(spark, data_dir), cutoff
    )


def predict_session_cart(
    spark: SparkSession, data_dir: str, cutoff: date = EVENT_CUTOFF
) -> DataFrame:
    """Predict add-to-cart for each session from the cutoff onward, using features known at its first second."""
    return session_outcomes.predict_session_cart(
        category_events(spark, data_dir), cutoff
    )


def classify_robots(
    spark: SparkSession, data_dir: str, cutoff: date = VERDICT_CUTOFF
) -> DataFrame:
    """Compute a bot score for each user with a classifier trained on the behaviour of manually reviewed accounts."""
    return users.classify_bots(
        user_events(spark, data_dir),
        read_table(spark, data_dir, "robot_reviews"),
        cutoff,
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by browsing frequency, duration and breadth."""
    return users.segment_users(category_events(spark, data_dir))


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = EVENT_CUTOFF
) -> DataFrame:
    """Recommend five unseen products per user, based on all browsing history before the cutoff."""
    history = user_events(spark, data_dir, "product").filter(
        col("event_time") < start_of_day(cutoff)
    )
    return suggestions.recommend_products(history)


def predict_next_product(
    spark: SparkSession, data_dir: str, cutoff: date = EVENT_CUTOFF
) -> DataFrame:
    """Predict the three most likely next products for each transition from the cutoff onward."""
    return suggestions.predict_next_product(
        product_moves(user_events(spark, data_dir, "product")), cutoff
    )


def forecast_hourly_sessions(
    spark: SparkSession, data_dir: str, cutoff: date = EVENT_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly session starts per category for the week beginning at the cutoff."""
    return forecast.forecast_hourly_sessions(shop_sessions(spark, data_dir), cutoff)


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's anomaly score from its duration, event rate and event mix relative to its category."""
    return anomalies.score_session_anomalies(category_events(spark, data_dir))
