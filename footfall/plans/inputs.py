"""Input DataFrames shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.gaps import gap_session_table
from footfall.schema import DEFAULT_GAP
from footfall.sources.events import usable_events
from footfall.sources.tables import read_table


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shop events with a non-null timestamp, user and category."""
    return usable_events(read_table(spark, data_dir, "shop_events"))


def user_events(spark: SparkSession, data_dir: str, *required: str) -> DataFrame:
    """Read shop events whose timestamp, user and any other ``required`` columns are non-null."""
    return usable_events(
        read_table(spark, data_dir, "shop_events"), ["user_id", *required]
    )


def tracked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the second storefront's events with a non-null timestamp, user, category and tracker session id."""
    return usable_events(
        read_table(spark, data_dir, "tagged_events"),
        ["user_id", "category", "session_id"],
    )


def shop_sessions(
    spark: SparkSession, data_dir: str, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Sessionize shop events by inactivity gap, per user and category."""
    return gap_session_table(category_events(spark, data_dir), gap=gap)
