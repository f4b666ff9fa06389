"""Approximate queries backed by data sketches."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.inputs import category_events, shop_sessions
from footfall.reports import sketches
from footfall.sources.scratch import scratch_folder
from footfall.sources.tables import replace_table


def approx_distinct_users(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store daily user sketches per category, and use them to estimate daily, weekly and all-time distinct users."""
    daily_sketches = sketches.daily_user_sketches(category_events(spark, data_dir))
    return sketches.distinct_users(
        replace_table(daily_sketches, folder or scratch_folder(spark, "user_sketches"))
    )


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store daily session duration sketches per category, and use them to estimate percentiles."""
    daily_sketches = sketches.daily_duration_sketches(shop_sessions(spark, data_dir))
    return sketches.duration_quantiles(
        replace_table(
            daily_sketches, folder or scratch_folder(spark, "duration_sketches")
        )
    )


def approx_dominant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who produce at least 1% of a category's events and so dominate its event-weighted time."""
    return sketches.dominant_users(category_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of categories."""
    return sketches.audience_overlap(category_events(spark, data_dir))
