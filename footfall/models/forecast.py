"""Forecast hourly session starts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from footfall.functions.clock import HOUR, start_of_day, add_seconds, time_bucket
from footfall.schema import START
from footfall.sources.scratch import checkpoint_rows

HOURS_PER_WEEK = 168

# Session count at which a category's hourly profile has the same weight as the site-wide prior.
_SHRINKAGE_PRIOR_SESSIONS = 2000


def forecast_hourly_sessions(
    sessions: DataFrame, cutoff: date, half_weight_weeks: float = 8
) -> DataFrame:
    """Return actual ``sessions`` and the ``forecast`` per known category and hour for the week from ``cutoff``.

    Hourly counts per category are noisy, so the forecast multiplies three pooled factors: the category's sessions
    per day, the site-wide day-of-week seasonality, and the category's hour-of-day seasonality, shrunk towards the
    site-wide profile. Every past day with a session on the site contributes, regardless of age. Its weight is 0.5
    after ``half_weight_weeks``, and then decays with the inverse square of its age.
    """
    hour = col("hour")
    hour_offset = (
        time_bucket(START, HOUR) - time_bucket(start_of_day(cutoff), HOUR)
    ).alias("hour")
    counts = checkpoint_rows(
        sessions.groupBy("category", hour_offset)
        .agg(count("*").alias("starts"))
        .filter(hour < HOURS_PER_WEEK)
    )
    weight = when(
        hour < 0, 1 / (1 + (floor(hour / HOURS_PER_WEEK) / half_weight_weeks) ** 2)
    )
    past_days = (
        counts.filter(hour < 0)
        .select(floor(hour / 24).alias("day"), weight.alias("weight"))
        .distinct()
    )
    weight_by_weekday = dict(
        past_days.groupBy(pmod("day", lit(7))).sum("weight").collect()
    )
    weekday_weights = [weight_by_weekday.get(weekday, 0.0) for weekday in range(7)]

    week_hours = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias("hour")
    grid = (
        counts.filter(hour < 0)
        .select("category")
        .distinct()
        .select("category", week_hours)
    )
    hour_of_week_counts = counts.groupBy(
        "category", pmod(hour, lit(HOURS_PER_WEEK)).alias("hour")
    ).agg(
        F.sum(weight * col("starts")).alias("past"),
        F.sum(when(hour >= 0, col("starts"))).alias("sessions"),
    )
    dense_counts = grid.join(hour_of_week_counts, ["category", "hour"], "left").fillna(
        0, ["past", "sessions"]
    )

    site_counts = [0.0] * HOURS_PER_WEEK
    for row in (
        hour_of_week_counts.groupBy(hour)
        .agg(zeroifnull(F.sum("past")).alias("past"))
        .collect()
    ):
        site_counts[row.hour] = row.past
    weekday = (hour / 24).cast("int")
    hour_of_day = hour % 24
    category_total = F.sum("past").over(Window.partitionBy("category"))
    category_hour_total = F.sum("past").over(
        Window.partitionBy("category", hour_of_day)
    )
    prior = _SHRINKAGE_PRIOR_SESSIONS * get(
        lit(_compute_hourly_shares(site_counts)), hour_of_day
    )
    hour_share = (category_hour_total + prior) / (
        category_total + _SHRINKAGE_PRIOR_SESSIONS
    )
    forecast = (
        category_total
        * get(lit(_compute_weekday_shares(site_counts, weekday_weights)), weekday)
        * hour_share
    )
    hour_start = add_seconds(start_of_day(cutoff), hour * HOUR)
    return dense_counts.select(
        "category",
        hour_start.alias("hour_start"),
        "sessions",
        forecast.alias("forecast"),
    )


def _compute_hourly_shares(site_counts: list[float]) -> list[float]:
    """Return the share of sessions in each hour of the day, with add-one smoothing."""
    return [
        (sum(site_counts[hour::24]) + 1) / (sum(site_counts) + 24) for hour in range(24)
    ]


def _compute_weekday_shares(
    site_counts: list[float], weekday_weights: list[float]
) -> list[float]:
    """Return each weekday's per-day share of all weighted sessions. Unobserved weekdays get the daily mean."""
    return [
        (
            sum(site_counts[24 * weekday : 24 * weekday + 24])
            / sum(site_counts)
            / weight
            if weight
            else 1 / (sum(weekday_weights) or 1)
        )
        for weekday, weight in enumerate(weekday_weights)
    ]
