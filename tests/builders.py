"""Test data builders. Timestamps are given as offsets in seconds from ``MIDNIGHT``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.schema import END, EVENT_SCHEMA, START

MIDNIGHT = datetime(2024, 1, 1)


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def event(
    seconds: float | None, product="p", category="c", user="u", action="open_page"
) -> tuple:
    return category, product, user, None if seconds is None else at(seconds), action


def events(spark: SparkSession, *rows: tuple | float) -> DataFrame:
    """Build an events DataFrame. A number is shorthand for a default event at that offset."""
    return spark.createDataFrame(
        [row if isinstance(row, tuple) else event(row) for row in rows], EVENT_SCHEMA
    )


def stored_sessions(spark: SparkSession, *bounds: tuple[int, int]) -> DataFrame:
    """Build sessions ``s1``, ``s2``, ... for the default user and category, each with one event at its start time."""
    rows = [
        (f"s{n}", "u", "c", at(start), at(end), [event(start)])
        for n, (start, end) in enumerate(bounds, 1)
    ]
    columns = f"session_id string, user_id string, category string, {START} timestamp_ntz, {END} timestamp_ntz"
    return spark.createDataFrame(
        rows, f"{columns}, events array<struct<{EVENT_SCHEMA}>>"
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the columns as sorted tuples, nulls first, with timestamps converted to offsets in seconds."""

    def normalize_value(value: object) -> object:
        return (
            (value - MIDNIGHT).total_seconds() if isinstance(value, datetime) else value
        )

    rows = [
        tuple(map(normalize_value, row))
        for row in df.select(*(columns or df.columns)).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
