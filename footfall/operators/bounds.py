"""Compute session start and end times for events that already have a ``session_id``, regardless of its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.functions.sessions import session_duration
from footfall.operators.joins import join_lookup
from footfall.schema import END, SESSION_KEYS, START


def session_bounds(events: DataFrame, keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Aggregate sessionised events into one row per session. Each ``session_id`` is scoped to its ``keys``."""
    return (
        events.groupBy(*keys, "session_id")
        .agg(
            F.min("event_time").alias(START),
            F.max("event_time").alias(END),
            count("*").alias("event_count"),
        )
        .select(
            *keys,
            "session_id",
            START,
            END,
            session_duration().alias("session_duration"),
            "event_count"
        )
    )


def attach_bounds(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add the session start and end times to each event, using precomputed ``bounds`` if provided.

    Uses an aggregation and a join instead of a window, so a very large session can stay distributed across tasks.
    """
    join_keys = [*keys, "session_id"]
    bounds = session_bounds(events, keys) if bounds is None else bounds
    return join_lookup(events, bounds.select(*join_keys, START, END), join_keys)
