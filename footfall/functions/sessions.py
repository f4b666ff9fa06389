"""Column expressions for session durations, weights and ids."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, md5, struct, to_json

from footfall.functions.clock import epoch_seconds, seconds_between
from footfall.schema import END, START

Weighting = Literal["event", "session"]


def session_duration() -> Column:
    """Return the session duration in seconds. Bounds are inclusive, so a single-event session lasts one second."""
    return seconds_between(START, END) + 1


def session_weight(weighting: Weighting = "event") -> Column:
    """Return a session's contribution to time spent: its duration counted once per event or once per session."""
    if weighting == "event":
        return session_duration() * col("event_count")
    if weighting == "session":
        return session_duration()
    raise ValueError(f"weighting must be 'event' or 'session', not {weighting!r}")


def readable_session_id(keys: Sequence[str]) -> Column:
    """Concatenate the keys and ``session_number`` with underscores. Ids can collide if keys contain underscores."""
    return concat_ws("_", *keys, "session_number")


def hashed_session_id(keys: Sequence[str]) -> Column:
    """Hash the keys and session start. Unlike a random id, the result is stable across task retries and reruns."""
    return md5(to_json(struct(*keys, epoch_seconds(START).alias("start"))))
