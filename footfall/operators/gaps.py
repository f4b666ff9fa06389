"""Gap-based sessionization: maximal runs of a key's events with consecutive events at most ``gap`` seconds apart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.functions.sessions import hashed_session_id, readable_session_id
from footfall.operators.spans import (
    Aggregations,
    cell_labels,
    cell_of,
    event_spans,
    merge_spans,
    join_labels,
    label_spans,
)
from footfall.schema import DEFAULT_GAP, END, SESSION_KEYS, START


def gap_session_table(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    gap: Column | int = DEFAULT_GAP,
    folds: Aggregations | None = None,
) -> DataFrame:
    """Return one row per session with its keys, bounds, ``event_count`` and any columns aggregated by ``folds``."""
    return merge_spans(
        event_spans(events), keys, gap, {"event_count": F.sum, **(folds or {})}
    )


def label_events(
    events: DataFrame, keys: Sequence[str] = SESSION_KEYS, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Label each event with its session's ``session_number``, bounds and size (``session_rows``)."""
    return label_spans(events, keys, gap, "event_time", "event_time")


def gap_sessions(
    events: DataFrame, keys: Sequence[str] = SESSION_KEYS, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Label each event with its session bounds and an id built from the keys and the per-key session number."""
    session_id = readable_session_id(keys).alias("session_id")
    return label_events(events, keys, gap).select(
        *events.columns, session_id, START, END
    )


def aggregate_sessions(
    events: DataFrame, keys: Sequence[str] = SESSION_KEYS, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Label each event with its session bounds and an opaque session id that is unique across the table.

    Equivalent to collecting each session's events and exploding them again, but without materializing the arrays.
    """
    session_id = hashed_session_id(keys).alias("session_id")
    return label_events(events, keys, gap).select(
        *events.columns, session_id, START, END
    )


def aggregate_session_groups(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
    keys: Sequence[str] = SESSION_KEYS,
    gap: int = DEFAULT_GAP,
) -> DataFrame:
    """Partially aggregate each session's events by ``group_cols``, with the same labels as :func:`label_events`.

    A session may have several groups per value. Each has ``event_count``, ``first_time``, ``last_time`` and any
    additional ``aggregates``. Within-session analyses start here to avoid shuffling individual events.
    """
    groups = events.groupBy(*keys, cell_of("event_time", gap), *group_cols).agg(
        count("*").alias("event_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        *aggregates,
    )
    return join_labels(groups, cell_labels(event_spans(events), keys, gap), keys)


def aggregate_session_details(
    events: DataFrame, *detail_cols: str, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Roll up :func:`aggregate_session_groups` to one row per session and ``detail_cols`` value, including null."""
    return (
        aggregate_session_groups(events, detail_cols, gap=gap)
        .groupBy(
            *SESSION_KEYS, "session_number", START, END, "session_rows", *detail_cols
        )
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )
