"""Build, merge, extend, search and flatten session tables with nested events.

A session's events are stored in one array, so each session must fit in a task's memory; a user's sessions are
spread over many tasks. For feeds with unbounded sessions, label the events instead, or use
:func:`collect_session_pages`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.functions.clock import (
    add_seconds,
    seconds_between,
    time_bucket,
    whole_seconds,
)
from footfall.functions.sessions import hashed_session_id
from footfall.operators.copies import collapse_duplicates, expand_duplicates
from footfall.operators.gaps import label_events
from footfall.operators.joins import union_by_name
from footfall.operators.scans import forward_asof_join_min, with_running_aggregate
from footfall.operators.spans import label_spans
from footfall.schema import DEFAULT_GAP, END, EVENT_COLUMNS, SESSION_KEYS, START


def usable_sessions(
    sessions: DataFrame, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Truncate session bounds to whole seconds and keep sessions with non-null keys and start <= end."""
    truncated = sessions.dropna(subset=list(keys)).withColumns(
        {START: whole_seconds(START), END: whole_seconds(END)}
    )
    return truncated.filter(col(START) <= col(END))


def collect_sessions(
    events: DataFrame, keys: Sequence[str] = SESSION_KEYS, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Return one row per gap session with an opaque id, its bounds and a time-ordered ``events`` array."""
    return _collect_session_events(label_events(events, keys, gap), keys)


def collect_session_pages(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    gap: int = DEFAULT_GAP,
    page_seconds: int = 900,
    part_events: int = 1000,
) -> DataFrame:
    """Collect sessions like :func:`collect_sessions`, split into rows of bounded size without dropping events.

    Each ``page`` covers ``page_seconds`` of a session, and each ``part`` holds up to ``part_events`` consecutive events
    of a page. Both are zero-based. Only sessions with more than ``part_events`` events need a running count.
    """
    event_fields = _event_struct_fields(keys)
    page_keys = [*keys, START, END, "page"]
    page_number = floor(seconds_between(START, "event_time") / page_seconds)
    labelled = label_events(events, keys, gap).withColumn("page", page_number)
    fits_one_part = col("session_rows") <= part_events
    minute_bucket = time_bucket("event_time", 60)
    deduplicated = collapse_duplicates(
        labelled.filter(~fits_one_part).select(*page_keys, *event_fields)
    ).repartition(*page_keys, minute_bucket)
    running_counts = with_running_aggregate(
        deduplicated,
        "_through",
        "sum",
        "copies",
        page_keys,
        event_fields,
        minute_bucket,
    )
    part_number = floor((col("_through") - col("copy_number")) / part_events)
    small_session_events = labelled.filter(fits_one_part).select(
        *page_keys, *event_fields, lit(0).alias("part")
    )
    large_session_events = expand_duplicates(running_counts).select(
        *page_keys, *event_fields, part_number.alias("part")
    )
    return _collect_session_events(
        small_session_events.union(large_session_events), keys, "page", "part"
    )


def merge_sessions(
    *tables: DataFrame, keys: Sequence[str] = SESSION_KEYS, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Merge sessions from one or more tables that overlap or are at most ``gap`` seconds apart.

    A merged session keeps the id of its earliest input session, and ``buffer_count`` is the number of input sessions.
    Sessions are deduplicated within each table.
    """
    merged = _merge_parts(
        union_by_name(*(_sessions_to_parts(table, keys) for table in tables)), keys, gap
    )
    return merged.select(*keys, "session_id", START, END, "buffer_count", "events")


def extend_sessions(
    sessions: DataFrame,
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    gap: int = DEFAULT_GAP,
) -> DataFrame:
    """Add events, in any order, to stored sessions. Each event extends a session, merges several or starts a new one.

    ``stored_session_id`` is the id of the earliest stored session in the merge, or null if all its events are new.
    """
    event_parts = events.select(
        *keys,
        col("event_time").alias("part_start"),
        col("event_time").alias("part_end"),
        array(struct(*_event_struct_fields(keys))).alias("events"),
    )
    merged = _merge_parts(
        union_by_name(_sessions_to_parts(sessions, keys), event_parts), keys, gap
    )
    stored_id = col("session_id").alias("stored_session_id")
    return merged.select(
        *keys, START, END, stored_id, "buffer_count", "added_events", "events"
    )


def match_sessions(
    events: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    gap: int = DEFAULT_GAP,
) -> DataFrame:
    """Label each event with the id and bounds of the first stored session within ``gap`` seconds, or nulls if none.

    Sessions are ordered by start, end and id. Among those whose end plus ``gap`` is at or after the event time, only
    the first needs checking, since the others start no earlier. This allows an as-of join instead of a range join.
    """
    session_timeouts = sessions.select(
        *keys,
        add_seconds(END, gap).alias("event_time"),
        struct(START, END, "session_id").alias("_session"),
    )
    candidates = forward_asof_join_min(
        events, session_timeouts, keys, "event_time", "_session"
    )
    match = when(
        seconds_between("event_time", f"_session.{START}") <= gap, col("_session")
    )
    return candidates.select(
        *events.columns,
        *(match[name].alias(name) for name in ("session_id", START, END)),
    )


def explode_sessions(sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions and explode them into one labelled row per event, preserving the stored values.

    Event columns missing from the nested struct are taken from the session row.
    """
    nested_fields = sessions.schema["events"].dataType.elementType.names
    exploded = _deduplicate_sessions(sessions).withColumn("member", explode("events"))
    columns = [
        col(f"member.{name}" if name in nested_fields else name)
        for name in EVENT_COLUMNS
    ]
    return exploded.select(*columns, "session_id", START, END)


def _collect_session_events(
    labelled: DataFrame, keys: Sequence[str], *extra_keys: str
) -> DataFrame:
    sessions = labelled.groupBy(*keys, START, END, *extra_keys).agg(
        count("*").alias("event_count"),
        sort_array(collect_list(struct(*_event_struct_fields(keys)))).alias("events"),
    )
    return sessions.select(
        *keys,
        hashed_session_id(keys).alias("session_id"),
        *sessions.columns[len(keys) :],
    )


def _deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions on every column except ``events``, to avoid comparing the arrays."""
    return sessions.dropDuplicates(sessions.drop("events").columns)


def _event_struct_fields(keys: Sequence[str]) -> list[str]:
    return [
        "event_time",
        *(name for name in EVENT_COLUMNS if name not in ("event_time", *keys)),
    ]


def _sessions_to_parts(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    def normalize_event(event: Column) -> Column:
        time_field, *other_fields = _event_struct_fields(keys)
        return struct(
            whole_seconds(event[time_field]).alias(time_field),
            *(event[name].alias(name) for name in other_fields),
        )

    parts = _deduplicate_sessions(
        sessions.withColumn("events", transform("events", normalize_event))
    )
    return parts.select(
        *keys,
        "session_id",
        col(START).alias("part_start"),
        col(END).alias("part_end"),
        "events",
    )


def _merge_parts(parts: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    is_stored = col("session_id").isNotNull()
    first_stored = F.min(
        when(is_stored, struct("part_start", "part_end", "session_id"))
    )
    return (
        label_spans(parts, keys, gap, "part_start", "part_end")
        .groupBy(*keys, START, END)
        .agg(
            first_stored["session_id"].alias("session_id"),
            count_if(is_stored).alias("buffer_count"),
            count_if(~is_stored).alias("added_events"),
            sort_array(flatten(collect_list("events"))).alias("events"),
        )
    )
