"""Sessionise events with an inactivity timeout and a maximum session duration."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    floor,
    lit,
    pmod,
    when,
)

from footfall.functions.clock import epoch_seconds, seconds_between
from footfall.operators.joins import broadcast_if_small
from footfall.operators.python_tasks import runs_on_executors
from footfall.operators.spans import (
    CELL,
    cell_of,
    event_spans,
    span_aggregates,
    number_cells,
)
from footfall.schema import DEFAULT_GAP, END, SESSION_KEYS, START
from footfall.sources.scratch import checkpoint_rows

DEFAULT_CAP_SECONDS = 900

_WORD_BITS = 64
_MAX_BUCKET_SECONDS = 5 * _WORD_BITS


def capped_sessions(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    gap: int = DEFAULT_GAP,
    cap: int = DEFAULT_CAP_SECONDS,
) -> DataFrame:
    """Return one row per session, with its start reason in ``opened_by``: ``first``, ``gap`` or ``cap``.

    An event more than ``cap`` seconds after its session's start begins a new session. Gap sessions within the cap
    are returned unchanged. In longer ones each split depends on the previous split, which no window can express, so
    a task scans the time buckets in order. It reads one bit per second; events are counted afterwards with a join.
    """
    max_offset = min(gap, cap, _MAX_BUCKET_SECONDS - 1)
    buckets = checkpoint_rows(_build_occupancy_buckets(events, keys, gap, max_offset))
    exceeds_cap = seconds_between(START, END) > cap
    short_sessions = buckets.filter(~exceeds_cap & col("opens_session")).select(
        *keys, START, END, "event_count", "opened_by"
    )

    partition_keys = [*keys, "session_start"]
    sorted_buckets = (
        buckets.filter(exceeds_cap)
        .select(
            *keys,
            CELL,
            "opened_by",
            epoch_seconds(START).alias("session_start"),
            "opens_session",
            "occupied",
        )
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, CELL)
    )
    schema = sorted_buckets.withColumns(
        {"carried": col(CELL), "opened": col(CELL)}
    ).schema
    starts_by_bucket = sorted_buckets.mapInArrow(
        partial(_propagate_session_starts, width=max_offset + 1, cap=cap), schema
    ).drop("occupied")
    capped_start = when(epoch_seconds(START) >= col("opened"), col("opened")).otherwise(
        col("carried")
    )
    reason = when(capped_start == col("session_start"), col("opened_by")).otherwise(
        "cap"
    )
    split_sessions = (
        event_spans(
            events.select(*keys, "event_time", cell_of("event_time", max_offset))
        )
        .join(broadcast_if_small(starts_by_bucket), [*keys, CELL])
        .groupBy(*keys, capped_start.alias("opening"), reason.alias("opened_by"))
        .agg(*span_aggregates({"event_count": F.sum}))
    )
    return short_sessions.unionByName(split_sessions.drop("opening"))


def _build_occupancy_buckets(
    events: DataFrame, keys: Sequence[str], gap: int, max_offset: int
) -> DataFrame:
    """Build buckets of ``max_offset + 1`` seconds with a per-second ``occupied`` bitmap and gap session aggregates."""
    offset = pmod(epoch_seconds(START), lit(max_offset + 1)).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), offset % _WORD_BITS)
    bitmap_words = [
        bit_or(when(floor(offset / _WORD_BITS) == word_index, bit).otherwise(0))
        for word_index in range(max_offset // _WORD_BITS + 1)
    ]
    buckets = (
        event_spans(events)
        .groupBy(*keys, cell_of(START, max_offset))
        .agg(
            *span_aggregates({"event_count": F.sum}),
            array(*bitmap_words).alias("occupied"),
        )
    )
    session_window = Window.partitionBy(*keys, "session_number")
    return number_cells(buckets, keys, gap).withColumns(
        {
            START: F.min(START).over(session_window),
            END: F.max(END).over(session_window),
            "event_count": F.sum("event_count").over(session_window),
            "opened_by": when(col("session_number") == 1, "first").otherwise("gap"),
        }
    )


@runs_on_executors
def _propagate_session_starts(
    batches: Iterator[pa.RecordBatch], width: int, cap: int
) -> Iterator[pa.RecordBatch]:
    """Add the current session's start in epoch seconds, before (``carried``) and after (``opened``) each bucket.

    A bucket spans no more than the cap, so it contains at most one split.
    """
    current_start = 0
    for batch in batches:
        starts_before, starts_after = [], []
        for bucket in batch.select(
            [CELL, "session_start", "opens_session", "occupied"]
        ).to_pylist():
            current_start = (
                bucket["session_start"] if bucket["opens_session"] else current_start
            )
            starts_before.append(current_start)
            cap_offset = max(0, current_start + cap + 1 - bucket[CELL] * width)
            bitmap = sum(
                word % 2**_WORD_BITS << _WORD_BITS * index
                for index, word in enumerate(bucket["occupied"])
            )
            if bits_after_cap := bitmap >> cap_offset:
                current_start = (
                    bucket[CELL] * width
                    + cap_offset
                    + (bits_after_cap & -bits_after_cap).bit_length()
                    - 1
                )
            starts_after.append(current_start)
        yield batch.append_column("carried", pa.array(starts_before)).append_column(
            "opened", pa.array(starts_after)
        )
