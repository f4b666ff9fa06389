"""Streaming sessionization that writes each finalized session once and never updates it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from footfall.functions.clock import HOUR, add_seconds, seconds_between, whole_seconds
from footfall.jobs.concurrency import run_concurrently
from footfall.operators.spans import event_spans, merge_spans
from footfall.schema import (
    DEFAULT_GAP,
    END,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    SESSION_COLUMNS,
    SESSION_KEYS,
    SESSION_SCHEMA,
)
from footfall.sources.events import usable_events
from footfall.sources.scratch import checkpoint_rows
from footfall.sources.store import Table
from footfall.streaming.job import StreamJob

FINISHED = Table("finished_sessions", SESSION_SCHEMA)
LATE_EVENTS = Table("late_events", f"{EVENT_SCHEMA}, received_at timestamp_ntz")
OPEN_SESSIONS = Table("open_sessions", SESSION_SCHEMA)
RECENT_EVENTS = Table("recent_events", EVENT_SCHEMA)


class DeadlineSessionStream(StreamJob):
    """Deduplicates and sessionizes events received within ``deadline`` seconds of their event time.

    Batches must arrive in ``received_at`` order. The watermark (``horizon``) is the latest arrival time minus the
    deadline; older events are no longer accepted. It is based on the collector's clock, so clock skew on one device
    cannot make other events late. State is limited to events since the watermark, which may still be redelivered,
    and sessions that end within the gap of the watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: int = DEFAULT_GAP,
        deadline: int = HOUR,
    ):
        super().__init__(spark, folder)
        self._gap, self._deadline = gap, deadline
        self.store.require_setting("gap", gap)

    def absorb(self, batch: DataFrame) -> None:
        event_time = col("event_time")
        valid_rows = batch.dropna(subset=[*SESSION_KEYS, "event_time"])
        # The watermark check only matters for out-of-order batches, and stops them from affecting finalized sessions.
        is_late = col("received_at") > add_seconds(event_time, self._deadline)
        is_late |= coalesce(event_time < self._horizon(), lit(False))

        next_watermark = greatest(
            self._horizon(), add_seconds(F.max("received_at"), -self._deadline)
        )
        self.store.notes["horizon"] = batch.select(
            next_watermark.cast("string")
        ).first()[0]
        watermark = self._horizon()

        events = (
            valid_rows.filter(~is_late)
            .select(*EVENT_COLUMNS)
            .unionByName(self.store.read(RECENT_EVENTS))
            .distinct()
        )
        sessions = checkpoint_rows(
            self._open_sessions_with(events.filter(event_time < watermark))
        )
        is_finished = seconds_between(END, whole_seconds(watermark)) > self._gap
        run_concurrently(
            self.store.spark,
            lambda: self.store.append(FINISHED, sessions.filter(is_finished)),
            lambda: self.store.append(LATE_EVENTS, valid_rows.filter(is_late)),
            lambda: self.store.replace(OPEN_SESSIONS, sessions.filter(~is_finished)),
            lambda: self.store.replace(
                RECENT_EVENTS, events.filter(event_time >= watermark)
            ),
        )

    def finished_sessions(self) -> DataFrame:
        """Return the finalized sessions, which can no longer change."""
        return self.store.read(FINISHED)

    def late_events(self) -> DataFrame:
        """Return the events excluded for arriving after the deadline."""
        return self.store.read(LATE_EVENTS)

    def result(self) -> DataFrame:
        """Return the finalized sessions and a snapshot of the open ones. The stream can continue afterwards."""
        return self.finished_sessions().unionByName(
            self._open_sessions_with(self.store.read(RECENT_EVENTS))
        )

    def _horizon(self) -> Column:
        return lit(self.store.notes.get("horizon")).cast("timestamp_ntz")

    def _open_sessions_with(self, events: DataFrame) -> DataFrame:
        spans = (
            event_spans(usable_events(events))
            .select(*SESSION_COLUMNS)
            .unionByName(self.store.read(OPEN_SESSIONS))
        )
        return merge_spans(spans, SESSION_KEYS, self._gap, {"event_count": F.sum})
