"""Append-only streaming jobs for CSV ingestion and matching events to stored sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from footfall.functions.clock import add_seconds
from footfall.jobs.concurrency import run_concurrently
from footfall.operators.session_tables import match_sessions, usable_sessions
from footfall.schema import DEFAULT_GAP, END, EVENT_SCHEMA, START
from footfall.sources.csv_events import events_from_text, text_lines
from footfall.sources.events import usable_events
from footfall.sources.scratch import checkpoint_rows
from footfall.sources.store import Table
from footfall.streaming.job import StreamJob

LOADED_EVENTS = Table("events", f"file_path string, file_name string, {EVENT_SCHEMA}")
MATCHED_EVENTS = Table("matched_events", f"{EVENT_SCHEMA}, session_id string")
UNMATCHED_EVENTS = Table("unmatched_events", EVENT_SCHEMA)


def watch_csv_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Create the input stream for :class:`CsvIngestStream`. Only move fully written files into the folder."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return text_lines(reader, folder)


class CsvIngestStream(StreamJob):
    """Appends the valid rows of each new CSV file to a typed event table, mapping columns by the file's header."""

    def absorb(self, batch: DataFrame) -> None:
        self.store.append(LOADED_EVENTS, events_from_text(batch))

    def result(self) -> DataFrame:
        return self.store.read(LOADED_EVENTS)


class SessionMatchStream(StreamJob):
    """Appends each event with the ID of its matching stored session, routing unmatched events to a separate table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sessions: DataFrame,
        gap: int = DEFAULT_GAP,
    ):
        super().__init__(spark, folder)
        self._sessions, self._gap = sessions, gap

    def absorb(self, batch: DataFrame) -> None:
        events = usable_events(batch)
        match_results = checkpoint_rows(
            match_sessions(
                events, usable_sessions(self._sessions_near(events)), gap=self._gap
            )
        )
        run_concurrently(
            self.store.spark,
            lambda: self.store.append(
                MATCHED_EVENTS, match_results.filter(isnotnull("session_id"))
            ),
            lambda: self.store.append(
                UNMATCHED_EVENTS, match_results.filter(isnull("session_id"))
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read(MATCHED_EVENTS)

    def unmatched_events(self) -> DataFrame:
        """Return the events that matched no session and were retained for later processing."""
        return self.store.read(UNMATCHED_EVENTS)

    def _sessions_near(self, events: DataFrame) -> DataFrame:
        """Filter to sessions within the gap of the events' time range to avoid shuffling the rest."""
        bounds = events.select(
            *(bound.cast("string") for bound in _time_range())
        ).first()
        min_time, max_time = (lit(bound).cast("timestamp_ntz") for bound in bounds)
        within_upper_bound = col(START) < add_seconds(max_time, self._gap + 1)
        return self._sessions.filter(
            within_upper_bound & (col(END) >= add_seconds(min_time, -self._gap))
        )


def ingest_summary(loaded_events: DataFrame) -> DataFrame:
    """Return the event count and time range per file and category."""
    return loaded_events.groupBy("file_name", "category").agg(
        count("*").alias("event_count"), *_time_range()
    )


def match_summary(matched_events: DataFrame) -> DataFrame:
    """Return the count and time range of matched events per stored session."""
    return matched_events.groupBy("session_id").agg(
        count("*").alias("matched_events"), *_time_range()
    )


def _time_range() -> list[Column]:
    return [
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    ]
