"""Incrementally update stored sessions and reports, applying each batch of events (a delivery) exactly once."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from footfall.functions.clock import explode_date_range, start_of_day, truncate_to_week
from footfall.jobs.stored_sessions import StoredSessions
from footfall.operators.gaps import gap_session_table
from footfall.reports.traffic import daily_report
from footfall.schema import DEFAULT_GAP, END, SESSION_KEYS, SESSION_SCHEMA, START
from footfall.sources.events import usable_events
from footfall.sources.scratch import checkpoint_rows, scratch_folder
from footfall.sources.store import Store, Table, partition_names
from footfall.sources.tables import replace_table

CHANGE_LOG = Table(
    "change_log",
    f"delivery string, {SESSION_SCHEMA}, added_events bigint, replaced_sessions bigint, change string",
)
DAILY_REPORT = Table(
    "daily_report",
    "session_day date, category string, sessions bigint, users bigint, event_count bigint, median bigint, "
    "restated boolean",
    lambda: col("session_day"),
)


class WeeklySessions:
    """A session table updated weekly. ``last_delivery`` is the latest delivery that added an event to the session."""

    def __init__(self, spark: SparkSession, folder: str, gap: int = DEFAULT_GAP):
        self._store, self._gap = Store(spark, folder), gap
        schema = f"{SESSION_SCHEMA}, last_delivery date"
        self._sessions = StoredSessions(
            self._store, gap, schema, {"last_delivery": F.max}
        )

    def deliver(self, week_start: date, events: DataFrame) -> None:
        """Merge the events of one week, identified by its Monday. No-op if that week was already applied."""
        if not self._store.has_applied(week_start.isoformat()):
            with self._store.transaction(week_start.isoformat()):
                self._sessions.merge(
                    usable_events(events).withColumn("last_delivery", lit(week_start))
                )

    def catch_up(self, events: DataFrame) -> None:
        """Backfill pending weeks by ``received_at``, oldest first. Each week in the input must be complete.

        A single pass sessionizes each pending week into its own partition, so individual deliveries do not rescan
        the input. Applied weeks are excluded with range predicates that Spark pushes down to the source. Spark's
        Parquet reader cannot skip data on ``timestamp_ntz``, so partition large inputs by a ``received_day`` date.
        """
        delivery_week = col("last_delivery")
        unapplied = _exclude_weeks(
            events,
            {date.fromisoformat(week_start) for week_start in self._store.sources()},
        )
        pending_events = usable_events(unapplied).withColumn(
            "last_delivery", truncate_to_week("received_at")
        )
        weekly_sessions = gap_session_table(
            pending_events, [*SESSION_KEYS, "last_delivery"], self._gap
        )
        staged = replace_table(
            weekly_sessions,
            scratch_folder(events.sparkSession, "deliveries"),
            "last_delivery",
        )
        for week_start in sorted(partition_names(staged, delivery_week)):
            with self._store.transaction(week_start):
                self._sessions.merge_table(
                    staged.filter(delivery_week == date.fromisoformat(week_start))
                )

    def sessions(self) -> DataFrame:
        """Return the stored sessions."""
        return self._sessions.read()


class SessionUpserts:
    """A session table with a change log that records ``new``, ``grown`` and ``fused`` sessions per late delivery."""

    def __init__(self, spark: SparkSession, folder: str, gap: int = DEFAULT_GAP):
        self._store = Store(spark, folder)
        self._sessions = StoredSessions(self._store, gap)

    def load(self, events: DataFrame) -> None:
        """Run the initial load of sessions from historical events. No-op if already loaded."""
        if not self._store.has_applied("initial load"):
            with self._store.transaction("initial load"):
                self._sessions.merge(usable_events(events))

    def upsert(self, delivery_id: str, events: DataFrame) -> None:
        """Merge late-arriving events and log the changes. No-op if ``delivery_id`` was already applied."""
        if not self._store.has_applied(delivery_id):
            with self._store.transaction(delivery_id):
                changes = self._sessions.merge(usable_events(events)).changes()
                self._store.append(
                    CHANGE_LOG, changes.withColumn("delivery", lit(delivery_id))
                )

    def sessions(self) -> DataFrame:
        """Return the current sessions."""
        return self._sessions.read()

    def changes(self, delivery_id: str) -> DataFrame:
        """Return the change log entries for a delivery."""
        return (
            self._store.read(CHANGE_LOG)
            .filter(col("delivery") == delivery_id)
            .drop("delivery")
        )


class RestatedReport:
    """The daily session report, stored by day and corrected for late events."""

    def __init__(self, spark: SparkSession, folder: str, gap: int = DEFAULT_GAP):
        self._store = Store(spark, folder)
        self._sessions = StoredSessions(self._store, gap)

    def load(self, events: DataFrame) -> None:
        """Run the initial load of sessions and the report from historical events. No-op if already loaded."""
        if not self._store.has_applied("initial load"):
            with self._store.transaction("initial load"):
                report = daily_report(
                    self._sessions.merge(usable_events(events)).arrivals
                )
                self._store.replace(
                    DAILY_REPORT, report.withColumn("restated", lit(False))
                )

    def restate(self, delivery_id: str, events: DataFrame) -> set[str]:
        """Apply late-arriving events and return the rewritten days. No-op if ``delivery_id`` was already applied."""
        if not self._store.has_applied("initial load"):
            raise RuntimeError("the report must be loaded before it can be restated")
        if self._store.has_applied(delivery_id):
            return set()
        with self._store.transaction(delivery_id):
            changes = self._sessions.merge(usable_events(events)).changes()
            # A changed session's date range covers the start dates of all the sessions it replaces.
            candidate_days = partition_names(changes, explode_date_range(START, END))
            current = daily_report(self._sessions.starting_on(candidate_days))
            diff = checkpoint_rows(
                _compare_reports(
                    self._store.read(DAILY_REPORT, candidate_days), current
                )
            )
            changed_days = partition_names(
                diff.filter("differs"), DAILY_REPORT.partition()
            )
            updated = diff.filter(
                col("session_day").cast("string").isin(*changed_days)
                & isnotnull("sessions")
            )
            self._store.replace(DAILY_REPORT, updated, changed_days)
        return changed_days

    def report(self) -> DataFrame:
        """Return the stored report. ``restated`` flags rows inserted or updated by a late delivery."""
        return self._store.read(DAILY_REPORT)


def _exclude_weeks(events: DataFrame, week_starts: set[date]) -> DataFrame:
    """Filter out rows received in the given weeks, using one range predicate per run of consecutive weeks."""
    week = timedelta(weeks=1)
    received_at = col("received_at")
    received_day = col("received_day")
    range_starts = sorted(
        week_start for week_start in week_starts if week_start - week not in week_starts
    )
    range_ends = sorted(
        week_start + week
        for week_start in week_starts
        if week_start + week not in week_starts
    )
    for start, end in zip(range_starts, range_ends):
        events = events.filter(
            (received_at < start_of_day(start)) | (received_at >= start_of_day(end))
        )
        if "received_day" in events.columns:
            events = events.filter((received_day < start) | (received_day >= end))
    return events


def _compare_reports(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join the current and stored reports; ``differs`` flags inserted, updated and deleted rows."""
    join_keys = ["session_day", "category"]
    metrics = struct("sessions", "users", "event_count", "median")
    return (
        current.join(
            stored.select(*join_keys, "restated", metrics.alias("stored_figures")),
            join_keys,
            "full",
        )
        .withColumn("differs", ~metrics.eqNullSafe(col("stored_figures")))
        .withColumn("restated", col("differs") | col("restated"))
    )
