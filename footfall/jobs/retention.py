"""Data retention jobs: permanently delete stored rows for user erasure requests and expired events.

Each step runs in one transaction, so an interrupted step changes nothing and is safe to retry. The job then deletes
the superseded files it wrote itself. It never deletes files from earlier runs: it returns their directories, and
those rows are physically removed only once the storage owner deletes the directories.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    zeroifnull,
)

from footfall.functions.clock import truncate_to_day, start_of_day, seconds_between
from footfall.functions.sessions import session_weight
from footfall.jobs.concurrency import run_concurrently
from footfall.operators.gaps import gap_session_table
from footfall.operators.joins import broadcast_if_small, union_by_name
from footfall.operators.ranks import compute_lower_medians
from footfall.operators.spans import (
    cell_labels,
    cell_of,
    event_spans,
    join_labels,
    sessions_from_labels,
)
from footfall.schema import (
    DEFAULT_GAP,
    END,
    EVENT_SCHEMA,
    SESSION_KEYS,
    SESSION_SCHEMA,
    START,
)
from footfall.sources.events import usable_events
from footfall.sources.scratch import checkpoint_rows, temporary_pins
from footfall.sources.store import Store, Table, partition_names

_INITIAL_LOAD = "initial load"


def _day_partition_name(time: str) -> Column:
    return coalesce(truncate_to_day(time).cast("string"), lit("undated"))


EVENTS = Table(
    "events",
    f"{EVENT_SCHEMA}, received_at timestamp_ntz",
    partial(_day_partition_name, "event_time"),
)
SESSIONS = Table("sessions", SESSION_SCHEMA, partial(_day_partition_name, START))
ARCHIVE = SESSIONS._replace(name="archive")
ERASURES = Table(
    "erasures",
    "request string, table_name string, day string, erased_rows bigint, erased_users bigint",
)


class ErasableHistory:
    """Event and session tables, partitioned by day, that support user erasure requests."""

    def __init__(self, spark: SparkSession, folder: str, gap: int = DEFAULT_GAP):
        self.store, self._gap = Store(spark, folder), gap
        self.store.require_setting("gap", gap)

    def load(self, events: DataFrame) -> None:
        """Store all events and the sessions built from the valid ones. No-op if already loaded."""
        if not self.store.has_applied(_INITIAL_LOAD):
            with self.store.transaction(_INITIAL_LOAD):
                run_concurrently(
                    self.store.spark,
                    lambda: self.store.replace(EVENTS, events),
                    lambda: self.store.replace(
                        SESSIONS,
                        gap_session_table(usable_events(events), gap=self._gap),
                    ),
                )

    def erase(self, request_id: str, users: DataFrame) -> list[str]:
        """Delete all rows for each ``user_id`` in ``users``, unless ``request_id`` was already applied.

        Only affected partitions are rewritten. The audit log records counts, not user ids. Returns the superseded
        directories from earlier runs.
        """
        spark = self.store.spark
        if not self.store.has_applied(request_id):
            with temporary_pins(spark), self.store.transaction(request_id):
                user_ids = broadcast_if_small(
                    users.select("user_id", col("user_id").alias("listed")).distinct()
                )
                actions = [
                    partial(self._erase_from, table, user_ids)
                    for table in (EVENTS, SESSIONS)
                ]
                self.store.append(
                    ERASURES,
                    union_by_name(*run_concurrently(spark, *actions)).withColumn(
                        "request", lit(request_id)
                    ),
                )
        return self.store.drop_old_versions()

    def account(self, request_id: str) -> DataFrame:
        """Return erased and currently remaining counts for each table and day that had rows before the request."""
        remaining = [
            self.store.read(table).select(
                lit(table.name).alias("table_name"), table.partition().alias("day")
            )
            for table in (EVENTS, SESSIONS)
        ]
        erased_counts = (
            zeroifnull(F.sum(name)).alias(name)
            for name in ("erased_rows", "erased_users")
        )
        return (
            union_by_name(
                self.store.read(ERASURES).filter(col("request") == request_id),
                *remaining,
            )
            .groupBy("table_name", col("day").try_cast("date").alias("stored_day"))
            .agg(*erased_counts, count_if(isnull("request")).alias("remaining_rows"))
        )

    def _erase_from(self, table: Table, user_ids: DataFrame) -> DataFrame:
        counts = checkpoint_rows(
            self.store.read(table)
            .join(user_ids, "user_id", "left")
            .groupBy(
                lit(table.name).alias("table_name"), table.partition().alias("day")
            )
            .agg(
                count("listed").alias("erased_rows"),
                count_distinct("listed").alias("erased_users"),
            )
        )
        days = partition_names(counts.filter(col("erased_rows") > 0), col("day"))
        self.store.replace(
            table,
            self.store.read(table, days).join(user_ids, "user_id", "left_anti"),
            days,
        )
        return counts


class ExpiringHistory:
    """An event table, partitioned by day, whose expired sessions can each be rolled up into one archive row."""

    def __init__(self, spark: SparkSession, folder: str, gap: int = DEFAULT_GAP):
        self.store, self._gap = Store(spark, folder), gap
        self.store.require_setting("gap", gap)

    def load(self, events: DataFrame) -> None:
        """Store the valid events. No-op if already loaded."""
        if not self.store.has_applied(_INITIAL_LOAD):
            with self.store.transaction(_INITIAL_LOAD):
                self.store.replace(EVENTS, usable_events(events))

    def expire(self, cutoff: date) -> list[str]:
        """Archive sessions that end more than ``gap`` seconds before the start of ``cutoff``, and delete their events.

        Other sessions retain all their events, and partitions from the cutoff onwards are not read. Returns the
        superseded directories from earlier runs.
        """
        transaction_id = f"expiry at {cutoff}"
        if not self.store.has_applied(transaction_id):
            with temporary_pins(self.store.spark), self.store.transaction(
                transaction_id
            ):
                days = [
                    day
                    for day in self.store.partitions(EVENTS)
                    if day < cutoff.isoformat()
                ]
                old_events = self.store.read(EVENTS, days)
                labels = checkpoint_rows(
                    cell_labels(event_spans(old_events), SESSION_KEYS, self._gap)
                )
                labelled = join_labels(
                    old_events.select("*", cell_of("event_time", self._gap)),
                    labels,
                    SESSION_KEYS,
                )
                is_expired = seconds_between(END, start_of_day(cutoff)) > self._gap
                run_concurrently(
                    self.store.spark,
                    lambda: self.store.append(
                        ARCHIVE,
                        sessions_from_labels(labels, SESSION_KEYS).filter(is_expired),
                    ),
                    lambda: self.store.replace(
                        EVENTS, labelled.filter(~is_expired), days
                    ),
                )
        return self.store.drop_old_versions()

    def report(self) -> DataFrame:
        """Return archived and retained counts per category, with the event-weighted median across both."""
        retained = checkpoint_rows(
            gap_session_table(self.store.read(EVENTS), gap=self._gap)
        )
        sessions = union_by_name(
            self.store.read(ARCHIVE).withColumn("kept", lit(0)),
            retained.withColumn("kept", lit(1)),
        )
        is_retained = col("kept")
        event_count = col("event_count")
        sums = {
            "archived_sessions": 1 - is_retained,
            "deleted_events": (1 - is_retained) * event_count,
            "kept_sessions": is_retained,
            "kept_events": is_retained * event_count,
        }
        metrics = compute_lower_medians(
            sessions, ["category"], session_weight(), {"median": lit(1)}, sums
        )
        oldest = retained.groupBy("category").agg(
            F.min(START).alias("oldest_kept_time")
        )
        return metrics.join(oldest, "category", "left").select(
            "category", *sums, "oldest_kept_time", "median"
        )
