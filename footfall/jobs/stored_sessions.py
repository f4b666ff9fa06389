"""A persisted session table that is updated incrementally, without reprocessing historical events."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, last_day, lit, trunc, when

from footfall.functions.clock import truncate_to_day, explode_date_range, add_seconds
from footfall.operators.gaps import gap_session_table
from footfall.operators.joins import broadcast_if_small, union_by_name
from footfall.operators.spans import Aggregations, merge_spans
from footfall.schema import DEFAULT_GAP, END, SESSION_KEYS, SESSION_SCHEMA, START
from footfall.sources.scratch import checkpoint_rows
from footfall.sources.store import Store, Table, partition_names


class MergeInputs(NamedTuple):
    """The inputs of a merge: sessions built from the new events, and nearby stored sessions with the same keys."""

    arrivals: DataFrame
    before: DataFrame
    gap: int

    def after(self) -> DataFrame:
        """Return the merged sessions with their ``added_events`` and ``replaced_sessions`` counts."""
        combined = union_by_name(
            self.before.withColumns(
                {"added_events": lit(0), "replaced_sessions": lit(1)}
            ),
            self.arrivals.withColumns(
                {"added_events": col("event_count"), "replaced_sessions": lit(0)}
            ),
        )
        aggregations = dict.fromkeys(
            ["event_count", "added_events", "replaced_sessions"], F.sum
        )
        return _merge_sessions(combined, self.gap, aggregations)

    def changes(self) -> DataFrame:
        """Return the sessions that gained events, with ``change`` set to ``new``, ``grown`` or ``fused``."""
        replaced_count = col("replaced_sessions")
        change_type = (
            when(replaced_count == 0, "new")
            .when(replaced_count == 1, "grown")
            .otherwise("fused")
        )
        return (
            self.after()
            .filter(col("added_events") > 0)
            .withColumn("change", change_type)
        )


class StoredSessions:
    """The ``sessions`` table of a store.

    Each partition is named ``<first day>_<last day>`` and holds only sessions within that date range. Single-day
    sessions are partitioned by day, and the few that cross midnight by month range. Partitions can therefore be
    pruned by name alone when new events arrive, even if a session has been open for weeks.

    ``schema`` may extend the session schema with extra columns; ``folds`` specifies how to aggregate them.
    """

    def __init__(
        self,
        store: Store,
        gap: int = DEFAULT_GAP,
        schema: str = SESSION_SCHEMA,
        folds: Aggregations | None = None,
    ):
        self._store, self._gap = store, gap
        self._table = Table(
            "sessions", schema, _date_range_partition_name, counters=["event_count"]
        )
        self._folds = {"event_count": F.sum, **(folds or {})}
        store.require_setting("gap", gap)

    def read(self) -> DataFrame:
        """Return all stored sessions."""
        return self._store.read(self._table)

    def starting_on(self, days: Collection[str]) -> DataFrame:
        """Return the sessions that start on the given days, reading only the partitions that can contain them."""
        candidates = self._store.read(self._table, self._partitions_touching(days))
        return candidates.filter(truncate_to_day(START).cast("string").isin(*days))

    def merge(self, events: DataFrame) -> MergeInputs:
        """Upsert sessions from new events, reading only partitions within the session gap and writing only changes."""
        return self.merge_table(
            checkpoint_rows(gap_session_table(events, gap=self._gap, folds=self._folds))
        )

    def merge_table(self, new_sessions: DataFrame) -> MergeInputs:
        """Like :meth:`merge`, but for events that are already sessionised. ``new_sessions`` is read more than once."""
        affected_days = explode_date_range(
            add_seconds(START, -self._gap), add_seconds(END, self._gap)
        )
        affected_partitions = self._partitions_touching(
            partition_names(new_sessions, affected_days)
        )
        existing = self._store.scan(self._table, affected_partitions)
        changes = new_sessions
        if affected_partitions:
            join_keys = broadcast_if_small(
                new_sessions.select(*SESSION_KEYS).distinct()
            )
            existing = self._table.net(
                existing.join(join_keys, list(SESSION_KEYS), "left_semi")
            )
            changes = union_by_name(
                _merge_sessions(
                    existing.unionByName(new_sessions), self._gap, self._folds
                ),
                self._table.negated(existing),
            )
        self._store.append(self._table, changes)
        return MergeInputs(new_sessions, existing, self._gap)

    def _partitions_touching(self, days: Collection[str]) -> list[str]:
        date_ranges = {
            name: name.split("_") for name in self._store.partitions(self._table)
        }
        return [
            name
            for name, (first, last) in date_ranges.items()
            if any(first <= day <= last for day in days)
        ]


def _merge_sessions(sessions: DataFrame, gap: int, folds: Aggregations) -> DataFrame:
    # Two session tables hold at most two rows per key and time bucket, so one shuffle by key is safe and sufficient.
    return merge_spans(sessions.repartition(*SESSION_KEYS), SESSION_KEYS, gap, folds)


def _date_range_partition_name() -> Column:
    start_day = truncate_to_day(START)
    end_day = truncate_to_day(END)
    month_range = concat_ws("_", trunc(start_day, "month"), last_day(end_day))
    return when(start_day == end_day, concat_ws("_", start_day, end_day)).otherwise(
        month_range
    )
