"""Product sessionization and the derived top-product ranking over an out-of-order stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    when,
)

from footfall.functions.clock import truncate_to_day
from footfall.operators.joins import broadcast_if_small, join_lookup
from footfall.operators.runs import count_steps, run_table
from footfall.reports.time_spent import top_products_from_totals, time_spent
from footfall.schema import DEFAULT_TOP_N, END, START
from footfall.sources.events import usable_events
from footfall.sources.scratch import checkpoint_rows
from footfall.sources.store import Table
from footfall.streaming.job import StreamJob

RANKING = Table("ranking", "product string, category string, session_duration bigint")
PRODUCT_TOTALS = Table("product_totals", RANKING.schema, counters=["session_duration"])

# Partition for runs whose user has no later active day yet. Its name sorts after every date.
_OPEN_PARTITION = "open"
_DAILY_AGGREGATIONS = {"first_time": F.min, "last_time": F.max, "event_count": F.sum}


class ProductSessionStream(StreamJob):
    """Incrementally maintains the product session table.

    Runs have no timeout, so a new event can extend a run that ended weeks ago. Runs are therefore partitioned by
    the user's next active day: events on or after a given day can only affect runs in that day's partition or a
    later one. These runs are rebuilt for each user in a batch, starting from that user's earliest day in the batch,
    and only the deltas are written. A run has one summary row per day with events. These rows substitute for its
    older steps, which are never read.
    """

    def __init__(self, spark: SparkSession, folder: str, detail: Sequence[str] = ()):
        super().__init__(spark, folder)
        self._detail = tuple(detail)
        key_fields = ", ".join(
            f"{name} string" for name in ("user_id", "product", *detail)
        )
        time_fields = ", ".join(
            f"{name} timestamp_ntz" for name in (START, END, "first_time", "last_time")
        )
        self.steps = Table(
            "steps",
            f"{key_fields}, event_time timestamp_ntz, event_count bigint",
            lambda: truncate_to_day("event_time"),
        )
        self.runs = Table(
            "run_days",
            f"{key_fields}, {time_fields}, next_active_day date, event_count bigint",
            lambda: coalesce(
                col("next_active_day").cast("string"), lit(_OPEN_PARTITION)
            ),
            counters=["event_count"],
        )

    def absorb(self, batch: DataFrame) -> None:
        events = usable_events(batch, ["user_id"])
        if days := self.store.append(self.steps, count_steps(events, *self._detail)):
            first_day = F.min(self.steps.partition()).cast("string").alias("first_day")
            self._record(
                self._changes(
                    broadcast_if_small(events.groupBy("user_id").agg(first_day)),
                    min(days),
                )
            )

    def result(self) -> DataFrame:
        run_deltas = self.store.scan(self.runs).filter(isnotnull("product"))
        return self.runs.net(
            run_deltas.select("user_id", "product", START, END, "event_count")
        )

    def _record(self, changes: DataFrame) -> None:
        self.store.append(self.runs, changes)

    def _changes(self, users: DataFrame, earliest_day: str) -> DataFrame:
        def scan_affected_rows(table: Table) -> DataFrame:
            partitions = [
                name for name in self.store.partitions(table) if name >= earliest_day
            ]
            user_rows = self.store.scan(table, partitions).join(users, "user_id")
            return user_rows.filter(
                table.partition().cast("string") >= col("first_day")
            )

        steps = scan_affected_rows(self.steps).drop("first_day")
        run_deltas = scan_affected_rows(self.runs)
        stored_runs = self.runs.net(run_deltas)
        step_count = steps.count() + 2 * run_deltas.count()
        rebuilt_runs = self._filed_runs(
            steps.unionByName(
                _runs_to_summary_steps(stored_runs).select(*steps.columns)
            ),
            step_count,
        )
        return rebuilt_runs.unionByName(
            self.runs.negated(stored_runs.drop("first_day"))
        )

    def _filed_runs(self, steps: DataFrame, step_count: int) -> DataFrame:
        event_time = col("event_time")
        steps = steps.withColumns(
            {
                "day": truncate_to_day(event_time),
                "first_time": event_time,
                "last_time": event_time,
            }
        )
        next_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
        active_days = (
            steps.select("user_id", "day")
            .distinct()
            .withColumn("next_active_day", next_day)
        )
        runs = run_table(
            steps,
            detail=[*self._detail, "day"],
            folds=_DAILY_AGGREGATIONS,
            step_count=step_count,
        )
        return join_lookup(
            runs.withColumn("day", truncate_to_day(END)),
            active_days,
            ["user_id", "day"],
        ).drop("day")


class TopProductStream(ProductSessionStream):
    """Maintains each category's top products using the deltas from the runs that each batch rebuilds."""

    def __init__(self, spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N):
        super().__init__(spark, folder, detail=["category"])
        self._n = n

    def result(self) -> DataFrame:
        return self.store.read(RANKING)

    def _record(self, changes: DataFrame) -> None:
        changes = checkpoint_rows(changes)
        super()._record(changes)
        self.store.append(PRODUCT_TOTALS, time_spent(changes, ["product", "category"]))
        self.store.replace(
            RANKING, top_products_from_totals(self.store.read(PRODUCT_TOTALS), self._n)
        )


def _runs_to_summary_steps(runs: DataFrame) -> DataFrame:
    """Convert run rows before ``first_day`` to steps at each day's first and last event; the last holds the count."""
    is_last = col("event_time") == col("last_time")
    return (
        runs.filter(truncate_to_day("last_time").cast("string") < col("first_day"))
        .withColumn(
            "event_time", explode(array_distinct(array("first_time", "last_time")))
        )
        .withColumn("event_count", when(is_last, col("event_count")).otherwise(0))
    )
