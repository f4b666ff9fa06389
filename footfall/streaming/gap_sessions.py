"""Gap-based sessionization and the derived category report over an out-of-order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from footfall.functions.sessions import session_weight
from footfall.jobs.concurrency import run_concurrently
from footfall.jobs.stored_sessions import StoredSessions
from footfall.operators.joins import broadcast_if_small, union_by_name
from footfall.operators.ranks import compute_lower_medians
from footfall.reports.time_spent import STANDARD_BUCKETS
from footfall.schema import DEFAULT_GAP, SESSION_KEYS
from footfall.sources.events import usable_events
from footfall.sources.scratch import checkpoint_rows
from footfall.sources.store import Table
from footfall.streaming.job import StreamJob

USER_PARTITIONS = 16

HISTOGRAM = Table(
    "session_histogram",
    "category string, seconds bigint, sessions bigint",
    counters=["sessions"],
)
USER_TOTALS = Table(
    "user_totals",
    "user_id string, category string, seconds bigint",
    lambda: pmod(xxhash64("user_id"), lit(USER_PARTITIONS)),
    counters=["seconds"],
)
REPORT = Table(
    "report",
    "category string, median bigint, "
    + ", ".join(f"{name} bigint" for name in STANDARD_BUCKETS.names),
)


class GapSessionStream(StreamJob):
    """Maintains a session table. A late event can extend a session or merge two, replacing the previous versions."""

    def __init__(self, spark: SparkSession, folder: str, gap: int = DEFAULT_GAP):
        super().__init__(spark, folder)
        self.sessions = StoredSessions(self.store, gap)

    def absorb(self, batch: DataFrame) -> None:
        self.sessions.merge(usable_events(batch))

    def result(self) -> DataFrame:
        return self.sessions.read()


class CategoryReportStream(GapSessionStream):
    """Maintains each category's median session duration and user counts per time-spent bucket.

    Each batch retracts the replaced sessions from the histogram and per-user totals and adds the new versions,
    so the report never needs a full scan of the session table.
    """

    def absorb(self, batch: DataFrame) -> None:
        merge = self.sessions.merge(usable_events(batch))
        changelog = union_by_name(
            merge.before.withColumn("sessions", lit(-1)),
            merge.after().withColumn("sessions", lit(1)),
        )
        session_deltas = checkpoint_rows(
            changelog.select(
                *SESSION_KEYS, "sessions", session_weight().alias("seconds")
            )
        )
        user_deltas = session_deltas.groupBy(*SESSION_KEYS).agg(
            F.sum(col("seconds") * col("sessions")).alias("seconds")
        )
        _, partitions = run_concurrently(
            self.store.spark,
            lambda: self.store.append(HISTOGRAM, session_deltas),
            lambda: self.store.append(USER_TOTALS, user_deltas),
        )
        histogram = self.store.read(HISTOGRAM)
        medians = compute_lower_medians(
            histogram, ["category"], col("seconds"), {"median": col("sessions")}
        )
        metrics = union_by_name(
            medians,
            self.store.read(REPORT).drop("median"),
            self._bucket_moves(user_deltas, partitions),
        )
        sum_exprs = [
            zeroifnull(F.sum(name)).alias(name)
            for name in ("median", *STANDARD_BUCKETS.names)
        ]
        self.store.replace(REPORT, metrics.groupBy("category").agg(*sum_exprs))

    def result(self) -> DataFrame:
        return self.store.read(REPORT)

    def _bucket_moves(self, user_deltas: DataFrame, partitions: set[str]) -> DataFrame:
        """For each user whose total changed, return -1 for their previous bucket and +1 for their current one."""
        user_deltas = broadcast_if_small(
            user_deltas.withColumnRenamed("seconds", "gain")
        )
        updated_totals = USER_TOTALS.net(
            self.store.scan(USER_TOTALS, partitions).join(
                user_deltas, list(SESSION_KEYS)
            )
        )
        previous_total = col("seconds") - col("gain")
        is_in = STANDARD_BUCKETS.tests(col("seconds"))
        was_in = STANDARD_BUCKETS.tests(previous_total)
        bucket_deltas = [
            (
                is_in[name].cast("int")
                - (was_in[name] & (previous_total > 0)).cast("int")
            ).alias(name)
            for name in is_in
        ]
        return updated_totals.select("category", *bucket_deltas)
