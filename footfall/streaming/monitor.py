"""Streaming health metrics for the event feed. Outages appear as periods with a zero row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import epoch_seconds, from_epoch_seconds, time_bucket
from footfall.operators.joins import union_by_name
from footfall.reports.quality import fault_counts
from footfall.sources.scratch import checkpoint_rows
from footfall.sources.store import Table
from footfall.streaming.job import StreamJob

_COUNTS = [
    "row_count",
    "unusable_rows",
    "null_product_rows",
    "late_rows",
    "early_rows",
    "overdue_rows",
]

FINAL_PERIODS = Table(
    "final_periods", ", ".join(f"{name} bigint" for name in ["period", *_COUNTS])
)
OPEN_PERIODS = Table("open_periods", FINAL_PERIODS.schema)


class FeedHealthStream(StreamJob):
    """Counts rows and data quality issues per ``period`` seconds since the first arrival, including empty periods.

    A period is finalized ``patience`` seconds after it ends. Time advances with the latest arrival or, if the batch
    has a ``tick`` column, the latest heartbeat; heartbeat rows are not counted. A row that arrives after its period
    is finalized is counted in the first open period instead, and included in that period's ``overdue_rows``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: int = 300, patience: int = 60
    ):
        super().__init__(spark, folder)
        self._period, self._patience = period, patience
        self.store.require_setting("period", period)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query. With an interval, add heartbeats in the session time zone to keep logging during outages."""
        if every is not None:
            heartbeats = (
                stream.sparkSession.readStream.format("rate")
                .option("numPartitions", 1)
                .load()
            )
            stream = union_by_name(
                stream,
                heartbeats.select(col("timestamp").cast("timestamp_ntz").alias("tick")),
            )
        return super().start(stream, every)

    def absorb(self, batch: DataFrame) -> None:
        batch = (
            batch
            if "tick" in batch.columns
            else batch.withColumn("tick", lit(None).cast("timestamp_ntz"))
        )
        timestamp = epoch_seconds(coalesce("tick", "received_at"))
        earliest, latest = batch.select(F.min(timestamp), F.max(timestamp)).first()
        if latest is None:
            return
        first_open = int(self.store.notes.get("first_open", earliest // self._period))
        now = max(latest, int(self.store.notes.get("now", latest)))
        new_first_open = max(first_open, (now - self._patience) // self._period)
        self.store.notes.update(first_open=str(new_first_open), now=str(now))

        arrival_period = time_bucket("received_at", self._period)
        batch_counts = (
            batch.filter(isnull("tick"))
            .groupBy(greatest(arrival_period, lit(first_open)).alias("period"))
            .agg(
                *fault_counts(),
                count_if(arrival_period < first_open).alias("overdue_rows"),
            )
        )
        period_range = self.store.spark.range(first_open, now // self._period + 1).toDF(
            "period"
        )
        periods = checkpoint_rows(
            union_by_name(period_range, self.store.read(OPEN_PERIODS), batch_counts)
            .groupBy("period")
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNTS))
        )
        self.store.append(FINAL_PERIODS, periods.filter(col("period") < new_first_open))
        self.store.replace(
            OPEN_PERIODS, periods.filter(col("period") >= new_first_open)
        )

    def result(self) -> DataFrame:
        """Return the finalized periods and a snapshot of the open ones."""
        final_periods = self.store.read(FINAL_PERIODS)
        open_periods = self.store.read(OPEN_PERIODS)
        periods = union_by_name(
            final_periods.withColumn("is_final", lit(True)),
            open_periods.withColumn("is_final", lit(False)),
        )
        period_start = from_epoch_seconds(col("period") * self._period)
        return periods.select(period_start.alias("period_start"), *_COUNTS, "is_final")
