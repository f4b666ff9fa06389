"""Base class for streaming jobs, with checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.scratch import temporary_pins
from footfall.sources.store import Store


def trigger(every: str | None) -> dict[str, object]:
    """Return trigger arguments: ``processingTime`` if an interval is given, otherwise ``availableNow``."""
    return {"availableNow": True} if every is None else {"processingTime": every}


class StreamJob(ABC):
    """A job that stores its tables and checkpoint in one folder and resumes from them when recreated."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.store = Store(spark, folder)

    @abstractmethod
    def absorb(self, batch: DataFrame) -> None:
        """Update the store's tables with one micro-batch of raw rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently. Spark replays a committed batch if it stopped before checkpointing it."""
        if self.store.has_applied("stream", batch_id + 1):
            raise RuntimeError(
                f"the saved progress in {self.folder} is behind its tables, so rows would be skipped"
            )
        if not self.store.has_applied("stream", batch_id):
            with temporary_pins(self.store.spark), self.store.transaction(
                "stream", batch_id
            ):
                self.absorb(batch)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        writer = stream.writeStream.foreachBatch(self.apply_batch).trigger(
            **trigger(every)
        )
        return writer.option("checkpointLocation", f"{self.folder}/_progress").start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available data and then stop."""
        self.start(stream).awaitTermination()
        return self
