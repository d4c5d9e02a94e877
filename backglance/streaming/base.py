"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from backglance.sources.batches import BatchTable


@dataclass(frozen=True)
class StreamingQuerySpec:
    """A streaming query. ``store`` receives each micro-batch of ``rows`` with its ID, and must write ``table`` last.

    On restart, Spark retries the uncommitted micro-batch with the same ID. Writes are idempotent per batch ID (see
    ``sources.batches``), so no rows are lost or duplicated.
    """

    rows: DataFrame
    table: BatchTable
    store: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, trigger_interval: str | None) -> StreamingQuery:
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._store_once
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.table.path}/_checkpoint"
        ).start()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Stateful operators commit a micro-batch only if all of its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)


class StreamJob(ABC):
    """A group of streaming queries that maintain tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def flows(self, *streams: DataFrame) -> list[StreamingQuerySpec]:
        """Define the job's queries over its raw input streams."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output. At least one micro-batch must have run."""

    def close(self) -> None:
        """Flush any pending rows. Called when the input has ended."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, resuming from their checkpoints.

        With a ``trigger_interval`` such as ``"5 minutes"`` they keep running; otherwise they stop once caught up.
        """
        return [spec.start(trigger_interval) for spec in self.flows(*streams)]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
