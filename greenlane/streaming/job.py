"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from greenlane.errors import SettingError
from greenlane.sources.files import Folder
from greenlane.sources.stored import KeyedTable, StoredTable


class StreamJob(ABC):
    """A streaming query and the tables it maintains, all stored under one directory.

    Each micro-batch is written with its batch ID as the load number. Spark may replay a batch after
    a restart, but the tables skip committed load numbers, which gives exactly-once results.
    No job sets a watermark, because rows can arrive weeks late or be dated weeks in the future.

    Attributes:
        reads: Names of the source tables that the job consumes as streams, in order.
        table: The result table.
    """

    reads: tuple[str, ...]
    table: StoredTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the inputs, one per table in ``reads``, into the stream for ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute") or ``availableNow``."""
        checkpoint_dir = Folder(self.spark, self.folder) / "checkpoint"
        if self.table.folder.exists() and not checkpoint_dir.exists():
            # Batch IDs would restart at 0, and the tables would skip them as already committed.
            raise SettingError(
                f"{self.folder} holds results but no checkpoint; use a new folder"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .foreachBatch(self.process)
            .start()
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it terminates."""
        self.start(*streams, every=every).awaitTermination()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.run(*streams)
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return self.table.read()


class AggregatingJob(StreamJob):
    """A streaming aggregation that upserts changed groups into its result table."""

    output_mode = "update"
    table: KeyedTable

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_load(batch_id):
            # The load is already committed, but the batch must still run to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)
