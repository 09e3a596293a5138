"""Ingest the intake stream into a deduplicated, date-partitioned landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_date

from greenlane.functions.claims import CLAIM_KEY
from greenlane.functions.logic import all_not_null
from greenlane.sources.inputs import Source
from greenlane.sources.schemas import DATE, SCHEMAS, extend_schema
from greenlane.sources.scratch import scratch_folder
from greenlane.sources.stored import MAX_LOADS, BlockPartitionedTable, StoredTable
from greenlane.streaming.feeds import replay
from greenlane.streaming.job import StreamJob

LANDED_SCHEMA = extend_schema(SCHEMAS["intake"], received_date=DATE)


class IntakeLanding(StreamJob):
    """Store deduplicated intake rows; those missing a claim key or timestamp go to ``quarantine``.

    Duplicates can arrive arbitrarily late, so a state store would grow without bound. Rows are
    deduplicated against the landing table instead. A duplicate has the same date as its original,
    so a micro-batch lists and reads only its own date partitions, which are compacted as files
    accumulate.
    """

    reads = ("intake",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = BlockPartitionedTable(
            spark, f"{folder}/landed", LANDED_SCHEMA, column="received_date"
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", SCHEMAS["intake"], max_loads=MAX_LOADS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = all_not_null(*CLAIM_KEY, "received_at")
        self.quarantine.append(batch_df.filter(~is_valid), batch_id)

        valid_df = batch_df.filter(is_valid).withColumn(
            "received_date", to_date("received_at")
        )
        dates = BlockPartitionedTable.blocks_of(
            valid_df, col("received_date").cast("string")
        )
        existing_df = self.table.read(batch_id, dates)
        # Join on a struct to get null-safe equality across all columns.
        row = struct(*LANDED_SCHEMA.names).alias("row")
        new_df = (
            valid_df.select(row)
            .distinct()
            .join(existing_df.select(row), "row", "left_anti")
        )
        self.table.extend(new_df.select("row.*"), batch_id, dates)


def stream_intake_landing(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the received claims through ``IntakeLanding`` and return the landing table."""
    job = IntakeLanding(spark, scratch_folder(spark, "landing"))
    return job.catch_up(replay(spark, source, "intake"))
