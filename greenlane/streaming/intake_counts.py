"""Hourly counts of incoming claims, for monitoring outages and backlogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from greenlane.functions.claims import is_auto_reviewed
from greenlane.functions.dates import hour_start
from greenlane.functions.logic import all_not_null, total
from greenlane.sources.inputs import Source
from greenlane.sources.schemas import BIGINT, TEXT, TIME, schema_of
from greenlane.sources.scratch import scratch_folder
from greenlane.sources.stored import KeyedTable
from greenlane.streaming.feeds import replay
from greenlane.streaming.job import AggregatingJob

COUNTS_SCHEMA = schema_of(
    hour_start=TIME,
    operator_name=TEXT,
    intake_rows=BIGINT,
    auto_reviewed=BIGINT,
    total_days=BIGINT,
)


class IntakeCounts(AggregatingJob):
    """Aggregate intake by hour and operator. Late rows count toward their event-time hour."""

    reads = ("intake",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        keys = ["hour_start", "operator_name"]
        self.table = KeyedTable(spark, f"{folder}/counts", COUNTS_SCHEMA, keys)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(all_not_null("received_at"))
            .groupBy(hour_start("received_at").alias("hour_start"), "operator_name")
            .agg(
                count("*").alias("intake_rows"),
                count_if(is_auto_reviewed()).alias("auto_reviewed"),
                total("days_requested").alias("total_days"),
            )
        )


def stream_intake_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the received claims through ``IntakeCounts`` and return the final counts."""
    job = IntakeCounts(spark, scratch_folder(spark, "intake-counts"))
    return job.catch_up(replay(spark, source, "intake"))
