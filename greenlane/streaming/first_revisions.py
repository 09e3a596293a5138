"""Track the earliest review entry for each leave from an out-of-order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from greenlane.functions.logic import all_not_null, nulls_last_key
from greenlane.sources.inputs import Source
from greenlane.sources.schemas import BIGINT, TEXT, TIME, schema_of
from greenlane.sources.scratch import scratch_folder
from greenlane.sources.stored import KeyedTable
from greenlane.streaming.feeds import replay
from greenlane.streaming.job import AggregatingJob

ENTRY_ORDER = ("entered_at", "justification", "cause_code")
FIRST_REVISION_SCHEMA = schema_of(
    leave_id=BIGINT,
    entered_at=TIME,
    justification=TEXT,
    cause_code=BIGINT,
    rows_seen=BIGINT,
)


class FirstRevisions(AggregatingJob):
    """Maintain the earliest entry for each leave, no matter how late that entry arrives."""

    reads = ("revisions",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/earliest", FIRST_REVISION_SCHEMA, ["leave_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        earliest = F.min(nulls_last_key(*ENTRY_ORDER))
        return (
            stream_df.filter(all_not_null("leave_id"))
            .groupBy("leave_id")
            .agg(
                *(earliest[column].alias(column) for column in ENTRY_ORDER),
                count("*").alias("rows_seen"),
            )
        )


def stream_first_revision(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the review entries through ``FirstRevisions`` and return the final table."""
    job = FirstRevisions(spark, scratch_folder(spark, "first-revisions"))
    return job.catch_up(replay(spark, source, "revisions"))
