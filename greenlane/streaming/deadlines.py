"""Join the intake and prediction streams to detect missed scoring deadlines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from greenlane.functions.claims import CLAIM_KEY
from greenlane.functions.dates import seconds_interval, seconds_between, time_bucket
from greenlane.functions.logic import is_true, all_not_null
from greenlane.operators.asof import asof_join
from greenlane.operators.joins import semi_join
from greenlane.operators.skew import has_hot_key
from greenlane.sources.inputs import Source
from greenlane.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    TIME,
    extend_schema,
    schema_of,
)
from greenlane.sources.scratch import scratch_folder
from greenlane.sources.stored import BlockPartitionedTable
from greenlane.streaming.feeds import replay
from greenlane.streaming.job import StreamJob

EVENT_SCHEMA = schema_of(
    folio_no=BIGINT, member_id=BIGINT, at=TIME, is_scoring=BOOLEAN, block=INT
)
DEADLINE_SCHEMA = schema_of(
    folio_no=BIGINT,
    member_id=BIGINT,
    received_at=TIME,
    first_scored_at=TIME,
    missed=BOOLEAN,
)

DEADLINES_PER_BLOCK = 14


class ScoringDeadlines(StreamJob):
    """Maintain one row per intake event, flagged ``missed`` until an on-time prediction arrives.

    Either side can arrive first, with unbounded delay, so both are stored in time blocks. Each
    micro-batch reads the blocks within one deadline of its events and rejoins the affected claims.
    """

    reads = ("intake", "predictions")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        keys = [*CLAIM_KEY, "received_at"]
        result_schema = extend_schema(DEADLINE_SCHEMA, block=INT)
        self.table = BlockPartitionedTable(
            spark, f"{folder}/deadlines", result_schema, keys
        )
        self.events = BlockPartitionedTable(spark, f"{folder}/events", EVENT_SCHEMA)
        self.deadline_seconds = deadline.total_seconds()
        self.block_length = max(deadline, timedelta(days=1)) * DEADLINES_PER_BLOCK

    def prepare(self, intake: DataFrame, predictions: DataFrame) -> DataFrame:
        received = intake.select(*CLAIM_KEY, "received_at", lit(False))
        scored = predictions.select(*CLAIM_KEY, "scored_at", lit(True))
        events = received.union(scored).toDF(*CLAIM_KEY, "at", "is_scoring")
        return events.filter(all_not_null(*CLAIM_KEY, "at")).withColumn(
            "block", self._block(0)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_blocks = BlockPartitionedTable.blocks_of(
            batch_df, explode(array(self._block(-1), self._block(1)))
        )
        self.events.extend(batch_df, batch_id, affected_blocks)
        stored_events = self.events.read(batch_id + 1, affected_blocks)
        claim_events = semi_join(stored_events, batch_df, CLAIM_KEY)
        # Skip intake events whose deadline is in an unread block: this batch cannot affect them.
        received = claim_events.filter(
            ~col("is_scoring") & self._block(1).isin(affected_blocks)
        )
        received = received.withColumnRenamed("at", "received_at")
        scored = (
            claim_events.filter("is_scoring")
            .drop("block")
            .withColumnRenamed("at", "scored_at")
        )
        matched = asof_join(
            received.drop("is_scoring").distinct(),
            scored.drop("is_scoring").distinct(),
            CLAIM_KEY,
            at="received_at",
            event_at="scored_at",
            forward=True,
            split=has_hot_key(CLAIM_KEY, stored_events),
        )
        is_on_time = (
            seconds_between("received_at", "scored_at") <= self.deadline_seconds
        )
        result_cols = {
            "first_scored_at": when(is_on_time, col("scored_at")),
            "missed": ~is_true(is_on_time),
        }
        self.table.extend(matched.withColumns(result_cols), batch_id, affected_blocks)

    def read(self) -> DataFrame:
        return self.table.read().select(*DEADLINE_SCHEMA.names)

    def _block(self, num_deadlines: int) -> Column:
        """Return the block for the event time shifted by ``num_deadlines`` deadline intervals."""
        shifted_time = col("at") + seconds_interval(
            num_deadlines * self.deadline_seconds
        )
        return time_bucket(shifted_time, self.block_length)


def stream_scoring_deadline(spark: SparkSession, source: Source) -> DataFrame:
    """Replay both streams through ``ScoringDeadlines`` and return the final table."""
    job = ScoringDeadlines(spark, scratch_folder(spark, "deadlines"))
    return job.catch_up(
        replay(spark, source, "intake"), replay(spark, source, "predictions")
    )
