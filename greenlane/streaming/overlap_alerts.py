"""Emit alerts for overlapping leaves in the micro-batch that first detects the overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from greenlane.functions.leaves import is_standing
from greenlane.operators.joins import semi_join
from greenlane.operators.overlaps import (
    block_id_of,
    split_into_segments,
    overlapped_pieces,
)
from greenlane.plans.history import MEMBER_PERIODS
from greenlane.sources.inputs import Source
from greenlane.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    extend_schema,
    schema_of,
)
from greenlane.sources.scratch import checkpoint, scratch_folder
from greenlane.sources.stored import BlockPartitionedTable
from greenlane.streaming.feeds import replay
from greenlane.streaming.job import StreamJob

ALERT_SCHEMA = schema_of(leave_id=BIGINT, member_id=BIGINT)
PIECE_SCHEMA = schema_of(
    leave_id=BIGINT,
    member_id=BIGINT,
    issue_date=DATE,
    is_standing=BOOLEAN,
    block=INT,
    first_day=INT,
    last_day=INT,
    solid=BOOLEAN,
)


class OverlapAlerts(StreamJob):
    """Append one alert per overlapped leave, regardless of which leave arrives first.

    History is stored as segments split by calendar block, and alerts are partitioned by the block
    of the leave's issue date. A micro-batch reads the blocks it writes to, re-evaluates the
    affected members there, and deduplicates its alerts against only the matching alert partitions.
    """

    reads = ("leaves",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = BlockPartitionedTable(
            spark, f"{folder}/alerts", extend_schema(ALERT_SCHEMA, block=INT)
        )
        self.history = BlockPartitionedTable(spark, f"{folder}/history", PIECE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        segments = split_into_segments(
            stream_df.withColumn("is_standing", is_standing()), MEMBER_PERIODS
        )
        return segments.select(*PIECE_SCHEMA.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        blocks = BlockPartitionedTable.blocks_of(batch_df)
        self.history.extend(batch_df, batch_id, blocks)
        incoming = self.history.read_back(batch_df, batch_id)
        # History grows with every batch, so filter it once and reuse it on both sides of the join.
        existing = semi_join(
            self.history.read(batch_id, blocks), incoming, ["member_id", "block"]
        )
        candidates = incoming.unionByName(checkpoint(existing))
        overlapped = overlapped_pieces(
            candidates, candidates.filter("is_standing"), MEMBER_PERIODS
        )
        issue_block = block_id_of(unix_date("issue_date")).alias("block")
        alerts = checkpoint(
            overlapped.select(*ALERT_SCHEMA.names, issue_block).distinct()
        )

        alert_blocks = BlockPartitionedTable.blocks_of(alerts)
        new_alerts = alerts.join(
            self.table.read(batch_id, alert_blocks), alerts.columns, "left_anti"
        )
        self.table.extend(new_alerts, batch_id, alert_blocks)

    def read(self) -> DataFrame:
        return self.table.read().select(*ALERT_SCHEMA.names)


def stream_overlap_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the leaves through ``OverlapAlerts`` and return all alerts."""
    job = OverlapAlerts(spark, scratch_folder(spark, "overlap-alerts"))
    return job.catch_up(replay(spark, source, "leaves"))
