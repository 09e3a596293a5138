"""Detect bursts of one doctor's claims scored in quick succession, a sign of mass issuing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    floor,
    inline,
    lag,
)
from pyspark.sql.types import ArrayType

from greenlane.functions.claims import CLAIM_KEY
from greenlane.functions.dates import (
    TIME_BUCKET_RANGE,
    seconds_between,
    time_bucket,
    wall_clock,
)
from greenlane.functions.logic import all_not_null
from greenlane.operators.joins import semi_join, spread_join
from greenlane.sources.inputs import Source
from greenlane.sources.schemas import BIGINT, INT, TIME, schema_of
from greenlane.sources.scratch import materialise, scratch_folder
from greenlane.sources.stored import BlockPartitionedTable
from greenlane.streaming.feeds import replay
from greenlane.streaming.job import StreamJob

BLOCK_LENGTH = timedelta(days=14)

BLOCK_KEY = ["doctor_id", "block"]
BURST_KEY = ["doctor_id", "burst_start", "burst_end"]

SCORING_SCHEMA = schema_of(
    doctor_id=BIGINT, folio_no=BIGINT, member_id=BIGINT, scored_at=TIME, block=INT
)
RUNS_SCHEMA = schema_of(
    doctor_id=BIGINT,
    runs=ArrayType(schema_of(first_at=TIME, last_at=TIME, claims=BIGINT)),
    block=INT,
)


class DoctorBursts(StreamJob):
    """Sessionize each doctor's scoring events into bursts, split by inactivity exceeding ``gap``.

    Bursts are stored as runs split at calendar block boundaries. A micro-batch recomputes only the
    blocks it writes to, so its cost stays bounded even if a burst never ends. Reads merge runs
    across block boundaries and recount claims only for the merged bursts.
    """

    reads = ("predictions",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=60),
        min_claims: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.table = BlockPartitionedTable(
            spark, f"{folder}/runs", RUNS_SCHEMA, BLOCK_KEY
        )
        self.scorings = BlockPartitionedTable(
            spark, f"{folder}/scorings", SCORING_SCHEMA
        )
        self.gap_seconds = int(gap.total_seconds())
        self.min_claims = min_claims

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(all_not_null("doctor_id", *CLAIM_KEY, "scored_at"))
        bucketed_df = valid_df.withColumn(
            "block", time_bucket("scored_at", BLOCK_LENGTH)
        )
        return bucketed_df.select(*SCORING_SCHEMA.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_blocks = BlockPartitionedTable.blocks_of(batch_df)
        self.scorings.extend(batch_df, batch_id, affected_blocks)
        events = semi_join(
            self.scorings.read(batch_id + 1, affected_blocks), batch_df, BLOCK_KEY
        )
        self.table.extend(self._runs_by_block(events), batch_id, affected_blocks)

    def read(self) -> DataFrame:
        runs = self.table.read().select(*BLOCK_KEY, inline("runs"))
        runs = materialise(self._with_bursts(runs, ["doctor_id"]))
        is_full_burst = expr("first_at = burst_start AND last_at = burst_end")
        partial_bursts = runs.filter(~is_full_burst)
        events = self.scorings.read(
            blocks=BlockPartitionedTable.blocks_of(partial_bursts)
        )
        in_range = col("scored_at").between(col("first_at"), col("last_at"))
        joined = spread_join(events, partial_bursts, BLOCK_KEY, also=in_range).groupBy(
            *BURST_KEY
        )
        bursts = joined.agg(count_distinct(*CLAIM_KEY).alias("claims"))
        bursts = bursts.union(runs.filter(is_full_burst).select(*bursts.columns))
        return bursts.filter(col("claims") >= self.min_claims)

    def _runs_by_block(self, events: DataFrame) -> DataFrame:
        """Aggregate scoring events into a list of runs per doctor and block.

        Events are bucketed into time slots as long as the gap, so all events in a slot belong to
        the same run. Sessionization then needs only one row per slot, regardless of event volume.
        """
        elapsed = seconds_between(wall_clock(TIME_BUCKET_RANGE[0]), "scored_at")
        slot_key = [*BLOCK_KEY, "slot"]
        events = events.withColumn(
            "slot", floor(elapsed / self.gap_seconds).cast("bigint")
        )
        slots = events.groupBy(*slot_key).agg(
            F.min("scored_at").alias("first_at"), F.max("scored_at").alias("last_at")
        )
        run_struct = expr(
            "struct(burst_start AS first_at, burst_end AS last_at, claims)"
        )
        return (
            spread_join(events, self._with_bursts(slots, BLOCK_KEY), slot_key)
            .groupBy("block", *BURST_KEY)
            .agg(count_distinct(*CLAIM_KEY).alias("claims"))
            .groupBy(*BLOCK_KEY)
            .agg(collect_list(run_struct).alias("runs"))
        )

    def _with_bursts(self, intervals: DataFrame, keys: list[str]) -> DataFrame:
        """Add burst start and end times to disjoint ``[first_at, last_at]`` intervals."""
        ordered_window = Window.partitionBy(*keys).orderBy("first_at")
        idle_seconds = seconds_between(lag("last_at").over(ordered_window), "first_at")
        burst_window = Window.partitionBy(*keys, "burst_no")
        return (
            intervals.withColumn("after_pause", idle_seconds > self.gap_seconds)
            .withColumn("burst_no", count_if("after_pause").over(ordered_window))
            .withColumn("burst_start", F.min("first_at").over(burst_window))
            .withColumn("burst_end", F.max("last_at").over(burst_window))
        )


def stream_doctor_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the predictions through ``DoctorBursts`` and return the detected bursts."""
    job = DoctorBursts(spark, scratch_folder(spark, "bursts"))
    return job.catch_up(replay(spark, source, "predictions"))
