"""Screen predictions incrementally as they arrive, instead of in a daily batch."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from greenlane.errors import SettingError
from greenlane.operators.copies import repeat_rows
from greenlane.plans.report import Screening, join_passing_predictions, report_rows
from greenlane.plans.rules import apply_rules, prediction_rules
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.schemas import REPORT_SCHEMA, SCHEMAS
from greenlane.sources.scratch import materialise, scratch_folder
from greenlane.sources.stored import MAX_LOADS, StoredTable
from greenlane.streaming.feeds import replay
from greenlane.streaming.job import StreamJob


class LiveReport(StreamJob):
    """Append the report rows for each micro-batch of predictions to a table.

    The static tables and run date are fixed when the job is created, so their rules are evaluated
    once and each micro-batch needs only one join with the cleared claims. Because that snapshot
    goes stale, the job must be recreated for each run and rejects processing-time triggers.

    A prediction can arrive before its claim, so passing predictions are stored, and every
    subsequent run ends by backfilling their missing report rows.
    """

    reads = ("predictions",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inputs: Inputs,
        run_date: date,
        policy: Policy = STANDARD_POLICY,
    ) -> None:
        super().__init__(spark, folder)
        make_table = partial(StoredTable, spark, max_loads=MAX_LOADS)
        self.table = make_table(f"{folder}/report", REPORT_SCHEMA)
        self.belated = make_table(f"{folder}/belated", REPORT_SCHEMA)
        self.passing = make_table(f"{folder}/predictions", SCHEMAS["predictions"])
        self.policy = policy
        self.causes = inputs.causes
        self.cleared = materialise(
            Screening.for_run(inputs, run_date, policy).cleared()
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        if every:
            raise SettingError(
                "a running live report would miss new claims; schedule it instead"
            )
        return super().start(*streams)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.passing.append(
            apply_rules(batch_df, prediction_rules(self.policy)), batch_id
        )
        self.table.append(self._report_of(batch_df).hint("rebalance"), batch_id)

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        has_run_before = self.table.folder.exists()
        super().run(*streams, every=every)
        if has_run_before:
            missing_df = self._report_of(self.passing.read()).exceptAll(self.read())
            self.belated.append(missing_df.hint("rebalance"))

    def read(self) -> DataFrame:
        return self.table.read().union(self.belated.read())

    def _report_of(self, predictions: DataFrame) -> DataFrame:
        eligible = join_passing_predictions(self.cleared, predictions, self.policy)
        return repeat_rows(report_rows(eligible, self.causes))


def stream_eligible_claims(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Replay the predictions through ``LiveReport`` and return the accumulated report."""
    folder = scratch_folder(spark, "live-report")
    job = LiveReport(spark, folder, load_inputs(spark, source), run_date, policy)
    return job.catch_up(replay(spark, source, "predictions"))
