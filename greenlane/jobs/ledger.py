"""Track leaves already reported, since the lookback windows of consecutive runs overlap."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    size,
    struct,
)
from pyspark.sql.types import MapType

from greenlane.jobs.backfill import build_report_history
from greenlane.operators.joins import anti_join
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.schemas import BIGINT, DATE, schema_of
from greenlane.sources.scratch import checkpoint, scratch_folder
from greenlane.sources.stored import KeyedTable

LEDGER_SCHEMA = schema_of(
    first_leave_id=BIGINT,
    first_run_date=DATE,
    last_run_date=DATE,
    runs=BIGINT,
    report_rows=BIGINT,
    rows_by_date=MapType(DATE, BIGINT),
)


class SentLedger:
    """A table with one row per reported leave.

    Each row stores the leave's report row count per run date. Merging overwrites these counts
    instead of incrementing them, so merges are idempotent and reports can arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, LEDGER_SCHEMA, ["first_leave_id"])

    def read(self) -> DataFrame:
        """Return when and how often each leave has been reported."""
        return self.table.read().drop("rows_by_date")

    def merge(self, reports: DataFrame) -> None:
        """Merge complete reports, which need ``run_date`` and may have a ``copies`` count."""
        copies = col("copies") if "copies" in reports.columns else lit(1)
        daily_counts = reports.groupBy("first_leave_id", "run_date").agg(
            F.sum(copies).alias("rows")
        )
        # The collected list is bounded: a leave has at most one entry per calendar day.
        incoming = daily_counts.groupBy("first_leave_id").agg(
            map_from_entries(collect_list(struct("run_date", "rows"))).alias("loaded")
        )
        existing = self.table.read(matching=reports.select("first_leave_id"))
        updated = map_zip_with(
            "loaded", "rows_by_date", lambda _, new, old: coalesce(new, old)
        )
        merged = incoming.join(existing, "first_leave_id", "left").select(
            "first_leave_id", coalesce(updated, "loaded").alias("rows_by_date")
        )
        dates = map_keys("rows_by_date")
        counts = map_values("rows_by_date")
        summary_columns = {
            "first_run_date": array_min(dates),
            "last_run_date": array_max(dates),
            "runs": size(dates).cast("bigint"),
            "report_rows": aggregate(
                counts, lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
        }
        self.table.upsert(merged.withColumns(summary_columns))

    def unannounced(self, report: DataFrame, run_date: date) -> DataFrame:
        """Return the report rows for leaves that were not reported before ``run_date``."""
        existing = self.table.read(matching=report.select("first_leave_id"))
        already_reported = existing.filter(col("first_run_date") < run_date)
        return anti_join(report, already_reported, ["first_leave_id"])


def sent_ledger_merge(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Build a ledger from all working-day reports in a scratch directory and return it.

    Reports before ``run_date`` form one batch. The rest are merged twice to simulate a retry.
    """
    reports = checkpoint(build_report_history(load_inputs(spark, source), policy))
    is_past = col("run_date") < run_date
    ledger = SentLedger(spark, scratch_folder(spark, "ledger"))
    for batch_filter in (is_past, ~is_past, ~is_past):
        ledger.merge(reports.filter(batch_filter))
    return ledger.read()
