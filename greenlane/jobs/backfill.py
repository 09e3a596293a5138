"""Backfill the reports for past working days into a history table."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.types import StructType

from greenlane.functions.dates import wall_clock
from greenlane.operators.copies import repeat_rows
from greenlane.plans.report import REPORT_TABLES, Screening, report_rows
from greenlane.plans.rules import eligible_run_dates
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.schemas import DATE, REPORT_SCHEMA, schema_of
from greenlane.sources.scratch import checkpoint, scratch_folder
from greenlane.sources.stored import DatePartitionedTable

logger = logging.getLogger(__name__)

HISTORY_SCHEMA = StructType([*schema_of(run_date=DATE), *REPORT_SCHEMA])

# Roughly the working days in a quarter. An interrupted run loses at most one batch.
DATES_PER_BATCH = 65


def history_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the report history table, partitioned by run date."""
    return DatePartitionedTable(spark, path, HISTORY_SCHEMA, "run_date")


class BackfillMarkers:
    """Markers stored with the history table that record whether its last backfill completed."""

    def __init__(self, table: DatePartitionedTable) -> None:
        self._table = table
        self._marks = table.folder / "_runs"

    def begin(self, request: object, afresh: bool) -> set[date]:
        """Start a run, or resume an interrupted run of ``request``, and return completed dates."""
        markers = self._marks.names()
        digest = hashlib.sha256(repr(request).encode()).hexdigest()[:16]
        if markers and markers[-1].endswith(digest) and not afresh:
            _, _, first_batch_id, _ = markers[-1].split("-")
            return self._table.dates(since=int(first_batch_id))
        self._mark(f"begun-{self._table.next_number()}-{digest}")
        return set()

    def finish(self) -> None:
        """Mark the run as complete so that the next one starts from the beginning."""
        self._mark("finished")

    def _mark(self, event: str) -> None:
        (self._marks / f"{len(self._marks.names()):012d}-{event}").create()


def build_report_history(
    inputs: Inputs,
    policy: Policy,
    start_date: date | None = None,
    end_date: date | None = None,
    skip: Collection[date] = (),
) -> DataFrame:
    """Return the working-day reports from ``start_date`` to ``end_date``, with ``copies`` counts.

    Each claim is exploded to the few run dates whose lookback window contains it, so one pass over
    the sources covers all dates. Unlike the daily report, this excludes claims received after the
    run date.
    """
    run_date = col("run_date")
    claims = inputs.intake.withColumn("run_date", explode(eligible_run_dates(policy)))
    claims = claims.filter(~run_date.isin(list(skip)))
    if start_date:
        # The received_at filter is logically redundant, but lets the scan skip files.
        earliest = wall_clock(start_date - timedelta(policy.longest_lookback))
        claims = claims.filter(
            (run_date >= start_date) & (col("received_at") >= earliest)
        )
    if end_date:
        claims = claims.filter(run_date <= end_date)
    eligible = Screening(claims, inputs, run_date, policy).eligible()
    return report_rows(eligible, inputs.causes, "run_date")


def run_backfill(
    spark: SparkSession,
    source: Source,
    output: str,
    start_date: date | None = None,
    end_date: date | None = None,
    policy: Policy = STANDARD_POLICY,
    restart: bool = False,
    dates_per_load: int = DATES_PER_BATCH,
) -> list[date]:
    """Backfill the history table from ``start_date`` to ``end_date`` and return the dates written.

    Dates are committed in batches, oldest first. A run overwrites every date in its range, even
    those already stored or now empty. Completed dates are skipped only when resuming an
    interrupted run with the same range and policy; ``restart`` disables resuming.
    """
    table = history_table(spark, output)
    existing_dates = {
        day for day in table.dates() if (start_date or day) <= day <= (end_date or day)
    }
    inputs = load_inputs(spark, source)
    inputs.require(*REPORT_TABLES)
    markers = BackfillMarkers(table)
    completed_dates = markers.begin((start_date, end_date, policy), afresh=restart)
    reports = checkpoint(
        build_report_history(inputs, policy, start_date, end_date, skip=completed_dates)
    )

    # Safe to collect: there is at most one row per calendar day.
    report_dates = {
        row.run_date for row in reports.select("run_date").distinct().collect()
    }
    pending_dates = sorted((report_dates | existing_dates) - completed_dates)
    for offset in range(0, len(pending_dates), dates_per_load):
        batch_dates = pending_dates[offset : offset + dates_per_load]
        batch_df = reports.filter(
            col("run_date").between(batch_dates[0], batch_dates[-1])
        )
        table.replace_dates(repeat_rows(batch_df, clustered_by="run_date"), batch_dates)
        logger.info("stored the reports from %s to %s", batch_dates[0], batch_dates[-1])
    markers.finish()
    return pending_dates


def report_backfill(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Backfill the reports for all working days in a scratch directory and return the history."""
    output = scratch_folder(spark, "history")
    run_backfill(spark, source, output, policy=policy)
    return history_table(spark, output).read()
