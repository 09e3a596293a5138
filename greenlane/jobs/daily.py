"""Daily job that screens claims, publishes a timestamped report and records the run."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from greenlane.errors import SettingError, require_settings
from greenlane.plans.report import REPORT_TABLES, eligible_claims
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE, SNAPSHOT_TIME
from greenlane.sources.files import Folder
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.report_files import FORMAT_OPTIONS, read_report, write_report
from greenlane.sources.schemas import BIGINT, DATE, TEXT, schema_of
from greenlane.sources.scratch import scratch_folder
from greenlane.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# Report names consist of this prefix followed by the UTC run time in this format.
REPORT_PREFIX = "reporte_"
STAMP_FORMAT = "%Y%m%d_%H%M%S"

MANIFEST_SCHEMA = schema_of(
    run_stamp=TEXT, run_date=DATE, report_name=TEXT, row_count=BIGINT
)

# A regular working day, the following Monday, and a day long after the last claim was received.
TRIAL_RUN_TIMES = (
    datetime(2024, 1, 26, 7, tzinfo=UTC),
    SNAPSHOT_TIME,
    datetime(2024, 3, 5, 7, tzinfo=UTC),
)


@dataclass(frozen=True)
class Run:
    """Metadata about a published report, for notifying recipients."""

    stamp: str
    report_name: str
    path: str
    row_count: int


def run_stamp(run_time: datetime) -> str:
    """Format the run time in UTC. Naive datetimes are assumed to be in UTC already."""
    return (run_time.astimezone(UTC) if run_time.tzinfo else run_time).strftime(
        STAMP_FORMAT
    )


def open_manifest(spark: SparkSession, output: str) -> StoredTable:
    """Open the manifest of runs published to ``output``."""
    return StoredTable(spark, f"{output}/manifest", MANIFEST_SCHEMA)


def run_daily_report(
    spark: SparkSession,
    source: Source,
    output: str,
    run_date: date,
    run_time: datetime,
    policy: Policy = STANDARD_POLICY,
    file_format: str = "csv",
) -> Run:
    """Publish the report for ``run_date`` to ``output``, then append the run to the manifest.

    The run time is the idempotency key. A retry completes an interrupted attempt but never
    overwrites a complete report, since recipients may already have it.

    Raises:
        SettingError, SourceError: If a setting or source is invalid, before anything is written.
    """
    require_settings(source=source, output=output, run_date=run_date, run_time=run_time)
    if file_format not in FORMAT_OPTIONS:
        raise SettingError(
            f"the report format must be one of: {', '.join(FORMAT_OPTIONS)}"
        )
    inputs = load_inputs(spark, source)
    inputs.require(*REPORT_TABLES)

    stamp = run_stamp(run_time)
    name = REPORT_PREFIX + stamp
    output_dir = Folder(spark, output)
    report_dir = output_dir / name
    if not report_dir.is_complete():
        if report_dir.exists():
            report_dir.rename(
                output_dir / f"_unfinished_{stamp}_{uuid.uuid4().hex[:12]}"
            )
        write_report(
            eligible_claims(spark, inputs, run_date, policy),
            report_dir.path,
            file_format,
        )

    # Count rows from the published files, which also works when a resumed run skips the write.
    run = Run(
        stamp,
        name,
        report_dir.path,
        read_report(spark, report_dir.path, file_format).count(),
    )
    manifest_entry = spark.range(1, numPartitions=1).select(
        lit(run.stamp).alias("run_stamp"),
        lit(run_date).alias("run_date"),
        lit(run.report_name).alias("report_name"),
        lit(run.row_count).cast("bigint").alias("row_count"),
    )
    open_manifest(spark, output).append(
        manifest_entry, number=int(stamp.replace("_", ""))
    )
    logger.info("published %s with %d rows", run.path, run.row_count)
    return run


def daily_report_run(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    run_time: datetime = SNAPSHOT_TIME,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Run the daily job in a scratch directory and read back the published report."""
    output = scratch_folder(spark, "reports")
    run = run_daily_report(spark, source, output, run_date, run_time, policy)
    return read_report(spark, run.path).select(
        lit(run.report_name).alias("report_name"), "*"
    )


def run_manifest(
    spark: SparkSession,
    source: Source,
    run_times: Sequence[datetime] = TRIAL_RUN_TIMES,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Run the daily job for each run time in a scratch directory and return the manifest."""
    inputs = load_inputs(spark, source)
    output = scratch_folder(spark, "reports")
    for run_time in run_times:
        run_daily_report(spark, inputs, output, run_time.date(), run_time, policy)
    return open_manifest(spark, output).read()
