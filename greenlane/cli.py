"""Screen medical-leave claims: one command per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from greenlane.catalog import QUERIES
from greenlane.errors import SettingError, SourceError, require_settings
from greenlane.jobs.backfill import run_backfill
from greenlane.jobs.current_verdicts import CurrentVerdicts
from greenlane.jobs.daily import run_daily_report
from greenlane.jobs.leave_versions import LeaveVersions
from greenlane.jobs.ledger import SentLedger
from greenlane.jobs.worklists import Worklists
from greenlane.models import adverse_decisions
from greenlane.plans.as_known import report_as_known_then
from greenlane.plans.report import build_report_with_counts
from greenlane.plans.rules import RUN_AT
from greenlane.quality.quarantine import ValidatedLeaves
from greenlane.session import build_session
from greenlane.settings import Settings, load_settings
from greenlane.sources.inputs import Inputs
from greenlane.sources.report_files import FORMAT_OPTIONS
from greenlane.sources.schemas import schema_of
from greenlane.sources.scratch import materialise
from greenlane.sources.statements import run_sql
from greenlane.sources.stored import StoredTable
from greenlane.streaming.bursts import DoctorBursts
from greenlane.streaming.deadlines import ScoringDeadlines
from greenlane.streaming.feeds import read_feed
from greenlane.streaming.first_revisions import FirstRevisions
from greenlane.streaming.intake_counts import IntakeCounts
from greenlane.streaming.landing import IntakeLanding
from greenlane.streaming.overlap_alerts import OverlapAlerts
from greenlane.streaming.screening import LiveReport

STREAM_JOBS = {
    "live-report": LiveReport,
    "landing": IntakeLanding,
    "intake-counts": IntakeCounts,
    "scoring-deadlines": ScoringDeadlines,
    "first-revisions": FirstRevisions,
    "overlap-alerts": OverlapAlerts,
    "doctor-bursts": DoctorBursts,
}


@dataclass(frozen=True)
class Call:
    """One use of a command: its options, on top of the settings file."""

    options: argparse.Namespace
    settings: Settings

    @property
    def spark(self) -> SparkSession:
        """The session, started on first use."""
        return SparkSession.getActiveSession() or build_session(
            settings=self.settings.spark
        )

    @property
    def inputs(self) -> Inputs:
        """The source tables."""
        return self.settings.inputs(self.spark)

    @property
    def run_date(self) -> date:
        """The day to screen for."""
        return self.options.run_date or self.options.run_time.date()

    def folder(self, name: str) -> str:
        """Return the folder for one kind of result."""
        require_settings(output=self.settings.output)
        return f"{self.settings.output}/{name}"

    def deliver(self, result: DataFrame) -> None:
        """Write a result to the new folder given with ``--save``, or else show its first rows."""
        if self.options.save:
            result.write.parquet(self.options.save)
        else:
            result.show(truncate=60)


def report(call: Call) -> None:
    """Publish the day's report of eligible claims, and log the run."""
    output = call.folder("reports")
    options = call.options
    policy = call.settings.policy
    run = run_daily_report(
        call.spark,
        call.inputs,
        output,
        call.run_date,
        options.run_time,
        policy,
        options.format,
    )
    print(f"{run.report_name}\t{run.row_count}\t{run.path}")


def backfill(call: Call) -> None:
    """Rebuild past reports into the history table, resuming where an earlier run stopped."""
    output = call.folder("history")
    options = call.options
    policy = call.settings.policy
    run_backfill(
        call.spark,
        call.inputs,
        output,
        options.first,
        options.last,
        policy,
        options.redo,
    )


def worklists(call: Call) -> None:
    """Replace the operators' worklists with those of the day's report."""
    path = call.folder("worklists")
    Worklists(call.spark, path).publish(
        call.inputs, call.run_date, call.settings.policy
    )


def ledger(call: Call) -> None:
    """Merge the day's report into the ledger, and deliver its rows that are news."""
    path = call.folder("ledger")
    rows = materialise(
        build_report_with_counts(call.inputs, call.run_date, call.settings.policy)
    )
    sent = SentLedger(call.spark, path)
    sent.merge(rows.withColumn("run_date", lit(call.run_date)))
    call.deliver(sent.unannounced(rows, call.run_date))


def verdicts(call: Call) -> None:
    """Merge the predictions into the table of each claim's current verdict."""
    path = call.folder("verdicts")
    CurrentVerdicts(call.spark, path).merge(call.inputs.predictions)


def versions(call: Call) -> None:
    """Merge the leave changes into the history of every leave's states."""
    path = call.folder("leave-versions")
    LeaveVersions(call.spark, path).merge(call.inputs.leave_changes)


def rebuild(call: Call) -> None:
    """Deliver the day's report as it was known at the time of its run."""
    run_at = call.options.run_at
    policy = call.settings.policy
    call.deliver(
        report_as_known_then(call.spark, call.inputs, run_at, call.run_date, policy)
    )


def quarantine(call: Call) -> None:
    """Sort the leaves into a clean table and a quarantine."""
    path = call.folder("leaves")
    ValidatedLeaves(call.spark, path).publish(call.inputs.leaves)


def train(call: Call) -> None:
    """Train the challenger model on all decided leaves, and store it."""
    examples = materialise(adverse_decisions.build_decision_examples(call.inputs))
    adverse_decisions.train_challenger(examples, call.options.model)


def score(call: Call) -> None:
    """Score the undecided leaves with a stored challenger model."""
    undecided = adverse_decisions.build_decision_examples(call.inputs).filter(
        isnull("label")
    )
    call.deliver(adverse_decisions.score_with_challenger(undecided, call.options.model))


def stream(call: Call) -> None:
    """Run a streaming job over the files that arrive in FEEDS/<table>."""
    options = call.options
    kind = STREAM_JOBS[options.job]
    folder = call.folder(options.job)
    if kind is LiveReport:
        job = LiveReport(
            call.spark, folder, call.inputs, call.run_date, call.settings.policy
        )
    else:
        job = kind(call.spark, folder)
    feeds = [
        read_feed(
            call.spark, table, f"{options.feeds}/{table}", options.files_per_batch
        )
        for table in job.reads
    ]
    job.run(*feeds, every=options.every)


def query(call: Call) -> None:
    """Run one of the named queries."""
    function = QUERIES[call.options.name]
    offered = {"run_date": call.run_date, "policy": call.settings.policy}
    accepted = inspect.signature(function).parameters
    arguments = {name: value for name, value in offered.items() if name in accepted}
    call.deliver(function(call.spark, call.inputs, **arguments))


def sql(call: Call) -> None:
    """Run a Spark SQL statement over the source tables."""
    call.deliver(
        run_sql(call.spark, call.inputs, call.options.statement, dict(call.options.set))
    )


def unused(call: Call) -> None:
    """Print the folders of a result table that it no longer needs, for a retention job to clear."""
    for path in StoredTable(
        call.spark, call.options.table, schema_of()
    ).unused_folders():
        print(path)


def queries(call: Call) -> None:
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name:26} {inspect.getdoc(function).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """Describe the commands and their options."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--settings", help="a TOML file of settings")
    common.add_argument("--source", help="a folder of Parquet source tables")
    common.add_argument("--output", help="the folder in which jobs keep their results")
    common.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now(UTC)
    )
    common.add_argument(
        "--run-date", type=date.fromisoformat, help="default: that of the run time"
    )

    parser = argparse.ArgumentParser(prog="greenlane", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Call], None], delivers: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, parents=[common]
        )
        options.set_defaults(command=command)
        if delivers:
            options.add_argument(
                "--save", help="a new folder to write the result to, as Parquet"
            )
        return options

    add(report).add_argument("--format", choices=FORMAT_OPTIONS, default="csv")
    options = add(backfill)
    options.add_argument("--first", type=date.fromisoformat)
    options.add_argument("--last", type=date.fromisoformat)
    options.add_argument(
        "--redo", action="store_true", help="start afresh after a stopped run"
    )
    add(worklists)
    add(ledger, delivers=True)
    add(verdicts)
    add(versions)
    add(rebuild, delivers=True).add_argument(
        "--run-at", type=time.fromisoformat, default=RUN_AT
    )
    add(quarantine)
    add(train).add_argument("model", help="a new folder for the model")
    add(score, delivers=True).add_argument("model", help="the folder of the model")
    options = add(stream)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument("feeds")
    options.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    options.add_argument("--files-per-batch", type=int, default=1000)
    add(query, delivers=True).add_argument("name", choices=QUERIES, metavar="NAME")
    options = add(sql, delivers=True)
    options.add_argument("statement")
    options.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add(unused).add_argument("table", help="the folder of a result table")
    add(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command. Faults in the settings or the sources end it with a plain message."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("greenlane").setLevel(logging.INFO)
    try:
        settings = load_settings(options.settings) if options.settings else Settings()
        settings = replace(
            settings,
            source=options.source or settings.source,
            output=options.output or settings.output,
        )
        options.command(Call(options, settings))
    except (SettingError, SourceError) as error:
        raise SystemExit(f"greenlane: {error}") from error
