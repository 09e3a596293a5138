"""Tests that streaming jobs match their SQL definitions across failures and restarts."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from greenlane.definitions import load_sql_definition
from greenlane.errors import SettingError
from greenlane.sources.inputs import load_inputs
from greenlane.sources.stored import StoredTable
from greenlane.streaming.bursts import DoctorBursts
from greenlane.streaming.deadlines import ScoringDeadlines
from greenlane.streaming.feeds import read_feed, replay
from greenlane.streaming.first_revisions import FirstRevisions
from greenlane.streaming.intake_counts import IntakeCounts
from greenlane.streaming.landing import IntakeLanding
from greenlane.streaming.overlap_alerts import OverlapAlerts
from greenlane.streaming.screening import LiveReport
from tests.claims import RUN_DATE, make_claim, january, leave_of, merge_tables
from tests.support import (
    make_arrow_table,
    assert_same_table,
    counting_reads,
    make_inputs,
    make_records,
    run_duckdb,
    inject_failure,
    to_tuples,
)

NOON = datetime(2024, 1, 10, 12)


class FileStreamHarness:
    """Write test files to source directories and run a new job instance after each delivery."""

    def __init__(self, spark, folder, job_class):
        self.spark = spark
        self.folder = folder
        self.kind = job_class
        self.files = 0
        for table in job_class.reads:
            (folder / table).mkdir()

    def deliver(self, *job_args, **tables):
        for table, rows in tables.items():
            self.files += 1
            pq.write_table(
                make_arrow_table(table, rows),
                self.folder / table / f"{self.files}.parquet",
            )
        feeds = [
            read_feed(self.spark, t, str(self.folder / t), 1) for t in self.kind.reads
        ]
        job = self.kind(self.spark, str(self.folder / "job"), *job_args)
        return sorted(to_tuples(job.catch_up(*feeds)), key=repr)


# The failure is injected after a write in each job's second micro-batch, so that batch is fully
# or partially written but not yet committed to the checkpoint.
@pytest.mark.parametrize(
    ("kind", "definition", "writes"),
    [
        (LiveReport, "stream_eligible_claims", 4),
        (IntakeLanding, "stream_intake_landing", 4),
        (IntakeCounts, "stream_intake_counts", 2),
        (FirstRevisions, "stream_first_revision", 2),
        (ScoringDeadlines, "stream_scoring_deadline", 3),
        (OverlapAlerts, "stream_overlap_alerts", 4),
        (DoctorBursts, "stream_doctor_bursts", 3),
    ],
)
def test_restart_after_failure_gives_exactly_once_results(
    spark, messy, tmp_path, monkeypatch, kind, definition, writes
):
    job_args = (load_inputs(spark, messy), RUN_DATE) if kind is LiveReport else ()
    job = kind(spark, str(tmp_path), *job_args)
    feeds = [replay(spark, messy, table) for table in kind.reads]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_failure(patch, StoredTable, "_write", writes, afterwards=True)
        job.catch_up(*feeds)
    result = job.catch_up(*feeds).toArrow()
    assert_same_table(result, run_duckdb(load_sql_definition(definition), messy))


def test_start_rejects_existing_output_without_checkpoint(spark, messy, tmp_path):
    job = IntakeCounts(spark, str(tmp_path))
    job.table.append(job.read(), number=0)
    with pytest.raises(SettingError, match="no checkpoint"):
        job.start(replay(spark, messy, "intake"))


def test_multi_file_table_is_replayed_in_place(spark, messy, tmp_path):
    load_inputs(spark, messy).intake.repartition(6).write.parquet(
        f"{tmp_path}/intake.parquet"
    )
    query = IntakeCounts(spark, f"{tmp_path}/job").start(
        replay(spark, str(tmp_path), "intake")
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert f"{tmp_path}/intake.parquet" in query.lastProgress.sources[0].description


def test_landing_drops_late_duplicates_and_quarantines_incomplete_keys(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, IntakeLanding)
    row = {"folio_no": 1, "member_id": 2, "received_at": NOON}
    next_year_row = row | {"received_at": NOON + timedelta(365)}
    assert len(harness.deliver(intake=[row, row, next_year_row, {"folio_no": 7}])) == 2
    assert len(harness.deliver(intake=[row, row | {"dx_code": ""}])) == 3

    quarantined_df = IntakeLanding(spark, str(tmp_path / "job")).quarantine.read()
    assert to_tuples(quarantined_df.select("folio_no")) == [(7,)]
    partitions = {path.name for path in tmp_path.glob("job/landed/*/received_date=*")}
    assert partitions == {"received_date=2024-01-10", "received_date=2025-01-09"}


def test_landing_compacts_only_the_hot_partition(spark, tmp_path):
    job = IntakeLanding(spark, str(tmp_path))
    job.table.max_parts = 2
    old = {"folio_no": 9, "member_id": 2, "received_at": NOON - timedelta(365)}
    recent = [old | {"folio_no": folio, "received_at": NOON} for folio in range(4)]
    for batch_id, rows in enumerate(
        [[old], recent[:1], recent[:2], recent[:3], [*recent, old]]
    ):
        job.process(make_inputs(spark, intake=rows).intake, batch_id)
        assert len(job.table.read(blocks=["2024-01-10"]).inputFiles()) <= 2
    assert sorted(to_tuples(job.read().select("folio_no"))) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (9,),
    ]
    assert len(list(tmp_path.glob("landed/*/received_date=2023-01-10"))) == 1


def test_alert_is_emitted_once_when_blocking_leave_arrives(spark, tmp_path):
    def make_leave(leave_id, issue_day, decision):
        period = {"approved_from": january(5), "approved_to": january(9)}
        review = {
            "issue_date": january(issue_day),
            "decision_code": decision,
            "status_code": 1,
        }
        return {"leave_id": leave_id, "member_id": 8, **period, **review}

    harness = FileStreamHarness(spark, tmp_path, OverlapAlerts)
    assert harness.deliver(leaves=[make_leave(1, issue_day=5, decision=2)]) == []
    assert harness.deliver(leaves=[make_leave(2, issue_day=4, decision=1)]) == [(1, 8)]
    assert harness.deliver(leaves=[make_leave(3, issue_day=3, decision=1)]) == [
        (1, 8),
        (2, 8),
    ]


def process_leaves_and_get_alerts(job, batch_id, *leaves):
    """Process active January leaves (id, member, start day, end day) and return all alerts."""
    columns = "leave_id member_id approved_from approved_to"
    dated_leaves = [
        (*leave[:2], *(day and january(day) for day in leave[2:])) for leave in leaves
    ]
    active_fields = {"issue_date": january(1), "decision_code": 1, "status_code": 1}
    rows = [row | active_fields for row in make_records(columns, *dated_leaves)]
    job.process(job.prepare(make_inputs(job.spark, leaves=rows).leaves), batch_id)
    return sorted(to_tuples(job.read()))


def test_alerts_scan_history_once(spark, tmp_path, monkeypatch):
    job = OverlapAlerts(spark, str(tmp_path))
    read_counters = []
    original_read = job.history.read

    def read_spy(*args):
        df, counter = counting_reads(original_read(*args))
        read_counters.append(counter)
        return df

    assert (
        process_leaves_and_get_alerts(job, 0, *((n, n, 5, 5) for n in range(6))) == []
    )
    monkeypatch.setattr(job.history, "read", read_spy)
    assert process_leaves_and_get_alerts(job, 1, (9, 2, 5, 5)) == [(2, 2), (9, 2)]
    assert sum(counter.value for counter in read_counters) == 6


@pytest.mark.parametrize("max_parts", [1, 8])
def test_alerts_handle_duplicates_nulls_and_empty_batches(spark, tmp_path, max_parts):
    job = OverlapAlerts(spark, str(tmp_path))
    job.history.max_parts = max_parts
    leaves = [(1, 8, 5, 9), (2, None, 5, 9), (3, 8, None, None), (4, 7, None, 6)]
    assert process_leaves_and_get_alerts(job, 0, *leaves, *leaves) == []
    assert process_leaves_and_get_alerts(job, 1) == []
    assert process_leaves_and_get_alerts(job, 2, *leaves) == []
    new_leaves = [(5, None, 5, 9), (6, 8, 20, 7), (7, 7, 5, 9)]
    assert process_leaves_and_get_alerts(job, 3, *new_leaves, *new_leaves) == [
        (1, 8),
        (4, 7),
        (6, 8),
        (7, 7),
    ]


def test_late_event_merges_two_bursts(spark, tmp_path):
    def make_predictions(*minutes):
        base_row = {"doctor_id": 1, "member_id": 2}
        return [base_row | {"folio_no": m, "scored_at": noon_plus(m)} for m in minutes]

    def noon_plus(minutes):
        return NOON + timedelta(minutes=minutes)

    harness = FileStreamHarness(spark, tmp_path, DoctorBursts)
    separate_bursts = harness.deliver(
        predictions=make_predictions(-90, -50, 10, 130, 131, 132, 9000)
    )
    assert separate_bursts == [
        (1, noon_plus(-90), noon_plus(10), 3),
        (1, noon_plus(130), noon_plus(132), 3),
    ]
    assert harness.deliver(predictions=make_predictions(70)) == [
        (1, noon_plus(-90), noon_plus(132), 7)
    ]


def test_prediction_matches_intake_in_either_arrival_order(spark, tmp_path):
    first_key, second_key = ({"folio_no": folio, "member_id": 9} for folio in (1, 2))
    deadline = NOON + timedelta(hours=24)
    harness = FileStreamHarness(spark, tmp_path, ScoringDeadlines)
    unmatched_rows = harness.deliver(
        intake=[first_key | {"received_at": NOON}],
        predictions=[second_key | {"scored_at": NOON}],
    )
    assert unmatched_rows == [(1, 9, NOON, None, True)]
    on_time_row = (1, 9, NOON, deadline, False)
    assert harness.deliver(predictions=[first_key | {"scored_at": deadline}]) == [
        on_time_row
    ]
    matched_rows = harness.deliver(intake=[second_key | {"received_at": NOON}])
    assert matched_rows == [on_time_row, (2, 9, NOON, NOON, False)]


def test_live_report_includes_claim_arriving_after_its_prediction(spark, tmp_path):
    def run_and_get_leave_ids(tables, **feeds):
        return [
            row[3]
            for row in harness.deliver(make_inputs(spark, **tables), RUN_DATE, **feeds)
        ]

    harness = FileStreamHarness(spark, tmp_path, LiveReport)
    both_claims = merge_tables(make_claim(1), make_claim(2))
    assert run_and_get_leave_ids(
        make_claim(1), predictions=both_claims["predictions"]
    ) == [leave_of(1)]
    assert (
        run_and_get_leave_ids(both_claims)
        == run_and_get_leave_ids(both_claims)
        == [leave_of(1), leave_of(2)]
    )
    with pytest.raises(SettingError, match="schedule it"):
        LiveReport(spark, str(tmp_path), make_inputs(spark), RUN_DATE).start(
            every="1 minute"
        )


@pytest.mark.parametrize("kind", [OverlapAlerts, ScoringDeadlines, DoctorBursts])
def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, kind
):
    def make_batch_inputs(*timestamps):
        rows = [
            dict.fromkeys(("member_id", "doctor_id", "decision_code", "status_code"), 1)
            | dict.fromkeys(("leave_id", "folio_no"), 10 * batch_id + index)
            | dict.fromkeys(("received_at", "scored_at"), timestamp)
            | dict.fromkeys(
                ("issue_date", "approved_from", "approved_to"), timestamp.date()
            )
            for index, timestamp in enumerate(timestamps)
        ]
        return [
            make_inputs(spark, **{table: rows}).table(table) for table in kind.reads
        ]

    def scan_spy(table, folders):
        df = original_scan(table, folders)
        files_read[batch_id] += len(df.inputFiles())
        return df

    job = kind(spark, str(tmp_path))
    original_scan = StoredTable._scan
    files_read = [0] * 8
    monkeypatch.setattr(StoredTable, "_scan", scan_spy)
    for batch_id in range(len(files_read)):
        now = NOON + timedelta(days=70 * batch_id)
        late_timestamps = [NOON] if batch_id == 6 else []
        job.process(
            job.prepare(*make_batch_inputs(now, now, *late_timestamps)), batch_id
        )
    assert files_read[:6] + files_read[7:] == [1] * 7
    assert files_read[6] <= 4


def test_burst_spanning_blocks_counts_distinct_claims(spark, tmp_path):
    timestamps = [NOON + timedelta(hours=hour) for hour in range(1_000)]
    base_row = {"doctor_id": 1, "member_id": 2}
    rows = [
        base_row | {"folio_no": n % 700, "scored_at": ts}
        for n, ts in enumerate(timestamps)
    ]
    harness = FileStreamHarness(spark, tmp_path, DoctorBursts)
    assert harness.deliver(predictions=rows) == [(1, NOON, timestamps[-1], 700)]
