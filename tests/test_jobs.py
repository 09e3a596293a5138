"""Tests for batch job output, failure recovery and idempotent reruns."""

import csv
from collections import Counter
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greenlane.errors import SettingError, SourceError
from greenlane.jobs.backfill import history_table, run_backfill
from greenlane.jobs.current_verdicts import CurrentVerdicts
from greenlane.jobs.daily import open_manifest, run_daily_report, run_stamp
from greenlane.jobs.ledger import SentLedger
from greenlane.jobs.worklists import Worklists
from greenlane.quality.quarantine import ValidatedLeaves
from greenlane.sources.inputs import load_inputs
from greenlane.sources.report_files import read_report, write_report
from greenlane.sources.schemas import REPORT_SCHEMA
from greenlane.sources.stored import DatePartitionedTable, StoredTable
from tests.claims import (
    RUN_DATE,
    make_claim,
    january,
    leave_of,
    member_id_for,
    merge_tables,
)
from tests.support import (
    Stopped,
    to_multiset,
    make_dataframe,
    make_inputs,
    inject_failure,
    to_tuples,
)

RUN_TIME = datetime(2024, 1, 29, 23, 5, 9, tzinfo=UTC)
HEADER = [
    "AFILIADO_RUT",
    "FOLIO",
    "OPERADOR",
    "FOLIO_INTERNO",
    "lcc_comcod",
    "SEMAFORO_OVERWRITE",
]

# Synthetic operator names that are edge cases for CSV fields or directory names.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "OP",
    "op",
    " OP ",
    'a "b", c/d',
    '""',
    "x\r\ny\r",
    "\\",
    "ñ" * 300,
]


def read_csv_lines(directory):
    lines = []
    for path in Path(directory).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            lines += csv.reader(csv_file)
    return lines


def test_run_stamp_uses_utc():
    assert (
        run_stamp(RUN_TIME.astimezone(timezone(timedelta(hours=9))))
        == "20240129_230509"
    )
    assert run_stamp(RUN_TIME.replace(tzinfo=None)) == "20240129_230509"


def test_daily_report_is_idempotent_after_failures(spark, tmp_path, monkeypatch):
    inputs = make_inputs(spark, **make_claim(1, credits=(0, 0)))
    report_dir = tmp_path / "reporte_20240129_230509"
    report_dir.mkdir()
    (report_dir / "part-0.csv").write_text("left by a run that stopped while writing\n")

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure(patch, StoredTable, "append", 1)
        run_daily_report(spark, inputs, str(tmp_path), RUN_DATE, RUN_TIME)
    assert open_manifest(spark, tmp_path).read().isEmpty()

    for _ in range(2):
        run = run_daily_report(spark, inputs, str(tmp_path), RUN_DATE, RUN_TIME)
    expected_row = [str(member_id_for(1)), "3-12", "OP", str(leave_of(1)), "3", "VERDE"]
    assert read_csv_lines(run.path) == [HEADER, expected_row, expected_row]
    assert list(tmp_path.glob("reporte_*")) == [report_dir]
    manifest_rows = to_tuples(open_manifest(spark, tmp_path).read())
    assert manifest_rows == [
        ("20240129_230509", RUN_DATE, "reporte_20240129_230509", 2)
    ]


def test_empty_report_has_header_and_manifest_entry(spark, empty, tmp_path):
    run = run_daily_report(spark, empty, str(tmp_path), RUN_DATE, RUN_TIME)
    assert read_csv_lines(run.path) == [HEADER]
    assert open_manifest(spark, tmp_path).read().first().row_count == run.row_count == 0


def test_missing_setting_or_column_fails_before_writing(spark, messy, tmp_path):
    inputs = load_inputs(spark, messy)
    with pytest.raises(SettingError, match="run_date"):
        run_daily_report(spark, inputs, str(tmp_path), None, RUN_TIME)
    invalid_inputs = inputs.replace(causes=inputs.causes.drop("cause_code"))
    with pytest.raises(SourceError, match="causes.cause_code"):
        run_daily_report(spark, invalid_inputs, str(tmp_path), RUN_DATE, RUN_TIME)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    names=st.lists(
        st.text(' \t\r\n",;\\#aÑ\u00a0\u2028\ufeff', max_size=6), min_size=150
    )
)
def test_report_round_trip_preserves_strings(
    spark, tmp_path_factory, file_format, names
):
    rows = [(1, None, name, 2, None, "VERDE") for name in [*EDGE_CASE_NAMES, *names]]
    path = str(tmp_path_factory.mktemp("files") / "report")
    write_report(make_dataframe(spark, rows, REPORT_SCHEMA.toDDL()), path, file_format)
    assert to_multiset(read_report(spark, path, file_format)) == Counter(rows)


def test_backfill_resumes_and_reprocesses_single_dates(spark, tmp_path, monkeypatch):
    def make_inputs_received_on(*days):
        claims = (
            make_claim(d, intake={"received_at": datetime(2024, 1, d, 9)}) for d in days
        )
        return make_inputs(spark, **merge_tables(*claims))

    def read_history():
        history_df = (
            history_table(spark, tmp_path).read().select("run_date", "first_leave_id")
        )
        return sorted(
            (run_date.day, leave_id) for run_date, leave_id in to_tuples(history_df)
        )

    # A Wednesday, a Friday and a Saturday.
    inputs = make_inputs_received_on(24, 26, 27)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure(patch, DatePartitionedTable, "replace_dates", 2)
        run_backfill(spark, inputs, tmp_path, dates_per_load=2)
    first_batch_rows = [(24, leave_of(24)), (25, leave_of(24))]
    assert read_history() == first_batch_rows

    assert run_backfill(spark, inputs, tmp_path) == [january(26), january(29)]
    monday_rows = [(29, leave_of(26)), (29, leave_of(27))]
    assert read_history() == [*first_batch_rows, (26, leave_of(26)), *monday_rows]

    run_backfill(spark, make_inputs_received_on(27), tmp_path, january(26), january(26))
    assert read_history() == [*first_batch_rows, *monday_rows]


def test_backfill_reprocesses_date_with_incomplete_window(spark, tmp_path):
    def backfill_and_read_monday(*days):
        claims = (
            make_claim(d, intake={"received_at": datetime(2024, 1, d, 9)}) for d in days
        )
        run_backfill(spark, make_inputs(spark, **merge_tables(*claims)), tmp_path)
        history_df = (
            history_table(spark, tmp_path).read().select("run_date", "first_leave_id")
        )
        return sorted(
            leave_id for day, leave_id in to_tuples(history_df) if day == january(29)
        )

    assert backfill_and_read_monday(26) == [leave_of(26)]
    assert backfill_and_read_monday(26, 27, 28, 29) == [
        leave_of(day) for day in range(26, 30)
    ]


def test_ledger_merge_handles_replayed_and_out_of_order_batches(spark, tmp_path):
    def make_report(*rows):
        dated_rows = [(january(day), leave_id) for day, leave_id in rows]
        return make_dataframe(spark, dated_rows, "run_date date, first_leave_id long")

    ledger = SentLedger(spark, tmp_path)
    monday_df = make_report((29, 1), (29, 1), (29, 2))
    for batch_df in (monday_df, make_report((25, 3), (26, 1)), monday_df):
        ledger.merge(batch_df)
    assert sorted(to_tuples(ledger.read())) == [
        (1, january(26), january(29), 2, 3),
        (2, january(29), january(29), 1, 1),
        (3, january(25), january(25), 1, 1),
    ]
    assert to_tuples(ledger.unannounced(monday_df, january(29))) == [(january(29), 2)]


def test_older_verdict_does_not_overwrite_newer_verdict(spark, tmp_path):
    verdicts = CurrentVerdicts(spark, tmp_path)
    noon = datetime(2024, 1, 1, 12)
    expected = ("AMARILLO", 0.5, noon)
    older = ("ROJO", 0.9, noon - timedelta(microseconds=1))
    undated = ("ROJO", 1.0, None)
    for batch in (
        [("ROJO", 0.5, noon)],
        [expected, (None, 0.5, noon)],
        [older, undated],
        [expected],
    ):
        rows = [(1, 2, *verdict) for verdict in batch]
        verdicts.merge(make_dataframe(spark, rows, verdicts.table.schema.toDDL()))
    assert to_tuples(verdicts.read()) == [(1, 2, *expected)]


def test_worklists_are_partitioned_by_operator_and_overwritten_each_run(
    spark, tmp_path
):
    claims = [
        make_claim(index, intake={"operator_name": name}, credits=(0, 1))
        for index, name in enumerate(EDGE_CASE_NAMES)
    ]
    worklists = Worklists(spark, tmp_path)
    worklists.publish(make_inputs(spark, **merge_tables(*claims)), RUN_DATE)
    assert len({path.name.lower() for path in tmp_path.glob("*/worklist=*")}) == len(
        EDGE_CASE_NAMES
    )
    for name in EDGE_CASE_NAMES:
        assert to_tuples(
            worklists.read_one(name).select("operator_name", "copies")
        ) == [(name, 2)]

    worklists.publish(make_inputs(spark, **claims[0]), RUN_DATE)
    assert to_tuples(worklists.read().select("operator_name", "copies")) == [(None, 2)]


def test_every_leave_is_clean_or_quarantined(spark, messy, tmp_path):
    leaves = load_inputs(spark, messy).leaves
    tables = ValidatedLeaves(spark, tmp_path)
    for _ in range(2):
        tables.publish(leaves)
    assert to_multiset(tables.clean()) + to_multiset(
        tables.quarantine().drop("faults")
    ) == to_multiset(leaves)
