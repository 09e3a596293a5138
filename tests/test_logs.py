"""Tests for point-in-time queries over arrival logs, using synthetic histories and hand-computed results."""

from datetime import date, datetime, time

import pytest

from greenlane.analytics.backlog import review_backlog
from greenlane.jobs.leave_versions import LeaveVersions
from greenlane.plans.as_known import report_as_known_then, report_retractions
from greenlane.plans.history import blocking_pieces
from greenlane.sources.inputs import load_inputs
from greenlane.sources.stored import KeyedTable
from tests.claims import make_claim, january, leave_of, member_id_for, merge_tables
from tests.support import (
    Stopped,
    to_multiset,
    counting_reads,
    make_inputs,
    make_records,
    session_settings,
    inject_failure,
    to_tuples,
    write_tables,
)

PAST_TIMESTAMP = datetime(2023, 1, 1)
MONDAY_RUN = datetime(2024, 1, 29, 7)
JUST_AFTER_MONDAY_RUN = MONDAY_RUN.replace(microsecond=1)
CHANGE_COLUMNS = "change_id leave_id known_at decision_code"


def at(day, hour=12):
    return datetime(2024, 1, day, hour)


@pytest.fixture(scope="module")
def histories(tmp_path_factory):
    """Write claims received on Sunday the 28th, along with their change and arrival logs."""
    undecided = {"decision_code": None}
    ends_earlier = {"approved_to": january(26)}
    tables = merge_tables(
        make_claim(
            1,
            predictions=(
                {"scored_at": MONDAY_RUN},
                {"scored_at": JUST_AFTER_MONDAY_RUN},
            ),
        ),
        make_claim(2, predictions=({"scored_at": None},)),
        make_claim(3, other_leave=undecided),
        make_claim(4, other_leave=undecided | ends_earlier),
        make_claim(5, other_leave=undecided),
        make_claim(6, other_leave=ends_earlier),
        make_claim(7, credits=(0, 0, 0)),
        make_claim(8, contracts=({"known_at": JUST_AFTER_MONDAY_RUN},)),
        make_claim(9, intake={"received_at": JUST_AFTER_MONDAY_RUN}),
    )
    leaves_by_id = {leave["leave_id"]: leave for leave in tables["leaves"]}
    changes = [(leave_id, PAST_TIMESTAMP, {}) for leave_id in leaves_by_id]
    changes += [
        (leave_of(3) - 1, datetime(2024, 2, 2, 8), {"decision_code": 1}),
        (leave_of(3) - 1, datetime(2024, 3, 1), {"decision_code": 2}),
        (leave_of(4) - 1, JUST_AFTER_MONDAY_RUN, {"decision_code": 2}),
        (leave_of(5) - 1, at(30, 8), {"decision_code": 1}),
        (leave_of(5) - 1, at(30, 9), {}),
        (leave_of(6), at(31, 7), {"approved_from": january(26)}),
    ]
    tables["leave_changes"] = [
        leaves_by_id[leave_id]
        | overrides
        | {"change_id": change_id, "known_at": known_at}
        for change_id, (leave_id, known_at, overrides) in enumerate(changes)
    ]
    tables["predictions"] = [
        {"scored_at": PAST_TIMESTAMP} | row for row in tables["predictions"]
    ]
    tables["contract_arrivals"] = [
        {"known_at": PAST_TIMESTAMP} | row for row in tables["contracts"]
    ]
    arrivals = zip(
        tables["beneficiaries"],
        (PAST_TIMESTAMP, MONDAY_RUN, JUST_AFTER_MONDAY_RUN),
        strict=True,
    )
    tables["beneficiary_arrivals"] = [
        row | {"known_at": known_at} for row, known_at in arrivals
    ]
    tables["actions"] = make_records(
        "member_id action_code recorded_at", (member_id_for(4), 27, at(29))
    )
    return write_tables(tmp_path_factory.mktemp("histories"), **tables)


def test_report_uses_only_data_available_at_run_time(spark, histories):
    report_df = report_as_known_then(spark, histories).select(
        "run_date", "first_leave_id"
    )
    monday_rows = {(january(29), leave_of(n)): 1 for n in (1, 3, 4, 5, 6)}
    assert to_multiset(report_df) == monday_rows | {
        (january(29), leave_of(7)): 2,
        (january(30), leave_of(9)): 1,
    }


def test_rebuilds_single_date_with_custom_run_time(spark, histories):
    report_df = report_as_known_then(spark, histories, time(8), only_date=january(29))
    counts = {1: 2, 3: 1, 5: 1, 6: 1, 7: 3, 8: 1, 9: 1}
    assert to_multiset(report_df.select("first_leave_id")) == {
        (leave_of(n),): c for n, c in counts.items()
    }


def test_leave_is_retracted_on_first_run_with_rule_violation(spark, histories):
    assert sorted(to_tuples(report_retractions(spark, histories))) == [
        (leave_of(3), january(29), date(2024, 2, 5), "no_overlap"),
        (
            leave_of(4),
            january(29),
            january(30),
            "no_blocking_action,no_adverse_predecessor",
        ),
        (leave_of(6), january(29), january(31), "no_overlap"),
    ]


def test_retractions_reuse_intermediate_report_results(spark, histories, monkeypatch):
    inputs = load_inputs(spark, histories)
    expected = {}
    rows_read = {}
    calls = []
    for name in ("actions", "beneficiary_arrivals"):
        expected[name] = inputs.table(name).count()
        instrumented_df, rows_read[name] = counting_reads(inputs.table(name))
        inputs = inputs.replace(**{name: instrumented_df})

    def blocking_pieces_spy(*args):
        calls.append(args)
        return blocking_pieces(*args)

    monkeypatch.setattr("greenlane.plans.history.blocking_pieces", blocking_pieces_spy)
    assert len(to_tuples(report_retractions(spark, inputs))) == 3
    assert {name: count.value for name, count in rows_read.items()} == expected
    assert len(calls) == 1


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_retractions_handle_shared_leave_ids_duplicates_and_nulls(
    spark, tmp_path, broadcast_limit
):
    shared_leave = {"first_leave_id": leave_of(1)}
    tables = merge_tables(
        make_claim(1, credits=(None,)),
        make_claim(2, intake=shared_leave),
        make_claim(3, intake=shared_leave | {"received_at": JUST_AFTER_MONDAY_RUN}),
        make_claim(4),
        make_claim(4),
        make_claim(5, leave={"member_id": None}),
        make_claim(6, intake={"first_leave_id": None}),
    )
    changes = [leave | {"known_at": PAST_TIMESTAMP} for leave in tables["leaves"]]
    tables["leave_changes"] = [
        row | {"change_id": n} for n, row in enumerate([*changes, {}])
    ]
    tables["predictions"] = [
        row | {"scored_at": PAST_TIMESTAMP} for row in tables["predictions"]
    ]
    log_sources = {
        "contract_arrivals": "contracts",
        "beneficiary_arrivals": "beneficiaries",
    }
    for log_name, source_name in log_sources.items():
        tables[log_name] = [
            row | {"known_at": PAST_TIMESTAMP} for row in [*tables[source_name], {}]
        ]
    blocked_at = {None: at(1), member_id_for(2): at(31)} | {
        member_id_for(n): at(30) for n in (3, 4, 5, 6)
    }
    actions = make_records("member_id recorded_at", *blocked_at.items())
    tables["actions"] = [row | {"action_code": 27} for row in actions]

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        retractions = to_tuples(
            report_retractions(spark, write_tables(tmp_path, **tables))
        )
    # Member 3 is blocked earlier, but was not in the first report containing the shared leave.
    assert sorted(retractions) == [
        (leave_of(1), january(29), date(2024, 2, 1), "no_blocking_action"),
        (leave_of(4), january(29), january(31), "no_blocking_action"),
    ]


def test_empty_tables_produce_no_retractions(spark, empty):
    assert to_tuples(report_retractions(spark, empty)) == []


def test_late_arriving_changes_split_and_remove_versions_after_failure(
    spark, tmp_path, monkeypatch
):
    def merge_and_read(*changes):
        history = LeaveVersions(spark, str(tmp_path))
        history.merge(
            make_inputs(
                spark, leave_changes=make_records(CHANGE_COLUMNS, *changes)
            ).leave_changes
        )
        return sorted(row[1:5] for row in to_tuples(history.read()))

    assert merge_and_read((1, 7, at(1), None), (2, 7, at(3), None)) == [
        (1, at(1), None, None)
    ]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure(patch, KeyedTable, "upsert", 2)
        merge_and_read((3, 7, at(2), 1))
    split_versions = [
        (1, at(1), at(2), None),
        (2, at(2), at(3), 1),
        (3, at(3), None, None),
    ]
    assert merge_and_read((3, 7, at(2), 1)) == split_versions
    assert merge_and_read((4, 7, at(2), None), (3, 7, at(2), 1)) == [
        (1, at(1), None, None)
    ]


def test_backlog_counts_continuous_pending_periods(spark):
    changes = make_records(
        CHANGE_COLUMNS,
        (1, 7, at(1), None),
        (2, 7, at(2, 9), 1),
        (3, 7, at(2, 10), None),
        (4, 8, at(2), None),
        (6, 8, at(3), 2),
        (5, 8, at(3), None),
        (7, 8, at(5), None),
        (8, 9, None, None),
    )
    assert sorted(
        to_tuples(review_backlog(spark, make_inputs(spark, leave_changes=changes)))
    ) == [
        (january(1), 1, 1, 0, 0, 0),
        (january(2), 2, 1, 0, 0, 1),
        (january(3), 1, 0, 1, 2, 2),
        (january(4), 1, 0, 0, 3, 3),
        (january(5), 2, 1, 0, 0, 4),
    ]
