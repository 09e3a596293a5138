"""Tests that compare query output on small synthetic inputs with hand-calculated results."""

import math
from collections import Counter
from datetime import date, datetime

import pytest

from greenlane.catalog import QUERIES
from tests.claims import make_claim, january, leave_of, member_id_for, merge_tables
from tests.support import make_inputs, make_records, to_tuples

DECEMBER = date(2023, 12, 1)


def at(day, hour=0):
    return datetime(2024, 1, day, hour)


def round_rows(rows):
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


REVIEW_INPUTS = {
    "causes": make_records(
        "cause_code cause_label cause_label2", (1, "b", "x"), (1, "a", None)
    ),
    "revisions": make_records(
        "leave_id entered_at justification cause_code",
        (7, at(3), "z", 1),
        (7, at(3), "z", 1),
        (7, at(3), "á", 9),
        (7, at(4, 12), None, 2),
        (7, None, "a", None),
        (8, None, "undated", 9),
        (None, at(1), "lost", 1),
    ),
    "intake": make_records(
        "folio_no member_id first_leave_id received_at",
        (1, 5, 7, at(2, 18)),
        (2, 5, 7, at(1)),
        (3, 5, 8, at(1)),
        (4, 5, None, None),
    ),
    "leaves": make_records(
        "leave_id member_id decision_code cause_code", (7, 6, 2, 1), (8, 5, None, 9)
    ),
}

ABSENCE_INPUTS = {
    "leaves": make_records(
        "leave_id member_id employer_id decision_code status_code "
        "issue_date start_date approved_from approved_to remark",
        (1, 5, 1, 4, 1, *map(january, (1, 1, 1, 2)), "No tramitada por plazo"),
        (2, 5, 1, 1, 1, *map(january, (3, 3, 3, 4)), " no tramitada por"),
        (3, 5, 2, 1, 1, *map(january, (4, 4, 4, 4)), None),
        (4, 5, 1, 2, 1, *map(january, (5, 5, 5, 5)), "rechazada por el empleador"),
        (5, 5, 1, 1, 1, *map(january, (6, 6, 6, 6)), ""),
    ),
    "contracts": make_records(
        "member_id valid_from valid_to",
        (5, DECEMBER, january(1)),
        (5, january(5), january(5)),
        (5, january(5), None),
    ),
    "intake": make_records(
        "first_leave_id continuation", (1, "S"), (2, "N"), (4, "N"), (5, "S")
    ),
}

SCORE_INPUTS = {
    "predictions": make_records(
        "folio_no member_id doctor_id model_signal risk_score scored_at",
        (1, 5, 90, "VERDE", 0.1, at(1)),
        (1, 5, 90, "ROJO", 0.9, at(2)),
        (1, 5, 90, "ROJO", 0.9, at(2)),
        (2, 5, 90, "VERDE", 0.2, at(1)),
        (2, 5, 90, "ROJO", -1.0, at(1)),
        (3, 5, 5, "VERDE", 0.2, at(3)),
        (3, 5, 91, "VERDE", None, at(30)),
        (12, 345, None, None, None, None),
    ),
    "intake": make_records(
        "folio_no member_id first_leave_id received_at dx_group days_requested reviewer",
        (1, 5, 1, at(1), "A", 3, "x_AutVis"),
        (2, 5, 2, at(1), "A", None, None),
        (3, 5, 3, at(2), None, 4, "autovis"),
        (123, 45, 99, None, None, 1, None),
    ),
    "leaves": make_records(
        "leave_id issue_date decision_code",
        (1, january(1), 2),
        (2, january(1), 1),
        (3, DECEMBER, 4),
    ),
    "actions": make_records(
        "member_id action_code recorded_at",
        (5, 78, at(1)),
        (5, 61, at(9)),
        (5, 29, at(9)),
        (45, 3, None),
    ),
}

CLAIM_INPUTS = merge_tables(
    make_claim(1),
    make_claim(2, intake={"days_requested": 9}, leave={"decision_code": 4}),
    make_claim(
        3, intake={"dx_code": "J00", "days_requested": 5}, leave={"decision_code": 2}
    ),
    make_claim(
        4,
        intake={
            "continuation": "n",
            "practitioner_type": "MATRONA",
            "dx_code": "j00.1",
        },
    ),
    make_claim(5, leave={"remark": None}),
    make_claim(
        6,
        leave={
            "member_id": member_id_for(5),
            "approved_from": None,
            "approved_to": None,
        },
    ),
)

SATURDAY = {"received_at": at(27, 9)}
TUESDAY = {"scored_at": at(30)}
LATE_ARRIVAL_INPUTS = merge_tables(
    make_claim(1, intake=SATURDAY, predictions=({"scored_at": at(29, 7)}, TUESDAY)),
    make_claim(2, intake=SATURDAY, predictions=(TUESDAY,)),
    make_claim(
        3, intake=SATURDAY, predictions=(TUESDAY | {"doctor_id": member_id_for(3)},)
    ),
    make_claim(4, intake=SATURDAY, predictions=(TUESDAY,), actions=(27,)),
    make_claim(
        5,
        intake=SATURDAY,
        predictions=(TUESDAY | {"folio_no": 1, "member_id": 210_005},),
    ),
)

# Five scores in three bins, against an empty baseline that smoothing makes uniform (0.1 per bin).
EXPECTED_PSI = sum(
    (share - 0.1) * math.log(share / 0.1) for share in [0.15, 0.25, 0.25, *[0.05] * 7]
)

EXPECTED_RESULTS = {
    "ranked_revisions": (
        REVIEW_INPUTS,
        (7, 1, at(3), "z", 1, "a", None),
        (7, 2, at(3), "z", 1, "b", "x"),
        (7, 3, at(3), "á", 9, None, None),
        (7, 4, at(4, 12), None, 2, None, None),
        (7, 5, None, "a", None, None, None),
        (8, 1, None, "undated", 9, None, None),
    ),
    "claim_first_revision": (
        REVIEW_INPUTS,
        *((folio, 5, 7, True, at(3), "z", 1, "a", None) for folio in (1, 2)),
        (3, 5, 8, True, None, "undated", 9, None, None),
        (4, 5, None, False, *[None] * 5),
    ),
    "leave_details": (
        REVIEW_INPUTS,
        *((folio, 5, 7, 6, None, 2, 1, "a", None) for folio in (1, 2)),
        *((folio, 5, 7, 6, None, 2, 1, "b", "x") for folio in (1, 2)),
        (3, 5, 8, 5, None, None, 9, None, None),
        (4, 5, *[None] * 7),
    ),
    "revision_cause_shifts": (REVIEW_INPUTS, (1, 2, 1, 3, 36.0)),
    "review_turnaround": (REVIEW_INPUTS, (january(1), None, 3, 0, 2, 6.0, 48.0)),
    "reference_integrity": (
        REVIEW_INPUTS,
        ("intake", "leaves", 4, 1, 0, 0, 4),
        ("revisions", "leaves", 7, 1, 0, 0, 7),
        ("revisions", "causes", 7, 1, 3, 3, 10),
        ("leaves", "causes", 2, 0, 1, 1, 3),
        ("intake", "contracts", 4, 0, 4, 0, 4),
        ("intake", "beneficiaries", 4, 0, 4, 0, 4),
    ),
    "leave_episodes": (
        ABSENCE_INPUTS,
        (5, january(1), january(4), 4, 3, 5),
        (5, january(6), january(6), 1, 1, 1),
    ),
    "daily_members_on_leave": (
        ABSENCE_INPUTS,
        (january(1), 1, 1, 1),
        (january(2), 1, 1, 0),
        (january(3), 1, 1, 1),
        (january(4), 2, 1, 1),
        (january(5), 0, 0, 0),
        (january(6), 1, 1, 1),
    ),
    "member_leave_history": (
        ABSENCE_INPUTS,
        (1, 5, 0, 0, 0, None),
        (2, 5, 1, 1, 2, 2),
        (3, 5, 2, 1, 4, 1),
        (4, 5, 3, 1, 5, 1),
        (5, 5, 4, 2, 5, 1),
    ),
    "coverage_gaps": (ABSENCE_INPUTS, (5, january(2), january(4), 3, 2)),
    "contract_at_issue": (
        ABSENCE_INPUTS,
        *((leave, DECEMBER, january(1), 1, leave > 1) for leave in (1, 2, 3)),
        *((leave, january(5), None, 0, False) for leave in (4, 5)),
    ),
    "contract_cover": (
        ABSENCE_INPUTS,
        *((leave, 5, "covered") for leave in (1, 4)),
        *((leave, 5, "uncovered") for leave in (2, 3)),
        (5, 5, "open_ended"),
    ),
    "adverse_successors": (ABSENCE_INPUTS, (2, 5, january(3)), (5, 5, january(6))),
    "adverse_chains": (ABSENCE_INPUTS, (2, 5, 1, 1), (4, 5, 2, 1), (5, 5, 1, 4)),
    "overlapping_leaves": (ABSENCE_INPUTS, (3, 5)),
    "same_employer_overlaps": (ABSENCE_INPUTS, (3, 5, 2, False)),
    "employer_refusals": (ABSENCE_INPUTS, (1, 4, 1, 1, 0, 2), (2, 1, 0, 0, 1, 0)),
    "continuation_audit": (
        ABSENCE_INPUTS,
        (1, 5, "S", None),
        (2, 5, "N", 1),
        (4, 5, "N", 3),
    ),
    "top_issuing_doctors": (
        SCORE_INPUTS,
        (january(1), 1, 90, 2, 2, 0, 0.5),
        (january(1), 2, 5, 1, 0, 1, 0.25),
        (january(1), 3, 91, 1, 0, 0, 0.25),
    ),
    "doctor_shopping": (SCORE_INPUTS, (5, 3, january(30), 3)),
    "doctor_member_rings": (
        SCORE_INPUTS,
        ("doctor", 90, 90, 1, 1),
        ("member", 5, 90, 1, 1),
    ),
    "signal_transitions": (
        SCORE_INPUTS,
        ("VERDE", "ROJO", 1, 1, 0.5),
        ("VERDE", "VERDE", 1, 1, 0.5),
        ("ROJO", "VERDE", 1, 1, 1.0),
    ),
    "signal_outcome_matrix": (
        SCORE_INPUTS,
        *((january(1), signal, 1, 1, 0, 0, 0, 0.5) for signal in ("VERDE", "ROJO")),
        (DECEMBER, "VERDE", 0, 0, 1, 0, 0, 1.0),
    ),
    "score_threshold_curve": (
        SCORE_INPUTS,
        (0.2, 2, 1, 2 / 3, 0.5),
        (0.9, 3, 2, 1.0, 2 / 3),
    ),
    "score_drift": (SCORE_INPUTS, (january(1), 5, 0.46, EXPECTED_PSI)),
    "decision_cube": (
        SCORE_INPUTS,
        ("month_group", january(1), "A", 2, 1, 3, 2, 1, 0, 0.5),
        ("month_group", january(1), None, 1, 1, 4, 1, 0, 1, 1.0),
        ("month_group", None, None, 1, 1, 1, 0, 0, 0, None),
        ("month", january(1), None, 3, 1, 7, 3, 1, 1, 2 / 3),
        ("month", None, None, 1, 1, 1, 0, 0, 0, None),
        ("group", None, "A", 2, 1, 3, 2, 1, 0, 0.5),
        ("group", None, None, 2, 2, 5, 1, 0, 1, 1.0),
        ("total", None, None, 4, 2, 8, 3, 1, 1, 2 / 3),
    ),
    "key_collisions": (
        SCORE_INPUTS,
        (12, 345, "12345", 2, 1, 0),
        (123, 45, "12345", 2, 0, 1),
    ),
    "feed_reconciliation": (
        SCORE_INPUTS,
        (12, 345, "not_received", 1, None),
        (123, 45, "not_scored", 1, None),
    ),
    "auto_approval_recalls": (SCORE_INPUTS, (1, 5, at(1), at(9), 29)),
    "blocked_members": (SCORE_INPUTS, (5, "29,61,78", 3)),
    "reception_windows": (
        SCORE_INPUTS,
        (january(1), date(2023, 12, 29), 3, 2, 2),
        (january(2), january(1), 3, 3, 1),
    ),
    "missing_data_rejections": (
        CLAIM_INPUTS,
        (12, member_id_for(5), leave_of(5), "OP", "employer_accepted"),
    ),
    "recent_green_claims": (
        CLAIM_INPUTS,
        *(
            (member_id_for(n), "3-12", "OP", leave_of(n), 3, "VERDE")
            for n in (1, 2, 3, 5, 6)
        ),
    ),
    "corrected_report_diff": (
        CLAIM_INPUTS,
        *((12, member_id_for(n), "kept") for n in (1, 2, 6)),
        (12, member_id_for(5), "gained"),
    ),
    "diagnosis_cap_review": (CLAIM_INPUTS, ("J00", 3, 0, None, 1, 1.0, 0, None)),
    "spelling_variants": (
        CLAIM_INPUTS,
        ("continuation", "n", "N", "rejects", 1),
        ("dx_code", "j00.1", "J00", "admits", 1),
    ),
    "mixed_identity_claims": (
        CLAIM_INPUTS,
        (12, member_id_for(6), leave_of(6), member_id_for(6), member_id_for(5)),
    ),
    "leave_quarantine": (CLAIM_INPUTS, (leave_of(6), member_id_for(5), "open_period")),
    "sql_over_inputs": (CLAIM_INPUTS, ("OP", 6, 26)),
    "late_scored_claims": (
        LATE_ARRIVAL_INPUTS,
        *(
            (12, member_id_for(n), january(29), at(30), n in (2, 5))
            for n in (2, 3, 4, 5)
        ),
    ),
}

# For each query, the expected total row count followed by a subset of the expected rows.
EXPECTED_PARTIAL_RESULTS = {
    "rule_funnel": (
        16,
        (4, "recently_received", 0, 0, 6),
        (5, "first_leave", 1, 0, 5),
        (9, "not_midwife", 1, 0, 5),
        (13, "employer_accepted", 1, 1, 4),
        (16, "within_diagnosis_cap", 1, 1, 3),
    ),
    "rule_cofailures": (
        120,
        ("first_leave", "not_midwife", 1, 1, 1.0),
        ("first_leave", "employer_accepted", 0, 2, 0.0),
        ("green_signal", "electronic", 0, 0, None),
    ),
    "rule_backtest": (
        16,
        ("within_diagnosis_cap", 5, 1, 1, 1, 0.2, 1.0),
        ("electronic", 6, 2, 0, 0, 1 / 3, None),
        ("all_rules", 3, 1, 3, 1, 1 / 3, 1 / 3),
    ),
    "policy_sweep": (
        16,
        (8, 0, 2, 6, 0),
        (8, 2, 3, 11, 1),
        (21, -1, 3, 15, 1),
        (31, 5, 4, 20, 2),
    ),
    "input_profile": (
        46,
        ("leaves", "remark", 6, 1, 1, 0),
        ("intake", "dx_code", 6, 0, 3, 0),
        ("causes", "cause_code", 0, 0, 0, 0),
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_result_matches_expected_rows(spark, name):
    tables, *expected = EXPECTED_RESULTS[name]
    assert round_rows(
        to_tuples(QUERIES[name](spark, make_inputs(spark, **tables)))
    ) == round_rows(expected)


@pytest.mark.parametrize("name", EXPECTED_PARTIAL_RESULTS)
def test_result_has_expected_count_and_contains_sample_rows(spark, name):
    expected_count, *expected = EXPECTED_PARTIAL_RESULTS[name]
    rows = to_tuples(QUERIES[name](spark, make_inputs(spark, **CLAIM_INPUTS)))
    assert len(rows) == expected_count
    assert not round_rows(expected) - round_rows(rows)
