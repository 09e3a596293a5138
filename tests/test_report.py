"""Boundary tests for every report rule, with hand-calculated expected row counts."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from greenlane.plans import report as report_plan
from greenlane.plans.report import eligible_claims
from greenlane.plans.verdicts import claim_verdicts, get_passing_claims
from greenlane.policy import STANDARD_POLICY, Corrections, Policy
from greenlane.sources.inputs import load_inputs
from greenlane.sources.scratch import materialise
from tests.claims import (
    RUN_DATE,
    make_claim,
    january,
    leave_of,
    member_id_for,
    merge_tables,
)
from tests.support import (
    make_inputs,
    physical_plan,
    session_settings,
    to_tuples,
    write_tables,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


def intake_override(**values):
    return {"intake": values}


def prediction_override(**values):
    return {"predictions": (values,)}


def remark(text):
    return {"leave": {"remark": text}}


def contract_override(**values):
    return {"contracts": (values,)}


def other(end_day, **values):
    return {"other_leave": {"approved_to": end_day and january(end_day), **values}}


# Each case is (overrides to an eligible claim, expected report row count, expected failed rules).
CASES = [
    ({}, 1, ""),
    ({"actions": (10, 27)}, 0, "no_blocking_action"),
    ({"actions": (10, None)}, 1, ""),
    (intake_override(reviewer="x_AutVis"), 0, "green_signal"),
    (intake_override(reviewer="autovis"), 1, ""),
    (intake_override(reviewer=None), 1, ""),
    (prediction_override(model_signal="verde"), 0, "green_signal"),
    (prediction_override(model_signal=None), 0, "green_signal"),
    (other(26, decision_code=2), 0, "no_adverse_predecessor"),
    (other(26, decision_code=4, approved_from=None), 0, "no_adverse_predecessor"),
    (other(26, decision_code=1), 1, ""),
    (other(25, decision_code=2), 1, ""),
    (other(26, decision_code=2) | {"other_comes_first": False}, 1, ""),
    (intake_override(received_at=datetime(2024, 1, 26)), 1, ""),
    (
        intake_override(received_at=datetime(2024, 1, 25, 23, 59, 59, 999_999)),
        0,
        "recently_received",
    ),
    (intake_override(received_at=datetime(2024, 2, 15)), 1, ""),
    (intake_override(continuation="S"), 0, "first_leave"),
    (intake_override(continuation=None), 0, "first_leave"),
    (prediction_override(leave_type=7), 1, ""),
    (prediction_override(leave_type=2), 0, "allowed_type"),
    (intake_override(days_requested=20), 1, ""),
    (intake_override(days_requested=21), 0, "short_duration"),
    (intake_override(days_requested=-1), 1, ""),
    (prediction_override(channel_code=2), 0, "electronic"),
    (intake_override(form_code=2), 1, ""),
    (intake_override(practitioner_type="MATRONA"), 0, "not_midwife"),
    (intake_override(practitioner_type=None), 0, "not_midwife"),
    (contract_override(valid_from=date(2023, 10, 31)), 1, ""),
    (contract_override(valid_from=date(2023, 11, 1)), 0, "enough_tenure"),
    (
        contract_override(valid_from=date(2023, 11, 1)) | {"credits": (1, 0, None)},
        1,
        "",
    ),
    ({"contracts": ({}, {"valid_from": date(2024, 4, 1)})}, 2, ""),
    (
        {"contracts": ({"valid_from": january(1)}, {"valid_from": date(2024, 4, 1)})},
        1,
        "",
    ),
    ({"credits": (-12,)}, 0, "enough_tenure"),
    ({"credits": (2**31 - 1, -(2**31))}, 2, ""),
    ({"contracts": ({}, {}), "credits": (0, 0, None)}, 6, ""),
    ({"contracts": ()}, 0, "enough_tenure,contract_in_force"),
    (prediction_override(doctor_id=None), 0, "not_self_issued"),
    (intake_override(dx_group="PSIQUIATRICAS", days_requested=15), 1, ""),
    (
        intake_override(dx_group="PSIQUIATRICAS", days_requested=16),
        0,
        "psychiatric_limit",
    ),
    (intake_override(dx_group=None, days_requested=15), 1, ""),
    (intake_override(dx_group=None, days_requested=16), 0, "psychiatric_limit"),
    (remark(None), 0, "employer_accepted"),
    (remark(""), 1, ""),
    (remark("no tramitada por x"), 0, "employer_accepted"),
    (remark(" no tramitada por x"), 1, ""),
    (remark("Rechazada por el empleador"), 0, "employer_accepted"),
    (contract_override(valid_to=january(27)), 1, ""),
    (contract_override(valid_to=january(26)), 0, "contract_in_force"),
    (contract_override(valid_to=None), 0, "contract_in_force"),
    (other(27), 0, "no_overlap"),
    (other(27, employer_id=2), 0, "no_overlap"),
    (other(27, decision_code=4), 0, "no_overlap"),
    (other(27, decision_code=2), 1, ""),
    (other(27, decision_code=None), 1, ""),
    (other(27, status_code=8), 1, ""),
    (other(27, status_code=None), 1, ""),
    (other(27, issue_date=january(27)), 0, "no_overlap"),
    (other(27, issue_date=january(28)), 1, ""),
    (other(None, approved_from=january(28)), 0, "no_overlap"),
    (other(20, approved_from=january(31)), 1, ""),
    (other(None, approved_to=date.max), 0, "no_overlap"),
    (intake_override(dx_code=None), 0, "within_diagnosis_cap"),
    (intake_override(dx_code="J00.1", days_requested=20), 1, ""),
    ({"predictions": ({}, {}, {"doctor_id": 901})}, 3, ""),
    ({"leave": {"leave_id": -1}}, 0, "employer_accepted,contract_in_force"),
    ({"leave": {"cause_code": 7}}, 2, ""),
]

# Maximum days allowed per diagnosis, defined independently of the policy under test.
DIAGNOSES_BY_DAY_CAP = {
    3: "J00 J02 K58",
    5: "A09 B30 G43 J03 J06 J20 M54 R10",
    7: "G56 J01 J11 J45 J46 L03 M50 M53 M65 M75 M77 M79 N93",
    10: "J12 J15 J16 J17 J18",
    11: "E11 H81",
    14: "F31 F32 F33 F34 F41 F42 F43 F44 F45 F48 F51",
    15: "E02 E03 E04 E05 E07 M15 M16 M17 S03 S93",
}
for cap, codes in DIAGNOSES_BY_DAY_CAP.items():
    for code in codes.split():
        CASES.append((intake_override(dx_code=code, days_requested=cap), 1, ""))
        CASES.append(
            (
                intake_override(dx_code=code, days_requested=cap + 1),
                0,
                "within_diagnosis_cap",
            )
        )


def get_leave_id_for_case(overrides):
    return leave_of([case[0] for case in CASES].index(overrides))


def count_rows_per_leave(report_df):
    return Counter(
        leave_id for (leave_id,) in to_tuples(report_df.select("first_leave_id"))
    )


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    claims = (
        make_claim(number, **overrides)
        for number, (overrides, _, _) in enumerate(CASES)
    )
    tables = merge_tables(*claims, {"causes": [{"cause_code": 7}] * 2})
    return write_tables(tmp_path_factory.mktemp("cases"), **tables)


@pytest.fixture(scope="module")
def reported(spark, cases):
    return count_rows_per_leave(eligible_claims(spark, cases, RUN_DATE))


@pytest.fixture(scope="module")
def failures(spark, cases):
    verdicts_df = claim_verdicts(spark, cases, RUN_DATE)
    return dict(to_tuples(verdicts_df.select("first_leave_id", "failed_rules")))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_case_has_expected_row_count_and_failed_rules(reported, failures, number):
    overrides, expected_count, failed_rules = CASES[number]
    assert reported[leave_of(number)] == expected_count, overrides
    assert failures[leave_of(number)] == failed_rules, overrides


@pytest.mark.parametrize(
    ("policy", "gained"),
    [
        (Policy(corrections=Corrections(accept_missing_remark=True)), remark(None)),
        (
            Policy(corrections=Corrections(honour_open_contracts=True)),
            contract_override(valid_to=None),
        ),
        (Policy(same_employer_overlaps_only=True), other(27, employer_id=2)),
        (Policy(day_limit=22), intake_override(days_requested=21)),
    ],
)
def test_policy_option_adds_only_the_expected_claim(
    spark, cases, reported, policy, gained
):
    relaxed_counts = count_rows_per_leave(
        eligible_claims(spark, cases, RUN_DATE, policy)
    )
    assert relaxed_counts == reported + Counter([get_leave_id_for_case(gained)])


def test_signed_tenure_ignores_future_contracts(spark, cases):
    policy = Policy(corrections=Corrections(signed_tenure=True))
    counts = count_rows_per_leave(eligible_claims(spark, cases, RUN_DATE, policy))
    future_contract = {"valid_from": date(2024, 4, 1)}
    assert counts[get_leave_id_for_case({"contracts": ({}, future_contract)})] == 1
    assert (
        counts[
            get_leave_id_for_case(
                {"contracts": ({"valid_from": january(1)}, future_contract)}
            )
        ]
        == 0
    )


def test_weekend_lookback_applies_only_on_monday(spark, cases):
    tuesday_counts = count_rows_per_leave(eligible_claims(spark, cases, january(30)))
    assert list(tuesday_counts) == [
        get_leave_id_for_case(intake_override(received_at=datetime(2024, 2, 15)))
    ]


def test_applies_a_subset_of_rules(spark, cases):
    selected_rules = {"no_overlap", "enough_tenure"}
    passing = count_rows_per_leave(
        get_passing_claims(load_inputs(spark, cases), selected_rules, RUN_DATE)
    )
    expected = [
        n
        for n, case in enumerate(CASES)
        if selected_rules.isdisjoint(case[2].split(","))
    ]
    assert set(passing) == set(map(leave_of, expected))


def test_join_key_collision_keeps_member_ids_distinct(spark):
    # When concatenated, (1, 210001) collides with (12, 10001), but (121, 1) does not.
    colliding_key = {"folio_no": 1, "member_id": 210_001}
    predictions = (
        {"folio_no": 121, "member_id": 1},
        colliding_key | {"doctor_id": 210_001},
        colliding_key | {"doctor_id": member_id_for(1)},
    )
    inputs = make_inputs(
        spark, **make_claim(1, intake={"form_code": None}, predictions=predictions)
    )
    report_df = eligible_claims(spark, inputs, RUN_DATE)
    assert to_tuples(report_df) == [(210_001, None, "OP", leave_of(1), None, "VERDE")]

    exact_key_policy = replace(
        STANDARD_POLICY, corrections=Corrections(exact_claim_key=True)
    )
    assert eligible_claims(spark, inputs, RUN_DATE, exact_key_policy).isEmpty()


@pytest.mark.parametrize("query", [eligible_claims, claim_verdicts])
def test_plan_has_only_equi_joins_and_no_python_udfs(spark, cases, query):
    plan = physical_plan(query(spark, cases, RUN_DATE))
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    )


def test_report_scans_leaves_twice_and_pushes_down_history_filter(
    spark, cases, reported, monkeypatch
):
    plans = []

    def materialise_spy(df):
        plans.append(physical_plan(df))
        return materialise(df)

    monkeypatch.setattr(report_plan, "materialise", materialise_spy)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            count_rows_per_leave(
                materialise_spy(eligible_claims(spark, cases, RUN_DATE))
            )
            == reported
        )
    _, history_scan = (
        line for line in "".join(plans).splitlines() if "leaves.parquet" in line
    )
    assert "GreaterThanOrEqual(approved_to,2024-01-" in history_scan


def test_verdicts_shuffle_count_is_bounded(spark, cases):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            physical_plan(claim_verdicts(spark, cases, RUN_DATE)).count("Exchange")
            <= 15
        )
