"""Builders for synthetic claims that pass every rule on the run date unless overridden."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

RUN_DATE = date(2024, 1, 29)

Tables = dict[str, list[dict]]


def january(day: int) -> date:
    return date(2024, 1, day)


def member_id_for(number: int) -> int:
    return 10_000 + number


def leave_of(number: int) -> int:
    return 100 * number + 50


def make_claim(
    number: int,
    *,
    intake: dict | None = None,
    leave: dict | None = None,
    predictions: tuple[dict, ...] = ({},),
    contracts: tuple[dict, ...] = ({},),
    credits: tuple[int | None, ...] = (),
    actions: tuple[int | None, ...] = (),
    other_leave: dict | None = None,
    other_comes_first: bool = True,
) -> Tables:
    """Build the source table rows for one claim, with member and leave IDs unique to ``number``."""
    member = {"member_id": member_id_for(number)}
    claim_key = {"folio_no": 12, **member}
    base_prediction = {
        "model_signal": "VERDE",
        "leave_type": 1,
        "channel_code": 3,
        "doctor_id": 900,
    }
    base_contract = {"valid_from": date(2023, 1, 1), "valid_to": date(2024, 12, 31)}
    base_intake = {
        "form_code": 3,
        "operator_name": "OP",
        "first_leave_id": leave_of(number),
        "reviewer": "clerk",
        "received_at": datetime(2024, 1, 28, 10),
        "continuation": "N",
        "days_requested": 3,
        "practitioner_type": "MEDICO",
        "dx_group": "OTRAS",
        "dx_code": "Z99",
    }

    def make_leave(day: int, leave_id: int) -> dict:
        dates = dict.fromkeys(
            ("issue_date", "start_date", "approved_from"), january(day)
        )
        defaults = {
            "employer_id": 1,
            "decision_code": 1,
            "status_code": 1,
            "remark": "ok",
        }
        return {
            "leave_id": leave_id,
            "approved_to": january(29),
            **member,
            **dates,
            **defaults,
        }

    leaves = [make_leave(27, leave_of(number)) | (leave or {})]
    if other_leave:
        leaves.append(
            make_leave(20, leave_of(number) + (-1) ** other_comes_first) | other_leave
        )
    return {
        "intake": [claim_key | base_intake | (intake or {})],
        "predictions": [
            claim_key | base_prediction | overrides for overrides in predictions
        ],
        "leaves": leaves,
        "contracts": [member | base_contract | overrides for overrides in contracts],
        "beneficiaries": [member | {"credited_months": months} for months in credits],
        "actions": [member | {"action_code": code} for code in actions],
    }


def merge_tables(*datasets: Tables) -> Tables:
    tables = defaultdict(list)
    for dataset in datasets:
        for name, rows in dataset.items():
            tables[name] += rows
    return dict(tables)
