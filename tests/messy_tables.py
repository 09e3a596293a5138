"""Generate small, fully synthetic source tables with frequent data quality issues of every kind.

Values are drawn from narrow ranges, so ties, duplicates, key collisions, adjacent intervals and
boundary values are common. One member, one doctor, one claim and one leave are hot keys.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

HOT_MEMBER = 345
HOT_DOCTOR = 900
MEMBERS = [45, 5, -5, 0, *range(100, 190)]
DOCTORS = [45, 345, 0, 1, *range(901, 912)]
OPERATORS = [
    "OP",
    "op",
    "OP ",
    " OP",
    "",
    'a "b", c/d',
    "x\ny",
    "x\r\ny",
    "Ñ\\",
    "%2F",
    "null",
]
REMARKS = ["ok"] * 12 + [
    "",
    "No tramitada por plazo",
    "NO TRAMITADA PORQUE",
    " no tramitada por plazo",
    "no\u00a0tramitada por",
    "rechazada por el empleador\nhoy",
]
JUSTIFICATIONS = [
    "",
    "a",
    "A",
    "á",
    "z",
    "a b",
    "\uff5e",
    "\U0001f600",
    "plazo vencido",
]

# Midnight on 2023-09-03 does not exist in the test session's time zone (DST gap).
TIMESTAMPS = [
    datetime(2023, 9, 2, 23),
    datetime(2023, 9, 3),
    datetime(2023, 10, 1, 23),
    datetime(2023, 10, 31),
    datetime(2023, 12, 29),
    *(datetime(2024, 1, day) for day in (25, 26, 26, 27, 28, 29, 31)),
    datetime(2024, 3, 4),
]
DELAYS = [
    timedelta(microseconds=-1),
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(hours=2, microseconds=1),
    timedelta(hours=3),
    timedelta(hours=24),
]


class RandomDataGenerator(random.Random):
    def hot_or(self, hot_key: object, others: list) -> object:
        return hot_key if self.random() < 1 / 3 else self.choice(others)

    def mostly(self, default: object, *others: object) -> object:
        return default if self.random() < 0.85 else self.choice(others)

    def day(self) -> date:
        return date(2023, 11, 20) + timedelta(self.randrange(75))

    def moment(self) -> datetime:
        return self.choice(TIMESTAMPS) + self.choice(DELAYS)

    def with_nulls(self, rows: list[dict], keep: str = "") -> list[dict]:
        return [
            {
                name: value
                for name, value in row.items()
                if name == keep or self.random() > 0.025
            }
            for row in rows
        ]

    def spoil(self, rows: list[dict]) -> list[dict]:
        rows = self.with_nulls(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    leaves = [
        _make_leave(rng, leave_id) for leave_id in rng.sample(range(-20, 2000), 500)
    ]
    claims = [(12, 345), (123, 45), (1234, 5), (12, -5)]
    claims += [
        (rng.randrange(400), rng.hot_or(HOT_MEMBER, MEMBERS)) for _ in range(300)
    ]
    claims += claims[:3] * 8
    leave_ids = [leave["leave_id"] for leave in leaves] + [9998, 9999]
    causes = [
        (1, "b", "x"),
        (1, "a", "y"),
        (2, "c", None),
        (2, "c", None),
        (3, None, "x"),
    ]
    tables = {
        "leaves": rng.with_nulls(leaves, keep="leave_id"),
        "intake": rng.spoil(
            [_make_intake_row(rng, claims, leave_ids) for _ in range(700)]
        ),
        "predictions": rng.spoil([_make_prediction(rng, claims) for _ in range(800)]),
        "revisions": rng.spoil([_make_revision(rng, leave_ids) for _ in range(700)]),
        "causes": [
            {"cause_code": code, "cause_label": label, "cause_label2": category}
            for code, label, category in [*causes, (None, "none", None)]
        ],
        "beneficiaries": rng.spoil([_make_beneficiary(rng) for _ in range(110)]),
        "contracts": rng.spoil([_make_contract(rng) for _ in range(260)]),
        "actions": rng.spoil([_make_action(rng) for _ in range(60)]),
    }
    changes = [change for leave in leaves for change in _make_changes(rng, leave)]
    return tables | {
        "leave_changes": [
            row | {"change_id": n} for n, row in enumerate(rng.spoil(changes))
        ],
        "contract_arrivals": _make_arrivals(rng, tables["contracts"]),
        "beneficiary_arrivals": _make_arrivals(rng, tables["beneficiaries"]),
    }


def _make_changes(rng: RandomDataGenerator, leave: dict) -> list[dict]:
    initial = leave | {
        "decision_code": None,
        "known_at": rng.mostly(TIMESTAMPS[0], rng.moment()),
    }
    updates = (
        {
            "decision_code": rng.choice([None, 1, 1, 2, 4]),
            "approved_to": leave["approved_to"] + timedelta(rng.mostly(0, -1, 3)),
            "known_at": rng.moment() + timedelta(hours=rng.choice([0, 7])),
        }
        for _ in range(rng.randrange(5))
    )
    return [initial, *(leave | change for change in updates)]


def _make_arrivals(rng: RandomDataGenerator, rows: list[dict]) -> list[dict]:
    def sample_arrival_time() -> datetime:
        return rng.choice(
            [TIMESTAMPS[0], TIMESTAMPS[0], rng.moment() + timedelta(hours=7)]
        )

    return rng.with_nulls([row | {"known_at": sample_arrival_time()} for row in rows])


def _make_leave(rng: RandomDataGenerator, leave_id: int) -> dict:
    start = rng.day()
    return {
        "leave_id": leave_id,
        "member_id": rng.hot_or(HOT_MEMBER, MEMBERS),
        "employer_id": rng.randrange(4),
        "decision_code": rng.choice([1, 1, 1, 1, 2, 3, 4, 5]),
        "status_code": rng.randint(1, 16),
        "start_date": start,
        "issue_date": start + timedelta(rng.randint(-2, 1)),
        "approved_from": start + timedelta(rng.mostly(0, 1)),
        "approved_to": start + timedelta(rng.mostly(rng.randint(0, 2), -3, -1, 6, 40)),
        "cause_code": rng.randint(1, 6),
        "remark": rng.choice(REMARKS),
    }


def _make_intake_row(
    rng: RandomDataGenerator, claims: list[tuple], leave_ids: list[int]
) -> dict:
    folio, member = rng.choice(claims)
    return {
        "folio_no": folio,
        "member_id": member,
        "form_code": rng.randint(1, 4),
        "operator_name": rng.choice(OPERATORS),
        "first_leave_id": rng.choice(leave_ids),
        "reviewer": rng.mostly(
            "clerk", "x_AutVis", "AUTVIS", "autvis", "autovis", "autvís", ""
        ),
        "received_at": rng.moment(),
        "continuation": rng.mostly("N", "S", "S", "n"),
        "days_requested": rng.choice(
            [-7, 0, 1, 2, 3, 3, 4, 5, 7, 8, 14, 15, 16, 20, 21, 30, 121]
        ),
        "practitioner_type": rng.mostly("MEDICO", "MATRONA", "Matrona"),
        "dx_group": rng.choice(
            ["PSIQUIATRICAS", "OSTEOMUSCULARES", "OTRAS", "Psiquiatricas"]
        ),
        "dx_code": rng.choice(
            ["Z99", "Z99", "J00", "j00", "J00.1", "A09", "F32", "S93"]
        ),
    }


def _make_prediction(rng: RandomDataGenerator, claims: list[tuple]) -> dict:
    folio, member = rng.choice(claims)
    return {
        "folio_no": folio,
        "member_id": member,
        "model_signal": rng.choice(
            ["VERDE"] * 7 + ["ROJO"] * 3 + ["AMARILLO", "verde"]
        ),
        "leave_type": rng.mostly(1, 7, 2),
        "channel_code": rng.mostly(3, 3, 2),
        "doctor_id": rng.hot_or(HOT_DOCTOR, DOCTORS),
        "risk_score": rng.mostly(
            rng.randint(0, 20) / 20, -1.0, float("nan"), 1.5, rng.random()
        ),
        "scored_at": rng.moment(),
    }


def _make_revision(rng: RandomDataGenerator, leave_ids: list[int]) -> dict:
    return {
        "leave_id": rng.hot_or(leave_ids[0], leave_ids),
        "justification": rng.choice(JUSTIFICATIONS),
        "cause_code": rng.randint(1, 5),
        "entered_at": rng.moment(),
    }


def _make_beneficiary(rng: RandomDataGenerator) -> dict:
    return {
        "member_id": rng.choice([HOT_MEMBER, *MEMBERS]),
        "credited_months": rng.randint(-6, 3),
    }


def _make_contract(rng: RandomDataGenerator) -> dict:
    start = rng.day() + timedelta(rng.choice([-400, -60, -30, -30, 0, 90]))
    end = start + timedelta(rng.choice([-1, 0, 5, 20, 60, 500]))
    return {
        "member_id": rng.choice([HOT_MEMBER, HOT_MEMBER, *MEMBERS]),
        "valid_from": start,
        "valid_to": rng.mostly(end, None, date(2099, 12, 31), date.max),
    }


def _make_action(rng: RandomDataGenerator) -> dict:
    return {
        "member_id": rng.choice(MEMBERS[1:25]),
        "action_code": rng.choice([3, 10, 27, 29, 42, 61, 62, 78]),
        "recorded_at": rng.moment(),
    }
