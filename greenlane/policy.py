"""Configurable thresholds and options for the eligibility rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Diagnosis categories keyed by the maximum days that may be requested. Others are uncapped.
DIAGNOSES_BY_CAP = {
    3: "J00 J02 K58",
    5: "A09 B30 G43 J03 J06 J20 M54 R10",
    7: "G56 J01 J11 J45 J46 L03 M50 M53 M65 M75 M77 M79 N93",
    10: "J12 J15 J16 J17 J18",
    11: "E11 H81",
    14: "F31 F32 F33 F34 F41 F42 F43 F44 F45 F48 F51",
    15: "E02 E03 E04 E05 E07 M15 M16 M17 S03 S93",
}


def standard_caps() -> dict[str, int]:
    """Return the default mapping of diagnosis code to day cap."""
    return {
        code: days for days, codes in DIAGNOSES_BY_CAP.items() for code in codes.split()
    }


@dataclass(frozen=True)
class Corrections:
    """Fixes for four known issues in the report. Each changes its output, so all default to off.

    Attributes:
        exact_claim_key: Join on folio and member as separate keys instead of their concatenation.
        accept_missing_remark: Treat a leave with a null employer remark as not refused.
        honour_open_contracts: Treat a contract with no end date as in force from its start onwards.
        signed_tenure: Do not count the months until a future contract starts as tenure.
    """

    exact_claim_key: bool = False
    accept_missing_remark: bool = False
    honour_open_contracts: bool = False
    signed_tenure: bool = False


@dataclass(frozen=True)
class Policy:
    """Criteria a claim must meet to be approved without manual review.

    Attributes:
        blocking_actions: Action codes that block a member, regardless of when they were recorded.
        lookback_days: How many days before the run date a claim may have been received.
        monday_lookback_days: Lookback for Monday runs, which also covers the weekend.
        allowed_leave_types: Eligible leave types; by default, common and pregnancy illness.
        day_limit: Exclusive upper bound on requested days.
        psychiatric_day_limit: Inclusive upper bound on requested days for psychiatric claims.
        waiting_months: Waiting period that tenure must exceed.
        diagnosis_caps: Maximum days allowed per diagnosis code.
        same_employer_overlaps_only: Ignore overlaps between leaves at different employers.
        corrections: The known-issue fixes to enable.
    """

    blocking_actions: Sequence[int] = (27, 29, 42, 61, 62, 78)
    lookback_days: int = 1
    monday_lookback_days: int = 3
    allowed_leave_types: Sequence[int] = (1, 7)
    day_limit: int = 21
    psychiatric_day_limit: int = 15
    waiting_months: int = 2
    diagnosis_caps: Mapping[str, int] = field(default_factory=standard_caps)
    same_employer_overlaps_only: bool = False
    corrections: Corrections = Corrections()

    @property
    def longest_lookback(self) -> int:
        """The maximum lookback of any run, in days."""
        return max(self.lookback_days, self.monday_lookback_days)


STANDARD_POLICY = Policy()
ALL_CORRECTIONS = Corrections(
    exact_claim_key=True,
    accept_missing_remark=True,
    honour_open_contracts=True,
    signed_tenure=True,
)
