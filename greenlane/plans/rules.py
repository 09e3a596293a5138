"""The sixteen eligibility rules, each expressed as a single predicate.

A rule evaluates to true, false or null (unknown), and a claim passes only on true. Rules are
grouped by their required inputs so that plans can apply each as early as possible.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    isnotnull,
    next_day,
    to_date,
    weekday,
    when,
)

from greenlane import codes
from greenlane.functions.claims import diagnosis_cap, is_auto_reviewed
from greenlane.functions.dates import MONDAY, is_working_day, interval_since_midnight
from greenlane.functions.leaves import is_refused_by_employer
from greenlane.functions.logic import all_of, as_column, is_true
from greenlane.policy import Policy

RULE_NAMES = (
    "no_blocking_action",
    "green_signal",
    "no_adverse_predecessor",
    "recently_received",
    "first_leave",
    "allowed_type",
    "short_duration",
    "electronic",
    "not_midwife",
    "enough_tenure",
    "not_self_issued",
    "psychiatric_limit",
    "employer_accepted",
    "contract_in_force",
    "no_overlap",
    "within_diagnosis_cap",
)

# Rules that evaluate a claim on its merits, regardless of when it was received.
MERIT_RULES = tuple(name for name in RULE_NAMES if name != "recently_received")

# Source tables required by the rules.
RULE_TABLES = (
    "predictions",
    "intake",
    "leaves",
    "beneficiaries",
    "contracts",
    "actions",
)

# Default time of day for scheduled runs.
RUN_AT = time(7)

Rules = Mapping[str, Column]


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Filter to rows for which every rule is true."""
    return df.filter(all_of(rules.values()))


def reception_cutoff(run_date: Column, policy: Policy) -> Column:
    """Return the earliest received date in the run's lookback window."""
    is_monday = weekday(run_date) == MONDAY
    lookback = when(is_monday, policy.monday_lookback_days).otherwise(
        policy.lookback_days
    )
    return date_sub(run_date, lookback)


def recently_received(run_date: Column, policy: Policy) -> Column:
    """Check that the claim was received on or after the cutoff, with no upper bound.

    The raw timestamp is compared with midnight instead of being cast to a date, so that the
    predicate can be pushed down to skip older files.
    """
    return col("received_at") >= reception_cutoff(run_date, policy).cast(
        "timestamp_ntz"
    )


def eligible_run_dates(policy: Policy) -> Column:
    """Return the working days, from the received date on, whose lookback includes the claim."""
    received = to_date("received_at")
    days = array(
        *(date_add(received, offset) for offset in range(policy.longest_lookback + 1))
    )
    return F.filter(
        days, lambda day: is_working_day(day) & recently_received(day, policy)
    )


def run_time(run_date: Column, run_at: time) -> Column:
    """Return the run timestamp for a date, in the same local time as the source tables."""
    return run_date.cast("timestamp_ntz") + interval_since_midnight(run_at)


def first_run_at_or_after(timestamp: Column | str, run_at: time) -> Column:
    """Return the first working day whose run is at or after ``timestamp``; null for null input."""
    event_date = to_date(timestamp)
    day = date_add(
        event_date, (as_column(timestamp) > run_time(event_date, run_at)).cast("int")
    )
    return when(is_working_day(day), day).otherwise(next_day(day, "Monday"))


def short_duration(day_limit: Column | int) -> Column:
    """Check that ``days_requested`` is strictly below the limit."""
    return col("days_requested") < day_limit


def within_cap(max_days: Column) -> Column:
    """Check that ``days_requested`` does not exceed the cap. A null cap means no limit."""
    return max_days.isNull() | (col("days_requested") <= max_days)


def within_diagnosis_cap(max_days: Column) -> Column:
    """Apply ``within_cap``, returning null if the diagnosis code is missing."""
    return when(isnotnull("dx_code"), within_cap(max_days))


def intake_rules(policy: Policy) -> Rules:
    """Return the intake-only merit rules, including the intake part of ``green_signal``."""
    over_limit = col("days_requested") > policy.psychiatric_day_limit
    return {
        "not_auto_reviewed": ~is_auto_reviewed(),
        "first_leave": col("continuation") == codes.FIRST_LEAVE,
        "short_duration": short_duration(policy.day_limit),
        "not_midwife": col("practitioner_type") != codes.MIDWIFE,
        "psychiatric_limit": ~((col("dx_group") == codes.PSYCHIATRIC) & over_limit),
        "within_diagnosis_cap": within_diagnosis_cap(
            diagnosis_cap(policy.diagnosis_caps)
        ),
    }


def prediction_rules(policy: Policy) -> Rules:
    """Return the prediction-only rules, including the prediction part of ``green_signal``."""
    return {
        "scored_green": col("model_signal") == codes.GREEN,
        "allowed_type": col("leave_type").isin(list(policy.allowed_leave_types)),
        "electronic": col("channel_code") == codes.ELECTRONIC,
    }


def not_self_issued() -> Column:
    """Check that the doctor on the prediction is not the member on the claim."""
    return col("doctor_id") != col("member_id")


def pair_rules() -> Rules:
    """Return the rules that require an intake row joined to its prediction."""
    return {
        "green_signal": col("not_auto_reviewed") & col("scored_green"),
        "not_self_issued": not_self_issued(),
    }


def employer_accepted(policy: Policy) -> Column:
    """Check that the leave's remark does not start with a refusal prefix."""
    refused = is_refused_by_employer()
    return ~is_true(refused) if policy.corrections.accept_missing_remark else ~refused


def enough_tenure(months: Column, policy: Policy) -> Column:
    """Check that tenure in months exceeds the waiting period."""
    return (
        months if policy.corrections.signed_tenure else F.abs(months)
    ) > policy.waiting_months
