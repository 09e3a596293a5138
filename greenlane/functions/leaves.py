"""Column expressions for the ``leaves`` table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, upper, when

from greenlane import codes
from greenlane.functions.dates import days_inclusive


def is_adverse() -> Column:
    """Check whether the leave was rejected or reduced; null if it is undecided."""
    return col("decision_code").isin(*codes.ADVERSE_DECISIONS)


def adverse_rate(condition: Column | None = None) -> Column:
    """Compute the adverse rate over decided leaves matching ``condition``; null if none match."""
    adverse = is_adverse().cast("int")
    return avg(adverse if condition is None else when(condition, adverse))


def is_granted() -> Column:
    """Check whether the leave has a decision other than rejection; null if it is undecided."""
    return col("decision_code") != codes.REJECTED


def is_standing() -> Column:
    """Check whether the leave is granted and not void; never true if either code is null."""
    return is_granted() & ~col("status_code").isin(*codes.VOID_STATUSES)


def has_valid_period() -> Column:
    """Check that the approved start date is on or before the end date; null if either is null."""
    return col("approved_from") <= col("approved_to")


def approved_days() -> Column:
    """Count the days in the approved period, including its start and end dates."""
    return days_inclusive("approved_from", "approved_to")


def remark_starts_with(prefix: str) -> Column:
    """Check whether the upper-cased remark starts with ``prefix``. Whitespace is not trimmed."""
    return upper("remark").startswith(prefix)


def is_refused_by_employer() -> Column:
    """Check whether the employer refused or did not process the leave; null without a remark."""
    return remark_starts_with(codes.NOT_PROCESSED_REMARK) | remark_starts_with(
        codes.REJECTED_REMARK
    )
