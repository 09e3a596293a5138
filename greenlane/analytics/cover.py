"""Member contract coverage over time, compared with leave issue dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, when

from greenlane.functions.dates import days_inclusive, month_diff
from greenlane.functions.logic import is_true, all_not_null, total
from greenlane.operators.asof import asof_join
from greenlane.operators.copies import count_duplicates
from greenlane.operators.intervals import find_gaps
from greenlane.operators.skew import has_hot_key
from greenlane.sources.inputs import Source, load_inputs


def coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find coverage gaps between each member's contracts and count the leaves issued in each gap.

    Leaves are pre-aggregated by member and day, so each side of the join has at most one row per
    member and calendar day.
    """
    inputs = load_inputs(spark, source)
    gaps = find_gaps(inputs.contracts, ["member_id"], "valid_from", "valid_to")
    daily_counts = count_duplicates(
        inputs.leaves, col("member_id").alias("issued_to"), "issue_date"
    )
    issued_in_gap = (col("issued_to") == col("member_id")) & col("issue_date").between(
        col("gap_start"), col("gap_end")
    )
    return (
        gaps.join(daily_counts, issued_in_gap, "left")
        .groupBy(
            *gaps.columns, days_inclusive("gap_start", "gap_end").alias("gap_days")
        )
        .agg(total("copies").alias("leaves_issued"))
    )


def contract_at_issue(spark: SparkSession, source: Source) -> DataFrame:
    """Join each leave to the member's most recently started contract as of the issue date.

    ``lapsed`` flags contracts that had already expired. Ties on start date are broken by the
    latest end date, treating null as open-ended.
    """
    inputs = load_inputs(spark, source)
    latest_end = when(every(all_not_null("valid_to")), F.max("valid_to"))
    leaves_with_contract = asof_join(
        inputs.leaves.select("leave_id", "member_id", "issue_date"),
        inputs.contracts.groupBy("member_id", "valid_from").agg(
            latest_end.alias("valid_to")
        ),
        ["member_id"],
        at="issue_date",
        event_at="valid_from",
        split=has_hot_key(["member_id"], inputs.leaves),
    )
    has_ended = is_true(col("valid_to") < col("issue_date"))
    return leaves_with_contract.select(
        "leave_id",
        "valid_from",
        "valid_to",
        month_diff("valid_from", "issue_date").alias("months_held"),
        when(all_not_null("valid_from"), has_ended).alias("lapsed"),
    )
