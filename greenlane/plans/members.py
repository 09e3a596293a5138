"""Member-level eligibility rules: blocking actions and tenure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from greenlane.functions.dates import month_diff, month_number
from greenlane.functions.logic import is_true, all_not_null
from greenlane.operators.copies import count_duplicates
from greenlane.operators.fan_out import fan_out_join
from greenlane.plans.rules import enough_tenure
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Inputs, Source, load_inputs


def blocking_actions(actions: DataFrame, policy: Policy) -> DataFrame:
    """Filter to actions that block a member from automatic approval."""
    is_blocking = col("action_code").isin(list(policy.blocking_actions))
    return actions.filter(all_not_null("member_id") & is_blocking)


def credit(credited_months: Column | str = "credited_months") -> Column:
    """Return the months credited from prior cover, or 0 if null."""
    return coalesce(credited_months, lit(0)).cast("bigint")


def count_tenure_origins(inputs: Inputs) -> DataFrame:
    """Count each member's (beneficiary, contract) pairs by tenure start month.

    ``origin_month`` is the ``month_number`` of the contract start minus the credited months.
    A member with no beneficiaries is treated as having one with no credit. Both tables are
    pre-aggregated to counts before the join to avoid generating the individual pairs.
    """
    contracts = inputs.contracts.filter(all_not_null("member_id", "valid_from"))
    start_counts = count_duplicates(
        contracts,
        "member_id",
        month_number("valid_from").alias("start"),
        name="contracts",
    )
    credit_counts = count_duplicates(
        inputs.beneficiaries, "member_id", "credited_months", name="people"
    )
    return (
        start_counts.join(credit_counts, "member_id", "left")
        .groupBy("member_id", (col("start") - credit()).alias("origin_month"))
        .agg(F.sum(col("contracts") * coalesce("people", lit(1))).alias("combinations"))
    )


def evaluate_member_rules(inputs: Inputs, run_date: date, policy: Policy) -> DataFrame:
    """Return one row per member on record, with the flags ``blocked`` and ``tenured``.

    A member has a (beneficiary, contract) pair with enough tenure if and only if the maximum or
    minimum tenure qualifies, so a single aggregation over the three tables computes both flags.
    """
    records = (
        blocking_actions(inputs.actions, policy)
        .unionByName(
            inputs.beneficiaries.withColumn("credit", credit()),
            allowMissingColumns=True,
        )
        .unionByName(inputs.contracts, allowMissingColumns=True)
    )
    max_tenure = credit(F.max("credit")) + month_diff(
        F.min("valid_from"), lit(run_date)
    )
    min_tenure = credit(F.min("credit")) + month_diff(
        F.max("valid_from"), lit(run_date)
    )
    return records.groupBy("member_id").agg(
        (count("action_code") > 0).alias("blocked"),
        is_true(
            enough_tenure(max_tenure, policy) | enough_tenure(min_tenure, policy)
        ).alias("tenured"),
    )


def blocked_members(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List blocked members with their blocking action codes and intake row counts."""
    inputs = load_inputs(spark, source)
    # The size of collect_set is bounded by the number of blocking codes in the policy.
    action_codes = sort_array(collect_set("action_code")).cast("array<string>")
    blocked = (
        blocking_actions(inputs.actions, policy)
        .groupBy("member_id")
        .agg(array_join(action_codes, ",").alias("blocking_codes"))
    )
    intake_counts = count_duplicates(inputs.intake, "member_id", name="intake_rows")
    return blocked.join(intake_counts, "member_id", "left").fillna({"intake_rows": 0})


def claim_tenure(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Compute tenure in months for each claim and (beneficiary, contract) pair of its member.

    This fan-out explains why a claim appears in the report multiple times. All contracts are
    included, in force or not, and a claim with no contracts still produces a row.
    """
    inputs = load_inputs(spark, source)
    combinations = inputs.intake.select("folio_no", "member_id")
    for records in (inputs.beneficiaries, inputs.contracts.drop("valid_to")):
        combinations = fan_out_join(combinations, records, ["member_id"])
    tenure_months = credit() + month_diff("valid_from", lit(run_date))
    return combinations.select(
        "folio_no",
        "member_id",
        "credited_months",
        "valid_from",
        tenure_months.alias("tenure_months"),
        enough_tenure(tenure_months, policy).alias("passes"),
    )
