"""What-if analysis of claim eligibility under alternative policies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, some, when

from greenlane.functions.claims import CLAIM_KEY, diagnosis_cap
from greenlane.functions.leaves import adverse_rate, is_adverse
from greenlane.functions.logic import all_of, all_not_null, total
from greenlane.operators.scenarios import summarise_scenarios
from greenlane.plans.enrichment import with_leave
from greenlane.plans.report import Screening
from greenlane.plans.rules import MERIT_RULES, short_duration, within_cap
from greenlane.plans.verdicts import judge_claims
from greenlane.policy import ALL_CORRECTIONS, STANDARD_POLICY, Corrections, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Inputs, Source, load_inputs

SWEPT_RULES = ("short_duration", "within_diagnosis_cap")


def policy_sweep(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
    day_limits: Sequence[int] = (8, 15, 21, 31),
    cap_slacks: Sequence[int] = (-1, 0, 2, 5),
) -> DataFrame:
    """Count passing claims, their days and their adverse decisions under alternative day limits.

    Each day limit is combined with each slack, an offset added to all of the policy's diagnosis
    caps. The history is evaluated once; scenarios run on counts grouped by requested days and cap.
    """
    evaluated = judge_claims(load_inputs(spark, source), run_date, policy, tallied=True)
    fixed_rules = [name for name in MERIT_RULES if name not in SWEPT_RULES]
    claim_counts = (
        evaluated.filter(all_of(fixed_rules) & all_not_null("dx_code"))
        .groupBy(
            "days_requested", diagnosis_cap(policy.diagnosis_caps).alias("max_days")
        )
        .agg(
            F.sum("predictions").alias("claims"),
            total("predictions", where=is_adverse()).alias("adverse_claims"),
        )
    )
    passes = short_duration(col("day_limit")) & within_cap(
        col("max_days") + col("cap_slack")
    )
    return summarise_scenarios(
        claim_counts,
        sorted(set(product(day_limits, cap_slacks))),
        "day_limit int, cap_slack int",
        total("claims", where=passes).alias("passed"),
        total(col("claims") * col("days_requested"), where=passes).alias("total_days"),
        total("adverse_claims", where=passes).alias("adverse"),
    )


def diagnosis_cap_review(
    spark: SparkSession,
    source: Source,
    policy: Policy = STANDARD_POLICY,
    margin_days: int = 3,
) -> DataFrame:
    """Compare adverse rates within, just over and far over the cap for each capped diagnosis.

    A cap can be raised by ``margin_days`` if the rate just over it is no worse than within it.
    """
    inputs = load_inputs(spark, source)
    with_caps = inputs.intake.withColumn(
        "max_days", diagnosis_cap(policy.diagnosis_caps)
    )
    decided = with_leave(with_caps, inputs.leaves, "decision_code").filter(
        all_not_null("max_days", "days_requested", "decision_code")
    )
    days = col("days_requested")
    cap = col("max_days")
    bands = {
        "within_cap": days <= cap,
        "just_over": (days > cap) & (days <= cap + margin_days),
        "far_over": days > cap + margin_days,
    }
    aggregations = []
    for name, band in bands.items():
        aggregations += [
            count_if(band).alias(name),
            adverse_rate(band).alias(f"{name}_rate"),
        ]
    return decided.groupBy("dx_code", "max_days").agg(*aggregations)


def compare_policies(
    inputs: Inputs, run_date: date, current: Policy, proposed: Policy
) -> DataFrame:
    """Classify each claim in either policy's report as kept, gained or lost."""

    def get_eligible_keys(policy: Policy, is_proposed: bool) -> DataFrame:
        eligible = Screening.for_run(inputs, run_date, policy).eligible()
        return eligible.select(*CLAIM_KEY, lit(is_proposed).alias("is_proposed"))

    outcome = (
        when(every("is_proposed"), "gained")
        .when(some("is_proposed"), "kept")
        .otherwise("lost")
    )
    combined = get_eligible_keys(current, False).union(
        get_eligible_keys(proposed, True)
    )
    return combined.groupBy(*CLAIM_KEY).agg(outcome.alias("outcome"))


def corrected_report_diff(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
    corrections: Corrections = ALL_CORRECTIONS,
) -> DataFrame:
    """Show which claims the report would gain or lose if its known issues were corrected."""
    corrected_policy = replace(policy, corrections=corrections)
    return compare_policies(
        load_inputs(spark, source), run_date, policy, corrected_policy
    )
