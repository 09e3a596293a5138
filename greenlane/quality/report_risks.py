"""Detect claims that the daily report misses or evaluates against another member's records."""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, greatest, least, lit

from greenlane.functions.claims import CLAIM_KEY
from greenlane.operators.joins import spread_join
from greenlane.plans import rules
from greenlane.plans.claims import match_key
from greenlane.plans.report import Screening
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.scratch import materialise


def late_scored_claims(
    spark: SparkSession,
    source: Source,
    run_at: time = rules.RUN_AT,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Find claims first scored green after the last daily run that could have included them.

    These claims never appear in a report. The result includes those that pass the intake and
    prediction rules, using the report's join key. ``would_be_eligible`` flags the claims that
    would otherwise have passed every rule, with tenure calculated as of that last run.
    """
    inputs = load_inputs(spark, source)
    last_run_df = (
        rules.apply_rules(inputs.intake, rules.intake_rules(policy))
        .groupBy(*CLAIM_KEY)
        .agg(F.max(array_max(rules.eligible_run_dates(policy))).alias("last_run_date"))
    )
    first_green_df = (
        rules.apply_rules(inputs.predictions, rules.prediction_rules(policy))
        .groupBy(match_key(policy))
        .agg(F.min("scored_at").alias("first_green_at"))
    )
    scored_df = last_run_df.select("*", match_key(policy)).join(
        first_green_df, "match_key"
    )
    is_late = col("first_green_at") > rules.run_time(col("last_run_date"), run_at)
    late_df = materialise(scored_df.filter(is_late).drop("match_key"))

    claims_df = spread_join(inputs.intake, late_df.drop("first_green_at"), CLAIM_KEY)
    eligible_df = Screening(claims_df, inputs, col("last_run_date"), policy).eligible()
    missed_df = eligible_df.select(
        *CLAIM_KEY, lit(True).alias("would_be_eligible")
    ).distinct()
    return late_df.join(missed_df, list(CLAIM_KEY), "left").fillna(
        {"would_be_eligible": False}
    )


def mixed_identity_claims(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Find claims in the report whose prediction or leave belongs to another member.

    These claims passed based on another member's score or history and need manual review.
    """
    eligible_df = Screening.for_run(
        load_inputs(spark, source), run_date, policy
    ).eligible()
    matched_id_columns = ("scored_member_id", "leave_member_id")
    is_mismatch = least("member_id", *matched_id_columns) != greatest(
        "member_id", *matched_id_columns
    )
    return (
        eligible_df.filter(is_mismatch)
        .select(*CLAIM_KEY, "first_leave_id", *matched_id_columns)
        .distinct()
    )
