"""Join received claims to their predictions and evaluate the rules that need no history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date, unix_date, when

from greenlane import codes
from greenlane.functions.claims import (
    diagnosis_cap,
    display_folio,
    final_signal,
    joined_key,
)
from greenlane.functions.logic import all_of, all_not_null
from greenlane.operators.copies import count_duplicates
from greenlane.operators.fan_out import fan_out_join
from greenlane.operators.joins import spread_join
from greenlane.operators.presence import selective_semi_join
from greenlane.plans import rules
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Inputs, Source, load_inputs

CLAIM_RULES = (
    "green_signal",
    "recently_received",
    "first_leave",
    "allowed_type",
    "short_duration",
    "electronic",
    "not_midwife",
    "not_self_issued",
    "psychiatric_limit",
)


def match_key(policy: Policy) -> Column:
    """Build the string join key shared by the intake and prediction feeds."""
    return joined_key("/" if policy.corrections.exact_claim_key else "").alias(
        "match_key"
    )


def filter_predictions_for_claims(
    claims: DataFrame, predictions: DataFrame, policy: Policy
) -> DataFrame:
    """Return the predictions that have a match in the materialised ``claims`` table."""
    join_key = match_key(policy)
    return selective_semi_join(
        predictions.select("*", join_key), claims.select(join_key), ["match_key"]
    )


def evaluate_prediction_rules(
    predictions: DataFrame, policy: Policy, *extra_cols: Column
) -> DataFrame:
    """Select each prediction's ``match_key``, member, doctor, rule flags and ``extra_cols``."""
    flags = (rule.alias(name) for name, rule in rules.prediction_rules(policy).items())
    scored_member_id = col("member_id").alias("scored_member_id")
    return predictions.select(
        match_key(policy), scored_member_id, "doctor_id", *flags, *extra_cols
    )


def aggregate_predictions(judged: DataFrame) -> DataFrame:
    """Deduplicate evaluated predictions that the rules treat alike, with counts in ``predictions``.

    A doctor can only be the claim's member if their ID is a suffix of the join key. All other
    doctor IDs are replaced with a placeholder digit that is not a suffix either. This bounds the
    rows per key, regardless of how many times or under how many doctors a claim was scored.
    """
    join_key = col("match_key")
    doctor_id = col("doctor_id")
    placeholder_id = when(join_key.endswith("0"), 1).otherwise(0)
    normalised_id = when(
        ~join_key.endswith(doctor_id.cast("string")), placeholder_id
    ).otherwise(doctor_id)
    return count_duplicates(
        judged.withColumn("doctor_id", normalised_id),
        *judged.columns,
        name="predictions",
    )


def match_predictions(
    claims: DataFrame, judged: DataFrame, policy: Policy
) -> DataFrame:
    """Inner-join intake rows to their evaluated predictions (many-to-many)."""
    return fan_out_join(
        claims.select("*", match_key(policy)), judged, ["match_key"], "inner"
    )


def match_tallied_predictions(
    claims: DataFrame, judged: DataFrame, policy: Policy
) -> DataFrame:
    """Like ``match_predictions``, but pre-aggregated, with the pair count in ``predictions``."""
    keyed_claims = claims.select("*", match_key(policy))
    return spread_join(keyed_claims, aggregate_predictions(judged), ["match_key"])


def evaluate_intake_rules(
    intake: DataFrame, run_date: date, policy: Policy
) -> DataFrame:
    """Add a flag for each rule that depends only on the received claim."""
    is_recent = rules.recently_received(lit(run_date), policy)
    return intake.withColumns(
        {"recently_received": is_recent, **rules.intake_rules(policy)}
    )


def evaluate_claim_rules(inputs: Inputs, run_date: date, policy: Policy) -> DataFrame:
    """Join intake rows to their predictions and add the flags in ``CLAIM_RULES``."""
    claims = evaluate_intake_rules(inputs.intake, run_date, policy)
    matched_claims = match_predictions(
        claims, evaluate_prediction_rules(inputs.predictions, policy), policy
    )
    return matched_claims.withColumns(rules.pair_rules())


def report_columns() -> list[Column | str]:
    """Return the six report columns for a green claim.

    ``member_id`` comes from the prediction; the other claim fields come from intake.
    """
    return [
        col("scored_member_id").alias("member_id"),
        display_folio().alias("folio"),
        "operator_name",
        "first_leave_id",
        "form_code",
        lit(codes.GREEN).alias("final_signal"),
    ]


def scored_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join predictions to received claims and override the signal for automatic reviews.

    Unmatched predictions are kept, with nulls in the intake columns.
    """
    inputs = load_inputs(spark, source)
    claims = inputs.intake.select(
        joined_key().alias("match_key"),
        col("member_id").alias("intake_member_id"),
        display_folio().alias("folio"),
        "first_leave_id",
        to_date("received_at").alias("received_date"),
        "reviewer",
    )
    predictions = inputs.predictions.select(
        joined_key().alias("match_key"), "folio_no", "member_id", "model_signal"
    )
    return fan_out_join(predictions, claims, ["match_key"]).select(
        "folio_no",
        "member_id",
        "intake_member_id",
        "folio",
        "first_leave_id",
        "received_date",
        final_signal().alias("final_signal"),
    )


def claim_rule_flags(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Evaluate the nine rules that need no history as nullable booleans for each scored claim."""
    evaluated_claims = evaluate_claim_rules(
        load_inputs(spark, source), run_date, policy
    )
    return evaluated_claims.select("folio_no", "member_id", *CLAIM_RULES)


def recent_green_claims(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Preview the report from intake and predictions, using the nine rules that need no history."""
    evaluated_claims = evaluate_claim_rules(
        load_inputs(spark, source), run_date, policy
    )
    return evaluated_claims.filter(all_of(CLAIM_RULES)).select(*report_columns())


def diagnosis_cap_check(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Check each claim's requested days against the cap for its diagnosis."""
    return (
        load_inputs(spark, source)
        .intake.select("folio_no", "member_id", "dx_code", "days_requested")
        .withColumn("max_days", diagnosis_cap(policy.diagnosis_caps))
        .withColumn("passes", rules.within_diagnosis_cap(col("max_days")))
    )


def reception_windows(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the lookback cutoff and claim counts for each received date, treated as a run date.

    ``window_rows`` has no upper bound, as in the report; ``rows_by_run_date`` ends on the run date.
    """
    claims = load_inputs(spark, source).intake.filter(all_not_null("received_at"))
    daily_counts = count_duplicates(
        claims, to_date("received_at").alias("run_date"), name="received_rows"
    )
    daily_counts = daily_counts.withColumn(
        "cutoff_date", rules.reception_cutoff(col("run_date"), policy)
    )

    # An unpartitioned window is safe here because there is only one row per calendar day.
    latest_first = Window.orderBy(-unix_date("run_date"))

    def count_since_cutoff(frame_start: int) -> Column:
        default_count, monday_count = (
            F.sum("received_rows").over(
                latest_first.rangeBetween(frame_start, lookback)
            )
            for lookback in (policy.lookback_days, policy.monday_lookback_days)
        )
        is_default_lookback = (
            datediff("run_date", "cutoff_date") == policy.lookback_days
        )
        return when(is_default_lookback, default_count).otherwise(monday_count)

    return daily_counts.select(
        "run_date",
        "cutoff_date",
        count_since_cutoff(Window.unboundedPreceding).alias("window_rows"),
        count_since_cutoff(Window.currentRow).alias("rows_by_run_date"),
        "received_rows",
    )
