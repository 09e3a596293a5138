"""Evaluate all sixteen rules for every scored claim to explain exclusions from the report."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from greenlane.functions.logic import all_of, is_true, concat_true_names
from greenlane.operators.joins import spread_join
from greenlane.plans.claims import (
    evaluate_intake_rules,
    evaluate_prediction_rules,
    match_predictions,
    match_tallied_predictions,
)
from greenlane.plans.history import evaluate_leave_rules
from greenlane.plans.members import evaluate_member_rules
from greenlane.plans.rules import RULE_NAMES, RULE_TABLES, intake_rules, pair_rules
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.scratch import materialise


def judge_claims(
    inputs: Inputs,
    run_date: date,
    policy: Policy,
    tallied: bool = False,
    among: Column | None = None,
) -> DataFrame:
    """Return the intake columns, the leave's ``decision_code`` and one flag per rule.

    There is one row per matching (intake row, prediction) pair. With ``tallied``, predictions are
    pre-aggregated and the ``predictions`` column holds the number of pairs per row. Summaries use
    this to avoid a many-to-many fan-out when a claim is duplicated in both feeds.

    ``among`` is a predicate on the columns of ``evaluate_intake_rules``. It is equivalent to
    filtering the result, but Spark cannot push that filter down to the leaves and would evaluate
    all of them.
    """
    inputs.require(*RULE_TABLES)
    claims = evaluate_intake_rules(inputs.intake, run_date, policy)
    leave_ids = None
    if among is not None:
        claims = claims.filter(among)
        leave_ids = materialise(claims.select(col("first_leave_id").alias("leave_id")))
    leaves = evaluate_leave_rules(inputs, policy, leave_ids).withColumnRenamed(
        "leave_id", "first_leave_id"
    )
    # A claim with no matching leave has no history violations and no covering contract.
    rule_defaults = {
        "no_adverse_predecessor": True,
        "no_overlap": True,
        "contract_in_force": False,
    }
    claims = spread_join(claims, leaves, ["first_leave_id"], "left").fillna(
        rule_defaults
    )
    claims = spread_join(
        claims, evaluate_member_rules(inputs, run_date, policy), ["member_id"], "left"
    )
    claims = claims.withColumns(
        {"no_blocking_action": ~is_true("blocked"), "enough_tenure": is_true("tenured")}
    )
    match_fn = match_tallied_predictions if tallied else match_predictions
    pairs = match_fn(
        claims, evaluate_prediction_rules(inputs.predictions, policy), policy
    )
    return pairs.withColumns(pair_rules())


def get_passing_claims(
    inputs: Inputs,
    rule_names: Iterable[str],
    run_date: date,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return the intake rows that pass the given rules, once per passing prediction."""
    passing = judge_claims(inputs, run_date, policy).filter(all_of(rule_names))
    return passing.select(*inputs.intake.columns)


def claim_verdicts(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return each scored claim's eligibility and the rules that evaluated to false or null."""
    return judge_claims(load_inputs(spark, source), run_date, policy).select(
        "folio_no",
        "member_id",
        "first_leave_id",
        concat_true_names({name: ~is_true(name) for name in RULE_NAMES}).alias(
            "failed_rules"
        ),
        is_true(all_of(RULE_NAMES)).alias("eligible"),
    )


def missing_data_rejections(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """List claims excluded from the report only by missing values, so the data can be fixed."""
    prefilter = _no_rule_failed(["recently_received", *intake_rules(policy)])
    evaluated = judge_claims(
        load_inputs(spark, source), run_date, policy, among=prefilter
    )
    return evaluated.filter(
        _no_rule_failed(RULE_NAMES) & all_of(RULE_NAMES).isNull()
    ).select(
        "folio_no",
        "member_id",
        "first_leave_id",
        "operator_name",
        concat_true_names({name: isnull(name) for name in RULE_NAMES}).alias(
            "unknown_rules"
        ),
    )


def _no_rule_failed(rule_names: Iterable[str]) -> Column:
    """Check that no rule is false, using per-rule predicates to allow pushdown below the joins."""
    return all_of(isnull(name) | col(name) for name in rule_names)
