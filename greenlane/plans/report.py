"""Eligibility report: recently received, green-scored claims that pass all sixteen rules.

A daily batch of claims is small relative to the history it is evaluated against. Claims are
therefore shortlisted first, and the other tables are filtered to the rows relevant to the shortlist
before sorting and aggregation.

A claim appears in the report once per combination of a passing prediction, a matching row in the
causes table, and a (beneficiary, contract) pair with enough tenure. To avoid join fan-out, those
tables are pre-aggregated to counts, the counts are multiplied into ``copies``, and rows are only
expanded in the final step.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit

from greenlane.functions.claims import CLAIM_KEY
from greenlane.functions.dates import month_number
from greenlane.operators.copies import repeat_rows, count_duplicates
from greenlane.operators.joins import anti_join, spread_join
from greenlane.operators.presence import selective_semi_join
from greenlane.plans import rules
from greenlane.plans.claims import (
    evaluate_prediction_rules,
    match_tallied_predictions,
    filter_predictions_for_claims,
    report_columns,
)
from greenlane.plans.history import (
    join_accepted_leaves,
    rename_to_claim_columns,
    apply_contract_end_policy,
    get_relevant_history,
    find_history_violations,
    mark_covered,
)
from greenlane.plans.members import blocking_actions, count_tenure_origins
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.scratch import materialise

REPORT_TABLES = (*rules.RULE_TABLES, "causes")

# Intake columns still needed downstream after the intake rules have been applied.
SHORTLIST_COLUMNS = (*CLAIM_KEY, "form_code", "operator_name", "first_leave_id")


def shortlist_claims(claims: DataFrame, inputs: Inputs, policy: Policy) -> DataFrame:
    """Materialise the claims that pass the intake and employer remark rules, with ``copies``.

    The result includes the leave columns and any columns of ``claims`` outside the intake schema.
    """
    passing = rules.apply_rules(claims, rules.intake_rules(policy))
    extra_columns = [
        column for column in claims.columns if column not in inputs.intake.columns
    ]
    deduplicated = materialise(
        count_duplicates(passing, *SHORTLIST_COLUMNS, *extra_columns)
    )
    return materialise(join_accepted_leaves(deduplicated, inputs.leaves, policy))


class Screening:
    """Applies the fifteen merit rules to intake rows. The shortlist is computed on construction.

    Args:
        claims: The intake rows to evaluate.
        inputs: The source tables to evaluate them against.
        run_date: The as-of date for tenure: a literal or a column of ``claims``.
        policy: The rule thresholds and options.
    """

    def __init__(
        self, claims: DataFrame, inputs: Inputs, run_date: Column, policy: Policy
    ) -> None:
        inputs.require(*rules.RULE_TABLES)
        self.inputs = inputs
        self.run_date = run_date
        self.policy = policy
        self.shortlist = shortlist_claims(claims, inputs, policy)

    @classmethod
    def for_run(cls, inputs: Inputs, run_date: date, policy: Policy) -> Screening:
        """Screen the claims that count as recently received on ``run_date``."""
        day = lit(run_date)
        return cls(
            inputs.intake.filter(rules.recently_received(day, policy)),
            inputs,
            day,
            policy,
        )

    def cleared(self) -> DataFrame:
        """Return the claims that pass all rules that do not depend on a prediction.

        ``copies`` is the number of (intake row, beneficiary, contract) combinations.
        """
        pruned = self._concerning_shortlist()
        contracts = apply_contract_end_policy(pruned.contracts, self.policy)
        covered = mark_covered(self.shortlist, contracts, "is_covered").filter(
            "is_covered"
        )
        violations = find_history_violations(self.shortlist, pruned.leaves, self.policy)
        claims = rename_to_claim_columns(anti_join(covered, violations, ["leave_id"]))
        claims = anti_join(
            claims, blocking_actions(pruned.actions, self.policy), ["member_id"]
        )
        tenure_months = month_number(self.run_date) - col("origin_month")
        has_tenure = rules.enough_tenure(tenure_months, self.policy)
        claims = spread_join(
            claims, count_tenure_origins(pruned), ["member_id"], also=has_tenure
        )
        return claims.withColumn("copies", col("copies") * col("combinations"))

    def eligible(self) -> DataFrame:
        """Return the cleared claims that have passing predictions, with ``copies``."""
        predictions = filter_predictions_for_claims(
            rename_to_claim_columns(self.shortlist),
            self.inputs.predictions,
            self.policy,
        )
        return join_passing_predictions(self.cleared(), predictions, self.policy)

    def _concerning_shortlist(self) -> Inputs:
        member_id = explode(array("member_id", "claimant_id")).alias("member_id")
        members = self.shortlist.select(member_id)
        return self.inputs.replace(
            leaves=get_relevant_history(self.shortlist, self.inputs.leaves),
            contracts=selective_semi_join(
                self.inputs.contracts, members, ["member_id"]
            ),
            beneficiaries=selective_semi_join(
                self.inputs.beneficiaries, members, ["member_id"]
            ),
        )


def join_passing_predictions(
    claims: DataFrame, predictions: DataFrame, policy: Policy, *keep: Column
) -> DataFrame:
    """Join claims to their passing predictions and multiply ``copies`` by the prediction count.

    The ``keep`` columns are extra grouping keys for the predictions and are included in the output.
    """
    passing = rules.apply_rules(predictions, rules.prediction_rules(policy))
    matched = match_tallied_predictions(
        claims, evaluate_prediction_rules(passing, policy, *keep), policy
    )
    eligible = matched.filter(rules.not_self_issued())
    return eligible.withColumn("copies", col("copies") * col("predictions"))


def report_rows(eligible: DataFrame, causes: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, the six report columns and the final ``copies``.

    Duplicate codes in ``causes`` multiply ``copies``, even though no cause columns are selected.
    """
    cause_counts = count_duplicates(causes, "cause_code", name="listings")
    copies = col("copies") * coalesce("listings", lit(1))
    joined = spread_join(eligible, cause_counts, ["cause_code"], "left")
    return joined.select(*keep, *report_columns(), copies.alias("copies"))


def build_report_with_counts(
    inputs: Inputs, run_date: date, policy: Policy
) -> DataFrame:
    """Build the report with most duplicate rows collapsed into a ``copies`` count."""
    inputs.require(*REPORT_TABLES)
    return report_rows(
        Screening.for_run(inputs, run_date, policy).eligible(), inputs.causes
    )


def eligible_claims(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return the report: recently received, green-scored claims that pass all sixteen rules."""
    return repeat_rows(
        build_report_with_counts(load_inputs(spark, source), run_date, policy)
    )
