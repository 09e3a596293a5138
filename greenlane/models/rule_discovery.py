"""Learn short, interpretable rules that flag adverse claims missed by the current rules.

Uses sequential covering: find the best rule with one or two conditions, remove the claims it
covers, and repeat. Rules are learned on earlier claims and also evaluated on a holdout set of
later claims to check that they generalise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    lit,
    posexplode,
    quote,
    size,
    sqrt,
    try_divide,
    when,
)

from greenlane.analytics.absence import with_member_history
from greenlane.functions.dates import month_start
from greenlane.functions.leaves import is_adverse
from greenlane.functions.logic import all_of, all_not_null, total
from greenlane.models.features import TRAINING_CUTOFF, build_claim_features
from greenlane.operators.joins import semi_join, spread_join
from greenlane.operators.scenarios import summarise_scenarios
from greenlane.plans.rules import MERIT_RULES, intake_rules
from greenlane.plans.verdicts import judge_claims
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.scratch import checkpoint

# A condition tests that a feature equals a value or is at least a threshold.
CATEGORIES = ("dx_group", "dx_code", "practitioner_type", "leave_type")
THRESHOLDS = {
    "days_requested": (4, 7, 11, 15),
    "days_backdated": (1, 3),
    "prior_leaves": (2, 5),
    "prior_adverse": (1, 2),
    "doctor_adverse_percent": (20, 30, 40),
}

# Minimum number of prior decided leaves required to compute a doctor's adverse rate.
MIN_DOCTOR_HISTORY = 10

# Minimum z-score of a rule's adverse count relative to the count expected at the base rate.
MIN_SIGNIFICANCE = 2.5

Rule = Sequence[str]


def get_decided_leaves(inputs: Inputs) -> DataFrame:
    """Return each claimed and decided leave with its features, ``issue_date`` and ``adverse``."""
    decided = inputs.leaves.filter(all_not_null("issue_date", "decision_code")).select(
        "leave_id",
        "issue_date",
        datediff("issue_date", "start_date").alias("days_backdated"),
        is_adverse().alias("adverse"),
    )
    return build_claim_features(inputs).join(decided, "leave_id")


def with_doctor_adverse_rate(leaves: DataFrame) -> DataFrame:
    """Add the doctor's adverse percentage over all months before the leave's issue month."""
    join_keys = ["doctor_id", "issue_month"]
    leaves = leaves.withColumn("issue_month", month_start("issue_date"))
    prior_months = Window.partitionBy("doctor_id").orderBy("issue_month")
    prior_months = prior_months.rowsBetween(Window.unboundedPreceding, -1)
    decided = F.sum("decided").over(prior_months)
    adverse = F.sum("adverse").over(prior_months)
    adverse_percent = when(decided >= MIN_DOCTOR_HISTORY, 100 * adverse / decided)
    doctor_rates = (
        leaves.groupBy(*join_keys)
        .agg(count("*").alias("decided"), count_if("adverse").alias("adverse"))
        .select(*join_keys, adverse_percent.alias("doctor_adverse_percent"))
    )
    return spread_join(leaves, doctor_rates, join_keys, "left")


def conditions_met() -> Column:
    """Return the conditions a leave satisfies as an array of SQL predicates."""
    equalities = (concat(lit(f"{name} = "), quote(col(name))) for name in CATEGORIES)
    lower_bounds = (
        when(col(name) >= threshold, f"{name} >= {threshold}")
        for name, thresholds in THRESHOLDS.items()
        for threshold in thresholds
    )
    return array_compact(array(*equalities, *lower_bounds))


def learn_rules(profiles: DataFrame, max_rules: int, min_claims: int) -> list[Rule]:
    """Learn up to ``max_rules`` rules by sequential covering.

    Each row of ``profiles`` has a ``conditions`` array with ``claims`` and ``adverse`` counts.
    Candidates are ranked by the z-score of their adverse rate against the base rate, which
    favours neither very narrow nor very broad rules.
    """
    base_rate = profiles.select(try_divide(F.sum("adverse"), F.sum("claims"))).first()[
        0
    ]
    expected_adverse = col("claims") * lit(base_rate)
    z_score = try_divide(
        col("adverse") - expected_adverse, sqrt(expected_adverse * (1 - lit(base_rate)))
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        # Pair each condition with itself as well, to generate single-condition rules.
        remaining_conditions = F.slice("conditions", col("at") + 1, size("conditions"))
        best_rule = (
            profiles.select("*", posexplode("conditions").alias("at", "one"))
            .withColumn("other", explode(remaining_conditions))
            .groupBy("one", "other")
            .agg(F.sum("claims").alias("claims"), F.sum("adverse").alias("adverse"))
            .filter((col("claims") >= min_claims) & (z_score >= MIN_SIGNIFICANCE))
            .orderBy(z_score.desc(), col("one") != col("other"), "one", "other")
            .first()
        )
        if best_rule is None:
            break
        rules.append(list(dict.fromkeys((best_rule.one, best_rule.other))))
        profiles = profiles.filter(~_matches_rule(rules[-1]))
    return rules


def evaluate_rules(profiles: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute each rule's training and holdout metrics on the claims no earlier rule matches."""
    numbered_rules = list(enumerate(rules, start=1))
    rule_matches = (
        when(_matches_rule(rule), rule_no) for rule_no, rule in numbered_rules
    )
    labelled = profiles.withColumn(
        "caught_by", coalesce(*rule_matches, lit(len(rules) + 1))
    )
    matched = col("caught_by") == col("rule_no")
    covered = col("caught_by") <= col("rule_no")
    training = col("is_training")
    holdout = ~col("is_training")

    def adverse_rate(condition: Column) -> Column:
        return try_divide(
            total("adverse", where=condition), total("claims", where=condition)
        )

    def cumulative_coverage(column: str) -> Column:
        return try_divide(
            total(column, where=holdout & covered), total(column, where=holdout)
        )

    return summarise_scenarios(
        labelled,
        [(rule_no, " AND ".join(rule)) for rule_no, rule in numbered_rules],
        "rule_no int, rule_text string",
        total("claims", where=matched & training).alias("training_claims"),
        adverse_rate(matched & training).alias("training_rate"),
        total("claims", where=matched & holdout).alias("held_out_claims"),
        adverse_rate(matched & holdout).alias("held_out_rate"),
        try_divide(adverse_rate(matched & holdout), adverse_rate(holdout)).alias(
            "held_out_lift"
        ),
        cumulative_coverage("claims").alias("claims_stopped_so_far"),
        cumulative_coverage("adverse").alias("adverse_caught_so_far"),
    )


def screening_rule_discovery(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
    cutoff: date = TRAINING_CUTOFF,
    max_rules: int = 6,
    min_claims: int = 20,
) -> DataFrame:
    """Propose new rules for leaves that pass all current rules but are rejected or reduced.

    Each row is a SQL predicate that would send a claim to manual review, with its adverse rate
    before and after ``cutoff``. The last two columns show the cumulative cost and benefit of the
    rules up to this one: the share of holdout claims flagged, and recall on adverse holdout claims.
    """
    inputs = load_inputs(spark, source)
    passes_intake = all_of(intake_rules(policy).keys())
    verdicts = judge_claims(inputs, run_date, policy, tallied=True, among=passes_intake)
    passing = verdicts.filter(all_of(MERIT_RULES))
    leaves = with_doctor_adverse_rate(checkpoint(get_decided_leaves(inputs)))
    profiles = checkpoint(
        semi_join(
            leaves,
            passing.select(col("first_leave_id").alias("leave_id")),
            ["leave_id"],
        )
        .join(with_member_history(inputs.leaves), "leave_id", "left")
        .groupBy(
            conditions_met().alias("conditions"),
            (col("issue_date") < cutoff).alias("is_training"),
        )
        .agg(count("*").alias("claims"), count_if("adverse").alias("adverse"))
    )
    rules = learn_rules(profiles.filter("is_training"), max_rules, min_claims)
    return evaluate_rules(profiles, rules)


def _matches_rule(rule: Rule) -> Column:
    return all_of(array_contains("conditions", condition) for condition in rule)
