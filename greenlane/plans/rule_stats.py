"""Pass and failure statistics for the eligibility rules, individually and in combination."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from greenlane.functions.leaves import is_adverse
from greenlane.functions.logic import all_not_null, total
from greenlane.operators.scenarios import summarise_scenarios
from greenlane.plans.rules import MERIT_RULES, RULE_NAMES
from greenlane.plans.verdicts import judge_claims
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Inputs, Source, load_inputs


def rule_bitmask(rule_names: Iterable[str]) -> int:
    """Encode a set of rules as a bitmask with one bit per rule."""
    return sum(1 << RULE_NAMES.index(name) for name in rule_names)


def count_failure_patterns(inputs: Inputs, run_date: date, policy: Policy) -> DataFrame:
    """Count scored ``claims`` grouped by the ``failures`` bitmask and the ``adverse`` flag.

    With sixteen rules there are at most 3 x 65,536 rows. All statistics here are derived from them.
    """
    failures = sum(
        when(col(name), 0).otherwise(rule_bitmask([name])) for name in RULE_NAMES
    )
    return (
        judge_claims(inputs, run_date, policy, tallied=True)
        .groupBy(failures.alias("failures"), is_adverse().alias("adverse"))
        .agg(F.sum("predictions").alias("claims"))
    )


def _masked_failures(mask_column: str) -> Column:
    return col("failures").bitwiseAND(col(mask_column))


def rule_funnel(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Count the claims that fail each rule, fail only that rule, and remain after applying it."""
    steps = [
        (rule_no, name, rule_bitmask([name]), rule_bitmask(RULE_NAMES[:rule_no]))
        for rule_no, name in enumerate(RULE_NAMES, start=1)
    ]
    return summarise_scenarios(
        count_failure_patterns(load_inputs(spark, source), run_date, policy),
        steps,
        "rule_no int, rule_name string, own int, so_far int",
        total("claims", where=_masked_failures("own") != 0).alias("failed"),
        total("claims", where=col("failures") == col("own")).alias("only_failed"),
        total("claims", where=_masked_failures("so_far") == 0).alias("remaining"),
    ).drop("own", "so_far")


def rule_cofailures(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the Jaccard similarity of failures for each rule pair to find redundant rules."""
    counts = summarise_scenarios(
        count_failure_patterns(load_inputs(spark, source), run_date, policy),
        [(*pair, rule_bitmask(pair)) for pair in combinations(RULE_NAMES, 2)],
        "rule_a string, rule_b string, pair int",
        total("claims", where=_masked_failures("pair") == col("pair")).alias(
            "both_failed"
        ),
        total("claims", where=_masked_failures("pair") != 0).alias("either_failed"),
    )
    return counts.drop("pair").withColumn(
        "jaccard", try_divide("both_failed", "either_failed")
    )


def rule_backtest(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Compare the adverse (rejected or reduced) rate of claims that pass and fail each rule.

    Includes all decided claims, regardless of when they were received. The ``all_rules`` row
    combines the fifteen merit rules.
    """
    patterns = count_failure_patterns(load_inputs(spark, source), run_date, policy)
    scenarios = [(name, rule_bitmask([name])) for name in MERIT_RULES]
    passes = _masked_failures("tested") == 0
    adverse = col("adverse")
    counts = summarise_scenarios(
        patterns.filter(all_not_null("adverse")),
        [*scenarios, ("all_rules", rule_bitmask(MERIT_RULES))],
        "rule_name string, tested int",
        total("claims", where=passes).alias("passed"),
        total("claims", where=passes & adverse).alias("passed_adverse"),
        total("claims", where=~passes).alias("failed"),
        total("claims", where=~passes & adverse).alias("failed_adverse"),
    )
    return counts.drop("tested").withColumns(
        {
            "passed_rate": try_divide("passed_adverse", "passed"),
            "failed_rate": try_divide("failed_adverse", "failed"),
        }
    )
