"""Leave-level rules based on the employer remark and the member's leave history and contracts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from greenlane import codes
from greenlane.functions.leaves import is_adverse, is_standing, remark_starts_with
from greenlane.operators.intervals import (
    mark_adjacent_successors,
    mark_within_any_interval,
)
from greenlane.operators.joins import spread_join
from greenlane.operators.overlaps import (
    PeriodSpec,
    split_into_segments,
    find_overlapped,
    overlapped_pieces,
)
from greenlane.operators.presence import selective_semi_join, prefilter_for_join
from greenlane.operators.skew import SaltingStrategy
from greenlane.plans.rules import employer_accepted
from greenlane.policy import Policy
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.scratch import materialise

HISTORY_RULES = NO_ADVERSE_PREDECESSOR, NO_OVERLAP = (
    "no_adverse_predecessor",
    "no_overlap",
)

MEMBER_PERIODS = PeriodSpec(
    keys=("member_id",),
    identifier="leave_id",
    rank="issue_date",
    start="approved_from",
    end="approved_to",
)
EMPLOYMENT_PERIODS = replace(MEMBER_PERIODS, keys=("member_id", "employer_id"))

# Both history rules reduce to an overlap check against other leaves of equal or lower rank.
RULE_PERIODS = PeriodSpec(
    keys=("member_id", "rule", "scope"),
    identifier="leave_id",
    rank="rank",
    start="period_from",
    end="period_to",
)


def member_salting(leaves: DataFrame) -> SaltingStrategy:
    """Build a salting strategy for skewed ``member_id`` keys. Triggers Spark jobs."""
    return SaltingStrategy.of(leaves, "member_id", "leave_id")


def mark_adverse_successors(targets: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``follows_adverse``: an earlier rejected or reduced leave ended the day before."""
    return mark_adjacent_successors(
        targets,
        history.filter(is_adverse()),
        ["member_id"],
        identifier="leave_id",
        start="start_date",
        end="approved_to",
        name="follows_adverse",
    )


def mark_covered(
    targets: DataFrame,
    contracts: DataFrame,
    name: str,
    salting: SaltingStrategy | None = None,
) -> DataFrame:
    """Add a boolean column ``name``, true if a contract was in force on the leave's issue date."""
    return mark_within_any_interval(
        targets,
        contracts,
        ["member_id"],
        day="issue_date",
        start="valid_from",
        end="valid_to",
        name=name,
        salting=salting,
    )


def fill_open_end_dates(contracts: DataFrame) -> DataFrame:
    """Fill null contract end dates with ``date.max``."""
    return contracts.withColumn("valid_to", coalesce("valid_to", lit(date.max)))


def apply_contract_end_policy(contracts: DataFrame, policy: Policy) -> DataFrame:
    """Fill null end dates if the policy honours open-ended contracts."""
    return (
        fill_open_end_dates(contracts)
        if policy.corrections.honour_open_contracts
        else contracts
    )


def join_accepted_leaves(
    claims: DataFrame, leaves: DataFrame, policy: Policy
) -> DataFrame:
    """Join materialised claims to their leaves, keeping only those the employer accepted.

    The leave may belong to another member, so the claim's ``member_id`` becomes ``claimant_id``.
    """
    accepted = leaves.filter(employer_accepted(policy)).drop("remark")
    renamed = claims.withColumnsRenamed(
        {"member_id": "claimant_id", "first_leave_id": "leave_id"}
    )
    return spread_join(
        renamed, prefilter_for_join(accepted, renamed, ["leave_id"]), ["leave_id"]
    )


def rename_to_claim_columns(leaves: DataFrame) -> DataFrame:
    """Restore the intake column names on the output of ``join_accepted_leaves``."""
    renames = {"claimant_id": "member_id", "leave_id": "first_leave_id"}
    return leaves.withColumnRenamed("member_id", "leave_member_id").withColumnsRenamed(
        renames
    )


def rename_to_leave_columns(claims: DataFrame) -> DataFrame:
    """Reverse the renames applied by ``rename_to_claim_columns``."""
    renames = {"member_id": "claimant_id", "first_leave_id": "leave_id"}
    return claims.withColumnsRenamed(renames).withColumnRenamed(
        "leave_member_id", "member_id"
    )


def get_relevant_history(
    targets: DataFrame, leaves: DataFrame, salting: SaltingStrategy | None = None
) -> DataFrame:
    """Filter to leaves that could directly precede or overlap a target leave of the same member.

    ``targets`` should be materialised. Its global date bounds are collected first so that the scan
    can skip files outside that range.
    """
    start = col("approved_from")
    end = col("approved_to")
    dates = (start, end, date_sub("start_date", 1))
    bounds = F.min(least(*dates)).alias("since"), F.max(greatest(*dates)).alias("until")

    def overlaps_range(since: Column, until: Column) -> Column:
        return ((start >= since) | (end >= since)) & ((start <= until) | (end <= until))

    global_bounds = targets.agg(*map(unix_date, bounds)).collect()[0]
    pruned = leaves.filter(
        overlaps_range(*(date_from_unix_date(lit(day)) for day in global_bounds))
    )
    candidates = prefilter_for_join(pruned, targets.select("member_id"), ["member_id"])
    member_bounds = targets.groupBy("member_id").agg(*bounds)
    in_range = overlaps_range(col("since"), col("until"))
    return spread_join(
        candidates, member_bounds, ["member_id"], "left_semi", in_range, salting
    )


def build_rule_segments(targets: DataFrame, policy: Policy, *keep: str) -> DataFrame:
    """Return the period segments of the target leaves to check for each history ``rule``."""
    first_day = _adjacency_period(col("start_date"))
    return _pieces(targets, [first_day, _overlap_period(policy)], keep)


def blocking_pieces(history: DataFrame, policy: Policy, *keep: str) -> DataFrame:
    """Return the period segments in which these leaves cause another leave to fail a ``rule``."""
    day_after = when(is_adverse(), _adjacency_period(date_add("approved_to", 1)))
    return _pieces(
        history, [day_after, when(is_standing(), _overlap_period(policy))], keep
    )


def find_history_violations(
    targets: DataFrame, history: DataFrame, policy: Policy
) -> DataFrame:
    """Return ``leave_id`` and ``rule`` for each history rule violation. May contain duplicates."""
    segments = build_rule_segments(targets, policy)
    blockers = blocking_pieces(history, policy)
    return overlapped_pieces(segments, blockers, RULE_PERIODS).select(
        "leave_id", "rule"
    )


def evaluate_leave_rules(
    inputs: Inputs, policy: Policy, leave_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per leave with its ``decision_code`` and the four leave-level rule flags.

    ``leave_ids``, a materialised table of ``leave_id`` values, restricts the output to those
    leaves. Any leave can still cause a violation, but out-of-range ones are pruned before sorting.
    """
    leaves = inputs.leaves
    base_columns = ("decision_code", "employer_accepted", "contract_in_force")
    salting, history = member_salting(leaves), leaves
    targets = leaves.withColumn("employer_accepted", employer_accepted(policy)).drop(
        "remark"
    )
    if leave_ids is not None:
        targets = materialise(selective_semi_join(targets, leave_ids, ["leave_id"]))
        history = get_relevant_history(targets, leaves, salting)
    contracts = apply_contract_end_policy(inputs.contracts, policy)
    flagged = mark_covered(targets, contracts, "contract_in_force", salting)
    rule_results = flagged.select("leave_id", *base_columns).unionByName(
        find_history_violations(targets, history, policy), allowMissingColumns=True
    )
    return rule_results.groupBy("leave_id").agg(
        *(F.max(column).alias(column) for column in base_columns),
        *((count_if(col("rule") == rule) == 0).alias(rule) for rule in HISTORY_RULES),
    )


def _pieces(leaves: DataFrame, periods: list[Column], keep: Sequence[str]) -> DataFrame:
    exploded = leaves.select("leave_id", "member_id", *keep, inline(array(*periods)))
    return split_into_segments(exploded, RULE_PERIODS)


def _period_struct(
    rule: str, scope: Column, rank: Column, start: Column, end: Column
) -> Column:
    fields = "rule: string, scope: long, rank: long, period_from: date, period_to: date"
    return struct(lit(rule), scope, rank, start, end).cast(f"struct<{fields}>")


def _adjacency_period(day: Column) -> Column:
    return _period_struct(NO_ADVERSE_PREDECESSOR, lit(0), col("leave_id"), day, day)


def _overlap_period(policy: Policy) -> Column:
    scope = col("employer_id") if policy.same_employer_overlaps_only else lit(0)
    bounds = col("approved_from"), col("approved_to")
    return _period_struct(NO_OVERLAP, scope, unix_date("issue_date"), *bounds)


def adverse_successors(spark: SparkSession, source: Source) -> DataFrame:
    """Find leaves that start the day after an earlier rejected or reduced leave ends.

    Any leave of the same member with a lower ``leave_id`` counts as earlier, not only the
    immediately preceding one.
    """
    leaves = load_inputs(spark, source).leaves
    flagged = mark_adverse_successors(leaves, leaves)
    return flagged.filter("follows_adverse").select(
        "leave_id", "member_id", "start_date"
    )


def overlapping_leaves(spark: SparkSession, source: Source) -> DataFrame:
    """Find leaves that overlap a standing leave of the same member issued the same day or earlier.

    A leave's own decision and status are ignored. Two overlapping standing leaves with the same
    issue date block each other.
    """
    leaves = load_inputs(spark, source).leaves
    return find_overlapped(
        leaves, leaves.filter(is_standing()), MEMBER_PERIODS, keep=["member_id"]
    )


def same_employer_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each overlap is at the same employer or across a member's different jobs."""
    leaves = load_inputs(spark, source).leaves
    standing = leaves.filter(is_standing())
    overlaps = find_overlapped(
        leaves, standing, MEMBER_PERIODS, keep=["member_id", "employer_id"]
    )
    employer_overlaps = find_overlapped(leaves, standing, EMPLOYMENT_PERIODS)
    flags = employer_overlaps.withColumn("same_employer", lit(True))
    return overlaps.join(flags, "leave_id", "left").fillna({"same_employer": False})


def contract_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each leave by whether its member had a contract in force on the issue date.

    ``open_ended`` marks leaves covered only by a contract with no end date. The report rejects
    these along with the ``uncovered`` ones.
    """
    inputs = load_inputs(spark, source)
    open_contracts = fill_open_end_dates(inputs.contracts.filter(isnull("valid_to")))
    salting = member_salting(inputs.leaves)
    flagged = mark_covered(inputs.leaves, inputs.contracts, "covered", salting)
    flagged = mark_covered(flagged, open_contracts, "open_ended", salting)
    cover_status = (
        when(col("covered"), "covered")
        .when(col("open_ended"), "open_ended")
        .otherwise("uncovered")
    )
    return flagged.select("leave_id", "member_id", cover_status.alias("cover"))


def employer_refusals(spark: SparkSession, source: Source) -> DataFrame:
    """Count leaves per employer by remark: not processed, rejected, missing or accepted."""
    counts = (
        load_inputs(spark, source)
        .leaves.groupBy("employer_id")
        .agg(
            count("*").alias("leave_count"),
            count_if(remark_starts_with(codes.NOT_PROCESSED_REMARK)).alias(
                "not_processed"
            ),
            count_if(remark_starts_with(codes.REJECTED_REMARK)).alias("rejected"),
            count_if(isnull("remark")).alias("no_remark"),
        )
    )
    not_accepted = col("not_processed") + col("rejected") + col("no_remark")
    return counts.withColumn("accepted", col("leave_count") - not_accepted)
