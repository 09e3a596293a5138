"""Point-in-time reconstruction of past reports, and retractions caused by late-arriving data.

Tables are not snapshotted per run. Instead, every row gets ``known_from``, the first run date on
which it was visible. Leave states also get ``known_until``, the first run date on which they were
superseded (as in SCD Type 2). Rows join on their usual keys and apply only within that interval.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    when,
)

from greenlane.functions.dates import month_number
from greenlane.functions.logic import is_true, all_not_null, concat_true_names
from greenlane.operators.copies import repeat_rows, count_duplicates
from greenlane.operators.joins import anti_join, semi_join, spread_join
from greenlane.operators.ordering import first_per_group
from greenlane.operators.overlaps import prune_blocking_segments, overlapped_pieces
from greenlane.operators.presence import selective_semi_join, prefilter_for_join
from greenlane.plans import history, rules
from greenlane.plans.members import blocking_actions, credit
from greenlane.plans.report import (
    join_passing_predictions,
    report_rows,
    shortlist_claims,
)
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.schemas import LEAVE_STATE, LOG_SCHEMAS
from greenlane.sources.scratch import materialise

RETRACTING_RULES = ("no_blocking_action", *history.HISTORY_RULES)

_VALIDITY_COLUMNS = ("known_from", "known_until")
_BLOCK_KEYS = (*history.RULE_PERIODS.keys, "block")
_PERIODS_BY_RUN = replace(
    history.RULE_PERIODS, keys=(*history.RULE_PERIODS.keys, "run_date")
)


class HistoricalRuns:
    """Point-in-time view of the runs for all business days, or for a single date.

    The constructor materialises the intermediate tables shared by reports and retractions.

    Attributes:
        candidates: Shortlisted claims that were green, covered and not blocked as of their run.
        own_states: The full state history of the candidates' leaves.
        blockers: History segments that share a date block with one of those states.
    """

    def __init__(
        self,
        inputs: Inputs,
        run_at: time,
        policy: Policy,
        only_date: date | None = None,
    ) -> None:
        inputs.require("predictions", "intake", "leaves", "actions", *LOG_SCHEMAS)
        self.inputs = inputs
        self.run_at = run_at
        self.policy = policy
        run_date = col("run_date")
        claims = inputs.intake.withColumn(
            "run_date", explode(rules.eligible_run_dates(policy))
        )
        claims = claims.filter(col("received_at") <= rules.run_time(run_date, run_at))
        if only_date:
            is_recent = rules.recently_received(lit(only_date), policy)
            claims = claims.filter(is_recent & (run_date == only_date))
        self.shortlist = shortlist_claims(claims, inputs, policy).drop(*LEAVE_STATE)
        self.salting = history.member_salting(inputs.leaves)
        self.candidates = materialise(self._candidates())
        states = materialise(self._leave_states())
        self.own_states = materialise(
            selective_semi_join(states, self.candidates, ["leave_id"])
        )
        self.blockers = materialise(self._blockers(states))

    def eligible(self) -> DataFrame:
        """Return the claims reported on each ``run_date``, with duplicate counts in ``copies``."""
        candidate_states = self.own_states.select(
            "leave_id", *LEAVE_STATE, *_VALIDITY_COLUMNS
        )
        candidate_leaves = spread_join(
            self.candidates, candidate_states, ["leave_id"], also=_is_current()
        )
        candidate_leaves = materialise(candidate_leaves.drop(*_VALIDITY_COLUMNS))
        segments = history.build_rule_segments(
            candidate_leaves, self.policy, "run_date"
        )
        violations = _find_violations(segments, self.blockers)
        claims = history.rename_to_claim_columns(
            anti_join(candidate_leaves, violations, ["leave_id", "run_date"])
        )

        tenure_months = month_number("run_date") - col("origin_month")
        has_enough_tenure = _is_current() & rules.enough_tenure(
            tenure_months, self.policy
        )
        coverage_starts = self._cover_origins(
            history.rename_to_claim_columns(candidate_leaves).select("member_id")
        )
        claims = spread_join(
            claims, coverage_starts, ["member_id"], also=has_enough_tenure
        )
        return claims.withColumn("copies", col("copies") * col("combinations"))

    def later_faults(self, reported: DataFrame) -> DataFrame:
        """Return ``leave_id``, ``rule`` and ``run_date`` for violations that arose after reporting.

        Includes at least the first run of each violation. ``reported`` must have one row per
        ``leave_id``, with ``blocked_from`` and ``reported_on``. The latter is kept in the result.
        """
        action_violations = reported.filter(all_not_null("blocked_from")).select(
            "leave_id", lit("no_blocking_action"), "blocked_from", "reported_on"
        )

        states = spread_join(self.own_states, reported, ["leave_id"])
        segments = materialise(
            history.build_rule_segments(
                states, self.policy, "reported_on", *_VALIDITY_COLUMNS
            )
        )
        # A violation can only start on a run where the leave or a blocking leave has a new state.
        blocker_updates = self.blockers.select(
            *_BLOCK_KEYS, col("known_from").alias("run_date")
        ).distinct()
        checks = spread_join(segments, blocker_updates, _BLOCK_KEYS).unionByName(
            segments.withColumn("run_date", col("known_from"))
        )
        rechecks = checks.filter(_is_current() & (col("run_date") > col("reported_on")))
        violations = _find_violations(
            materialise(rechecks.drop(*_VALIDITY_COLUMNS)), self.blockers, "reported_on"
        )
        return violations.union(action_violations)

    def _known_from(self, timestamp: Column | str) -> Column:
        return rules.first_run_at_or_after(timestamp, self.run_at).alias("known_from")

    def _candidates(self) -> DataFrame:
        """Apply the prediction, action and coverage rules so that fewer claims need history checks.

        Claims whose member is blocked only after the run are kept, with ``blocked_from`` set.
        """
        claims = history.rename_to_claim_columns(self.shortlist)
        known_from = self._known_from("scored_at")
        green_claims = join_passing_predictions(
            claims, self.inputs.predictions, self.policy, known_from
        )
        claims = green_claims.filter(_is_known()).select(
            *claims.columns, "scored_member_id"
        )
        blocked_members = self._blocks().withColumnRenamed("known_from", "blocked_from")
        claims = spread_join(claims, blocked_members, ["member_id"], "left")
        claims = claims.filter(~is_true(col("blocked_from") <= col("run_date")))
        return self._keep_covered(history.rename_to_leave_columns(claims))

    def _leave_states(self) -> DataFrame:
        """Return the leaves of shortlisted members, with one row per state visible to any run."""
        members = self.shortlist.select("member_id").distinct()
        leaves = spread_join(
            self.inputs.leaves, members, ["member_id"], salting=self.salting
        )
        changes = self.inputs.leave_changes.filter(all_not_null("leave_id", "known_at"))
        changes = changes.select("*", self._known_from("known_at"))
        latest_first = [desc("known_at"), desc("change_id")]
        latest_changes = first_per_group(
            changes, ["leave_id", "known_from"], latest_first
        )
        # Each window partition has at most one row per business day.
        next_known_from = lead("known_from").over(
            Window.partitionBy("leave_id").orderBy("known_from")
        )
        states = latest_changes.select(
            "leave_id", *LEAVE_STATE, "known_from", next_known_from.alias("known_until")
        )
        return leaves.drop(*LEAVE_STATE, "remark").join(states, "leave_id")

    def _blockers(self, states: DataFrame) -> DataFrame:
        """Return only the segments that may block a row of ``own_states``, to reduce sorting.

        For members with a hot key, also prune segments that cannot affect any run.
        """
        candidate_segments = history.build_rule_segments(self.own_states, self.policy)
        segments = history.blocking_pieces(states, self.policy, *_VALIDITY_COLUMNS)
        segments = prefilter_for_join(segments, candidate_segments, _BLOCK_KEYS)
        if self.salting.salts:
            segments = materialise(segments)
            is_hot = self.salting.is_hot()
            pruned = prune_blocking_segments(
                segments.filter(is_hot), history.RULE_PERIODS, *_VALIDITY_COLUMNS
            )
            segments = segments.filter(~is_hot).union(pruned)
        return semi_join(segments, candidate_segments, _BLOCK_KEYS)

    def _blocks(self) -> DataFrame:
        """Return each blocked member with the first run date on which the block was visible."""
        actions = blocking_actions(self.inputs.actions, self.policy).filter(
            all_not_null("recorded_at")
        )
        return actions.groupBy("member_id").agg(self._known_from(F.min("recorded_at")))

    def _keep_covered(self, candidate_leaves: DataFrame) -> DataFrame:
        contracts = history.apply_contract_end_policy(
            self.inputs.contract_arrivals, self.policy
        )
        periods = contracts.groupBy("member_id", "valid_from", "valid_to")
        coverage = periods.agg(self._known_from(F.min("known_at")))
        is_covered = col("issue_date").between(col("valid_from"), col("valid_to"))
        return spread_join(
            candidate_leaves,
            coverage,
            ["member_id"],
            "left_semi",
            is_covered & _is_known(),
        )

    def _cover_origins(self, claimants: DataFrame) -> DataFrame:
        """Count (beneficiary, contract) pairs by member, ``origin_month`` and validity interval.

        A contract counts once until its member's first beneficiary record arrives. Members missing
        from the materialised ``claimants`` table may be filtered out.
        """
        contracts = self.inputs.contract_arrivals.filter(
            all_not_null("valid_from", "known_at")
        )
        beneficiaries = self.inputs.beneficiary_arrivals.filter(
            all_not_null("known_at")
        )
        contracts = prefilter_for_join(contracts, claimants, ["member_id"])
        beneficiaries = prefilter_for_join(beneficiaries, claimants, ["member_id"])
        known_from = self._known_from("known_at")
        start_month = month_number("valid_from")
        contract_counts = count_duplicates(
            contracts,
            "member_id",
            start_month.alias("origin_month"),
            known_from,
            name="n",
        )
        beneficiaries = beneficiaries.select(
            "member_id", credit().alias("credit"), known_from.alias("joined")
        )
        # The member subtotal row (null ``joined``) covers the time before any beneficiary is known.
        credits = beneficiaries.groupingSets(
            [beneficiaries.columns, ["member_id"]], *beneficiaries.columns
        ).agg(count("*").alias("people"), F.min("joined").alias("first_joined"))

        has_no_beneficiary = isnull("joined")
        pair_count = col("n") * when(has_no_beneficiary, 1).otherwise(col("people"))
        return (
            spread_join(contract_counts, credits, ["member_id"], "left")
            .groupBy(
                "member_id",
                (col("origin_month") - credit("credit")).alias("origin_month"),
                greatest("known_from", "joined").alias("known_from"),
                when(has_no_beneficiary, col("first_joined")).alias("known_until"),
            )
            .agg(F.sum(pair_count).alias("combinations"))
        )


def report_as_known_then(
    spark: SparkSession,
    source: Source,
    run_at: time = rules.RUN_AT,
    only_date: date | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Rebuild the report for every business day, or just ``only_date``, as of its run time.

    A row is visible at or after its arrival timestamp, and never if that timestamp is null. Each
    leave takes its state from the latest visible change.
    """
    inputs = load_inputs(spark, source)
    eligible = HistoricalRuns(inputs, run_at, policy, only_date).eligible()
    return repeat_rows(report_rows(eligible, inputs.causes, "run_date"))


def report_retractions(
    spark: SparkSession,
    source: Source,
    run_at: time = rules.RUN_AT,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return the first run at which late-arriving history disqualified a reported leave, and why.

    Only the rules that such data can violate (``RETRACTING_RULES``) are re-evaluated. A leave
    remains in the result even if it passes again later.
    """
    runs = HistoricalRuns(load_inputs(spark, source), run_at, policy)
    rename_map = {"first_leave_id": "leave_id", "run_date": "reported_on"}
    reports = (
        runs.eligible()
        .select(*rename_map, "blocked_from")
        .withColumnsRenamed(rename_map)
    )
    # Among the claims on a leave's first report, only the one blocked earliest matters.
    earliest_first = ["reported_on", asc_nulls_last("blocked_from")]
    reported = materialise(first_per_group(reports, ["leave_id"], earliest_first))

    def get_first_failure_date(rule: str) -> Column:
        return F.min(when(col("rule") == rule, col("run_date")))

    failure_flags = {
        rule: get_first_failure_date(rule) == F.min("run_date")
        for rule in RETRACTING_RULES
    }
    retractions = (
        runs.later_faults(reported)
        .groupBy("leave_id", "reported_on")
        .agg(
            F.min("run_date").alias("retracted_on"),
            concat_true_names(failure_flags).alias("failed_rules"),
        )
    )
    return retractions.withColumnRenamed("leave_id", "first_leave_id")


def _find_violations(segments: DataFrame, blockers: DataFrame, *keep: str) -> DataFrame:
    """Check segments against blockers as of ``run_date``, replicating only the blockers needed."""
    lookup_keys = segments.select(*_BLOCK_KEYS, "run_date").distinct()
    current_blockers = spread_join(
        blockers, lookup_keys, _BLOCK_KEYS, also=_is_current()
    )
    violations = overlapped_pieces(segments, current_blockers, _PERIODS_BY_RUN)
    return violations.select("leave_id", "rule", "run_date", *keep)


def _is_known() -> Column:
    return col("known_from") <= col("run_date")


def _is_current() -> Column:
    return _is_known() & ~is_true(col("known_until") <= col("run_date"))
