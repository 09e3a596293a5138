"""Data skew tests on a synthetic history in which one hot member has nearly all the leaves."""

import random
from collections import defaultdict
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    spark_partition_id,
    when,
    xxhash64,
)

from greenlane.models.rule_discovery import screening_rule_discovery
from greenlane.operators.joins import spread_join
from greenlane.operators.overlaps import PeriodSpec, prune_blocking_segments
from greenlane.operators.skew import SaltingStrategy
from greenlane.plans import as_known, history, verdicts
from greenlane.policy import STANDARD_POLICY
from greenlane.sources.inputs import load_inputs
from tests.claims import RUN_DATE, make_claim, january, leave_of, merge_tables
from tests.support import (
    to_multiset,
    make_dataframe,
    session_settings,
    to_tuples,
    write_tables,
)

HOT_MEMBER_LEAVE_IDS = range(1_000_000, 1_120_000)
PAST_TIMESTAMP = datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build skewed inputs with two eligible claims.

    The first claim's member has many earlier leaves. The last of these is later extended to
    overlap the claim.
    """
    tables = merge_tables(make_claim(1), make_claim(2))
    dates = dict.fromkeys(
        ("issue_date", "start_date", "approved_from", "approved_to"), january(23)
    )
    tables["leaves"] += [
        tables["leaves"][0] | dates | {"leave_id": leave_id}
        for leave_id in HOT_MEMBER_LEAVE_IDS
    ]
    changes = [leave | {"known_at": PAST_TIMESTAMP} for leave in tables["leaves"]]
    changes.append(
        changes[-1] | {"known_at": datetime(2024, 1, 31), "approved_to": january(28)}
    )
    tables["leave_changes"] = [
        change | {"change_id": n} for n, change in enumerate(changes)
    ]
    tables["predictions"] = [
        row | {"scored_at": PAST_TIMESTAMP} for row in tables["predictions"]
    ]
    tables["contract_arrivals"] = [
        row | {"known_at": PAST_TIMESTAMP} for row in tables["contracts"]
    ]
    return load_inputs(
        spark, write_tables(tmp_path_factory.mktemp("crowded"), **tables)
    )


@pytest.fixture
def copied_blockers(monkeypatch):
    """Record the number of blocking segments replicated across runs in each overlap check."""
    counts, original = [], as_known.overlapped_pieces

    def spy(pieces, blockers, periods):
        counts.append(blockers.count())
        return original(pieces, blockers, periods)

    monkeypatch.setattr(as_known, "overlapped_pieces", spy)
    return counts


@pytest.fixture
def cover_loads(spark, monkeypatch):
    """Record the maximum covered leaves per partition in each non-broadcast contract lookup."""
    max_partition_sizes = []
    original = history.mark_within_any_interval

    def spy(*args, **kwargs):
        flagged_df = original(*args, **kwargs)
        partition_sizes = flagged_df.groupBy(spark_partition_id()).agg(
            count_if(kwargs["name"])
        )
        max_partition_sizes.append(max(size for _, size in partition_sizes.collect()))
        return flagged_df

    monkeypatch.setattr(history, "mark_within_any_interval", spy)
    monkeypatch.setattr(
        "greenlane.operators.skew.ROWS_PER_TASK", len(HOT_MEMBER_LEAVE_IDS) // 16
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield max_partition_sizes


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [0, 0, 0, 1, 2, 3, 2**40, None]
    left = make_dataframe(
        spark, [(n, keys[n % 8]) for n in range(80)] * 2, "id long, k long"
    )
    right = make_dataframe(
        spark, [(0, 1), (0, 1), (1, 2), (2**40, 3), (None, 4)], "k long, v long"
    )
    salting = SaltingStrategy("k", "id", {0: 5, 3: 2, 2**40: 3}, tasks=4)
    salted_df = spread_join(left, right, ["k"], how, salting=salting)
    assert to_multiset(salted_df) == to_multiset(spread_join(left, right, ["k"], how))


def test_pruning_preserves_two_earliest_segments_per_day(spark):
    rng = random.Random(3)

    def make_segment(segment_id):
        since = rng.randrange(12)
        until = rng.choice([None, since + rng.randint(1, 4)])
        group_key = rng.randrange(6), 0, 0, rng.randrange(3), True
        return *group_key, rng.randrange(9), segment_id, since, until

    def get_two_earliest_per_day(rows):
        active_segments = defaultdict(list)
        for *group_key, rank, segment_id, since, until in rows:
            for day in range(since, 20 if until is None else until):
                active_segments[*group_key, day].append((rank, segment_id))
        return {key: sorted(ranked)[:2] for key, ranked in active_segments.items()}

    rows = [make_segment(segment_id) for segment_id in range(3000)]
    group_key_ddl = "k int, block int, first_day int, last_day int, solid boolean"
    segments_df = make_dataframe(
        spark, rows, f"{group_key_ddl}, r int, id int, since int, until int"
    )
    retained_rows = to_tuples(
        prune_blocking_segments(
            segments_df, PeriodSpec(["k"], "id", "r", "a", "b"), "since", "until"
        )
    )
    assert get_two_earliest_per_day(retained_rows) == get_two_earliest_per_day(rows)
    assert len(retained_rows) < len(rows) / 5


def test_point_in_time_reports_do_not_replicate_hot_member_leaves(
    spark, crowded, copied_blockers
):
    report = as_known.report_as_known_then(spark, crowded).select(
        "run_date", "first_leave_id"
    )
    assert sorted(to_tuples(report)) == [
        (january(29), leave_of(1)),
        (january(29), leave_of(2)),
    ]
    assert max(copied_blockers) < 20


def test_retractions_detect_single_change_for_hot_member(
    spark, crowded, copied_blockers
):
    retractions = to_tuples(as_known.report_retractions(spark, crowded))
    assert retractions == [(leave_of(1), january(29), january(31), "no_overlap")]
    assert max(copied_blockers) < 20


def test_verdicts_distribute_hot_member_across_partitions(spark, crowded, cover_loads):
    verdicts_df = verdicts.claim_verdicts(spark, crowded, RUN_DATE).select(
        "first_leave_id", "eligible"
    )
    assert sorted(to_tuples(verdicts_df)) == [(leave_of(1), True), (leave_of(2), True)]
    assert 0 < max(cover_loads) < len(HOT_MEMBER_LEAVE_IDS) * 0.7


def test_contract_cover_distributes_hot_member_across_partitions(
    spark, crowded, cover_loads
):
    coverage_counts = history.contract_cover(spark, crowded).groupBy("cover").count()
    assert to_tuples(coverage_counts) == [("covered", len(HOT_MEMBER_LEAVE_IDS) + 2)]
    assert 0 < max(cover_loads) < len(HOT_MEMBER_LEAVE_IDS) * 0.7


def test_detects_missing_data_in_skewed_input(spark, crowded, cover_loads):
    remark = when(col("leave_id") != leave_of(1), col("remark"))
    inputs = crowded.replace(leaves=crowded.leaves.withColumn("remark", remark))
    (rejected,) = verdicts.missing_data_rejections(spark, inputs, RUN_DATE).collect()
    assert (rejected.first_leave_id, rejected.unknown_rules) == (
        leave_of(1),
        "employer_accepted",
    )
    assert 0 < max(cover_loads) < len(HOT_MEMBER_LEAVE_IDS) * 0.7


def test_rule_discovery_distributes_hot_member_across_partitions(
    spark, crowded, cover_loads
):
    # No leave has an adverse decision, so there are no rules to discover.
    assert screening_rule_discovery(spark, crowded, RUN_DATE).isEmpty()
    assert 0 < max(cover_loads) < len(HOT_MEMBER_LEAVE_IDS) * 0.7


def test_retractions_prune_out_of_range_leaves_before_join(spark, crowded, monkeypatch):
    join_input_sizes = []

    def spy(left, right, keys, *args, **kwargs):
        if "block" in keys:
            join_input_sizes.extend([left.count(), right.count()])
        return spread_join(left, right, keys, *args, **kwargs)

    leave_index = col("leave_id") - HOT_MEMBER_LEAVE_IDS[0]
    offset_days = (
        when(leave_index.between(1, 200), leave_index * 33).otherwise(0).cast("int")
    )
    shifted_dates = {
        column: date_sub(column, offset_days)
        for column in ("approved_from", "approved_to")
    }
    inputs = crowded.replace(
        leave_changes=crowded.leave_changes.withColumns(shifted_dates)
    )
    monkeypatch.setattr(as_known, "spread_join", spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        retractions = to_tuples(as_known.report_retractions(spark, inputs))
    assert retractions == [(leave_of(1), january(29), january(31), "no_overlap")]
    assert 0 < max(join_input_sizes) < 20


@pytest.fixture
def compared_pieces(monkeypatch):
    """Record the number of segments sorted for each overlap check in the history rules."""
    counts, original = [], history.overlapped_pieces

    def spy(pieces, blockers, periods):
        counts.append(pieces.count())
        return original(pieces, blockers, periods)

    monkeypatch.setattr(history, "overlapped_pieces", spy)
    return counts


def test_missing_data_check_skips_unclaimed_leaves(spark, crowded, compared_pieces):
    assert verdicts.missing_data_rejections(spark, crowded, RUN_DATE).isEmpty()
    assert 0 < max(compared_pieces) < 20


def test_claim_filter_pushdown_preserves_verdicts(spark, messy, monkeypatch):
    inputs = load_inputs(spark, messy)
    claim_filter = xxhash64("folio_no") % 3 == 0
    evaluate_claims = partial(verdicts.judge_claims, inputs, RUN_DATE, STANDARD_POLICY)
    expected = to_multiset(evaluate_claims().filter(claim_filter))
    salts = {
        member: 3
        for (member,) in to_tuples(inputs.leaves.select("member_id"))[:5]
        if member
    }
    salting = SaltingStrategy("member_id", "leave_id", salts, tasks=4)
    monkeypatch.setattr(history, "member_salting", lambda leaves: salting)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            salts
            and expected
            and to_multiset(evaluate_claims(among=claim_filter)) == expected
        )


def test_rule_discovery_skips_unclaimed_leaves(spark, crowded, compared_pieces):
    assert screening_rule_discovery(spark, crowded, RUN_DATE).isEmpty()
    assert 0 < max(compared_pieces) < 20
