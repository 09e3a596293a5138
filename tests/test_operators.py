"""Tests for the generic operators against brute-force references and under data skew."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from greenlane.operators import fan_out
from greenlane.operators.asof import asof_join
from greenlane.operators.copies import COPIES_PER_CHUNK, repeat_rows, count_duplicates
from greenlane.operators.intervals import find_gaps, merge_intervals
from greenlane.operators.joins import anti_join, semi_join, spread_join
from greenlane.operators.ordering import (
    first_per_group,
    with_running_totals,
    with_previous,
)
from greenlane.operators.overlaps import (
    PeriodSpec,
    split_into_segments,
    find_overlapped,
)
from greenlane.operators.presence import (
    BITMAP_BITS_SETTING,
    bitmap_filtered_join,
    split_by_presence,
)
from greenlane.operators.quantiles import exact_quantiles
from greenlane.operators.skew import has_hot_key
from greenlane.plans.claims import claim_rule_flags
from tests.support import (
    to_multiset,
    make_dataframe,
    make_inputs,
    physical_plan,
    session_settings,
    to_tuples,
)

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

PERIODS = PeriodSpec(keys=["k"], identifier="id", rank="r", start="a", end="b")
FIRST_DAY = date(2023, 1, 1)

# Thresholds that make Spark treat a few hundred thousand rows like a terabyte-scale table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}

keys = st.sampled_from([1, 1, 2, None])
days = st.none() | st.dates(FIRST_DAY, FIRST_DAY + timedelta(40))


def make_skewed_rows(spark, num_rows):
    """Return a DataFrame where every third row has key 0 and all other keys are unique."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=16).select("id", key.alias("k"))


def period_contains(start, end, day):
    return None not in (start, end, day) and start <= day <= end


def test_overlaps_match_pairwise_endpoint_checks(spark):
    rng = random.Random(1)
    edge_case_dates = [
        None,
        date(1900, 1, 1),
        date(1969, 12, 31),
        date(2050, 6, 1),
        date.max,
    ]

    def make_period(period_id):
        start = FIRST_DAY + timedelta(rng.randrange(100))
        end = start + timedelta(rng.choice([-40, -1, 0, 1, 5, 31, 32, 70]))
        start, end = (
            rng.choice(edge_case_dates) if rng.random() < 0.15 else day
            for day in (start, end)
        )
        key = rng.choice([None, 0, 0, *[rng.randrange(900)] * 20])
        return (
            period_id,
            key,
            rng.choice([None, 1, 2, 2, 3]),
            start,
            end,
            rng.random() < 0.7,
        )

    rows = [make_period(period_id) for period_id in range(3000)]
    expected = {
        (period_id,)
        for period_id, key, rank, a, b, _ in rows
        for other_id, other_key, other_rank, c, d, is_blocker in rows
        if key == other_key and is_blocker and other_id != period_id
        if None not in (key, rank, other_rank) and other_rank <= rank
        if period_contains(a, b, c)
        or period_contains(a, b, d)
        or period_contains(c, d, a)
        or period_contains(c, d, b)
    }
    df = make_dataframe(
        spark, rows, "id long, k long, r int, a date, b date, blocks boolean"
    )
    assert to_multiset(find_overlapped(df, df.filter("blocks"), PERIODS)) == Counter(
        expected
    )


def test_overlap_detection_avoids_pairwise_comparison_on_hot_key(spark):
    # No blocker has a low enough rank, so a pairwise search would make all 10 ** 10 comparisons.
    day = date_add(lit(FIRST_DAY), (col("id") % 3).cast("int"))
    df = spark.range(200_000).select("id", lit(0), col("id") % 2, day, day)
    df = df.toDF("id", "k", "r", "a", "b")
    assert find_overlapped(df.filter("r = 0"), df.filter("r = 1"), PERIODS).isEmpty()


def test_open_ended_period_has_bounded_segment_count(spark):
    df = make_dataframe(
        spark, [(1, 1, 1, FIRST_DAY, date.max)], "id int, k int, r int, a date, b date"
    )
    assert split_into_segments(df, PERIODS).count() < 400


@fast_hypothesis_settings
@given(st.lists(st.tuples(keys, days, st.integers(-1, 4)), min_size=10, max_size=40))
def test_merged_intervals_and_gaps_partition_date_range(spark, intervals):
    rows = [
        (key, day, day and day + timedelta(length)) for key, day, length in intervals
    ]
    expected_runs = {True: Counter(), False: Counter()}
    calendar = [FIRST_DAY + timedelta(n) for n in range(-1, 47)]
    for key in (1, 2):
        covered_days = {
            d
            for d in calendar
            for k, a, b in rows
            if k == key and period_contains(a, b, d)
        }
        runs = [list(run) for _, run in groupby(calendar, covered_days.__contains__)]
        for run in runs[1:-1]:
            expected_runs[run[0] in covered_days][key, run[0], run[-1]] += 1
    df = make_dataframe(spark, rows, "k long, a date, b date")
    assert to_multiset(merge_intervals(df, ["k"], "a", "b")) == expected_runs[True]
    assert to_multiset(find_gaps(df, ["k"], "a", "b")) == expected_runs[False]


@fast_hypothesis_settings
@given(
    st.lists(st.tuples(keys, keys), max_size=12),
    st.lists(st.tuples(keys, keys), max_size=6),
)
def test_semi_join_and_anti_join_are_complementary(spark, left_rows, right_rows):
    left_df, right_df = (
        make_dataframe(spark, rows, "j long, k long")
        for rows in (left_rows, right_rows)
    )
    matched = Counter(row for row in left_rows if None not in row and row in right_rows)
    assert to_multiset(semi_join(left_df, right_df, ["j", "k"])) == matched
    assert (
        to_multiset(anti_join(left_df, right_df, ["j", "k"]))
        == Counter(left_rows) - matched
    )


@pytest.mark.parametrize("split", [False, True])
def test_running_totals_and_previous_values_carry_across_slices(
    spark, many_slices, split
):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([0, 0, 0, None, rng.randrange(30)]),
            ts,
            ts if ts % 170 == 5 else None,
        )
        for ts in range(600)
    ]
    expected_totals = Counter()
    expected_previous = Counter()
    for key, ts, value in rows:
        prior_values = [v for k, t, v in rows if k == key and t < ts and v is not None]
        expected_totals[key, ts, value, sum(prior_values) + (value or 0)] += 1
        expected_previous[
            key, ts, value, prior_values[-1] if prior_values else None
        ] += 1
    df = make_dataframe(spark, rows, "k long, at int, v int")
    assert (
        to_multiset(with_running_totals(df, ["k"], ["at"], {"sum": col("v")}, split))
        == expected_totals
    )
    assert (
        to_multiset(with_previous(df, ["k"], ["at"], {"before": col("v")}, split))
        == expected_previous
    )


@pytest.mark.parametrize(
    ("forward", "strict", "split"),
    [
        (False, False, True),
        (False, True, False),
        (True, False, False),
        (True, True, True),
    ],
)
def test_asof_join_matches_nearest_event(spark, many_slices, forward, strict, split):
    rng = random.Random(3)

    def make_row():
        return rng.choice([0, 0, None, rng.randrange(9)]), rng.choice(
            [None, *range(40)]
        )

    rows = [make_row() for _ in range(400)]
    events = list({make_row() for _ in range(30)})

    def find_nearest_time(key, ts):
        if None in (key, ts):
            return None
        times = [
            t
            for k, t in events
            if k == key and t is not None and not (strict and t == ts)
        ]
        if forward:
            return min((t for t in times if t >= ts), default=None)
        return max((t for t in times if t <= ts), default=None)

    dfs = make_dataframe(spark, rows, "k long, at int"), make_dataframe(
        spark, events, "k long, t int"
    )
    joined_df = asof_join(
        *dfs, ["k"], "at", "t", forward=forward, strict=strict, split=split
    )
    assert to_multiset(joined_df) == Counter(
        (key, ts, find_nearest_time(key, ts)) for key, ts in rows
    )


def test_exact_quantiles_use_nearest_rank_method(spark, many_slices):
    rng = random.Random(4)
    rows = [
        (rng.choice([0, rng.randrange(40)]), v, rng.randrange(3)) for v in range(500)
    ]
    rows.append((99, 1, 0))
    expected = []
    for key in {row[0] for row in rows}:
        values = sorted(v for k, v, weight in rows if k == key for _ in range(weight))
        rank = math.ceil(Fraction(9, 10) * len(values))
        expected.append((key, values[rank - 1] if values else None))
    df = make_dataframe(spark, rows, "k long, v int, w long")
    quantiles_df = exact_quantiles(df, "k", "v", col("w"), {"p90": Fraction(9, 10)})
    assert to_multiset(quantiles_df) == Counter(expected)


def test_repeat_rows_distributes_large_group_across_partitions(spark):
    num_copies = 9 * COPIES_PER_CHUNK + 1
    repeated_df = repeat_rows(
        make_dataframe(spark, [("a", num_copies), (None, 2)], "v string, copies long")
    )
    assert to_multiset(count_duplicates(repeated_df, "v")) == Counter(
        [("a", num_copies), (None, 2)]
    )
    partition_sizes = [
        count
        for _, count in to_tuples(count_duplicates(repeated_df, spark_partition_id()))
    ]
    assert max(partition_sizes) <= 2 * COPIES_PER_CHUNK + 2


def test_has_hot_key_distinguishes_skewed_from_uniform_keys(spark):
    df = make_skewed_rows(spark, 300_000)
    assert has_hot_key(["k"], df)
    assert not has_hot_key(["id"], df)
    assert not has_hot_key(["k"], df.limit(0))


def test_aqe_skew_join_applies_between_aggregations_on_join_key(spark):
    df = make_skewed_rows(spark, 300_000).withColumn("noise", xxhash64("id"))
    joined_df = spread_join(df, count_duplicates(df, "k", name="n"), ["k"], "left")
    joined_df = spread_join(
        joined_df, count_duplicates(df, "k", name="m"), ["k"], "left"
    )
    totals_df = joined_df.groupBy("k").agg(
        F.max("noise"), F.sum(col("n") + col("m")).alias("sum")
    )
    hot_key_df = totals_df.filter("sum > 2")
    with session_settings(spark, LARGE_TABLE_CONF):
        assert [row["sum"] for row in hot_key_df.collect()] == [2 * 100_000**2]
    assert physical_plan(hot_key_df).count("Join(skew=true)") == 2


@pytest.mark.parametrize("cell_side", [1, 7, 1000])
def test_fan_out_join_emits_each_pair_once(spark, monkeypatch, cell_side):
    monkeypatch.setattr(fan_out, "CELL_SIDE", cell_side)
    rng = random.Random(9)

    def make_rows(unmatched_key):
        key_choices = [0, 0, unmatched_key, None]
        return [
            (rng.choice([*key_choices, n % 20]), rng.choice([1, 2, None]))
            for n in range(150)
        ]

    left_rows = make_rows(-1)
    right_rows = make_rows(-2)
    expected = Counter(
        (key, value, match)
        for key, value in left_rows
        for match in [w for k, w in right_rows if k == key and k is not None] or [None]
    )
    dfs = make_dataframe(spark, left_rows, "k long, v int"), make_dataframe(
        spark, right_rows, "k long, w int"
    )
    assert to_multiset(fan_out.fan_out_join(*dfs, ["k"])) == expected


@pytest.mark.parametrize(("ours", "theirs"), [(4000, 4000), (2, 200_000)])
def test_fan_out_join_distributes_hot_key_across_partitions(spark, ours, theirs):
    left_df, right_df = (
        make_skewed_rows(spark, 3 * count).select("k") for count in (ours, theirs)
    )
    joined_df = fan_out.fan_out_join(left_df, right_df, ["k"])
    counts = to_tuples(count_duplicates(joined_df, spark_partition_id(), col("k") == 0))
    hot_rows_per_partition = [count for _, is_hot, count in counts if is_hot]
    assert sum(hot_rows_per_partition) == ours * theirs
    assert max(hot_rows_per_partition) < sum(hot_rows_per_partition) / 3


def test_claim_duplicated_in_both_feeds_is_distributed_across_partitions(spark):
    duplicates = [{"folio_no": 1, "member_id": 2}] * 3000
    pairs_df = claim_rule_flags(
        spark, make_inputs(spark, intake=duplicates, predictions=duplicates)
    )
    partition_sizes = [
        count
        for _, count in to_tuples(count_duplicates(pairs_df, spark_partition_id()))
    ]
    assert sum(partition_sizes) == 3000**2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_first_per_group_applies_partial_limit_before_shuffle(spark):
    first_df = first_per_group(make_skewed_rows(spark, 30), ["k"], [desc("id")])
    assert (27, 0) in to_tuples(first_df)
    assert "row_number(), 1, Partial" in physical_plan(first_df)


@pytest.mark.parametrize(
    "bits", ["64", "1000000"], ids=["crowded bitmap", "sparse bitmap"]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bitmap_filtered_join_matches_standard_join(spark, how, bits):
    df = make_dataframe(
        spark, [(n % 70 if n % 9 else None, n) for n in range(200)], "k long, _word int"
    )
    other_df = make_dataframe(
        spark, [(None, 0), *((n // 2 * 3, n) for n in range(60))], "k long, w int"
    )
    with session_settings(spark, {BITMAP_BITS_SETTING: bits}):
        assert to_multiset(
            bitmap_filtered_join(df, other_df, ["k"], how)
        ) == to_multiset(df.join(other_df, "k", how))


def test_bitmap_filters_out_most_unmatched_rows(spark):
    candidates_df, unmatched_df = split_by_presence(
        spark.range(100_000), spark.range(1_000), ["id"]
    )
    assert 1_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 1_020
