"""Tests that validate sketches and samples against exact results."""

import math
from collections import Counter
from datetime import date, datetime

import pytest

from greenlane.analytics.sketches import (
    MemberSummaries,
    approx_days_quantiles,
    approx_heavy_accounts,
    approx_members_by_period,
)
from greenlane.quality.auto_reviews import audit_sample
from greenlane.sources.inputs import load_inputs
from tests.support import to_multiset, make_inputs, run_duckdb, to_tuples


@pytest.fixture(params=["large_tables", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_member_estimates_are_within_five_percent(spark, folder):
    statement = """
        SELECT period_name, count(*), count(DISTINCT member_id)
        FROM (
            SELECT member_id, unnest([strftime(issue_date, '%Y-%m'), year(issue_date)::TEXT, 'all'])
            FROM leaves
            WHERE member_id IS NOT NULL AND issue_date IS NOT NULL
        ) AS periods (member_id, period_name)
        GROUP BY period_name
    """
    exact = sorted(to_tuples(run_duckdb(statement, folder)))
    estimated = sorted(to_tuples(approx_members_by_period(spark, folder)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_updating_monthly_summary_preserves_other_months(spark, tmp_path):
    def make_leaves(month, *members):
        rows = [
            {"member_id": member, "issue_date": date(2023, month, 9)}
            for member in members
        ]
        return make_inputs(spark, leaves=rows).leaves

    summaries = MemberSummaries(spark, tmp_path)
    for leaves in (
        make_leaves(1, 1, 2),
        make_leaves(2, 9),
        make_leaves(2, 2, 3, 3, None),
    ):
        summaries.update(leaves)
    expected = [("2023", 5, 3), ("2023-01", 2, 2), ("2023-02", 3, 2), ("all", 5, 3)]
    assert sorted(to_tuples(summaries.by_period())) == expected


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    statement = """
        SELECT dx_code, list(days_requested ORDER BY days_requested)
        FROM intake
        WHERE dx_code IS NOT NULL AND days_requested >= 1
        GROUP BY dx_code
    """
    days_by_code = dict(to_tuples(run_duckdb(statement, folder)))
    estimated = to_tuples(approx_days_quantiles(spark, folder))
    assert sorted(row[:2] for row in estimated) == sorted(
        (c, len(d)) for c, d in days_by_code.items()
    )
    for code, count, *quantiles in estimated:
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((q - 0.01) * count)
            max_rank = math.ceil((q + 0.01) * count)
            assert value in days_by_code[code][max(min_rank - 1, 0) : max_rank]


def test_finds_all_heavy_hitters_with_exact_counts(spark, folder):
    statement = """
        SELECT kind, account, count(*) AS held, sum(held) OVER (PARTITION BY kind)::BIGINT AS total
        FROM (
            SELECT unnest(['member', 'employer']), unnest([member_id, employer_id]) FROM leaves
        ) AS accounts (kind, account)
        WHERE account IS NOT NULL
        GROUP BY kind, account
        QUALIFY held * 100 >= total
    """
    assert to_multiset(approx_heavy_accounts(spark, folder)) == to_multiset(
        run_duckdb(statement, folder)
    )


def test_heavy_hitter_detection_ignores_nulls(spark):
    members = [7] * 30 + [None] * 50_000 + list(range(100, 3070))
    inputs = make_inputs(spark, leaves=[{"member_id": member} for member in members])
    assert to_tuples(approx_heavy_accounts(spark, inputs)) == [("member", 7, 30, 3000)]


def test_sample_has_expected_size_and_membership_per_stratum(spark, folder):
    statement = """
        SELECT date_trunc('month', received_at)::DATE, operator_name,
            list(DISTINCT [folio_no, member_id])
        FROM intake
        WHERE reviewer ILIKE '%autvis%' AND folio_no + member_id IS NOT NULL
            AND received_at IS NOT NULL
        GROUP BY ALL
    """
    sampled_rows = to_tuples(audit_sample(spark, folder))
    strata = to_tuples(run_duckdb(statement, folder))
    assert {row[:2] for row in sampled_rows} == {row[:2] for row in strata}
    for month, operator, claims in strata:
        stratum_rows = sorted(
            row[2:] for row in sampled_rows if row[:2] == (month, operator)
        )
        assert [entry[0] for entry in stratum_rows] == list(
            range(1, min(len(claims), 20) + 1)
        )
        assert len(
            {entry[1:3] for entry in stratum_rows} & set(map(tuple, claims))
        ) == len(stratum_rows)
        assert {entry[3] for entry in stratum_rows} == {len(claims)}


def test_sample_depends_on_seed_not_row_order(spark, sample_tables):
    inputs = load_inputs(spark, sample_tables)
    shuffled = inputs.replace(intake=inputs.intake.union(inputs.intake).repartition(5))
    assert to_multiset(audit_sample(spark, shuffled)) == to_multiset(
        audit_sample(spark, inputs)
    )
    assert to_multiset(audit_sample(spark, inputs, seed=1)) != to_multiset(
        audit_sample(spark, inputs)
    )


def test_duplicate_claims_do_not_bias_sample(spark):
    base_row = {
        "member_id": 1,
        "reviewer": "autvis",
        "received_at": datetime(2024, 1, 1),
    }
    rows = [
        base_row | {"operator_name": str(stratum), "folio_no": folio}
        for stratum in range(1200)
        for folio in [1] * 10 + [2, 3, 4]
    ]
    sample_df = audit_sample(spark, make_inputs(spark, intake=rows), size=1).select(
        "folio_no"
    )
    assert Counter(to_tuples(sample_df)) == pytest.approx(
        {(f,): 300 for f in (1, 2, 3, 4)}, abs=60
    )
