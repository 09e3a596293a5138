"""Tests that queries match their reference SQL definitions in column names, types and rows."""

import pytest

from greenlane.catalog import QUERIES
from greenlane.definitions import find_definition_files, load_sql_definition
from greenlane.operators import fan_out, skew
from tests.support import assert_same_table, run_duckdb

QUERIES_WITH_SQL_DEFINITIONS = sorted(QUERIES.keys() & find_definition_files().keys())

# These queries must return a fixed set of rows, even when the input tables are empty.
NEVER_EMPTY_QUERIES = [
    "input_profile",
    "policy_sweep",
    "reference_integrity",
    "rule_funnel",
]

# These queries switch to a different plan when they detect a skewed key.
SKEW_AWARE_QUERIES = [
    "adverse_chains",
    "auto_approval_recalls",
    "claim_rule_flags",
    "claim_tenure",
    "continuation_audit",
    "contract_at_issue",
    "leave_version_history",
    "ranked_revisions",
    "scored_claims",
    "signal_transitions",
    "stream_scoring_deadline",
]


@pytest.mark.parametrize("tables", ["sample_tables", "messy"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_duckdb(load_sql_definition(name), input_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, input_dir).toArrow(), expected)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_skew_plan_matches_sql_definition(spark, messy, many_slices, monkeypatch, name):
    monkeypatch.setattr(skew, "estimate_group_sizes", lambda *_: (10**12, 10**12))
    monkeypatch.setattr(fan_out, "HARMLESS_MATCHES", 1)
    monkeypatch.setattr(fan_out, "CELL_SIDE", 3)
    expected = run_duckdb(load_sql_definition(name), messy)
    assert_same_table(QUERIES[name](spark, messy).toArrow(), expected)


@pytest.mark.parametrize("name", NEVER_EMPTY_QUERIES)
def test_query_returns_fixed_rows_for_empty_input(spark, empty, name):
    expected = run_duckdb(load_sql_definition(name), empty)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, empty).toArrow(), expected)
