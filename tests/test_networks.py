"""Tests for chain distances, connected components and risk propagation against in-memory references."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from greenlane.analytics.networks import blocked_risk_spread
from greenlane.operators.chains import compute_chain_distances
from greenlane.operators.components import connected_components
from greenlane.policy import STANDARD_POLICY
from tests.messy_tables import generate_messy_tables
from tests.support import to_multiset, make_dataframe, make_inputs, to_tuples


def day(offset):
    return None if offset is None else date(2020, 1, 1) + timedelta(offset)


def collect_chain_distances(spark, rows, split):
    dated_rows = [
        (node, key, day(start), day(end), is_origin)
        for node, key, start, end, is_origin in rows
    ]
    df = make_dataframe(spark, dated_rows, "id long, k long, a date, b date, o boolean")
    return to_multiset(
        compute_chain_distances(df, "k", "id", "a", "b", col("o"), split)
    )


@pytest.mark.parametrize("split", [False, True])
def test_chain_distances_match_breadth_first_search(spark, many_slices, split):
    rng = random.Random(5)
    rows = []
    for node in rng.sample(range(-50, 2000), 900):
        start = rng.randrange(25) + node // 100
        bounds = [start, start + rng.choice([-2, -1, 0, 1, 2])]
        bounds = [None if rng.random() < 0.03 else bound for bound in bounds]
        key = rng.choice([0, 0, 0, 1, None, rng.randrange(5)])
        rows.append(
            (node, key, *bounds, rng.choices([True, False, None], [1, 20, 2])[0])
        )

    successors = {
        node: [
            n for n, k, start, _, _ in rows if n > node and (k, start) == (key, end + 1)
        ]
        for node, key, _, end, _ in rows
        if None not in (key, end)
    }
    shortest = {}
    for origin in sorted(node for node, *_, is_origin in rows if is_origin):
        frontier, distance = {origin}, 0
        while frontier := {n for node in frontier for n in successors.get(node, [])}:
            distance += 1
            for node in frontier:
                shortest[node] = min(
                    (distance, origin), shortest.get(node, (distance, origin))
                )
    expected = Counter(
        (node, key, *shortest[node]) for node, key, *_ in rows if node in shortest
    )
    assert max(distance for distance, _ in shortest.values()) > 3
    assert collect_chain_distances(spark, rows, split) == expected


@pytest.mark.parametrize("split", [False, True])
def test_long_chain_is_fully_traversed(spark, many_slices, split):
    rows = [(node, 1, node, node, node == 0) for node in range(25_000)]
    assert collect_chain_distances(spark, rows, split) == Counter(
        (n, 1, n, 0) for n in range(1, 25_000)
    )


def test_connected_components_handles_long_paths_hub_and_isolated_pairs(spark):
    shuffled_path = random.Random(6).sample(range(100), 100)
    ordered_path = range(1000, 6000)
    spokes = range(200, 400)
    edges = [
        *pairwise(shuffled_path),
        *pairwise(ordered_path),
        *((999, spoke) for spoke in spokes),
    ]
    edges += [(-2, -1), (-1, -2), (500, 500)]
    components = map(sorted, [shuffled_path, ordered_path, [*spokes, 999], [-2, -1]])
    expected = Counter(
        (node, root) for root, *other_nodes in components for node in other_nodes
    )
    assert (
        to_multiset(
            connected_components(make_dataframe(spark, edges, "a long, b long"))
        )
        == expected
    )


def test_risk_spread_matches_reference_personalized_pagerank(spark):
    tables = generate_messy_tables(seed=8)
    adjacency = defaultdict(set)
    for row in tables["predictions"]:
        if "doctor_id" in row and "member_id" in row:
            doctor = ("doctor", row["doctor_id"])
            member = ("member", row["member_id"])
            adjacency[doctor].add(member)
            adjacency[member].add(doctor)
    seeds = adjacency.keys() & {
        ("member", row.get("member_id"))
        for row in tables["actions"]
        if row.get("action_code") in STANDARD_POLICY.blocking_actions
    }
    scores = seed_scores = {node: (node in seeds) / len(seeds) for node in adjacency}
    for _ in range(20):
        scores = {
            node: 0.15 * seed_scores[node]
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }

    actual = to_tuples(blocked_risk_spread(spark, make_inputs(spark, **tables)))
    assert sorted(row[:3] for row in actual) == sorted(
        (*n, len(adjacency[n])) for n in adjacency
    )
    assert {row[:2]: row[3] for row in actual} == pytest.approx(scores, rel=1e-9)


def test_risk_is_zero_without_blocked_members(spark):
    inputs = make_inputs(spark, predictions=[{"doctor_id": 1, "member_id": 1}])
    risk_df = blocked_risk_spread(spark, inputs, iterations=2)
    assert sorted(to_tuples(risk_df)) == [("doctor", 1, 1, 0.0), ("member", 1, 1, 0.0)]
