"""Test ProbMinHash signatures, similarities and duplicate clusters against reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from greenlane.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from greenlane.llm.probminhash import (
    Shingles,
    sample_arrivals,
    probability_jaccard,
    compute_signatures,
    similarity_bounds,
)
from greenlane.llm.queries import near_duplicate_classes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_table_rows,
    with_extra_columns,
)
from tests.support import to_multiset, to_tuples


def count_shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_similarity(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            other_count * max(c / a, d / b)
            for (c, d), other_count in weight_pairs.items()
        )
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def brute_force_clusters(rows):
    shingles = {doc_id: count_shingles(text) for doc_id, text in rows}
    shingle_sets = {doc_id: set(counts) for doc_id, counts in shingles.items()}
    clusters = {doc_id: doc_id for doc_id in shingles}
    for (left_id, x), (right_id, y) in itertools.combinations(shingles.items(), 2):
        # The fraction of either text's weight on shared shingles is an upper bound on similarity.
        shared_weight = sum(
            x[shingle] for shingle in shingle_sets[left_id] & shingle_sets[right_id]
        )
        if (
            shared_weight
            and 2 * shared_weight >= x.total()
            and reference_similarity(x, y) >= 0.8 - 1e-12
        ):
            min_id, max_id = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in clusters.items()
            }
    return clusters


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def weighted_texts():
    rng = random.Random(0)
    lines = [prose(seed, 12) for seed in range(4)]
    return [
        "",
        "a b",
        *(" ".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(12)),
    ]


def test_early_stopping_preserves_signatures(weighted_texts):
    shingles = Shingles.of(pa.array(weighted_texts), 5)
    for text_index, signature in enumerate(compute_signatures(shingles, 16)):
        text_shingles = shingles.texts(text_index, text_index + 1)
        interarrival_times, slots = sample_arrivals(
            text_shingles.hashes, np.arange(1, 400), 16
        )
        arrival_times = np.cumsum(interarrival_times, axis=0) / text_shingles.weights
        earliest_indices = [
            np.where(slots == slot, arrival_times, np.inf).min(axis=0).argmin()
            for slot in range(16)
        ]
        assert signature.tolist() == text_shingles.hashes[earliest_indices].tolist()


def test_similarity_estimate_and_upper_bound_agree_with_reference(weighted_texts):
    shingles = Shingles.of(pa.array(weighted_texts), 5)
    signatures = compute_signatures(shingles, 4_096)
    bounds = similarity_bounds(shingles)
    for (i, x), (j, y) in itertools.combinations(enumerate(weighted_texts), 2):
        expected = reference_similarity(count_shingles(x), count_shingles(y))
        assert probability_jaccard(shingles, i, j) == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
        assert bounds[i, j] >= expected - 1e-5


def test_clusters_match_brute_force_with_small_cell_size(spark, many_slices):
    rng = random.Random(1)
    base_text = prose(1, 150)
    passage = prose(2, 80)
    texts = [apply_random_edits(base_text, rng.randint(0, 7), rng) for _ in range(120)]
    texts += [apply_random_edits(text, 2, rng) for text in texts[:40]]
    texts += [
        f"{passage} {prose(seed, rng.randint(5, 40))}" for seed in range(100, 220)
    ]
    texts += itertools.accumulate(
        range(20),
        lambda text, _: apply_random_edits(text, 3, rng),
        initial=prose(3, 200),
    )
    rows = list(enumerate(texts))
    marked_df = mark_near_duplicates(
        make_documents(spark, rows), SimilaritySettings(cell_texts=8)
    )
    assert dict(
        to_tuples(marked_df.select("doc_id", "class_id"))
    ) == brute_force_clusters(rows)


def test_deduplication_handles_edge_cases_and_threshold_boundary(spark):
    words = [f"w{number}" for number in range(54)]
    rows = [
        *EDGE_CASE_ROWS,
        (30, EDGE_CASE_TEXTS[-1].upper() + " end"),
        (31, EDGE_CASE_TEXTS[-1][:150_000]),
        (40, " ".join(words)),
        (41, " ".join(words[:44])),
        (42, " ".join(words[11:])),
    ]
    extra_columns = ("class_id", "digest", "_digest", "_place", "node")
    documents = with_extra_columns(make_documents(spark, rows), *extra_columns)
    singleton_ids = [None, 3, 4, 5, 6, 7, 20, 31, 42]
    clusters = {0: [0, 1, 2, None], 8: [8, 30], 20: [20, 20, 21], 40: [40, 41]}

    expected = Counter((doc_id, doc_id, 1) for doc_id in singleton_ids)
    expected.update(
        (n, cluster_id, len(members))
        for cluster_id, members in clusters.items()
        for n in members
    )
    marked_df = mark_near_duplicates(documents)
    assert to_multiset(marked_df.select("doc_id", "class_id", "class_size")) == expected
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert to_multiset(deduped_df.drop("text")) == Counter(
        (n, *extra_columns) for n in [*singleton_ids, *clusters]
    )


def test_near_duplicate_query_matches_brute_force_clusters(spark, sample_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_tables, "documents")
    ]
    clusters_df = near_duplicate_classes(spark, sample_tables).select(
        "doc_id", "class_id"
    )
    assert dict(to_tuples(clusters_df)) == brute_force_clusters(rows)
