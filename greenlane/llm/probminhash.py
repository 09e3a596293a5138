"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020). Shingles are weighted by occurrence count. If no shingle repeats, probability
Jaccard similarity reduces to standard Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from greenlane.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_segment_ids,
    window_hashes,
)
from greenlane.llm.texts import NOT_WHITE_SPACE, Texts

# Shared shingles are compared in chunks of this size to bound the size of the dense matrices.
_SLAB = 4_096
_TEXTS_PER_BATCH = 512


@dataclass(frozen=True)
class Shingles:
    """Sorted distinct shingles per text. Text i occupies ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, width: int) -> Shingles:
        """Build shingles of ``width`` lowercased words. Shorter or empty texts get one shingle."""
        words = Texts.of(pc.utf8_lower(strings)).runs(NOT_WHITE_SPACE)
        padding = np.maximum(width - words.counts, 0)
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
        windows = window_hashes(padded, width)

        ends = np.cumsum(words.counts + padding)
        ranges = zip([0, *ends[:-1].tolist()], (ends - width + 1).tolist(), strict=True)
        sorted_hashes = np.concatenate(
            [np.sort(windows[start:end]) for start, end in ranges]
        )
        text_bounds = np.insert(ends - (width - 1) * np.arange(1, len(ends) + 1), 0, 0)
        is_boundary = np.ones(len(sorted_hashes) + 1, bool)
        is_boundary[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return cls(
            sorted_hashes[offsets[:-1]],
            np.diff(offsets),
            np.searchsorted(offsets, text_bounds),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts(self, start: int, stop: int) -> Shingles:
        """Return the shingles of the texts from ``start`` (inclusive) to ``stop`` (exclusive)."""
        bounds = self.bounds[start : stop + 1]
        selection = slice(bounds[0], bounds[-1])
        return Shingles(
            self.hashes[selection], self.weights[selection], bounds - bounds[0]
        )

    def owners(self) -> np.ndarray:
        """Return the text index of each shingle."""
        return lengths_to_segment_ids(np.diff(self.bounds))

    def shares(self) -> np.ndarray:
        """Return the shingle weights, normalised to sum to 1 within each text."""
        text_ids = self.owners()
        return self.weights / np.bincount(text_ids, self.weights)[text_ids]


def compute_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Return ``num_slots`` hashes per text. Per-slot collision probability equals similarity."""
    batch_starts = range(0, len(shingles), _TEXTS_PER_BATCH)
    return np.concatenate(
        [
            _compute_batch_signatures(
                shingles.texts(i, i + _TEXTS_PER_BATCH), num_slots
            )
            for i in batch_starts
        ]
    )


def sample_arrivals(
    hashes: np.ndarray, arrival_numbers: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return exponential inter-arrival times and slots, indexed by arrival number and shingle."""
    bits = mix64(
        hashes + (arrival_numbers.astype(np.uint64) * GOLDEN_RATIO_64)[:, None]
    )
    wait_times = -np.log(((bits >> 24).view(np.int64) + 0.5) / (1 << 40))
    return wait_times, (bits.view(np.int64) & 0xFFFFFF) * num_slots >> 24


def _compute_batch_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Fill each signature slot with the shingle that has the earliest arrival time.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals go to random slots. Sampling stops early once it cannot improve any slot of its text.
    """
    min_times = np.full(len(shingles) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_ids = shingles.owners()
    last_times, num_sampled = np.zeros(len(hashes)), 0
    while len(hashes):
        arrival_numbers = np.arange(num_sampled, num_sampled + num_sampled // 2 + 1) + 1
        wait_times, slots = sample_arrivals(hashes, arrival_numbers, num_slots)
        times = last_times + np.cumsum(wait_times, axis=0) / rates
        flat_indices = text_ids * num_slots + slots
        np.minimum.at(min_times, flat_indices.ravel(), times.ravel())
        is_min = min_times[flat_indices] == times
        signatures[flat_indices[is_min]] = np.broadcast_to(hashes, flat_indices.shape)[
            is_min
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_ids = text_ids[active]
        last_times = times[-1][active]
        num_sampled = arrival_numbers[-1]
    return signatures.reshape(-1, num_slots)


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash them, salted by position."""
    salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    by_band = mix64(signatures + salts).reshape(len(signatures), num_bands, -1)
    return by_band.sum(axis=2).view(np.int64)


def probability_jaccard(shingles: Shingles, left_id: int, right_id: int) -> float:
    """Return the exact probability Jaccard similarity of two texts.

    This is the sum over common shingles i of 1 / (the sum over all j of max(xj / xi, yj / yi)).
    When sorted by x / y, the maximum is the second term up to i and the first term after it.
    """
    left = shingles.texts(left_id, left_id + 1)
    right = shingles.texts(right_id, right_id + 1)
    indices = np.searchsorted(right.hashes, left.hashes)
    is_common = right.hashes.take(indices, mode="clip") == left.hashes
    x = left.weights[is_common]
    y = right.weights[indices[is_common]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - np.cumsum(x)
    y_prefix_sum = right.weights.sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_bounds(shingles: Shingles) -> np.ndarray:
    """Return a matrix of upper bounds on pairwise similarity, exact for unweighted texts.

    If common shingles make up fractions a and b of the two texts' weights, the bound is
    1 / (1 / a + 1 / b - 1).
    """
    _, columns, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    text_ids = shingles.owners()
    weights = shingles.shares()
    shared = np.flatnonzero(doc_freqs[columns] > 1)
    shared = shared[np.argsort(columns[shared])]
    chunk_ids, columns = np.divmod(
        (np.cumsum(doc_freqs > 1) - 1)[columns[shared]], _SLAB
    )

    overlap = np.full((len(shingles), len(shingles)), 1e-9)
    for entries in np.split(
        np.arange(len(shared)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        dense = np.zeros(
            (len(shingles), columns[entries].max(initial=0) + 1), np.float32
        )
        dense[text_ids[shared[entries]], columns[entries]] = weights[shared[entries]]
        overlap += dense @ np.sign(dense).T
    return 1 / (1 / overlap + 1 / overlap.T - 1)


def merge_similar(
    shingles: Shingles, cluster_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the clusters of any two texts with similarity >= ``threshold``, keeping the lower id.

    Exact similarity is computed only for pairs in different clusters whose upper bound qualifies.
    """
    upper_bounds = similarity_bounds(shingles)
    cluster_ids = cluster_ids.copy()
    # Both tolerances absorb floating-point error, so a pair exactly at the threshold is merged.
    is_candidate = np.tril(upper_bounds >= threshold - 1e-3, -1)
    for text_id in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[text_id])
        candidates = candidates[np.argsort(-upper_bounds[text_id, candidates])]
        while len(
            candidates := candidates[cluster_ids[candidates] != cluster_ids[text_id]]
        ):
            candidate = candidates[0]
            candidates = candidates[1:]
            if probability_jaccard(shingles, text_id, candidate) >= threshold - 1e-9:
                low_id, high_id = sorted(cluster_ids[[text_id, candidate]])
                cluster_ids[cluster_ids == high_id] = low_id
    return cluster_ids
