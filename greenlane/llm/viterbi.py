"""Batched Viterbi decoding with a constant penalty for label changes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from greenlane.llm.arrays import expand_ranges, lengths_to_offsets


class LabelRuns(NamedTuple):
    """Ordered label runs; ``firsts`` and ``lasts`` are inclusive row indices into the scores."""

    firsts: np.ndarray
    lasts: np.ndarray
    labels: np.ndarray


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> LabelRuns:
    """Return the label runs that maximise the total score minus ``penalty`` per label change.

    ``scores`` has one column per label. Sequence i is ``scores[offsets[i]:offsets[i + 1]]``.
    """
    score_gaps = _compute_score_gaps(scores, offsets, penalty)
    # A label's run starts just after the last row where its score gap exceeded the penalty.
    rows = np.arange(len(scores), dtype=np.int32)
    backpointers = np.maximum.accumulate(
        np.where(score_gaps < -penalty, rows, -1), axis=1
    )

    run_batches = [np.empty((3, 0), np.int64)]
    starts, last_rows = offsets[:-1], offsets[1:] - 1
    while (active := last_rows >= starts).any():
        starts = starts[active]
        last_rows = last_rows[active]
        labels = score_gaps[:, last_rows].argmax(axis=0)
        first_rows = np.maximum(backpointers[labels, last_rows] + 1, starts)
        run_batches.append(np.stack([first_rows, last_rows, labels]))
        last_rows = first_rows - 1
    runs = np.concatenate(run_batches, axis=1)
    return LabelRuns(*runs[:, np.argsort(runs[0])])


def _compute_score_gaps(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best path score ending at each (label, row), minus the best score at that row.

    Rows are reordered by time step, longest sequences first, so that each iteration advances all
    active sequences at once.
    """
    lengths = np.diff(offsets)
    time_steps = expand_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    packed_indices = step_offsets[time_steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )

    lattice = np.empty(scores.shape[::-1], scores.dtype)
    lattice[:, packed_indices] = scores.T
    previous = np.zeros((len(lattice), len(lengths)), scores.dtype)
    for start, end in zip(
        step_offsets[:-1].tolist(), step_offsets[1:].tolist(), strict=True
    ):
        current = lattice[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return lattice.take(packed_indices, axis=1)
