"""Document quality classifier using logistic regression over hashed word n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). In each epoch, every shard is trained in its own task, starting from the broadcast
optimiser state, and the resulting updates are averaged.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from greenlane.llm.arrays import GOLDEN_RATIO_64, mix64, window_hashes
from greenlane.llm.corpus import sample_labelled_texts
from greenlane.llm.model_files import load_parameters, save_parameters
from greenlane.llm.texts import (
    NOT_WHITE_SPACE,
    Spans,
    Texts,
    byte_class,
    map_batches,
    iter_slices,
    text_column,
)
from greenlane.sources.scratch import checkpoint, materialise

QUALITY_THRESHOLD = 0.3

# Byte classes: 0 for whitespace, 1 for symbols, 2 for letters and digits.
_BYTE_KINDS = NOT_WHITE_SPACE.astype(np.int8) + byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_SHAPE_CLASSES = (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[\x80-\xFF]", rb"[.,;:]")
_SHAPES = np.select(
    list(map(byte_class, _SHAPE_CLASSES)), range(1, len(_SHAPE_CLASSES) + 1)
)


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters. ``max_examples`` caps the number of labelled documents sampled."""

    max_examples: int = 20_000
    slot_bits: int = 18
    epochs: int = 3
    examples_per_shard: int = 2_000
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class SparseRows(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row and slot."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model with one weight per hash slot."""

    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by ``save``."""
        return cls(*load_parameters(spark, path, "slot_weights"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        save_parameters(spark, path, slot_weights=self.weights)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)
        slot_bits = len(self.weights).bit_length() - 1

        def predict_quality(strings: pa.Array) -> pa.Array:
            rows, slots, values = hashed_ngrams(strings, slot_bits)
            return pa.array(
                _sigmoid(np.bincount(rows, broadcast_weights.value[slots] * values))
            )

        return text_column(predict_quality, "double", text)


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> QualityClassifier:
    """Train a classifier to predict ``labels.quality`` from ``text``, joining on ``doc_id``.

    Null ids and labels are ignored, duplicate ids count once, and no other column is read. With no
    training examples, every text scores 0.5.
    """
    sample = materialise(
        sample_labelled_texts(documents, labels, "quality", settings.max_examples)
    )
    num_shards = max(math.ceil(sample.count() / settings.examples_per_shard), 1)
    partitioned = sample.repartitionById(
        num_shards, pmod(F.hash("text"), lit(num_shards))
    )
    examples = checkpoint(partitioned.sortWithinPartitions(xxhash64("text"), "label"))

    state = np.zeros((2, 1 << settings.slot_bits))
    for _ in range(settings.epochs):
        deltas = _train_epoch(examples, state, settings)
        for sums, name in zip(state, ("z", "n"), strict=True):
            sums[deltas["slot"].to_numpy()] += deltas[name].to_numpy() / num_shards
    return QualityClassifier(settings.weights(*state).astype(np.float32))


def hashed_ngrams(strings: pa.Array, slot_bits: int) -> SparseRows:
    """Build hashed features from each text's word unigrams, word bigrams and word-shape bigrams.

    Consecutive symbols count as one word. Values are square roots of relative frequencies, so that
    texts of all lengths have about the same norm. Slot 0 is the intercept and is always 1.
    """
    words = _tokenize(Texts.of(strings))
    bigram_starts = words.window_starts(2)
    hashes = np.concatenate(
        [
            words.hashes,
            window_hashes(words.hashes, 2)[bigram_starts],
            window_hashes(_shape_hashes(words, bigram_starts), 2)[bigram_starts],
        ]
    )
    text_ids = np.concatenate(
        [words.owners, words.owners[bigram_starts], words.owners[bigram_starts]]
    )
    flat_indices = text_ids << slot_bits | np.maximum(
        hashes >> (64 - slot_bits), 1
    ).view(np.int64)
    intercepts = np.arange(len(strings)) << slot_bits
    flat_indices, counts = np.unique(
        np.concatenate([intercepts, flat_indices]), return_counts=True
    )

    rows = flat_indices >> slot_bits
    slots = flat_indices & ((1 << slot_bits) - 1)
    values = np.where(
        slots > 0, np.sqrt(counts / np.maximum(words.counts, 1)[rows]), 1.0
    )
    return SparseRows(rows, slots, values)


def learn_online(
    state: np.ndarray, features: SparseRows, labels: np.ndarray, settings: FtrlSettings
) -> None:
    """Update the two rows of ``state``, z and n, in place, one example at a time."""
    z, n = state
    bounds = itertools.pairwise(
        np.searchsorted(features.rows, np.arange(len(labels) + 1))
    )
    for label, (start, stop) in zip(labels, bounds, strict=True):
        slots = features.slots[start:stop]
        values = features.values[start:stop]
        prev_n = n[slots]
        weights = settings.weights(z[slots], prev_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[slots] = prev_n + gradient**2
        z[slots] += (
            gradient - weights * (np.sqrt(n[slots]) - np.sqrt(prev_n)) / settings.alpha
        )


def _train_epoch(
    examples: DataFrame, state: np.ndarray, settings: FtrlSettings
) -> pa.Table:
    """Run one epoch on every shard and return the summed state deltas, at most one row per slot."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                features = hashed_ngrams(batch["text"][rows], settings.slot_bits)
                learn_online(
                    local_state, features, batch["label"][rows].to_numpy(), settings
                )
        z, n = local_state - broadcast_state.value
        updated_slots = np.flatnonzero(z)
        yield pa.record_batch(
            {"slot": updated_slots, "z": z[updated_slots], "n": n[updated_slots]}
        )

    deltas = map_batches(examples, train_shard, "slot long, z double, n double")
    totals = (
        deltas.groupBy("slot")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.unpersist()
    return totals


def _tokenize(texts: Texts) -> Spans:
    kinds = _BYTE_KINDS.take(texts.data)
    boundaries = np.flatnonzero(np.diff(kinds, prepend=np.int8(0)))
    is_token = kinds[boundaries[:-1]] > 0
    return texts.spans(boundaries[:-1][is_token], boundaries[1:][is_token])


def _shape_hashes(words: Spans, bigram_starts: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte classes, and whether it repeats the previous word."""
    shapes = (
        16 * _SHAPES[words.data[words.starts]] + 2 * _SHAPES[words.data[words.ends - 1]]
    )
    shapes[bigram_starts + 1] += (
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    )
    return mix64(shapes.astype(np.uint64) + GOLDEN_RATIO_64)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
