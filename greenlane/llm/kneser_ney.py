"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), one per language.

Spark counts all n-grams without pruning. Each n-gram is stored as a hash and a single weight: the
log ratio of its probability to its back-off estimate, plus the log of its own back-off factor as a
context (Heafield et al., "Language Model Rest Costs and Space-Efficient Storage", 2012). A text's
log probability is then a sum over its n-grams of all orders, so frequent n-grams can be looked up
in a broadcast table and any remaining ones resolved with a join.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    log2,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from greenlane.functions.logic import total
from greenlane.llm.arrays import (
    HashCache,
    SortedHashes,
    factorize_hashes,
    list_array,
    struct_array,
)
from greenlane.llm.model_files import load_parameters, save_parameters
from greenlane.llm.ngrams import Unit, Windows, gram_keys
from greenlane.llm.texts import map_batches, release_memory, iter_slices, text_column
from greenlane.operators.joins import spread_join
from greenlane.sources.scratch import materialise

LOOKUP_FIELDS = "log_probability double, pending array<struct<key: long, times: long>>"

# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
NGRAMS_PER_ARRAY = 1_024

# Keep slices small: each byte of text starts an n-gram and needs over 100 bytes of array memory.
NGRAM_SLICE_BYTES = 1 << 18

# Tasks pre-aggregate counts before the shuffle and flush once they exceed this many entries.
_COUNTS_PER_TASK = 1_000_000

# Each worker caches one value for each of up to 2 ** 20 highest-order n-grams (16 MB).
_MEMO_BITS = 20


@dataclass(frozen=True)
class ModelSettings:
    """Model configuration. ``max_broadcast_ngrams`` (12 bytes each) does not affect scores."""

    unit: Unit = Unit.CHARACTER
    order: int = 5
    max_broadcast_ngrams: int = 4_000_000


@dataclass(frozen=True)
class FrequentNgrams:
    """The part of a model that is broadcast to every task."""

    settings: ModelSettings
    keys: SortedHashes
    weights: np.ndarray
    is_whole_model: bool

    def look_up(
        self, strings: pa.Array, languages: pa.Array
    ) -> dict[str, pa.Array | np.ndarray]:
        """Return ``LOOKUP_FIELDS`` per text. ``pending`` lists n-grams left to resolve by join."""
        unit = self.settings.unit
        order = self.settings.order
        text_scores, pending = np.zeros(len(strings)), []
        for windows in Windows.of(strings, languages, unit, order):
            window_scores, cache_misses = self._memo.recall(windows.run_keys())
            window_scores[cache_misses], key_counts = self._weigh_runs(
                windows.only(cache_misses)
            )
            text_scores += np.bincount(windows.owners, window_scores, len(strings))
            pending += key_counts

        # The empty context applies to every symbol and backs off to the uniform distribution.
        n_predicted = windows.symbols.counts - order
        empty_keys = gram_keys(pa.repeat("", len(strings)), languages).to_numpy()
        empty_weights, is_pending = self._weigh(empty_keys)
        pending.append(
            np.stack([np.arange(len(strings)), empty_keys, n_predicted])[:, is_pending]
        )

        unsorted = np.concatenate(pending, axis=1)
        text_indices, keys, counts = unsorted[:, np.argsort(unsorted[0])]
        offsets = np.searchsorted(text_indices, np.arange(len(strings) + 1))
        return {
            "log_probability": text_scores
            + n_predicted * (empty_weights - math.log(unit.value)),
            "pending": list_array(struct_array(key=keys, times=counts), offsets),
        }

    @cached_property
    def _memo(self) -> HashCache:
        return HashCache(_MEMO_BITS)

    def _weigh_runs(self, windows: Windows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Sum each window's weights over all orders, count pending keys and cache complete sums."""
        ngram_scores = np.zeros(len(windows.keys))
        key_counts = []
        is_complete = np.ones(len(windows.keys), bool)
        for keys, indices in windows.suffixes():
            weights, is_pending = self._weigh(keys)
            ngram_scores += weights[indices]
            if is_pending.any():
                is_complete &= ~is_pending[indices]
                key_counts.append(
                    _count_keys_by_text(
                        windows.owners, indices[windows.grams], keys, is_pending
                    )
                )
        self._memo.remember(windows.keys[is_complete], ngram_scores[is_complete])
        return ngram_scores[windows.grams], key_counts

    def _weigh(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's broadcast weight and whether it may be among the rare n-grams."""
        found, indices = self.keys.find(keys)
        weights = np.zeros(len(keys))
        is_pending = np.full(len(keys), not self.is_whole_model)
        weights[found], is_pending[found] = self.weights[indices], False
        return weights, is_pending


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``arrays`` holds sorted ``keys`` and their ``weights`` per hash ``shard``."""

    settings: ModelSettings
    arrays: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KneserNeyModel:
        """Load a model written by ``save``."""
        unit, order, limit = load_parameters(
            spark, path, "unit", "order", "max_broadcast_ngrams"
        )
        settings = ModelSettings(Unit[unit.item()], order.item(), limit.item())
        return cls(settings, spark.read.parquet(f"{path}/arrays"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The arrays are written by the executors."""
        self.arrays.write.parquet(f"{path}/arrays")
        save_parameters(
            spark, path, **vars(self.settings) | {"unit": self.settings.unit.name}
        )

    def frequent_ngrams(self) -> FrequentNgrams:
        """Collect the ``is_frequent`` n-grams (at most ``max_broadcast_ngrams``) to the driver."""
        table = self.arrays.filter("is_frequent").toArrow().sort_by("shard")
        keys, weights = (
            pc.list_flatten(table[name]).to_numpy() for name in ("keys", "weights")
        )
        return FrequentNgrams(
            self.settings, SortedHashes(keys), weights, self._rare().isEmpty()
        )

    def resolve(self, lookup_df: DataFrame) -> DataFrame:
        """Add the ``pending`` n-gram weights to ``log_probability`` and materialise the result."""
        indexed = materialise(
            lookup_df.withColumn("row", monotonically_increasing_id())
        )
        if self._rare().isEmpty():
            return indexed.drop("row", "pending")
        rare_ngrams = self._rare().select(inline(arrays_zip("keys", "weights")))
        pending = indexed.select("row", inline("pending"))
        matched = spread_join(pending, rare_ngrams.toDF("key", "weight"), ["key"])
        sums = matched.groupBy("row").agg(
            F.sum(col("weight") * col("times")).alias("rest")
        )
        log_prob = col("log_probability") + coalesce("rest", lit(0.0))
        joined = indexed.drop("pending").join(sums, "row", "left")
        return materialise(
            joined.withColumn("log_probability", log_prob).drop("row", "rest")
        )

    def _rare(self) -> DataFrame:
        return self.arrays.filter(~col("is_frequent"))


def train_kneser_ney(
    texts: DataFrame, settings: ModelSettings = ModelSettings()
) -> KneserNeyModel:
    """Train one model per language on all rows. Expects non-null ``text`` and ``language``."""
    unit = settings.unit
    ngrams = materialise(_adjusted_counts(_count_ngrams(texts, settings), settings))
    ngrams = ngrams.withColumn("context", unit.without_last(col("gram")))
    contexts = materialise(_context_stats(ngrams))

    ngram_weights = _backoff_log_ratios(ngrams, contexts, settings)
    context_weights = contexts.select("language", "context", log("back_off"), "seen")
    key = text_column(gram_keys, "long", "gram", "language").alias("key")
    keyed = ngram_weights.union(context_weights).select(key, "weight", "seen")
    entries = keyed.groupBy("key").agg(
        F.sum("weight").cast("float").alias("weight"),
        floor(log2(F.max("seen"))).alias("tier"),
    )
    return KneserNeyModel(
        settings, materialise(_pack_sorted_arrays(materialise(entries), settings))
    )


def _count_ngrams(texts: DataFrame, settings: ModelSettings) -> DataFrame:
    """Count the occurrences of each highest-order n-gram per language, as ``seen``."""
    unit, order = settings.unit, settings.order

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        for batch in batches:
            for chunk in (
                batch[rows] for rows in iter_slices(batch["text"], NGRAM_SLICE_BYTES)
            ):
                for windows in Windows.of(
                    chunk["text"], chunk["language"], unit, order
                ):
                    counter.add(windows, chunk["language"])
                    if len(counter) > _COUNTS_PER_TASK:
                        yield from counter.batches()
                        counter = _NgramCounter()
            release_memory()
        yield from counter.batches()
        del counter
        release_memory()

    schema = "language string, gram string, seen long"
    partial_counts = map_batches(
        texts.select("language", "text"), count_partition, schema
    )
    return materialise(
        partial_counts.groupBy("language", "gram").agg(F.sum("seen").alias("seen"))
    )


class _NgramCounter:
    """Per-task n-gram counts, aggregated in place. Strings are only built on a cache miss."""

    def __init__(self) -> None:
        self._places = HashCache(_MEMO_BITS)
        self._spelt: list[pa.RecordBatch] = []
        self._keys: list[np.ndarray] = []
        self._seen = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._seen)

    def add(self, windows: Windows, languages: pa.Array) -> None:
        """Count the windows that predict a symbol."""
        indices, cache_misses = self._places.recall(windows.run_keys())
        if len(cache_misses):
            new = windows.only(cache_misses)
            new_indices = len(self) + np.arange(len(new.keys))
            indices[cache_misses] = new_indices[new.grams]
            self._places.remember(new.keys, new_indices)
            columns = {
                "language": languages.take(new.example_owners()),
                "gram": new.strings(),
            }
            self._spelt.append(pa.record_batch(columns))
            self._keys.append(new.keys)
            self._seen = np.pad(self._seen, (0, len(new.keys)))
        np.add.at(self._seen, indices[windows.predicts()].astype(np.int64), 1)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per n-gram, merging duplicates caused by cache eviction."""
        if not self._spelt:
            return
        group_ids, representatives = factorize_hashes(np.concatenate(self._keys))
        totals = np.zeros_like(self._seen)
        np.add.at(totals, representatives[group_ids], self._seen)
        end_offsets = np.cumsum([len(batch) for batch in self._spelt])
        for batch, counts in zip(
            self._spelt, np.split(totals, end_offsets[:-1]), strict=True
        ):
            yield batch.append_column("seen", pa.array(counts)).filter(counts > 0)


def _adjusted_counts(raw_counts: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add lower-order n-grams, whose ``count`` is the number of distinct preceding symbols."""
    levels = [
        raw_counts.withColumns({"count": col("seen"), "order": lit(settings.order)})
    ]
    suffix = settings.unit.without_first(col("gram")).alias("gram")
    for order in range(settings.order - 1, 0, -1):
        aggregations = F.sum("seen").alias("seen"), F.count("*").alias("count")
        lower_order = levels[-1].groupBy("language", suffix).agg(*aggregations)
        levels.append(lower_order.withColumn("order", lit(order)))
    return reduce(DataFrame.unionByName, levels)


def _context_stats(ngrams: DataFrame) -> DataFrame:
    """Return each context's ``total`` count, ``discounts`` and ``back_off`` factor."""
    count = col("count")
    n = {k: count_if(count == k) for k in (1, 2, 3, 4)}
    y = try_divide(n[1], n[1] + 2 * n[2])
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
        estimate = k - (k + 1) * y * try_divide(n[k + 1], n[k])
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    by_order = ngrams.groupBy("language", "order").agg(
        array(*discounts).alias("discounts")
    )

    contexts = ngrams.groupBy("language", "order", "context").agg(
        total(count).alias("total"),
        total("seen").alias("seen"),
        array(n[1], n[2], count_if(count > 2)).alias("followers"),
    )
    discount_mass = sum(col("discounts")[k] * col("followers")[k] for k in range(3))
    joined = spread_join(contexts, materialise(by_order), ["language", "order"])
    return joined.withColumn("back_off", discount_mass / col("total")).drop(
        "followers", "order"
    )


def _backoff_log_ratios(
    ngrams: DataFrame, contexts: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Compute ``weight``, the log ratio of each n-gram's probability to its back-off estimate."""
    count = col("count")
    discount = element_at("discounts", least(count, lit(3)).cast("int"))
    discounted = ((count - discount) / col("total")).cast("float").alias("own")
    joined = spread_join(ngrams, contexts.drop("seen"), ["language", "context"])
    back_off = col("back_off").cast("float")
    terms = materialise(
        joined.select("language", "order", "gram", "seen", discounted, back_off)
    )

    backoff_prob = col("back_off") * col("lower")
    probability = (col("own") + backoff_prob).alias("lower")
    levels = [
        terms.filter("order = 1").withColumn("lower", lit(1 / settings.unit.value))
    ]
    for order in range(2, settings.order + 1):
        lower_order = levels[-1].select(
            "language", col("gram").alias("suffix"), probability
        )
        level = terms.filter(col("order") == order)
        level = level.withColumn("suffix", settings.unit.without_first(col("gram")))
        level = spread_join(level, lower_order, ["language", "suffix"])
        levels.append(
            materialise(level.drop("suffix")) if order < settings.order else level
        )
    weight = log1p(col("own") / backoff_prob).alias("weight")
    log_ratios = (level.select("language", "gram", weight, "seen") for level in levels)
    return reduce(DataFrame.union, log_ratios)


def _pack_sorted_arrays(entries: DataFrame, settings: ModelSettings) -> DataFrame:
    """Pack entries into sorted arrays by hash range, separating frequent tiers from rare ones."""
    tiers = sorted(entries.groupBy("tier").count().collect(), reverse=True)
    cum_sizes = list(itertools.accumulate(size for _, size in tiers))
    limit = settings.max_broadcast_ngrams
    frequent = [
        tier for (tier, _), size in zip(tiers, cum_sizes, strict=True) if size <= limit
    ]
    shard_bits = (max(cum_sizes, default=0) // NGRAMS_PER_ARRAY + 1).bit_length()

    packed = entries.groupBy(
        col("tier").isin(frequent).alias("is_frequent"),
        shiftright("key", 64 - shard_bits).alias("shard"),
    ).agg(sort_array(collect_list(struct("key", "weight"))).alias("entries"))
    arrays = {"keys": col("entries.key"), "weights": col("entries.weight")}
    return packed.withColumns(arrays).drop("entries")


def _count_keys_by_text(
    text_idx: np.ndarray, key_idx: np.ndarray, keys: np.ndarray, key_mask: np.ndarray
) -> np.ndarray:
    """Count the keys selected by ``key_mask`` per text. Return rows of text index, key and count."""
    matches = np.flatnonzero(key_mask[key_idx])
    pairs, counts = np.unique(
        text_idx[matches] * len(keys) + key_idx[matches], return_counts=True
    )
    return np.stack([pairs // len(keys), keys[pairs % len(keys)], counts])
