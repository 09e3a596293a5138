"""Rule-based quality filtering: count heuristics first, then per-language perplexity bounds.

Unusually high perplexity indicates gibberish, and unusually low perplexity indicates boilerplate.
It is normalised per letter: every character adds to the loss, but only letters and the end symbol
count in the denominator. Otherwise, padding with predictable symbols could make a text look fluent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    min_by,
    sha2,
    substring,
    unhex,
    when,
)

from greenlane.functions.logic import is_true
from greenlane.llm.arrays import (
    GOLDEN_RATIO_64,
    covered,
    factorize_hashes,
    struct_array,
    window_hashes,
)
from greenlane.llm.kneser_ney import (
    LOOKUP_FIELDS,
    NGRAM_SLICE_BYTES,
    KneserNeyModel,
    ModelSettings,
    train_kneser_ney,
)
from greenlane.llm.near_duplicates import mark_near_duplicates
from greenlane.llm.texts import (
    NOT_WHITE_SPACE,
    Spans,
    Texts,
    byte_class,
    text_column,
    sanitize_text,
)
from greenlane.operators.joins import spread_join
from greenlane.sources.scratch import materialise

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW_WORDS = 8

# Log perplexities are rounded to this many decimal places before computing quartiles.
_DECIMALS = 3

_WORD_CHARACTER_START = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_LETTER_START = byte_class(rb"[A-Za-z\xC0-\xFF]")
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_NOT_LINE_BREAK = byte_class(rb"[^\n]")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the per-language perplexity bounds.

    On the log scale, the bounds lie ``spreads_below`` interquartile ranges (IQRs) below Q1 and
    ``spreads_above`` IQRs above Q3. The IQR is floored at ``min_spread``, since it is zero for a
    language with only one text and its duplicates.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    spreads_below: float = 3.0
    spreads_above: float = 3.0
    min_spread: float = 0.05


def train_language_models(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> KneserNeyModel:
    """Train one model per ``lang`` on every full ``text``. Null counts as a separate language."""
    texts = documents.select(_language(), sanitize_text("text").alias("text"))
    return train_kneser_ney(texts, settings)


def evaluate_quality(
    documents: DataFrame, model: KneserNeyModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the rules to every row of ``doc_id``, ``text`` and ``lang``, including duplicates.

    The output has ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept``, ``perplexity`` and the
    inclusive bounds ``min_perplexity`` and ``max_perplexity``. Other input columns are ignored.
    Each language's bounds come from all its documents that pass the base rules, and are null if
    there are none. Each cluster of exact and near duplicates counts once. A null text is treated
    as empty and fails. Texts are scored without truncation.
    """
    broadcast_ngrams = documents.sparkSession.sparkContext.broadcast(
        model.frequent_ngrams()
    )

    def compute_metrics(strings: pa.Array, languages: pa.Array) -> pa.Array:
        return struct_array(
            **text_counts(strings), **broadcast_ngrams.value.look_up(strings, languages)
        )

    schema = ", ".join(
        [*(f"{name} long" for name in COUNTS), "n_letters long", LOOKUP_FIELDS]
    )
    metrics = text_column(
        compute_metrics, schema, "text", _language(), slice_bytes=NGRAM_SLICE_BYTES
    )
    digest = _digest().alias("digest")
    with_metrics = documents.select(
        "doc_id", _language(), digest, metrics.alias("measures")
    )
    scored = model.resolve(
        with_metrics.select("doc_id", "language", "digest", "measures.*")
    )

    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    entropy = -col("log_probability") / (col("n_letters") + 1)
    scored = scored.withColumns({"base_failed": base_failed, "entropy": entropy})
    entropies = _deduplicated_entropies(scored.filter(~col("base_failed")), documents)
    bounds = materialise(_entropy_bounds(entropies, rules))
    in_bounds = is_true(col("entropy").between(col("floor"), col("ceiling")))
    return spread_join(scored, bounds, ["language"], "left").select(
        "doc_id",
        *COUNTS,
        "base_failed",
        (~col("base_failed") & in_bounds).alias("kept"),
        exp("entropy").alias("perplexity"),
        exp("floor").alias("min_perplexity"),
        exp("ceiling").alias("max_perplexity"),
    )


def text_counts(strings: pa.Array) -> dict[str, np.ndarray]:
    """Return the ``COUNTS`` of each text, splitting words on ASCII whitespace.

    These count words, code points in words, markup symbols, non-blank lines that duplicate an
    earlier line, and words inside a repeated window. The result also includes ``n_letters``,
    which treats every non-ASCII character as a letter.
    """
    texts = Texts.of(strings)
    words = texts.runs(NOT_WHITE_SPACE)
    return {
        "n_words": words.counts,
        "word_chars": texts.count_bytes(_WORD_CHARACTER_START),
        "n_symbols": texts.count_bytes(_SYMBOL),
        "n_dup_lines": _count_duplicate_lines(texts.runs(_NOT_LINE_BREAK), words),
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": texts.count_bytes(_LETTER_START),
    }


def _count_duplicate_lines(lines: Spans, words: Spans) -> np.ndarray:
    start_indices, stop_indices = np.searchsorted(
        words.starts, [lines.starts, lines.ends]
    )
    non_blank = np.flatnonzero(stop_indices > start_indices)
    _, distinct = factorize_hashes(_salt_hashes_by_text(lines.hashes, lines)[non_blank])
    return lines.count_by_text(non_blank) - lines.count_by_text(non_blank[distinct])


def _count_repeated_words(words: Spans) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    windows = window_hashes(
        _salt_hashes_by_text(words.hashes, words), REPEAT_WINDOW_WORDS
    )[starts]
    group_ids, _ = factorize_hashes(windows)
    repeats = starts[np.bincount(group_ids)[group_ids] > 1]
    return words.count_by_text(
        covered(len(words), repeats, repeats + REPEAT_WINDOW_WORDS)
    )


def _salt_hashes_by_text(hashes: np.ndarray, spans: Spans) -> np.ndarray:
    """Salt hashes with the text index so that equal spans in different texts do not match."""
    return hashes ^ (spans.owners.astype(np.uint64) * GOLDEN_RATIO_64)


def _language() -> Column:
    return coalesce(col("lang").cast("string"), lit("")).alias("language")


def _digest() -> Column:
    return unhex(substring(sha2(sanitize_text("text"), 256), 1, 32))


def _deduplicated_entropies(scored: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one ``entropy`` per cluster of exact and near duplicates in each ``language``.

    The model memorises a heavily duplicated text. If every copy counted, that text would determine
    a quartile, either widening the bounds to admit junk or shifting them away from all other texts.
    """
    # Ids may be null or duplicated, so clusters are keyed by text digest instead.
    marked = mark_near_duplicates(documents.select(_digest().alias("doc_id"), "text"))
    clusters = marked.select(col("doc_id").alias("digest"), "class_id").distinct()
    distinct_texts = scored.groupBy("language", "digest").agg(
        F.min("entropy").alias("entropy")
    )
    by_cluster = distinct_texts.join(clusters, "digest").groupBy("language", "class_id")
    return by_cluster.agg(min_by("entropy", "digest").alias("entropy"))


def _entropy_bounds(entropies: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's entropy ``floor`` and ``ceiling`` from a bounded-size histogram."""
    histogram = entropies.groupBy(
        "language", F.round("entropy", _DECIMALS).alias("bin")
    ).count()
    window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(
        window
    )
    q1, q3 = (F.min(when(col("share") >= q, col("bin"))) for q in (0.25, 0.75))
    iqr = greatest(q3 - q1, lit(rules.min_spread))
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy("language")
        .agg(
            (q1 - rules.spreads_below * iqr).alias("floor"),
            (q3 + rules.spreads_above * iqr).alias("ceiling"),
        )
    )
