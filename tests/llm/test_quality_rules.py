"""Test text counts and perplexities against reference implementations."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from greenlane.llm import kneser_ney, ngrams
from greenlane.llm.kneser_ney import ModelSettings
from greenlane.llm.ngrams import Unit
from greenlane.llm.quality_rules import (
    COUNTS,
    evaluate_quality,
    text_counts,
    train_language_models,
)
from greenlane.llm.queries import quality_verdicts
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    prose,
    read_table_rows,
    with_extra_columns,
)
from tests.support import to_multiset, make_dataframe, to_tuples

DOCUMENTS_DDL = "doc_id long, text string, lang string"


def extract_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def counted(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + k
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, settings):
        self.settings = settings
        counts = Counter(gram for text in texts for gram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in range(settings.order, 0, -1):
            n = Counter(counts.values())
            for k in (1, 2, 3):
                y = n[1] / max(n[1] + 2 * n[2], 1)
                estimate = k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0
                self.discounts[order, k] = estimate if 0 < estimate < k else k / 2
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)

    def grams(self, text):
        words = extract_words(text)
        order = self.settings.order
        tokens = (
            words
            if self.settings.unit is Unit.WORD
            else "".join(f"{word} " for word in words)
        )
        symbols = ["<s>"] * (order - 1) + [*tokens, "</s>"]
        return [
            tuple(symbols[start : start + order])
            for start in range(len(symbols) - order + 1)
        ]

    def probability(self, gram):
        if not gram:
            return 1 / self.settings.unit.value
        lower_order_prob = self.probability(gram[1:])
        follower_counts = self.followers.get(gram[:-1])
        if not follower_counts:
            return lower_order_prob
        discounts = {
            symbol: self.discounts[len(gram), min(n, 3)]
            for symbol, n in follower_counts.items()
        }
        discounted_count = follower_counts.get(gram[-1], 0) - discounts.get(gram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            follower_counts.values()
        )

    def perplexity(self, text):
        letter_count = len(re.findall(r"[A-Za-z]|[^\x00-\x7F]", text or ""))
        neg_log_likelihood = -sum(
            math.log(self.probability(gram)) for gram in self.grams(text)
        )
        return math.exp(neg_log_likelihood / (letter_count + 1))


def test_text_counts_match_reference():
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "\n", " \n", "é#\t", "a\r\n", "\xa0"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(500)]
    counts = text_counts(pa.array(texts))
    assert list(zip(*(counts[name] for name in COUNTS), strict=True)) == list(
        map(counted, texts)
    )


@pytest.mark.parametrize(
    "settings",
    [
        ModelSettings(order=4),
        ModelSettings(Unit.WORD, order=2, max_broadcast_ngrams=60),
    ],
    ids=["characters, broadcast", "words, mostly joined"],
)
def test_perplexities_match_reference_model(spark, settings):
    languages = ["a", "b", None]
    training_rows = [(n, prose(n % 50, 25), languages[n % 3]) for n in range(180)]
    training_rows += [
        (200 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS[:6])
    ]
    test_rows = [
        *training_rows[-20:],
        (300, prose(300, 30) + " ñ", "b"),
        (301, "unseen language", "c"),
    ]
    model = train_language_models(
        make_dataframe(spark, training_rows, DOCUMENTS_DDL), settings
    )
    quality_df = evaluate_quality(
        make_dataframe(spark, test_rows, DOCUMENTS_DDL), model
    )

    reference_models = {
        language: ReferenceKneserNey(
            [row[1] for row in training_rows if row[2] == language], settings
        )
        for language in [*languages, "c"]
    }
    expected = {
        doc_id: reference_models[language].perplexity(text)
        for doc_id, text, language in test_rows
    }
    perplexities = dict(to_tuples(quality_df.select("doc_id", "perplexity")))
    assert perplexities == pytest.approx(expected, rel=1e-4)

    frequent_ngrams = model.frequent_ngrams()
    assert len(frequent_ngrams.weights) <= settings.max_broadcast_ngrams
    lookup_args = pa.array([prose(0, 25), prose(301, 25), ""]), pa.repeat("a", 3)
    computed = frequent_ngrams.look_up(*lookup_args)
    cached = frequent_ngrams.look_up(*lookup_args)
    assert pa.table(cached) == pa.table(computed)


def test_flags_high_and_low_perplexity_without_dropping_edge_case_rows(spark):
    rng = random.Random(0)
    # The noise is synthetic test data.
    noise = " ".join(f"{rng.getrandbits(32):x}" for _ in range(50))
    boilerplate = " ".join(
        f"{letter}allrightsreserved" for letter in "abcdefghijklmnopqrstuvwxyz"
    )
    rows = [(n, prose(n, 100), "a") for n in range(100, 300)]
    rows += [
        (30, noise, "a"),
        *[(31, boilerplate, "a")] * 5,
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    documents = with_extra_columns(
        make_dataframe(spark, rows, DOCUMENTS_DDL), "kept", "language", "row"
    )
    quality_df = evaluate_quality(
        documents, train_language_models(documents, ModelSettings(order=3))
    )

    expected = Counter((doc_id, *counted(text)) for doc_id, text, _ in rows)
    assert to_multiset(quality_df.select("doc_id", *COUNTS)) == expected
    rows_by_id = {row.doc_id: row for row in quality_df.collect()}
    assert all(rows_by_id[n].kept for n in range(100, 300))
    assert all(
        rows_by_id[n].base_failed and rows_by_id[n].kept is False for n in range(8)
    )
    assert not any(rows_by_id[n].base_failed or rows_by_id[n].kept for n in (30, 31))
    assert rows_by_id[31].perplexity < rows_by_id[31].min_perplexity
    assert rows_by_id[30].perplexity > rows_by_id[30].max_perplexity


def test_large_duplicate_group_does_not_skew_perplexity_bounds(spark):
    rng = random.Random(0)
    # The noise is synthetic test data.
    noise = " ".join(f"{rng.getrandbits(32):x}" for _ in range(50))
    duplicate_text = prose(0, 100)
    duplicate_groups = {
        "a third are copies": [duplicate_text] * 100,
        "a third are near copies": [
            f"{duplicate_text} {prose(n, 3)}" for n in range(100)
        ],
        "most are copies": [duplicate_text] * 800,
    }
    unique_rows = [(1, noise), *((None, prose(n, 100)) for n in range(100, 300))]
    rows = [(*row, language) for language in duplicate_groups for row in unique_rows]
    rows += [
        (2, text, language)
        for language, texts in duplicate_groups.items()
        for text in texts
    ]
    documents = make_dataframe(spark, rows, DOCUMENTS_DDL)
    quality_df = evaluate_quality(documents, train_language_models(documents))

    expected = {(None, False, True): 600, (1, False, False): 3, (2, False, False): 1000}
    assert to_multiset(quality_df.select("doc_id", "base_failed", "kept")) == expected


@pytest.mark.parametrize("unit", Unit)
def test_chunked_processing_preserves_all_ngrams(monkeypatch, unit):
    monkeypatch.setattr(ngrams, "RUNS_AT_A_TIME", 37)
    texts = ["", prose(1, 200) + " é🙂", "a"]
    actual = Counter()
    for windows in ngrams.Windows.of(pa.array(texts), pa.repeat("a", 3), unit, 3):
        actual.update(
            windows.strings().take(windows.grams[windows.predicts()]).to_pylist()
        )
    model = ReferenceKneserNey([], ModelSettings(unit, 3))
    expected = Counter(gram for text in texts for gram in model.grams(text))
    assert sorted(actual.values()) == sorted(expected.values())


@pytest.fixture(scope="module")
def task_functions(spark):
    """Capture the functions that Spark tasks run for training and scoring, keyed by name."""
    documents = make_dataframe(
        spark, [(n, prose(n, 30), "a") for n in range(5)], DOCUMENTS_DDL
    )
    with (
        patch.object(
            kneser_ney, "map_batches", wraps=kneser_ney.map_batches
        ) as map_batches_spy,
        patch.object(F, "arrow_udf", wraps=arrow_udf) as arrow_udf_spy,
    ):
        evaluate_quality(documents, train_language_models(documents))
    functions = [
        map_batches_spy.call_args.args[1],
        *(call.args[0] for call in arrow_udf_spy.call_args_list),
    ]
    return {function.__name__: function for function in functions}


@pytest.mark.parametrize("name", ["count", "measure"])
def test_task_processes_large_batch_with_bounded_memory(task_functions, name):
    texts = pa.array([prose(n, 300) for n in range(50)] * 40)
    batch = pa.record_batch({"text": texts, "language": pa.repeat("a", len(texts))})
    assert texts.nbytes > 2 << 20
    tracemalloc.start()
    try:
        task_input = batch if name == "count" else tuple(batch.columns)
        assert sum(map(len, task_functions[name](iter([task_input])))) > 0
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 << 20


@pytest.mark.parametrize("held", [300, 100_000])
def test_ngram_counts_remain_exact_after_cache_eviction(
    task_functions, monkeypatch, held
):
    monkeypatch.setattr(kneser_ney, "_MEMO_BITS", 6)
    monkeypatch.setattr(kneser_ney, "_COUNTS_PER_TASK", held)
    monkeypatch.setattr(ngrams, "RUNS_AT_A_TIME", 37)
    texts = ["", "é🙂 " * 90, "a" * 200, *(prose(n, 60) for n in range(8))] * 3
    languages = ["ab"[n % 2] for n in range(len(texts))]
    batch = pa.record_batch({"language": languages, "text": texts})
    actual = Counter()
    for language, gram, count in to_tuples(
        pa.Table.from_batches(task_functions["count"]([batch]))
    ):
        actual[language, gram] += count

    model = ReferenceKneserNey([], ModelSettings())
    boundary_markers = {"<s>": ngrams.START, "</s>": ngrams.END}
    assert actual == Counter(
        (language, "".join(boundary_markers.get(symbol, symbol) for symbol in gram))
        for language, text in zip(languages, texts, strict=True)
        for gram in model.grams(text)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_dataframe(spark, [], DOCUMENTS_DDL)
    assert not to_multiset(
        evaluate_quality(
            empty_df, train_language_models(empty_df, ModelSettings(order=2))
        )
    )


def test_query_keeps_high_quality_and_rejects_most_low_quality_documents(
    spark, large_tables
):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_tables, "labels")
    }
    rows = [
        row
        for row in quality_verdicts(spark, large_tables).collect()
        if not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in rows if quality_by_id.get(row.doc_id) == 1]) > 0.95
    )
    assert (
        np.mean([row.kept for row in rows if quality_by_id.get(row.doc_id) == 0]) < 0.25
    )
