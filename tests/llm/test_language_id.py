"""Test document-level and span-level language identification."""

import itertools
import zlib

import numpy as np
import pytest

from greenlane.llm.language_id import train_language_identifier
from greenlane.llm.queries import document_languages
from greenlane.llm.viterbi import viterbi_decode
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    read_table_rows,
    with_extra_columns,
)
from tests.support import make_dataframe, to_tuples

ENGLISH = "the weather was fine and they walked through the woods with their children"
GERMAN = "das Wetter war schön und sie gingen mit ihren Kindern durch den Wald"
RUSSIAN = "погода была хорошая и они гуляли по лесу"
TRAINING_DDL = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [(ENGLISH, "en")] * 30 + [(GERMAN, "de"), (RUSSIAN, "ru")] * 20
    edge_cases = [(None, "fr"), ("123", "fr"), (GERMAN, None)]
    return train_language_identifier(
        with_extra_columns(
            make_dataframe(spark, rows + edge_cases, TRAINING_DDL), "count"
        )
    )


def test_viterbi_finds_optimal_path():
    rng, penalty = np.random.default_rng(0), 1.5
    bounds = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = -4 * rng.random((bounds[-1], 3))
    first_indices, last_indices, labels = viterbi_decode(scores, bounds, penalty)
    path = np.repeat(labels, last_indices - first_indices + 1)

    def score_path(start, path_labels):
        switches = sum(
            previous != current for previous, current in itertools.pairwise(path_labels)
        )
        emission_score = sum(
            scores[position, label] for position, label in enumerate(path_labels, start)
        )
        return emission_score - penalty * switches

    for start, end in itertools.pairwise(bounds):
        best_score = max(
            score_path(start, candidate)
            for candidate in itertools.product(range(3), repeat=end - start)
        )
        assert score_path(start, path[start:end]) == pytest.approx(best_score)


def test_labels_each_span_of_multilingual_text(spark, identifier):
    text = f"🙂 {ENGLISH}. {GERMAN}! {RUSSIAN}; 漢字 {ENGLISH} Wald {ENGLISH}"
    (prediction,) = (
        make_documents(spark, [(1, text)]).select(identifier.identify("text")).first()
    )
    assert [(span.lang, text[span.start : span.end]) for span in prediction.spans] == [
        ("en", ENGLISH),
        ("de", GERMAN),
        ("ru", RUSSIAN),
        ("und", "漢字"),
        ("en", f"{ENGLISH} Wald {ENGLISH}"),
    ]
    letter_counts = sum(map(str.isalpha, ENGLISH * 3 + "Wald")), sum(
        map(str.isalpha, text)
    )
    assert (prediction.lang, prediction.score) == (
        "en",
        letter_counts[0] / letter_counts[1],
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    assert identifier.languages == ("en", "de", "ru")
    rows = (
        make_documents(spark, EDGE_CASE_ROWS)
        .select("text", identifier.identify("text"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, prediction in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert prediction.lang in (identifier.languages if has_letter else ["und"])
        assert 0 <= prediction.score <= has_letter
    assert dict(rows)["漢字" * 3_000][:2] == ("en", 0)


def test_empty_training_data_yields_undetermined_language(spark):
    prediction = train_language_identifier(
        make_dataframe(spark, [], TRAINING_DDL)
    ).identify("text")
    predictions_df = make_documents(spark, EDGE_CASE_ROWS).select(
        prediction.lang, prediction.score
    )
    assert set(to_tuples(predictions_df)) == {("und", 0)}
    assert make_documents(spark, []).select(prediction).collect() == []


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    true_languages = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample_tables, "documents")
    }
    rows = document_languages(spark, sample_tables).collect()
    assert len(rows) == len(true_languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )
