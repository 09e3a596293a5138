"""Test the quality and toxicity classifiers, including accuracy on held-out documents."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from greenlane.llm.arrays import SortedHashes
from greenlane.llm.corpus import sample_labelled_texts
from greenlane.llm.quality_classifier import (
    FtrlSettings,
    hashed_ngrams,
    learn_online,
    train_quality_classifier,
)
from greenlane.llm.queries import quality_scores, toxicity_scores
from greenlane.llm.texts import string_hashes
from greenlane.llm.toxicity import BoostingSettings, train_toxicity_model
from greenlane.llm.toxicity_features import FEATURES, Lexicon, compute_dense_features
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    read_table_rows,
    with_extra_columns,
)
from tests.support import to_multiset, make_dataframe, to_tuples

LABELS_DDL = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (0, None, None),
    (1, 1, 0),
    (20, 1, 0),
    (20, 1, 0),
    (99, 0, 7),
]


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_tables, query, label, threshold
):
    rows = to_tuples(query(spark, large_tables))
    assert len(rows) == len(read_table_rows(large_tables, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= threshold)

    # Some garbled documents are labelled toxic although no insult is left in their text.
    labels = read_table_rows(large_tables, "labels")
    true_labels = {
        row["doc_id"]: row[label] for row in labels if row["quality"] or not row[label]
    }
    for class_label in (0, 1):
        predictions = [
            row[3] for row in rows if row[1] and true_labels.get(row[0]) == class_label
        ]
        assert predictions.count(class_label) / len(predictions) > 0.95


def test_held_out_labels_do_not_affect_scores(spark, sample_tables, tmp_path):
    labels = spark.read.parquet(f"{sample_tables}/labels.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents = spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        "doc_id", "text"
    )
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(
        quality_scores(spark, sample_tables)
    )


def test_sample_respects_size_limit_with_duplicate_ids(spark):
    documents = make_documents(spark, [(n % 50, prose(n, 3)) for n in range(500)])
    labels = make_dataframe(spark, [(n % 50, n % 2, 0) for n in range(100)], LABELS_DDL)
    assert sample_labelled_texts(documents, labels, "quality", 20).count() == 20
    assert sample_labelled_texts(documents, labels, "quality", 80).count() == 50


def test_online_learning_matches_per_coordinate_ftrl_update():
    settings = FtrlSettings(slot_bits=6)
    labels = [1, 0, 1, 0, 0]
    features = hashed_ngrams(pa.array([prose(seed, 9) for seed in range(5)]), 6)
    z, n = [0.0] * 64, [0.0] * 64
    for row, label in enumerate(labels):
        x = {
            slot: value
            for feature_row, slot, value in zip(*features, strict=True)
            if feature_row == row
        }
        denominator = {
            i: (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
            for i in x
        }
        numerator = {
            i: math.copysign(settings.l1, z[i]) - z[i]
            for i in x
            if abs(z[i]) > settings.l1
        }
        w = {i: numerator.get(i, 0) / denominator[i] for i in x}
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            g = error * x[i]
            z[i] += (
                g - w[i] * (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / settings.alpha
            )
            n[i] += g * g

    state = np.zeros((2, 64))
    learn_online(state, features, np.array(labels), settings)
    assert state == pytest.approx(np.array([z, n]))


def test_quality_classifier_trains_across_shards_and_scores_edge_cases(spark):
    def make_low_quality_text(seed):
        return prose(seed, 40).replace(" ", "### ")

    rows = [
        (n, prose(n, 40) if n % 3 else make_low_quality_text(n))
        for n in range(100, 400)
    ]
    labels = make_dataframe(
        spark, EDGE_CASE_LABELS + [(n, int(n % 3 > 0), 0) for n, _ in rows], LABELS_DDL
    )
    documents = with_extra_columns(
        make_documents(spark, EDGE_CASE_ROWS + rows), "label", "quality"
    )
    model = train_quality_classifier(
        documents, labels, FtrlSettings(examples_per_shard=100)
    )

    test_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (30, prose(30, 25)), (31, make_low_quality_text(31))]
    )
    scores = dict(to_tuples(test_df.select("doc_id", model.score("text"))))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1]
    assert scores[31] < 0.1 < 0.9 < scores[30]


def test_toxicity_model_detects_learned_terms_at_any_position(spark):
    # The insult is synthetic test data.
    rows = [(n, prose(n, 40) + ("" if n % 4 else " zorblat")) for n in range(100, 500)]
    labels = make_dataframe(
        spark, EDGE_CASE_LABELS + [(n, 1, int(n % 4 == 0)) for n, _ in rows], LABELS_DDL
    )
    settings = BoostingSettings(trees=3)
    model = train_toxicity_model(
        make_documents(spark, EDGE_CASE_ROWS + rows), labels, settings
    )

    toxic_rows = [
        (30, prose(30, 50_000) + " ZORBLAT!"),
        (31, "“z0rbl@t” " + prose(31, 9)),
    ]
    extra_columns = (
        "score",
        "features",
        "_features",
        "probability",
        "prediction",
        "label",
    )
    scored_df = model.with_score(
        with_extra_columns(
            make_documents(spark, EDGE_CASE_ROWS + toxic_rows), *extra_columns
        )
    )
    assert scored_df.columns == ["doc_id", "text", *extra_columns]
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS + toxic_rows)
    assert {row.doc_id for row in rows if row.score >= 0.5} == {30, 31}


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(
        SortedHashes(string_hashes(pa.array(["idiot"])).view(np.int64)), np.eye(1)
    )
    # The insults are synthetic test data.
    texts = pa.array(["YOU id1ot!! sooo a b c idiot", "idiot"])
    matrix = compute_dense_features(texts, lexicon, np.zeros(2, int))
    sentence_features, word_features = (
        dict(zip(FEATURES, row, strict=True)) for row in matrix
    )
    assert (
        sentence_features["strong_terms"],
        sentence_features["weight_near_second_person"],
    ) == (2, 1)
    assert (
        sentence_features["disguise_rate"]
        == sentence_features["stretched_letter_rate"]
        == 1 / 7
    )
    assert (
        sentence_features["capitals_rate"],
        sentence_features["exclamation_rate"],
    ) == (3 / 29, 2 / 29)
    assert (
        word_features["strong_term_density"],
        word_features["weight_near_second_person"],
    ) == (1, 0)


def test_empty_training_data_yields_constant_scores(spark):
    empty_df = make_documents(spark, [])
    labels = make_dataframe(spark, [], LABELS_DDL)
    documents = make_documents(spark, EDGE_CASE_ROWS)
    quality_score = train_quality_classifier(empty_df, labels).score("text")
    toxicity_model = train_toxicity_model(empty_df, labels)
    assert set(
        to_tuples(toxicity_model.with_score(documents).select(quality_score, "score"))
    ) == {(0.5, 0.0)}
    assert toxicity_model.with_score(empty_df).select(quality_score).collect() == []
