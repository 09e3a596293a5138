"""Test that models produce the same results after a save/load round trip."""

import numpy as np
import pytest

from greenlane.errors import SourceError
from greenlane.llm.kneser_ney import KneserNeyModel, ModelSettings
from greenlane.llm.language_id import LanguageIdentifier, train_language_identifier
from greenlane.llm.ngrams import Unit
from greenlane.llm.quality_classifier import QualityClassifier, train_quality_classifier
from greenlane.llm.quality_rules import evaluate_quality, train_language_models
from greenlane.llm.toxicity import BoostingSettings, ToxicityModel, train_toxicity_model
from tests.llm.samples import prose
from tests.support import assert_same_table, to_multiset, make_dataframe


@pytest.fixture
def corpus(spark):
    """Return a DataFrame of labelled documents. The insults are synthetic test data."""
    rows = [(n, prose(n, 30), "a", 1, 0) for n in range(40)]
    rows += [(n, f"{prose(n, 3)} you stupid idiot", "b", 0, 1) for n in range(40, 80)]
    rows.append((None, None, None, None, None))
    return make_dataframe(
        spark, rows, "doc_id long, text string, lang string, quality int, toxic int"
    )


def save_and_reload(spark, directory, model):
    model.save(spark, f"{directory}/model")
    return type(model).load(spark, f"{directory}/model")


def test_quality_classifier_round_trip(spark, tmp_path, corpus):
    model = train_quality_classifier(corpus, corpus)
    scores = to_multiset(
        corpus.select(
            model.score("text"), save_and_reload(spark, tmp_path, model).score("text")
        )
    )
    assert len(scores) > 1 and all(before == after for before, after in scores)


@pytest.mark.parametrize("rows", [0, 80])
def test_language_identifier_round_trip(spark, tmp_path, corpus, rows):
    model = train_language_identifier(corpus.filter(corpus.doc_id < rows))
    loaded = save_and_reload(spark, tmp_path, model)
    predictions = corpus.select(
        model.identify("text"), loaded.identify("text")
    ).collect()
    assert loaded.languages == model.languages and all(
        before == after for before, after in predictions
    )


@pytest.mark.parametrize("rows", [0, 80])
def test_toxicity_model_round_trip(spark, tmp_path, corpus, rows):
    labels = corpus.filter(corpus.doc_id < rows)
    model = train_toxicity_model(corpus, labels, BoostingSettings(trees=2))
    loaded = save_and_reload(spark, tmp_path, model)
    assert (loaded.trees is None) == (rows == 0)
    assert to_multiset(loaded.with_score(corpus)) == to_multiset(
        model.with_score(corpus)
    )


def test_language_model_round_trip(spark, tmp_path, corpus):
    model = train_language_models(
        corpus, ModelSettings(Unit.WORD, 2, max_broadcast_ngrams=50)
    )
    loaded = save_and_reload(spark, tmp_path, model)
    assert loaded.settings == model.settings
    assert_same_table(
        *(
            evaluate_quality(corpus, language_model).toArrow()
            for language_model in (loaded, model)
        )
    )


def test_raises_on_missing_model_wrong_type_and_overwrite(spark, tmp_path):
    model = QualityClassifier(np.zeros(4, np.float32))
    path = str(tmp_path)
    with pytest.raises(SourceError, match="no complete model"):
        QualityClassifier.load(spark, path)
    model.save(spark, path)
    with pytest.raises(SourceError, match="another kind"):
        LanguageIdentifier.load(spark, path)
    with pytest.raises(FileExistsError):
        model.save(spark, path)
