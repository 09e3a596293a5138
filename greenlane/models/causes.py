"""Predict a review entry's cause code from its free-text justification."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from greenlane.functions.dates import wall_clock
from greenlane.functions.logic import is_true, all_not_null
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.scratch import checkpoint

# Default number of hash buckets for unigrams and bigrams.
NUM_TERM_FEATURES = 2**15

# upper(lower(...)) also case-folds letters that have multiple uppercase or lowercase forms.
_WORDS_SQL = r"""
    SELECT *, regexp_extract_all(upper(lower(justification)), r'\p{L}+', 0) AS words FROM __THIS__
"""
_TERMS_SQL = "SELECT *, concat(words, word_pairs) AS terms FROM __THIS__"


def train_cause_model(
    texts: DataFrame, num_features: int = NUM_TERM_FEATURES
) -> PipelineModel:
    """Fit a naive Bayes classifier on the unigrams and bigrams of each full text.

    ``texts`` has ``justification``, ``cause_code`` and ``entries``, a count used as sample weight.
    The model has one weight per cause and hash bucket, regardless of vocabulary size.
    """
    label_indexer = StringIndexer(inputCol="cause_code", outputCol="label").fit(texts)
    stages = [
        SQLTransformer(statement=_WORDS_SQL),
        NGram(n=2, inputCol="words", outputCol="word_pairs"),
        SQLTransformer(statement=_TERMS_SQL),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(weightCol="entries", smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_cause",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(texts))


def predict_causes(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each ``justification`` with its ``predicted_cause``."""
    return model.transform(texts).select(
        "justification", col("predicted_cause").cast("bigint")
    )


def justification_cause_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2023, 10, 1),
    num_features: int = NUM_TERM_FEATURES,
) -> DataFrame:
    """Train on labelled entries before ``cutoff`` and predict a cause code for the remaining texts.

    All predictions are null if there is no training data.
    """
    is_training = is_true(
        all_not_null("cause_code") & (col("entered_at") < wall_clock(cutoff))
    )
    # Null out the cause codes of held-out entries to prevent label leakage.
    texts = checkpoint(
        load_inputs(spark, source)
        .revisions.filter(col("justification") != "")
        .distinct()
        .groupBy(
            "justification", when(is_training, col("cause_code")).alias("cause_code")
        )
        .agg(count("*").alias("entries"))
    )
    training = texts.filter(all_not_null("cause_code"))
    held_out = texts.filter(isnull("cause_code")).select("justification")
    if training.isEmpty():
        return held_out.withColumn("predicted_cause", lit(None).cast("bigint"))
    return predict_causes(held_out, train_cause_model(training, num_features))
