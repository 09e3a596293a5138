"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, when

from greenlane.functions.logic import unique_column_name
from greenlane.llm.arrays import SortedHashes, list_array
from greenlane.llm.corpus import sample_labelled_texts
from greenlane.llm.model_files import load_parameters, save_parameters
from greenlane.llm.texts import text_column
from greenlane.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    compute_dense_features,
    learn_lexicon,
)
from greenlane.sources.scratch import materialise

TOXICITY_THRESHOLD = 0.5

FOLDS = 5
CALIBRATION_FOLD = 0
EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters. ``max_examples`` caps the sample of labelled documents."""

    max_examples: int = 30_000
    max_lexicon_terms: int = 100_000
    trees: int = 20
    depth: int = 3
    step_size: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a GBT classifier, and an isotonic model that calibrates its output.

    If the training folds did not contain both classes, ``trees`` is None and every text scores
    the base rate, ``toxic_share``.
    """

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        toxic_share, has_trees = load_parameters(
            spark, path, "toxic_share", "has_trees"
        )
        if not has_trees:
            return cls(toxic_share.item())
        terms, weights = load_parameters(spark, path, "terms", "term_weights")
        return cls(
            toxic_share.item(),
            Lexicon(SortedHashes(terms), weights),
            GBTClassificationModel.load(f"{path}/trees"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new folder."""
        has_trees = self.trees is not None
        lexicon_params = {}
        if has_trees:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
            lexicon_params = {
                "terms": self.lexicon.terms.hashes,
                "term_weights": self.lexicon.weights,
            }
        save_parameters(
            spark,
            path,
            toxic_share=self.toxic_share,
            has_trees=has_trees,
            **lexicon_params,
        )

    def with_score(self, documents: DataFrame, score_col: str = "score") -> DataFrame:
        """Add or replace ``score_col`` with the probability that the full ``text`` is toxic.

        All rows are preserved, and only ``text`` is read. Null texts are scored as empty strings.
        """
        if self.trees is None:
            return documents.withColumn(score_col, lit(self.toxic_share))
        features_col, output_col, prob_col = (
            unique_column_name(documents, n) for n in ("features", "output", "p")
        )
        with_features = documents.withColumn(
            features_col, _features(self.lexicon, lit(FOLDS))
        )
        params = {
            self.calibration.featuresCol: output_col,
            self.calibration.predictionCol: prob_col,
        }
        uncalibrated = _with_tree_output(
            with_features, self.trees, features_col, output_col
        )
        calibrated = self.calibration.transform(uncalibrated, params)
        return calibrated.withColumn(score_col, col(prob_col)).drop(
            features_col, output_col, prob_col
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from ``documents.text``, joined on ``doc_id``.

    One fold is held out from GBT training for calibration. Duplicate texts share a fold. Null ids
    and labels are ignored, and duplicate ids count once. With no training examples, every text
    scores 0.
    """
    sample = sample_labelled_texts(
        documents, labels, "toxic", settings.max_examples
    ).distinct()
    examples = materialise(sample.withColumn("fold", pmod(F.hash("text"), lit(FOLDS))))
    is_train = col("fold") != CALIBRATION_FOLD
    n_examples, toxic_share, train_toxic_share = examples.agg(
        count("*"), avg("label"), avg(when(is_train, col("label")))
    ).first()
    if train_toxic_share in (None, 0, 1):
        return ToxicityModel(toxic_share or 0.0)

    lexicon = learn_lexicon(examples, FOLDS, toxic_share, settings.max_lexicon_terms)
    with_features = examples.select(
        "label", "fold", _features(lexicon, "fold").alias("features")
    )
    # Boosting runs a job for every level of every tree, so coalesce to keep the task count low.
    with_features = materialise(with_features).coalesce(
        n_examples // EXAMPLES_PER_TASK + 1
    )
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        maxBins=256,
        seed=0,
    )
    gbt_model = classifier.fit(with_features.filter(is_train))
    held_out = _with_tree_output(
        with_features.filter(~is_train), gbt_model, "features", "output"
    )
    return ToxicityModel(toxic_share, lexicon, gbt_model, _calibrate(held_out))


def _features(lexicon: Lexicon, fold: Column | str) -> Column:
    lexicon_bc = SparkSession.active().sparkContext.broadcast(lexicon)

    def extract_features(strings: pa.Array, fold_ids: pa.Array) -> pa.Array:
        matrix = compute_dense_features(strings, lexicon_bc.value, fold_ids.to_numpy())
        return list_array(matrix.ravel(), np.arange(len(strings) + 1) * len(FEATURES))

    return array_to_vector(text_column(extract_features, "array<double>", "text", fold))


def _with_tree_output(
    df: DataFrame, gbt_model: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    params = {
        gbt_model.featuresCol: features_col,
        gbt_model.probabilityCol: output_col,
        gbt_model.rawPredictionCol: "",
        gbt_model.predictionCol: "",
    }
    return gbt_model.transform(df, params).withColumn(
        output_col, vector_to_array(output_col)[1]
    )


def _calibrate(held_out: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of the held-out labels on the GBT output.

    Anchor points at (0, 0) and (1, 1) keep the fit defined even with few or no examples.
    """
    anchors = held_out.sparkSession.range(2, numPartitions=1).select(
        "id", col("id").cast("double")
    )
    points = held_out.select("label", "output").union(anchors)
    return IsotonicRegression(featuresCol="output").fit(points)
