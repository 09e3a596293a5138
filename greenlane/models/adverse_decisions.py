"""Challenger to the upstream model, predicting the probability a leave is rejected or reduced."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from greenlane.functions.leaves import is_adverse
from greenlane.functions.logic import all_not_null
from greenlane.models.features import (
    INTAKE_CATEGORIES,
    PREDICTION_CATEGORIES,
    TRAINING_CUTOFF,
    build_claim_features,
    build_feature_pipeline,
)
from greenlane.models.fitting import UNLIMITED_ITERATIONS
from greenlane.session import shuffle_partitions
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.scratch import checkpoint, scratch_folder

# Inverse variance of the prior on each weight. Shrinks doctors with few examples towards the mean.
PRIOR_PRECISION = 4.0

# Sized to limit hash collisions among tens of thousands of doctors. Increase for a larger country.
NUM_FEATURES = 2**16

# Training stops when an iteration's relative loss improvement falls below this value.
TOLERANCE = 1e-4

# Each task returns a model-sized gradient on every iteration, so avoid very small partitions.
MIN_TASKS, EXAMPLES_PER_TASK = 2, 100_000


def build_decision_examples(inputs: Inputs) -> DataFrame:
    """Return features and ``label`` (1 if adverse, null if open) per dated leave with a claim."""
    leaves = inputs.leaves.filter(all_not_null("issue_date")).select(
        "leave_id", "issue_date", is_adverse().cast("double").alias("label")
    )
    return build_claim_features(inputs).join(leaves, "leave_id")


def train_challenger(
    examples: DataFrame, path: str, num_features: int = NUM_FEATURES
) -> PipelineModel:
    """Fit a logistic regression on labelled examples and save it to ``path`` (must not exist)."""
    # Add one dummy example per class so the fit is well defined even if a class is missing.
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label")
    )
    training = examples.filter(all_not_null("label")).unionByName(
        dummy_rows, allowMissingColumns=True
    )
    num_rows = training.count()
    num_partitions = min(
        MIN_TASKS + num_rows // EXAMPLES_PER_TASK,
        shuffle_partitions(examples.sparkSession),
    )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / num_rows,
        standardization=False,
        tol=TOLERANCE,
        maxIter=UNLIMITED_ITERATIONS,
    )
    feature_pipeline = build_feature_pipeline(
        (*INTAKE_CATEGORIES, *PREDICTION_CATEGORIES), num_features
    )
    # Deterministic partitioning and row order make training reproducible.
    ordered = training.repartition(num_partitions, "leave_id").sortWithinPartitions(
        "leave_id"
    )
    model = Pipeline(stages=[*feature_pipeline.stages, regression]).fit(ordered)
    model.save(path)
    return model


def score_with_challenger(examples: DataFrame, path: str) -> DataFrame:
    """Return each example's ``leave_id`` and ``p_adverse`` using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(examples)
    return scored.select(
        "leave_id", vector_to_array("probability")[1].alias("p_adverse")
    )


def adverse_decision_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = TRAINING_CUTOFF,
    model_path: str | None = None,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Train the challenger on leaves issued before ``cutoff``, save it, and score the rest."""
    model_path = model_path or scratch_folder(spark, "challenger")
    examples = checkpoint(build_decision_examples(load_inputs(spark, source)))
    is_training = col("issue_date") < cutoff
    train_challenger(examples.filter(is_training), model_path, num_features)
    return score_with_challenger(
        examples.filter(~is_training).drop("label"), model_path
    )
