"""Model features built from the claim attributes available at intake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from greenlane.functions.claims import CLAIM_KEY
from greenlane.operators.joins import spread_join
from greenlane.sources.inputs import Inputs

# Models are trained on leaves issued before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2023, 12, 1)

INTAKE_CATEGORIES = (
    "dx_group",
    "dx_code",
    "continuation",
    "practitioner_type",
    "form_code",
)
PREDICTION_CATEGORIES = ("doctor_id", "leave_type", "channel_code")

# Duration is both numeric (risk rises smoothly) and categorical (some values behave differently).
_LENGTH_FEATURES_SQL = """
    SELECT
        *,
        ln(greatest(coalesce(days_requested, 7), 1) / 7) AS log_weeks,
        coalesce(string(days_requested), 'unknown') AS length
    FROM __THIS__
"""


def aggregate_leave_features(claims: DataFrame, *feature_cols: str) -> DataFrame:
    """Aggregate claims to one row per ``leave_id``, taking the maximum of each feature column."""
    max_exprs = (F.max(name).alias(name) for name in feature_cols)
    return claims.groupBy(col("first_leave_id").alias("leave_id")).agg(*max_exprs)


def build_claim_features(inputs: Inputs) -> DataFrame:
    """Return per-leave features from the intake and prediction feeds, keeping unscored claims."""
    prediction_features = inputs.predictions.groupBy(*CLAIM_KEY).agg(
        *(F.max(name).alias(name) for name in PREDICTION_CATEGORIES)
    )
    claims = spread_join(inputs.intake, prediction_features, CLAIM_KEY, "left")
    return aggregate_leave_features(
        claims, "days_requested", *INTAKE_CATEGORIES, *PREDICTION_CATEGORIES
    )


def build_feature_pipeline(
    categorical_cols: Sequence[str], num_features: int
) -> PipelineModel:
    """Build a pipeline that hashes the requested days and categorical columns into ``features``.

    Feature hashing needs no vocabulary, so a model has ``num_features`` weights regardless of the
    number of examples or doctors, and missing or unseen values do not cause errors.
    """
    all_categorical = [*categorical_cols, "length"]
    hasher = FeatureHasher(
        inputCols=[*all_categorical, "log_weeks"], categoricalCols=all_categorical
    )
    hasher.setParams(numFeatures=num_features, outputCol="features")
    return PipelineModel([SQLTransformer(statement=_LENGTH_FEATURES_SQL), hasher])
