"""Predict the number of granted days at intake to estimate the sick pay owed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, ln, pmod, when

from greenlane.functions.leaves import approved_days, is_granted
from greenlane.functions.logic import all_not_null
from greenlane.models.features import (
    INTAKE_CATEGORIES,
    TRAINING_CUTOFF,
    aggregate_leave_features,
)
from greenlane.models.fitting import LinearModel, fit_ridge, term
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.scratch import checkpoint

# Requested or granted days outside this range are treated as data entry errors.
PLAUSIBLE_DAYS_RANGE = (1, 120)

# Shrinks each coefficient towards 0. In units of sample weight (squared days requested).
L2_PENALTY = 10_000.0

# Number of hash buckets. Diagnoses and durations have a few thousand distinct values.
NUM_FEATURES = 4_096

_INTERCEPT_SLOT, _LOG_WEEKS_SLOT = -1, -2


def build_grant_examples(inputs: Inputs) -> DataFrame:
    """Return features and ``granted_days`` for each dated leave with plausible requested days."""
    requests = inputs.intake.filter(
        col("days_requested").between(*PLAUSIBLE_DAYS_RANGE)
    )
    granted_days = when(~is_granted(), 0).when(
        is_granted() & approved_days().between(*PLAUSIBLE_DAYS_RANGE), approved_days()
    )
    leaves = inputs.leaves.filter(all_not_null("issue_date")).select(
        "leave_id", "issue_date", granted_days.alias("granted_days")
    )
    return aggregate_leave_features(
        requests, "days_requested", *INTAKE_CATEGORIES
    ).join(leaves, "leave_id")


def train_grant_model(
    examples: DataFrame, num_features: int = NUM_FEATURES
) -> LinearModel:
    """Fit a ridge regression that predicts the fraction of requested days denied.

    Examples are weighted by squared days requested, so the fit minimises the error in days.
    With no training data, the model predicts that no days are denied.
    """
    days = col("days_requested").cast("bigint")
    grouped = examples.filter(all_not_null("granted_days")).groupBy(
        "days_requested", *INTAKE_CATEGORIES
    )
    aggregated = grouped.agg(
        F.sum(days * days).alias("weight"),
        F.sum(days * (days - col("granted_days"))).alias("weighted_label"),
    )
    return fit_ridge(
        aggregated, _feature_terms(num_features), L2_PENALTY, unshrunk=[_INTERCEPT_SLOT]
    )


def predict_granted_days(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return each example's ``leave_id``, ``days_requested`` and ``predicted_days``."""
    days = greatest(1 - model.prediction(), lit(0.0)) * col("days_requested")
    return examples.select("leave_id", "days_requested", days.alias("predicted_days"))


def _feature_terms(num_features: int) -> Column:
    """Build the intercept, log duration, and hashed indicators for duration and each category."""
    feature_cols = ("days_requested", *INTAKE_CATEGORIES)
    return array(
        term(lit(_INTERCEPT_SLOT)),
        term(lit(_LOG_WEEKS_SLOT), ln(col("days_requested") / 7)),
        *(
            term(pmod(F.hash(lit(name), name), lit(num_features)))
            for name in feature_cols
        ),
    )


def approved_days_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = TRAINING_CUTOFF,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Train on leaves issued before ``cutoff`` and predict granted days for the rest."""
    examples = checkpoint(build_grant_examples(load_inputs(spark, source)))
    is_training = col("issue_date") < cutoff
    model = train_grant_model(examples.filter(is_training), num_features)
    return predict_granted_days(
        examples.filter(~is_training).drop("granted_days"), model
    )
