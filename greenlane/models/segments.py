"""Cluster doctors by prescribing pattern for peer group comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, some

from greenlane import codes
from greenlane.functions.claims import CLAIM_KEY
from greenlane.functions.logic import all_not_null
from greenlane.models.fitting import UNLIMITED_ITERATIONS
from greenlane.operators.joins import spread_join
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.scratch import checkpoint

LONG_REQUEST_DAYS = 15
TOLERANCE = 1e-3
SHARE_COLUMNS = ("psychiatric_share", "musculoskeletal_share", "long_share")


def build_doctor_profiles(inputs: Inputs, min_claims: int) -> DataFrame:
    """Return each doctor's distinct claim count and the share of claims in each category."""
    flags = (
        col("dx_group") == codes.PSYCHIATRIC,
        col("dx_group") == codes.MUSCULOSKELETAL,
        col("days_requested") > LONG_REQUEST_DAYS,
    )
    claim_flags = inputs.intake.groupBy(*CLAIM_KEY).agg(
        *(
            some(flag).alias(column)
            for column, flag in zip(SHARE_COLUMNS, flags, strict=True)
        )
    )
    doctor_claims = (
        inputs.predictions.filter(all_not_null("doctor_id"))
        .select("doctor_id", *CLAIM_KEY)
        .distinct()
    )
    return (
        spread_join(doctor_claims, claim_flags, CLAIM_KEY)
        .groupBy("doctor_id")
        .agg(
            count("*").alias("claims"),
            *(
                (count_if(column) / count("*")).alias(column)
                for column in SHARE_COLUMNS
            ),
        )
        .filter(col("claims") >= min_claims)
    )


def fit_segments(features: DataFrame, segments: int, starts: int) -> KMeansModel:
    """Fit k-means to within ``TOLERANCE`` for ``starts`` seeds and return the lowest-cost model."""
    kmeans = KMeans(
        k=segments, tol=TOLERANCE, maxIter=UNLIMITED_ITERATIONS, predictionCol="segment"
    )
    models = (kmeans.fit(features, {kmeans.seed: seed}) for seed in range(starts))
    return min(models, key=lambda model: model.summary.trainingCost)


def doctor_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 4,
    min_claims: int = 10,
    starts: int = 2,
) -> DataFrame:
    """Cluster doctors by their shares of psychiatric, musculoskeletal and long claims.

    k-means can converge to a poor local optimum, so the best of ``starts`` runs is used.
    """
    profiles = checkpoint(build_doctor_profiles(load_inputs(spark, source), min_claims))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features = profiles.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    return fit_segments(features, segments, starts).transform(features).drop("features")
