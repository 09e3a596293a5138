"""Reconcile claims between the intake and prediction feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from greenlane.functions.claims import CLAIM_KEY, joined_key
from greenlane.functions.logic import all_not_null
from greenlane.sources.inputs import Inputs, Source, load_inputs


def combine_feed_claims(inputs: Inputs) -> DataFrame:
    """Return one row per claim in either feed, with per-feed row counts and its first-seen time."""
    intake_df = inputs.intake.select(*CLAIM_KEY, "received_at", lit(False))
    predictions_df = inputs.predictions.select(*CLAIM_KEY, "scored_at", lit(True))
    return (
        intake_df.union(predictions_df)
        .toDF(*CLAIM_KEY, "seen_at", "is_prediction")
        .filter(all_not_null(*CLAIM_KEY))
        .groupBy(*CLAIM_KEY)
        .agg(
            count_if("is_prediction").alias("prediction_rows"),
            count_if(~col("is_prediction")).alias("intake_rows"),
            F.min("seen_at").alias("first_seen_at"),
        )
    )


def key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find distinct claims whose folio number and member ID concatenate to the same key."""
    claims_df = combine_feed_claims(load_inputs(spark, source)).withColumn(
        "joined_key", joined_key()
    )
    # Window partitions stay small: a concatenated key has at most one claim per split position.
    claims_per_key = (
        count("*").over(Window.partitionBy("joined_key")).alias("pairs_sharing")
    )
    counts_df = claims_df.select(
        *CLAIM_KEY, "joined_key", claims_per_key, "prediction_rows", "intake_rows"
    )
    return counts_df.filter(col("pairs_sharing") > 1)


def feed_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List the claims received but never scored, and those scored but never received."""
    not_scored = col("prediction_rows") == 0
    not_received = col("intake_rows") == 0
    return (
        combine_feed_claims(load_inputs(spark, source))
        .filter(not_scored | not_received)
        .select(
            *CLAIM_KEY,
            when(not_scored, "not_scored").otherwise("not_received").alias("problem"),
            (col("prediction_rows") + col("intake_rows")).alias("row_count"),
            "first_seen_at",
        )
    )
