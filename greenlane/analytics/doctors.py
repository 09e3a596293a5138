"""Doctor rankings by claim volume and doctor-shopping detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    date_add,
    desc,
    row_number,
    some,
    to_date,
    when,
)

from greenlane import codes
from greenlane.functions.claims import CLAIM_KEY
from greenlane.functions.dates import month_start
from greenlane.functions.logic import all_not_null
from greenlane.operators.intervals import merge_intervals, boundary_deltas
from greenlane.operators.ordering import top_per_group
from greenlane.sources.inputs import Source, load_inputs


def filter_complete_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions with a non-null claim key, ``doctor_id`` and ``scored_at``."""
    return predictions.filter(all_not_null(*CLAIM_KEY, "doctor_id", "scored_at"))


def top_issuing_doctors(
    spark: SparkSession, source: Source, top_n: int = 20
) -> DataFrame:
    """Rank each month's top doctors by distinct claims, with red and self-issued claim counts."""
    group_keys = ["scored_month", "doctor_id"]
    counts = (
        filter_complete_predictions(load_inputs(spark, source).predictions)
        .groupBy(
            month_start("scored_at").alias("scored_month"), "doctor_id", *CLAIM_KEY
        )
        .agg(some(col("model_signal") == codes.RED).alias("is_red"))
        .withColumn("is_self_issued", col("member_id") == col("doctor_id"))
        .groupingSets([group_keys, ["scored_month"]], *group_keys)
        .agg(
            count("*").alias("claims"),
            count_if("is_red").alias("red_claims"),
            count_if("is_self_issued").alias("self_issued"),
        )
    )
    # The monthly total row has a null doctor_id and sorts first, so keep top_n + 1 rows.
    sort_order = [desc("claims"), asc_nulls_first("doctor_id")]
    ranked = top_per_group(counts, ["scored_month"], sort_order, top_n + 1, "place")
    monthly_total = F.max("claims").over(Window.partitionBy("scored_month"))
    return ranked.select(
        "scored_month",
        (col("place") - 1).alias("place"),
        "doctor_id",
        "claims",
        "red_claims",
        "self_issued",
        (col("claims") / monthly_total).alias("claim_share"),
    ).filter(all_not_null("doctor_id"))


def doctor_shopping(
    spark: SparkSession, source: Source, window_days: int = 30, min_doctors: int = 3
) -> DataFrame:
    """Find members with claims from at least ``min_doctors`` distinct doctors in a rolling window.

    Each visit starts an interval of ``window_days``. After merging the intervals per member and
    doctor, a running sum gives the distinct doctor count on any day without collecting sets of
    doctors in memory.
    """
    visit_date = to_date(F.min("scored_at"))
    visits = (
        filter_complete_predictions(load_inputs(spark, source).predictions)
        .groupBy(*CLAIM_KEY, "doctor_id")
        .agg(
            visit_date.alias("since"),
            date_add(visit_date, window_days - 1).alias("until"),
        )
    )
    pair_keys = ["member_id", "doctor_id"]
    is_first = row_number().over(Window.partitionBy(*pair_keys).orderBy("since")) == 1
    intervals = merge_intervals(visits, pair_keys, "since", "until").withColumn(
        "is_first", is_first
    )
    daily_deltas = (
        intervals.select("member_id", "is_first", boundary_deltas("since", "until"))
        .groupBy("member_id", "day")
        .agg(
            F.sum("step").alias("step"),
            count_if(col("is_first") & (col("step") > 0)).alias("new_doctors"),
        )
    )
    member_window = Window.partitionBy("member_id")
    is_peak = col("doctors") == col("peak_doctors")
    return (
        daily_deltas.withColumn(
            "doctors", F.sum("step").over(member_window.orderBy("day"))
        )
        .withColumn("peak_doctors", F.max("doctors").over(member_window))
        .filter(col("peak_doctors") >= min_doctors)
        .groupBy("member_id", "peak_doctors")
        .agg(
            F.min(when(is_peak, col("day"))).alias("peak_date"),
            F.sum("new_doctors").alias("total_doctors"),
        )
    )
