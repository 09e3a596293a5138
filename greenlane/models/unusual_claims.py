"""Rank green claims by anomaly score to detect abuse that no rule covers.

Each claim is measured on several signals. A signal's surprisal is the negative log of the share of
green claims with an equal or higher value, and the anomaly score is the sum of surprisals, as in
Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions"
(2022). Review decisions are not used, and every score decomposes into per-signal contributions.

Signals affected by data quality issues are skipped so they are not mistaken for abuse: duration
signals for requests of implausible length, and history signals for catch-all accounts, which mix
the history of unrelated people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    log,
    struct,
    when,
    year,
)

from greenlane import codes
from greenlane.analytics.absence import with_member_history
from greenlane.functions.claims import CLAIM_KEY
from greenlane.functions.logic import is_true, all_not_null, concat_true_names
from greenlane.models.granted_days import PLAUSIBLE_DAYS_RANGE
from greenlane.operators.copies import count_duplicates
from greenlane.operators.joins import anti_join, spread_join
from greenlane.operators.ordering import first_per_group, with_row_numbers
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.scratch import checkpoint

# Signals are ratios, bucketed in 5% steps so that each has at most a few hundred levels.
LEVEL_RATIO = 1.05

MAX_LEAVES_PER_YEAR = 366


def find_catch_all_accounts(leaves: DataFrame) -> DataFrame:
    """Return the members with more leaves in a single year than one person could take."""
    yearly_counts = count_duplicates(
        leaves.filter(all_not_null("issue_date")), "member_id", year("issue_date")
    )
    return (
        yearly_counts.filter(col("copies") > MAX_LEAVES_PER_YEAR)
        .select("member_id")
        .distinct()
    )


def get_claims_with_baselines(inputs: Inputs) -> DataFrame:
    """Return each green claim with baselines for its diagnosis, doctor and member.

    Uses each claim's latest intake record and latest green prediction.
    """
    intake_cols = ("first_leave_id", "days_requested", "dx_code", "dx_group")
    latest_first = [desc_nulls_last(column) for column in ("received_at", *intake_cols)]
    intake = first_per_group(inputs.intake, CLAIM_KEY, latest_first).select(
        *CLAIM_KEY, *intake_cols
    )
    predictions = inputs.predictions.withColumn(
        "is_green", col("model_signal") == codes.GREEN
    )
    green_first = [
        desc_nulls_last(column) for column in ("is_green", "scored_at", "doctor_id")
    ]
    scored = first_per_group(predictions, CLAIM_KEY, green_first)
    claims = intake.join(
        scored.select(*CLAIM_KEY, "doctor_id", "is_green"), list(CLAIM_KEY)
    )
    days = col("days_requested")
    is_plausible = days.between(*PLAUSIBLE_DAYS_RANGE)
    updates = {
        "implausible": is_true(~is_plausible),
        "days_requested": when(is_plausible, days),
    }
    claims = checkpoint(claims.withColumns(updates))

    diagnosis_means = claims.groupBy("dx_code").agg(
        avg("days_requested").alias("diagnosis_days")
    )
    doctor_counts = count_duplicates(
        claims.filter(all_not_null("doctor_id")),
        "doctor_id",
        "dx_group",
        name="doctor_alike",
    )
    doctor_counts = doctor_counts.withColumn(
        "doctor_claims", F.sum("doctor_alike").over(Window.partitionBy("doctor_id"))
    )
    catch_all_ids = checkpoint(find_catch_all_accounts(inputs.leaves))
    history = with_member_history(
        anti_join(inputs.leaves, catch_all_ids, ["member_id"])
    ).select(col("leave_id").alias("first_leave_id"), "prior_leaves", "prior_days")
    claims = spread_join(
        claims.filter("is_green"), diagnosis_means, ["dx_code"], "left"
    )
    claims = spread_join(claims, doctor_counts, ["doctor_id", "dx_group"], "left")
    claims = spread_join(
        claims, catch_all_ids.withColumn("catch_all", lit(True)), ["member_id"], "left"
    )
    return spread_join(claims, history, ["first_leave_id"], "left")


def anomaly_signals() -> dict[str, Column]:
    """Return each signal as a ratio that is higher for more unusual claims, or null if unknown."""
    days = col("days_requested")
    leave_count = col("prior_leaves") + 1
    # Smooth with one average-length leave for the diagnosis, as the member may have no history.
    member_mean_days = (col("prior_days") + col("diagnosis_days")) / leave_count
    return {
        "long_for_diagnosis": days / col("diagnosis_days"),
        "rare_for_doctor": col("doctor_claims") / col("doctor_alike"),
        "long_for_member": days / member_mean_days,
        "frequent_leaves": leave_count,
    }


def unusual_claim_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every claim that was ever scored green by descending anomaly score.

    The result has the rank (``place``), ``score``, each signal's surprisal and the top signal's
    name. ``data_faults`` lists data quality issues that suppressed signals, so they can be fixed.
    """
    levels = {
        name: F.round(log(LEVEL_RATIO, ratio)).cast("int")
        for name, ratio in anomaly_signals().items()
    }
    claims = get_claims_with_baselines(load_inputs(spark, source))
    faults = {
        "implausible_request": col("implausible"),
        "catch_all_account": col("catch_all"),
    }
    claims = claims.withColumns({**levels, "data_faults": concat_true_names(faults)})
    id_cols = [*CLAIM_KEY, "data_faults"]
    claims = checkpoint(claims.select(*id_cols, *levels))
    signals = claims.unpivot(id_cols, list(levels), "sign", "level")

    signal_window = Window.partitionBy("sign")
    tail_count = F.sum("copies").over(signal_window.orderBy(desc("level")))
    surprisals = count_duplicates(
        signals.filter(all_not_null("level")), "sign", "level"
    ).select(
        "sign",
        "level",
        log(F.sum("copies").over(signal_window) / tail_count).alias("surprise"),
    )
    scored = (
        spread_join(signals, surprisals, ["sign", "level"], "left")
        .groupBy(*id_cols)
        .agg(*(F.max(when(col("sign") == s, col("surprise"))).alias(s) for s in levels))
        .fillna(0.0, list(levels))
    )
    reasons = (
        struct(col(name).alias("size"), lit(name).alias("sign")) for name in levels
    )
    explained = scored.withColumns(
        {
            "score": sum(col(name) for name in levels),
            "main_reason": greatest(*reasons)["sign"],
        }
    )
    ranked = with_row_numbers(explained, [], [desc("score"), *CLAIM_KEY], "place")
    return ranked.select(
        "place", *CLAIM_KEY, "score", "main_reason", *levels, "data_faults"
    )
