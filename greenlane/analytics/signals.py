"""Performance and stability metrics for the upstream claim-scoring model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    least,
    lit,
    log,
    struct,
    trunc,
)

from greenlane import codes
from greenlane.functions.claims import CLAIM_KEY, has_usable_score
from greenlane.functions.dates import wall_clock, week_start
from greenlane.functions.leaves import adverse_rate, is_adverse
from greenlane.functions.logic import all_not_null
from greenlane.operators.joins import spread_join
from greenlane.operators.ordering import with_running_totals, with_previous
from greenlane.operators.skew import has_hot_key
from greenlane.sources.inputs import Source, load_inputs

SCORE_BINS = 10


def get_claim_leave_mapping(intake: DataFrame) -> DataFrame:
    """Return the claim key and referenced ``leave_id`` for each intake row."""
    return intake.select(*CLAIM_KEY, col("first_leave_id").alias("leave_id"))


def signal_outcome_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate model signals against review decisions by issue month.

    Each leave is counted once per distinct signal assigned to its claims.
    """
    inputs = load_inputs(spark, source)
    signals = inputs.predictions.select(*CLAIM_KEY, "model_signal").distinct()
    leave_signals = spread_join(
        get_claim_leave_mapping(inputs.intake), signals, CLAIM_KEY
    )
    decision = col("decision_code")
    decision_codes = {
        "approved": codes.APPROVED,
        "rejected": codes.REJECTED,
        "reduced": codes.REDUCED,
    }
    return (
        leave_signals.select("leave_id", "model_signal")
        .distinct()
        .join(inputs.leaves.filter(all_not_null("issue_date")), "leave_id")
        .groupBy(trunc("issue_date", "month").alias("issue_month"), "model_signal")
        .agg(
            *(
                count_if(decision == code).alias(name)
                for name, code in decision_codes.items()
            ),
            count_if(~decision.isin(*decision_codes.values())).alias("other_decision"),
            count_if(decision.isNull()).alias("undecided"),
            adverse_rate().alias("adverse_rate"),
        )
    )


def signal_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count signal transitions, such as green to red, between a claim's consecutive predictions."""
    predictions = load_inputs(spark, source).predictions
    order_cols = ("scored_at", "model_signal")
    scoring_events = (
        predictions.filter(all_not_null(*CLAIM_KEY, *order_cols))
        .select(*CLAIM_KEY, *order_cols)
        .distinct()
    )
    transitions = with_previous(
        scoring_events,
        CLAIM_KEY,
        order_cols,
        {"from_signal": col("model_signal")},
        split=has_hot_key(CLAIM_KEY, predictions),
    )
    counts = (
        transitions.filter(all_not_null("from_signal"))
        .groupBy("from_signal", col("model_signal").alias("to_signal"))
        .agg(
            count("*").alias("transitions"), count_distinct(*CLAIM_KEY).alias("claims")
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_signal"))
    return counts.withColumn("from_share", col("transitions") / outgoing_total)


def score_threshold_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the pass share and adverse rate of decided leaves at each candidate green threshold.

    Each leave is counted once, using the maximum score across its claims.
    """
    inputs = load_inputs(spark, source)
    max_score = F.max("risk_score").alias("risk_score")
    claim_scores = (
        inputs.predictions.filter(has_usable_score()).groupBy(*CLAIM_KEY).agg(max_score)
    )
    counts_by_score = (
        spread_join(get_claim_leave_mapping(inputs.intake), claim_scores, CLAIM_KEY)
        .groupBy("leave_id")
        .agg(max_score)
        .join(inputs.leaves.filter(all_not_null("decision_code")), "leave_id")
        .groupBy(col("risk_score").alias("threshold"))
        .agg(count("*").alias("leaves"), count_if(is_adverse()).alias("adverse"))
    )
    sum_exprs = {"passed": col("leaves"), "passed_adverse": col("adverse")}
    curve = with_running_totals(counts_by_score, [], ["threshold"], sum_exprs)
    return curve.select(
        "threshold",
        *sum_exprs,
        (col("passed") / curve.select(F.sum("leaves")).scalar()).alias("pass_share"),
        (col("passed_adverse") / col("passed")).alias("adverse_rate"),
    )


def score_drift(
    spark: SparkSession, source: Source, baseline_before: date = date(2023, 10, 2)
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of scores against a baseline period.

    A pseudocount of 0.5 is added to every bin so the index stays finite when a bin is empty.
    """
    predictions = load_inputs(spark, source).predictions
    score_bin = least(floor(col("risk_score") * SCORE_BINS), lit(SCORE_BINS - 1))
    in_baseline = col("scored_at") < wall_clock(baseline_before)
    histogram = array(
        *(
            struct(
                lit(bin_index).alias("bin"),
                count_if(score_bin == bin_index).alias("in_week"),
                count_if((score_bin == bin_index) & in_baseline).alias("in_baseline"),
            )
            for bin_index in range(SCORE_BINS)
        )
    )
    weekly_stats = (
        predictions.filter(all_not_null("scored_at") & has_usable_score())
        .groupBy(week_start("scored_at").alias("week_start"))
        .agg(
            count("*").alias("scored_rows"),
            avg("risk_score").alias("mean_score"),
            count_if(in_baseline).alias("baseline_rows"),
            histogram.alias("histogram"),
        )
    )

    def smoothed_share(bin_count: Column, total_count: Column) -> Column:
        return (bin_count + 0.5) / (total_count + 0.5 * SCORE_BINS)

    bin_window = Window.partitionBy("bin")
    week_share = smoothed_share(col("in_week"), col("scored_rows"))
    baseline_share = smoothed_share(
        F.sum("in_baseline").over(bin_window), F.sum("baseline_rows").over(bin_window)
    )
    return (
        weekly_stats.select("*", inline("histogram"))
        .withColumn(
            "drift", (week_share - baseline_share) * log(week_share / baseline_share)
        )
        .groupBy("week_start", "scored_rows", "mean_score")
        .agg(F.sum("drift").alias("psi"))
    )
