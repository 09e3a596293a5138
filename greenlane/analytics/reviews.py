"""Manual review decisions, causes and turnaround times."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    struct,
    when,
)

from greenlane import codes
from greenlane.functions.dates import as_hours, month_start, seconds_between
from greenlane.functions.leaves import adverse_rate
from greenlane.functions.logic import all_not_null, total
from greenlane.operators.copies import count_duplicates
from greenlane.operators.joins import spread_join
from greenlane.operators.quantiles import exact_quantiles
from greenlane.plans.enrichment import with_leave
from greenlane.sources.inputs import Source, load_inputs


def revision_cause_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise cause code transitions between each leave's first and last review entries."""
    columns = ("leave_id", "entered_at", "cause_code")
    entry = struct("entered_at", "cause_code")
    leave_summaries = (
        load_inputs(spark, source)
        .revisions.filter(all_not_null(*columns))
        .select(*columns)
        .distinct()
        .groupBy("leave_id")
        .agg(
            F.min(entry).alias("first"),
            F.max(entry).alias("last"),
            count("*").alias("entries"),
        )
    )
    return (
        leave_summaries.filter(col("entries") > 1)
        .groupBy(
            col("first.cause_code").alias("first_cause"),
            col("last.cause_code").alias("last_cause"),
        )
        .agg(
            count("*").alias("leave_count"),
            F.sum("entries").alias("entry_count"),
            avg(as_hours(seconds_between("first.entered_at", "last.entered_at"))).alias(
                "mean_hours"
            ),
        )
    )


def review_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median and 90th percentile time to first review by month and operator.

    Claims whose first review entry predates ``received_at`` are counted in ``early_rows`` and
    excluded from the quantiles.
    """
    inputs = load_inputs(spark, source)
    first_entries = inputs.revisions.groupBy(
        col("leave_id").alias("first_leave_id")
    ).agg(F.min("entered_at").alias("entered_at"))
    dated_intake = inputs.intake.filter(all_not_null("received_at"))
    group_key = struct(
        month_start("received_at").alias("received_month"), "operator_name"
    )
    is_early = col("entered_at") < col("received_at")
    hours = when(~is_early, as_hours(seconds_between("received_at", "entered_at")))
    turnaround_counts = count_duplicates(
        spread_join(dated_intake, first_entries, ["first_leave_id"], "left"),
        group_key.alias("group"),
        is_early.alias("is_early"),
        hours.alias("hours"),
    )
    reviewed_count = when(all_not_null("hours"), col("copies"))
    summary = exact_quantiles(
        turnaround_counts,
        "group",
        "hours",
        reviewed_count,
        {"median_hours": Fraction(1, 2), "p90_hours": Fraction(9, 10)},
        total("copies").alias("intake_rows"),
        total("copies", where=col("is_early")).alias("early_rows"),
        total(reviewed_count).alias("reviewed_rows"),
    )
    return summary.select("group.*", "*").drop("group")


def decision_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise claims, requested days and decisions by month and diagnosis group, with subtotals.

    ``grain`` identifies the grouping set, distinguishing subtotal rows from groups with null keys.
    """
    inputs = load_inputs(spark, source)
    claims = with_leave(inputs.intake, inputs.leaves, "decision_code")
    grain_labels = lit(["month_group", "month", "group", "total"])
    cube = (
        claims.withColumn("received_month", month_start("received_at"))
        .cube("received_month", "dx_group")
        .agg(
            grain_labels[grouping_id()].alias("grain"),
            count("*").alias("intake_rows"),
            count_distinct("member_id").alias("members"),
            total("days_requested").alias("total_days"),
            count("decision_code").alias("decided"),
            count_if(col("decision_code") == codes.REJECTED).alias("rejected"),
            count_if(col("decision_code") == codes.REDUCED).alias("reduced"),
            adverse_rate().alias("adverse_rate"),
        )
    )
    return cube.select(
        "grain", *(column for column in cube.columns if column != "grain")
    )
