"""Approximate aggregations that use fixed-size sketches to avoid full-table shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import BinaryType

from greenlane.functions.logic import all_not_null, total
from greenlane.operators.copies import count_duplicates
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.schemas import BIGINT, DATE, schema_of
from greenlane.sources.scratch import scratch_folder
from greenlane.sources.stored import KeyedTable

# 2 ** 14 registers: 8 KB per monthly sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

SUMMARY_SCHEMA = schema_of(issue_month=DATE, leave_count=BIGINT, members=BinaryType())
ACCOUNT_COLUMNS = {"member": "member_id", "employer": "employer_id"}


class MemberSummaries:
    """Persisted monthly HyperLogLog sketches of the members who were issued a leave."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, SUMMARY_SCHEMA, ["issue_month"])

    def update(self, leaves: DataFrame) -> None:
        """Upsert the summary for each month in ``leaves``.

        Existing summaries for those months are replaced, so the input must contain complete months.
        """
        self.table.upsert(
            leaves.filter(all_not_null("member_id", "issue_date"))
            .groupBy(trunc("issue_date", "month").alias("issue_month"))
            .agg(
                count("*").alias("leave_count"),
                hll_sketch_agg("member_id", SKETCH_PRECISION).alias("members"),
            )
        )

    def by_period(self) -> DataFrame:
        """Roll up the stored summaries by month, by year and overall (``all``)."""
        monthly_summaries = self.table.read()
        agg_exprs = (
            total("leave_count").alias("leave_count"),
            hll_sketch_estimate(hll_union_agg("members")).alias("approx_members"),
        )
        period_names = array(
            *(date_format("issue_month", fmt) for fmt in ("yyyy-MM", "yyyy"))
        )
        grouped = monthly_summaries.withColumn(
            "period_name", explode(period_names)
        ).groupBy("period_name")
        return grouped.agg(*agg_exprs).union(
            monthly_summaries.agg(lit("all"), *agg_exprs)
        )


def approx_members_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct members taking leave per month, per year and overall."""
    summaries = MemberSummaries(spark, scratch_folder(spark, "member-summaries"))
    summaries.update(load_inputs(spark, source).leaves)
    return summaries.by_period()


def approx_days_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 of requested days per diagnosis, for use in revising the caps."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "days_requested", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        load_inputs(spark, source)
        .intake.filter(all_not_null("dx_code") & (col("days_requested") >= 1))
        .groupBy("dx_code")
        .agg(
            count("*").alias("intake_rows"),
            *(
                quantiles[i].alias(f"p{percentile}_days")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_heavy_accounts(
    spark: SparkSession, source: Source, min_percent: float = 1.0
) -> DataFrame:
    """Find members and employers that account for at least ``min_percent`` percent of leaves.

    A frequent-items sketch returns at most ``200 / min_percent`` candidates per account type, with
    no false negatives. A second scan counts only those, so neither scan shuffles a row per account.
    """
    leaves = load_inputs(spark, source).leaves
    frequent_items = leaves.freqItems(
        list(ACCOUNT_COLUMNS.values()), min_percent / 200
    ).first()
    account_structs = [
        struct(
            lit(kind).alias("account_kind"),
            all_not_null(column).alias("has_account"),
            when(col(column).isin(candidate_ids), col(column)).alias("account_id"),
        )
        for (kind, column), candidate_ids in zip(
            ACCOUNT_COLUMNS.items(), frequent_items, strict=True
        )
    ]
    # Non-candidate accounts are grouped under a null id and only contribute to the total.
    account_rows = leaves.select(inline(array(*account_structs))).filter("has_account")
    counts = count_duplicates(
        account_rows, "account_kind", "account_id", name="approx_leaves"
    )
    total_leaves = F.sum("approx_leaves").over(Window.partitionBy("account_kind"))
    is_heavy_hitter = col("approx_leaves") * 100 >= col("total_leaves") * min_percent
    return counts.withColumn("total_leaves", total_leaves).filter(
        all_not_null("account_id") & is_heavy_hitter
    )
