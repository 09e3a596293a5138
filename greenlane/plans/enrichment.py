"""Enrich received claims with leave details, review entries and cause labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from greenlane.functions.logic import is_true, all_not_null
from greenlane.operators.joins import spread_join
from greenlane.operators.ordering import first_per_group, with_row_numbers
from greenlane.operators.skew import has_hot_key
from greenlane.sources.inputs import Source, load_inputs

# Review entries are sorted by timestamp. The other columns break ties for a deterministic order.
REVISION_COLUMNS = (
    "entered_at",
    "justification",
    "cause_code",
    "cause_label",
    "cause_label2",
)


def revision_order() -> list[Column]:
    """Return the sort order for a leave's labelled review entries."""
    return [asc_nulls_last(column) for column in REVISION_COLUMNS]


def with_cause_labels(df: DataFrame, causes: DataFrame) -> DataFrame:
    """Left-join labels on ``cause_code``. Unknown codes get nulls; duplicate lookup rows fan out."""
    return spread_join(df, causes, ["cause_code"], "left")


def with_leave(
    claims: DataFrame, leaves: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left-join the given leave columns on ``first_leave_id``. Unmatched claims get nulls."""
    leave_lookup = leaves.select(col("leave_id").alias("first_leave_id"), *columns)
    return spread_join(claims, leave_lookup, ["first_leave_id"], "left")


def leave_details(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each received claim with its leave and that leave's cause labels."""
    inputs = load_inputs(spark, source)
    claims = with_leave(
        inputs.intake.select("folio_no", "member_id", "first_leave_id"),
        inputs.leaves,
        col("member_id").alias("leave_member_id"),
        "issue_date",
        "decision_code",
        "cause_code",
    )
    return with_cause_labels(claims, inputs.causes)


def ranked_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Label and deduplicate each leave's review entries, then number them chronologically."""
    inputs = load_inputs(spark, source)
    labelled = with_cause_labels(
        inputs.revisions.filter(all_not_null("leave_id")), inputs.causes
    )
    is_skewed = has_hot_key(["leave_id"], inputs.revisions)
    ranked = with_row_numbers(
        labelled.distinct(), ["leave_id"], revision_order(), "revision_no", is_skewed
    )
    return ranked.select("leave_id", col("revision_no").cast("int"), *REVISION_COLUMNS)


def claim_first_revision(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join each received claim to the earliest review entry of its leave."""
    inputs = load_inputs(spark, source)
    labelled = with_cause_labels(inputs.revisions, inputs.causes)
    first_revisions = first_per_group(labelled, ["leave_id"], revision_order()).select(
        col("leave_id").alias("first_leave_id"),
        lit(True).alias("has_revision"),
        *REVISION_COLUMNS,
    )
    claims = inputs.intake.select("folio_no", "member_id", "first_leave_id")
    joined = spread_join(claims, first_revisions, ["first_leave_id"], "left")
    return joined.withColumn("has_revision", is_true("has_revision"))
