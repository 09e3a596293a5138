"""Validate the first-leave flag on claims against the leave history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from greenlane import codes
from greenlane.functions.logic import all_not_null
from greenlane.operators.asof import asof_join
from greenlane.operators.skew import has_hot_key
from greenlane.sources.inputs import Source, load_inputs


def continuation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find leaves that are incorrectly flagged as a first leave or as a continuation.

    A leave is a continuation if the same member has a leave with a lower ID that ends the day
    before it starts, regardless of its decision. ``previous_leave_id`` is the highest such ID.
    """
    inputs = load_inputs(spark, source)
    join_keys = ["member_id", "start_date"]
    flags_df = (
        inputs.intake.filter(
            col("continuation").isin(codes.FIRST_LEAVE, codes.CONTINUATION)
        )
        .select(col("first_leave_id").alias("leave_id"), "continuation")
        .distinct()
    )
    starts_df = inputs.leaves.filter(all_not_null(*join_keys)).select(
        "leave_id", *join_keys
    )
    ends_df = inputs.leaves.select(
        "member_id",
        date_add("approved_to", 1).alias("start_date"),
        col("leave_id").alias("previous_leave_id"),
    )
    joined_df = asof_join(
        starts_df.join(flags_df, "leave_id"),
        ends_df,
        join_keys,
        at="leave_id",
        event_at="previous_leave_id",
        strict=True,
        split=has_hot_key(join_keys, starts_df, ends_df),
    )
    is_mismatch = all_not_null("previous_leave_id") != (
        col("continuation") == codes.CONTINUATION
    )
    return joined_df.filter(is_mismatch).select(
        "leave_id", "member_id", "continuation", "previous_leave_id"
    )
