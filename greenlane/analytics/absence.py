"""Duration and frequency of member absences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from greenlane.functions.dates import days_inclusive
from greenlane.functions.leaves import (
    approved_days,
    has_valid_period,
    is_adverse,
    is_granted,
    is_standing,
)
from greenlane.functions.logic import all_not_null, total
from greenlane.operators.intervals import merge_intervals, boundary_deltas
from greenlane.operators.joins import spread_join
from greenlane.sources.inputs import Source, load_inputs


def filter_valid_leaves(leaves: DataFrame) -> DataFrame:
    """Keep standing leaves with a non-null ``member_id`` and a valid period."""
    return leaves.filter(all_not_null("member_id") & is_standing() & has_valid_period())


def merge_leave_episodes(valid_leaves: DataFrame) -> DataFrame:
    """Merge each member's overlapping and adjacent leaves."""
    sum_exprs = {"leave_count": lit(1), "approved_days": approved_days()}
    return merge_intervals(
        valid_leaves, ["member_id"], "approved_from", "approved_to", sum_exprs
    ).select(
        "member_id",
        col("approved_from").alias("episode_start"),
        col("approved_to").alias("episode_end"),
        days_inclusive("approved_from", "approved_to").alias("episode_days"),
        *sum_exprs,
    )


def leave_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each member's valid leaves into continuous absence episodes.

    ``approved_days`` sums the individual leave durations, so it exceeds ``episode_days`` when
    leaves overlap.
    """
    return merge_leave_episodes(filter_valid_leaves(load_inputs(spark, source).leaves))


def daily_members_on_leave(spark: SparkSession, source: Source) -> DataFrame:
    """Count active leaves, starting leaves and absent members per day, using valid leaves only.

    Each leave adds a start and an end delta to a running sum, which avoids exploding it into days.
    A member's episodes are disjoint, so summing their deltas gives an exact distinct member count.
    """
    valid_leaves = filter_valid_leaves(load_inputs(spark, source).leaves)
    delta = col("step")
    is_member_delta = col("of_members")
    daily_deltas = (
        valid_leaves.select(
            boundary_deltas("approved_from", "approved_to"),
            lit(False).alias("of_members"),
        )
        .union(
            merge_leave_episodes(valid_leaves).select(
                boundary_deltas("episode_start", "episode_end"), lit(True)
            )
        )
        .groupBy("day")
        .agg(
            total(delta, where=~is_member_delta).alias("leave_step"),
            total(delta, where=is_member_delta).alias("member_step"),
            count_if(~is_member_delta & (delta > 0)).alias("starts"),
        )
    )
    # An unpartitioned window is safe here because there is at most one row per calendar day.
    date_window = Window.orderBy("day")
    intervals = daily_deltas.withColumns(
        {
            "running_leaves": F.sum("leave_step").over(date_window),
            "absent_members": F.sum("member_step").over(date_window),
            "last_day": date_sub(lead("day").over(date_window), 1),
        }
    )
    start_count = when(col("calendar_date") == col("day"), col("starts")).otherwise(0)
    return intervals.withColumn(
        "calendar_date", explode(sequence("day", "last_day"))
    ).select(
        "calendar_date",
        "running_leaves",
        "absent_members",
        start_count.alias("starting_leaves"),
    )


def with_member_history(leaves: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Return lookback metrics on the member's prior leaves for each leave with an issue date.

    The window runs over one row per member and day, so partition size is bounded by the date
    range. The results are then joined back to the leaves.
    """
    member_day_keys = ["member_id", "issue_date"]
    dated_leaves = leaves.filter(all_not_null(*member_day_keys))
    daily_totals = dated_leaves.groupBy(*member_day_keys).agg(
        count("*").alias("leaves"),
        count_if(is_adverse()).alias("adverse"),
        total(approved_days(), where=is_granted() & has_valid_period()).alias("days"),
    )
    member_window = Window.partitionBy("member_id").orderBy("day_number")
    lookback_window = member_window.rangeBetween(-lookback_days, -1)
    history = daily_totals.withColumn("day_number", unix_date("issue_date")).select(
        *member_day_keys,
        *(
            coalesce(F.sum(metric).over(lookback_window), lit(0)).alias(
                f"prior_{metric}"
            )
            for metric in ("leaves", "adverse", "days")
        ),
        datediff("issue_date", lag("issue_date").over(member_window)).alias(
            "days_since_previous"
        ),
    )
    leaves_with_history = spread_join(
        dated_leaves.select("leave_id", *member_day_keys), history, member_day_keys
    )
    return leaves_with_history.drop("issue_date")


def member_leave_history(spark: SparkSession, source: Source) -> DataFrame:
    """For each leave, count the member's prior-year leaves, adverse decisions and approved days."""
    return with_member_history(load_inputs(spark, source).leaves)
