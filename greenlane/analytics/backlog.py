"""Backlog metrics for leaves pending a review decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    isnull,
    lag,
    lead,
    sequence,
    to_date,
    when,
)

from greenlane.functions.logic import all_not_null, total
from greenlane.operators.copies import count_duplicates
from greenlane.operators.ordering import first_per_group
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.scratch import materialise


def build_pending_intervals(changes: DataFrame) -> DataFrame:
    """Return one (``entered_on``, ``cleared_on``) row per continuous pending interval of a leave.

    A leave is pending on a given ``day`` if its latest change as of end of day has no decision.
    """
    latest_first = [desc("known_at"), desc("change_id")]
    end_of_day_states = first_per_group(changes, ["leave_id", "day"], latest_first)
    # Each window partition has at most one row per calendar day.
    leave_window = Window.partitionBy("leave_id").orderBy("day")
    is_pending = isnull("decision_code")
    transitions = end_of_day_states.withColumn(
        "waited", lag(is_pending, 1, False).over(leave_window)
    )
    transitions = transitions.filter(is_pending != col("waited"))
    intervals = transitions.withColumn(
        "cleared_on", lead("day").over(leave_window)
    ).filter(is_pending)
    return intervals.select(col("day").alias("entered_on"), "cleared_on")


def review_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the review backlog's daily size, inflow, outflow and exact age quantiles.

    Pending intervals are pre-aggregated by start and end date, so downstream row counts are
    bounded by the date range.
    """
    changes = load_inputs(spark, source).leave_changes.filter(
        all_not_null("leave_id", "known_at")
    )
    changes = changes.withColumn("day", to_date("known_at"))
    date_range = changes.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = materialise(date_range.select(explode("days").alias("calendar_date")))
    interval_counts = materialise(
        count_duplicates(
            build_pending_intervals(changes), "entered_on", "cleared_on", name="leaves"
        )
    )

    daily_stats = calendar.join(
        _backlog_age_stats(interval_counts, calendar), "calendar_date", "left"
    )
    for event in ("entered", "cleared"):
        by_day = interval_counts.groupBy(col(f"{event}_on").alias("calendar_date"))
        daily_stats = daily_stats.join(
            by_day.agg(total("leaves").alias(event)), "calendar_date", "left"
        )
    count_cols = ["waiting", "entered", "cleared"]
    return daily_stats.fillna(0, count_cols).select(
        "calendar_date", *count_cols, "median_age", "p90_age"
    )


def _backlog_age_stats(interval_counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the backlog size and age quantiles for each day with a non-empty backlog."""
    cohort_window = Window.partitionBy("entered_on").orderBy(
        desc_nulls_first("cleared_on")
    )
    last_day = calendar.select(F.max("calendar_date")).scalar()
    # Split each entry-date cohort into intervals with a constant number of pending leaves.
    cohort_intervals = interval_counts.select(
        "entered_on",
        F.sum("leaves").over(cohort_window).alias("leaves"),
        coalesce(lead("cleared_on").over(cohort_window), "entered_on").alias("first"),
        coalesce(date_sub("cleared_on", 1), last_day).alias("last"),
    )
    daily_cohorts = cohort_intervals.withColumn(
        "calendar_date", explode(sequence("first", "last"))
    )
    age_window = Window.partitionBy("calendar_date").orderBy(desc("entered_on"))
    rank_exprs = {
        "position": F.sum("leaves").over(age_window),
        "waiting": F.sum("leaves").over(Window.partitionBy("calendar_date")),
    }

    def age_at_decile(decile: int) -> Column:
        reaches_decile = col("position") * 10 >= col("waiting") * decile
        return F.min(when(reaches_decile, datediff("calendar_date", "entered_on")))

    by_day = daily_cohorts.withColumns(rank_exprs).groupBy("calendar_date", "waiting")
    return by_day.agg(
        age_at_decile(5).alias("median_age"), age_at_decile(9).alias("p90_age")
    )
