"""Operators on date intervals with inclusive start and end dates.

Each operator first aggregates to one row per key and day. The input to a window or the right side
of a join is therefore bounded by the number of days, however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lead,
    lit,
    struct,
)

from greenlane.functions.logic import is_true, all_not_null
from greenlane.operators.joins import spread_join
from greenlane.operators.skew import SaltingStrategy


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals into contiguous spans.

    Intervals with a null key, a null bound or reversed bounds are ignored.
    Returns the keys, ``start``, ``end`` and the total of each expression in ``sums`` per span.
    """
    sums = sums or {}
    per_day = (
        intervals.filter(all_not_null(*keys) & (col(start) <= col(end)))
        .groupBy(*keys, start)
        .agg(
            F.max(end).alias("_end"),
            *(F.sum(value).alias(name) for name, value in sums.items()),
        )
    )
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max("_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        per_day.withColumn("_after_gap", datediff(start, prev_max_end) > 1)
        .withColumn("_span", count_if("_after_gap").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min(start).alias(start),
            F.max("_end").alias(end),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("_span")
    )


def boundary_deltas(start: str, end: str) -> Column:
    """Generate two (``day``, ``step``) rows: +1 on the start date and -1 on the day after the end.

    The running sum of ``step`` is the number of intervals active on a day.
    """
    start_delta = struct(col(start).alias("day"), lit(1).alias("step"))
    end_delta = struct(date_add(end, 1).alias("day"), lit(-1).alias("step"))
    return inline(array(start_delta, end_delta))


def find_gaps(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the gaps between each key's intervals as ``gap_start`` and ``gap_end``."""
    next_start = lead(start).over(Window.partitionBy(*keys).orderBy(start))
    gaps = merge_intervals(intervals, keys, start, end).select(
        *keys,
        date_add(end, 1).alias("gap_start"),
        date_sub(next_start, 1).alias("gap_end"),
    )
    return gaps.filter(all_not_null("gap_end"))


def mark_within_any_interval(
    rows: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    start: str,
    end: str,
    name: str,
    salting: SaltingStrategy | None = None,
) -> DataFrame:
    """Add the flag ``name``, true if the row's ``day`` falls in any interval with the same key.

    Intervals are first merged into disjoint spans, so the join never duplicates rows.
    ``salting`` distributes hot keys across tasks; see ``spread_join``.
    """
    spans = merge_intervals(intervals, keys, start, end)
    spans = spans.withColumnsRenamed({start: "_start", end: "_end"})
    in_span = col(day).between(col("_start"), col("_end"))
    joined = spread_join(rows, spans, keys, "left", in_span, salting)
    return joined.withColumn(name, all_not_null("_start")).drop("_start", "_end")


def mark_adjacent_successors(
    rows: DataFrame,
    predecessors: DataFrame,
    keys: Sequence[str],
    *,
    identifier: str,
    start: str,
    end: str,
    name: str,
    gap_days: int = 1,
) -> DataFrame:
    """Add the flag ``name``, true if the row starts ``gap_days`` after a lower-ID predecessor ends.

    Only the minimum identifier among predecessors ending on the same day matters, which reduces
    the self-join to a lookup by key and day.
    """
    min_ids = predecessors.groupBy(*keys, date_add(end, gap_days).alias(start)).agg(
        F.min(identifier).alias("_lowest")
    )
    joined = spread_join(rows, min_ids, [*keys, start], "left")
    return joined.withColumn(name, is_true(col("_lowest") < col(identifier))).drop(
        "_lowest"
    )
