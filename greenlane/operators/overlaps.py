"""Detect periods that overlap an earlier one without a quadratic self-join per key.

Two periods overlap if an endpoint of either lies within the other. A period that is reversed or has
a null endpoint contains nothing, but its non-null endpoints may still lie within a valid period.

Dates are bucketed into fixed-size blocks, and each period is split into one segment per block it
spans. A block has a limited number of distinct segments (560 for 32 days). Among periods that share
a segment, only the two earliest are needed, since at least one of them differs from the period
being checked. Each segment is therefore compared with a bounded number of others, regardless of how
many periods its key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from greenlane.functions.dates import TIME_BUCKET_RANGE
from greenlane.functions.logic import is_true, all_not_null
from greenlane.operators.joins import spread_join
from greenlane.operators.ordering import top_per_group

BLOCK_DAYS = 32

_FIRST_BLOCK, _LAST_BLOCK = (
    (day - date(1970, 1, 1)).days // BLOCK_DAYS for day in TIME_BUCKET_RANGE
)
_SEGMENT_COLUMNS = ("first_day", "last_day", "solid")


@dataclass(frozen=True)
class PeriodSpec:
    """Column names that describe a table of periods.

    Attributes:
        keys: Join keys. Only periods with equal, non-null keys are compared.
        identifier: Unique ID, used to exclude self-matches.
        rank: Ordering column, such as an issue date. Only an equal or lower rank can block a period.
        start: Start date, inclusive.
        end: End date, inclusive.
    """

    keys: Sequence[str]
    identifier: str
    rank: str
    start: str
    end: str


def split_into_segments(df: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Explode each period into segments with ``block``, ``first_day``, ``last_day`` and ``solid``.

    A valid period yields one segment per block, with ``solid`` true. An invalid period yields a
    one-day segment per non-null endpoint, with ``solid`` false. Days count from the Unix epoch.
    """
    start = unix_date(periods.start)
    end = unix_date(periods.end)
    is_valid = col("solid")
    block = col("block")
    first_day = col("first_day")
    last_day = when(is_valid, end).otherwise(first_day)
    block_start = when(block > _FIRST_BLOCK, block * BLOCK_DAYS)
    block_end = when(block < _LAST_BLOCK, (block + 1) * BLOCK_DAYS - 1)
    first_days = when(is_valid, array(start)).otherwise(array(start, end))
    clipped_bounds = {
        "first_day": greatest(first_day, block_start),
        "last_day": least(last_day, block_end),
    }
    return (
        df.filter(all_not_null(*periods.keys, periods.rank))
        .withColumn("solid", is_true(start <= end))
        .withColumn("first_day", explode(first_days))
        .filter(all_not_null("first_day"))
        .withColumn(
            "block", explode(sequence(block_id_of(first_day), block_id_of(last_day)))
        )
        .withColumns(clipped_bounds)
        .drop(periods.start, periods.end)
    )


def overlapped_pieces(
    pieces: DataFrame, blockers: DataFrame, periods: PeriodSpec
) -> DataFrame:
    """Return segments that overlap a blocking segment of another period of equal or lower rank."""
    join_keys = [*periods.keys, "block"]
    segment_cols = list(_SEGMENT_COLUMNS)
    order_cols = [periods.rank, periods.identifier]
    earliest = top_per_group(
        blockers, join_keys + segment_cols, order_cols, 2, "_place"
    )
    blocker_cols = {column: col(f"_{column}") for column in segment_cols + order_cols}
    earliest = earliest.select(
        *join_keys, *(col(column).alias(f"_{column}") for column in blocker_cols)
    )
    overlap_condition = (
        (blocker_cols["first_day"] <= col("last_day"))
        & (blocker_cols["last_day"] >= col("first_day"))
        & (blocker_cols["solid"] | col("solid"))
        & (blocker_cols[periods.rank] <= col(periods.rank))
        & (blocker_cols[periods.identifier] != col(periods.identifier))
    )
    return spread_join(pieces, earliest, join_keys, "left_semi", overlap_condition)


def prune_blocking_segments(
    blockers: DataFrame, periods: PeriodSpec, from_col: str, until_col: str
) -> DataFrame:
    """Drop blocking segments that cannot affect an overlap check.

    Each row is valid over ``[from_col, until_col)``; a null upper bound is open-ended. Among rows
    that share a segment, the two earliest valid on each day are retained. At most two are needed
    per validity interval, and none once two earlier open-ended rows are in effect. The output size
    per key is bounded by the date range, regardless of the number of periods.
    """
    segment_keys = [*periods.keys, "block", *_SEGMENT_COLUMNS]
    order_cols = [periods.rank, periods.identifier]
    preceding_window = Window.partitionBy(*segment_keys).orderBy(*order_cols, from_col)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    is_open_ended = isnull(until_col)
    both_valid_from = when(
        is_open_ended & all_not_null("_one_since"), greatest(from_col, "_one_since")
    )
    return (
        top_per_group(
            blockers, [*segment_keys, from_col, until_col], order_cols, 2, "_place"
        )
        .withColumn(
            "_one_since",
            F.min(when(is_open_ended, col(from_col))).over(preceding_window),
        )
        .withColumn(
            until_col, least(until_col, F.min(both_valid_from).over(preceding_window))
        )
        .filter(~is_true(col(until_col) <= col(from_col)))
        .select(*blockers.columns)
    )


def find_overlapped(
    df: DataFrame, blockers: DataFrame, periods: PeriodSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows that overlap a blocker of equal or lower rank.

    The result contains the identifier and the columns in ``keep``.
    """
    segments = split_into_segments(df, periods)
    overlapped = overlapped_pieces(
        segments, split_into_segments(blockers, periods), periods
    )
    return overlapped.select(periods.identifier, *keep).distinct()


def block_id_of(epoch_day: Column) -> Column:
    """Return the block ID for an epoch day, clamped to the supported range."""
    block = floor(epoch_day / BLOCK_DAYS).cast("int")
    return least(greatest(block, lit(_FIRST_BLOCK)), lit(_LAST_BLOCK))
