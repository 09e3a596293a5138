"""Ordered window operations that scale to arbitrarily large groups.

A window sends each group to one task. With ``split`` enabled, these operators instead
range-partition the rows by key and sort order, which divides a large group into consecutive ranges.
Each range is aggregated independently, then combined with the aggregate of the preceding ranges.
This costs an extra shuffle and a checkpoint, so callers disable it when ``has_hot_key`` finds no
skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    last,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
)

from greenlane.functions.logic import all_of
from greenlane.sources.scratch import checkpoint

RANGE_ID_COLUMN = "_slice"

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, name: str
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in the column ``name``.

    For limits up to ``windowGroupLimitThreshold``, Spark also applies the limit before the
    shuffle, so each task shuffles at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def with_range_ids(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition by key and sort order, and add the partition ID as ``RANGE_ID_COLUMN``.

    Spark resamples the bounds on each evaluation, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        RANGE_ID_COLUMN, spark_partition_id()
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, Column],
    split: bool = True,
) -> DataFrame:
    """Add a running total of each amount within the group, including the current row."""

    def add(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))

    prior_sums = _aggregate_preceding_rows(
        df, keys, order_by, amounts, F.sum, add, split
    )
    return prior_sums.withColumns(
        {name: add(col(name), expr) for name, expr in amounts.items()}
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Order, name: str, split: bool = True
) -> DataFrame:
    """Number each group's rows from 1, without gaps."""
    return with_running_totals(df, keys, order_by, {name: lit(1)}, split)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    split: bool = True,
) -> DataFrame:
    """Add the last non-null value of each expression over the group's preceding rows."""

    def last_non_null(value: Column) -> Column:
        return last(value, ignorenulls=True)

    def prefer_later(earlier: Column, later: Column) -> Column:
        return coalesce(later, earlier)

    return _aggregate_preceding_rows(
        df, keys, order_by, values, last_non_null, prefer_later, split
    )


def with_preceding_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    split: bool = True,
) -> DataFrame:
    """Add the minimum non-null value of each expression over the group's preceding rows."""
    return _aggregate_preceding_rows(df, keys, order_by, values, F.min, least, split)


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    agg_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column, Column], Column],
    split: bool,
) -> DataFrame:
    """Add the ``agg_fn`` aggregate of each value over the rows strictly before the current row.

    ``merge_fn`` must merge the partial aggregates of two consecutive ranges of rows.
    """

    def apply_window(
        data: DataFrame, group: Sequence[str], order: Order, exprs: Mapping
    ) -> DataFrame:
        window = (
            Window.partitionBy(*group)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return data.withColumns(
            {name: agg_fn(expr).over(window) for name, expr in exprs.items()}
        )

    if not split:
        return apply_window(df, keys, order_by, values)

    range_keys = [*keys, RANGE_ID_COLUMN]
    is_last = (
        lead(RANGE_ID_COLUMN)
        .over(Window.partitionBy(*range_keys).orderBy(*order_by))
        .isNull()
    )
    partials = apply_window(
        with_range_ids(df, keys, order_by), range_keys, order_by, values
    )
    partials = checkpoint(partials.withColumn("_is_last", is_last))

    prefix_cols = {name: f"_carried_{name}" for name in values}
    range_aggs = {
        prefix_cols[name]: merge_fn(col(name), expr) for name, expr in values.items()
    }
    prefixes = apply_window(
        partials.filter("_is_last"), keys, [RANGE_ID_COLUMN], range_aggs
    )
    prefixes = prefixes.filter(
        ~all_of(isnull(column) for column in prefix_cols.values())
    )
    prefixes = prefixes.select(
        struct(*range_keys).alias("_part"), *prefix_cols.values()
    )

    # Safe to broadcast: only a range's first group can start earlier, so at most one row per range.
    joined = partials.join(
        broadcast(prefixes), struct(*range_keys) == col("_part"), "left"
    )
    merged_aggs = [
        merge_fn(col(prefix_cols[name]), col(name)).alias(name) for name in values
    ]
    return joined.select(*df.columns, *merged_aggs)
