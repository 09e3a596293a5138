"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from greenlane.operators.joins import spread_join
from greenlane.operators.ordering import with_running_totals


def exact_quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    weight: Column,
    quantiles: Mapping[str, Fraction],
    *agg_exprs: Column,
) -> DataFrame:
    """Return one row per non-null ``key_col``, with ``agg_exprs`` and the named quantiles.

    ``weight`` is the frequency of each row's value and may be zero. The quantile q of n values is
    the value at position ceil(q * n) in ascending order, or null if n is 0.
    """
    ranked = with_running_totals(df, [key_col], [value_col], {"_position": weight})
    group_stats = ranked.groupBy(key_col).agg(
        F.max("_position").alias("_size"), *agg_exprs
    )
    group_cols = [column for column in group_stats.columns if column != "_size"]
    position = col("_position")
    total_weight = col("_size")

    def build_quantile_expr(q: Fraction) -> Column:
        reaches_quantile = (position > 0) & (
            position * q.denominator >= total_weight * q.numerator
        )
        return F.min(when(reaches_quantile, col(value_col)))

    return (
        spread_join(
            ranked.select(key_col, value_col, "_position"), group_stats, [key_col]
        )
        .groupBy(*group_cols)
        .agg(*(build_quantile_expr(q).alias(name) for name, q in quantiles.items()))
    )
