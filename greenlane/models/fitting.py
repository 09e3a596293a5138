"""Utilities for fitting models to convergence rather than for a fixed number of iterations."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    try_element_at,
)

from greenlane.functions.logic import nested_literal

# Spark estimators require an iteration limit. This leaves tolerance as the only stopping criterion.
UNLIMITED_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class LinearModel:
    """A sparse linear model: a ``terms`` array column and a weight per slot seen in training."""

    terms: Column
    weights: Mapping[int, float]

    def prediction(self) -> Column:
        """Return the weighted sum of the row's terms."""
        weights = nested_literal(dict(self.weights), "map<string, double>")

        def add_term(acc: Column, feature: Column) -> Column:
            weight = try_element_at(weights, feature["slot"].cast("string"))
            return acc + coalesce(weight, lit(0.0)) * feature["value"]

        return aggregate(self.terms, lit(0.0), add_term)


def term(slot: Column, value: Column | int = 1) -> Column:
    """Build a sparse feature struct. The value is a decimal so that sums are order-independent."""
    return struct(slot.alias("slot"), lit(value).cast("decimal(8, 5)").alias("value"))


def fit_ridge(
    df: DataFrame, terms: Column, shrinkage: float, unshrunk: Collection[int] = ()
) -> LinearModel:
    """Solve L2-regularised weighted least squares in closed form.

    ``df`` needs integer ``weight`` and ``weighted_label`` columns and the same number of terms in
    every row. Spark aggregates the normal equations, whose size depends only on the feature count.
    """
    examples = df.select("weight", "weighted_label", terms.alias("terms"))
    pairs = examples.withColumn("a", explode("terms")).withColumn("b", explode("terms"))
    sums = pairs.groupBy(col("a.slot").alias("row"), col("b.slot").alias("column")).agg(
        expr("double(sum(weight * a.value * b.value)) AS product"),
        expr("double(sum(weighted_label * a.value)) / max(size(terms)) AS moment"),
    )
    table = sums.toArrow().sort_by([("row", "ascending"), ("column", "ascending")])
    slots, matrix_indices = np.unique(
        [table["row"], table["column"]], return_inverse=True
    )

    gram = np.diag(np.where(np.isin(slots, list(unshrunk)), 0.0, shrinkage))
    gram[tuple(matrix_indices)] += table["product"].to_numpy()
    moments = np.bincount(matrix_indices[0], table["moment"].to_numpy())
    weights = np.linalg.solve(gram, moments)
    return LinearModel(terms, dict(zip(slots.tolist(), weights.tolist(), strict=True)))
