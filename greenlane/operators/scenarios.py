"""Aggregate a table for a small, fixed list of scenarios in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from greenlane.functions.logic import nested_literal


def summarise_scenarios(
    df: DataFrame, scenarios: Sequence[tuple], schema: str, *agg_exprs: Column
) -> DataFrame:
    """Return one row per scenario, with its parameters and the aggregates over all of ``df``.

    Every row is replicated per scenario, so pre-aggregate ``df`` as much as possible. An all-null
    row is added so that each scenario appears even for empty input; aggregates must ignore it.

    Args:
        df: The DataFrame to aggregate.
        scenarios: Parameter values for each scenario: numbers, booleans or strings.
        schema: DDL schema of those values, such as ``"name string, bound int"``.
        agg_exprs: Aggregate expressions over the columns of ``df`` and of the scenario.
    """
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, values, strict=True)) for values in scenarios
    ]
    exploded_scenarios = inline(nested_literal(records, ArrayType(struct_type)))
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    padded = df.unionByName(null_row, allowMissingColumns=True)
    return (
        padded.select("*", exploded_scenarios)
        .groupBy(*struct_type.names)
        .agg(*agg_exprs)
    )
