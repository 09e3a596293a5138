"""Profile every source column, since nulls silently exclude claims from the report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    grouping_id,
    isnull,
    lit,
    when,
)

from greenlane.functions.logic import total
from greenlane.operators.scenarios import summarise_scenarios
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.schemas import SOURCE_SCHEMAS

WHOLE_ROW = "*"


def compute_column_statistics(table: str, df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts for each column and for ``WHOLE_ROW`` in one scan.

    Partial aggregation runs before the shuffle, so a frequent value shuffles only one row per task.
    """
    columns = df.columns
    grouping_flags = [grouping(column) == 0 for column in columns]
    grouped_column = coalesce(
        *(when(flag, column) for flag, column in zip(grouping_flags, columns))
    )
    is_null = coalesce(
        *(when(flag, isnull(column)) for flag, column in zip(grouping_flags, columns))
    )
    is_whole_row = grouping_id() == 0
    value_counts_df = df.groupingSets(
        [columns, *([column] for column in columns)], *columns
    ).agg(
        when(is_whole_row, WHOLE_ROW).otherwise(grouped_column).alias("counted_column"),
        (~is_whole_row & is_null).alias("is_null"),
        count("*").alias("copies"),
    )
    return value_counts_df.groupBy(
        lit(table).alias("counted_table"), "counted_column"
    ).agg(
        F.sum("copies").alias("rows"),
        total("copies", where=col("is_null")).alias("nulls"),
        count_if(~col("is_null")).alias("values"),
    )


def input_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all eight source schemas, and count nulls and distinct values in every column.

    ``surplus_rows`` is the number of exact duplicate rows in a table, excluding first occurrences.
    """
    inputs = load_inputs(spark, source)
    inputs.require(*SOURCE_SCHEMAS)
    stats_dfs = [
        compute_column_statistics(table, inputs.table(table))
        for table in SOURCE_SCHEMAS
    ]
    matches_table = col("counted_table") == col("table_name")
    matches_column = matches_table & (col("counted_column") == col("column_name"))
    is_whole_row = matches_table & (col("counted_column") == WHOLE_ROW)
    return summarise_scenarios(
        reduce(DataFrame.union, stats_dfs),
        [
            (table, column)
            for table, schema in SOURCE_SCHEMAS.items()
            for column in schema.names
        ],
        "table_name string, column_name string",
        total("rows", where=matches_column).alias("row_count"),
        total("nulls", where=matches_column).alias("null_count"),
        total("values", where=matches_column).alias("distinct_count"),
        total(col("rows") - col("values"), where=is_whole_row).alias("surplus_rows"),
    )
