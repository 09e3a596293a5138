"""Collapse duplicate rows into one row with a count, and expand them again for final output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from greenlane.session import shuffle_partitions

COPIES_PER_CHUNK = 50_000


def count_duplicates(
    df: DataFrame, *columns: Column | str, name: str = "copies"
) -> DataFrame:
    """Group by ``columns`` and return each group's row count in the column ``name``."""
    return df.groupBy(*columns).agg(count("*").alias(name))


def repeat_rows(
    df: DataFrame, clustered_by: str | None = None, number: str | None = None
) -> DataFrame:
    """Repeat each row ``copies`` times, reversing ``count_duplicates``.

    Large counts are first split into chunks and repartitioned, so no single task has to write a
    huge group of duplicates.

    Args:
        df: Rows with a positive ``copies`` count.
        clustered_by: Column to range-partition by, so that each task has few distinct values
            and a write partitioned by it produces few files.
        number: Name of an optional output column that indexes each row's copies from 0.
    """
    copies = col("copies")
    offsets = sequence(lit(0), copies - 1, lit(COPIES_PER_CHUNK))
    chunks = df.withColumn("_offset", explode(offsets))
    num_partitions = shuffle_partitions(df.sparkSession)
    if clustered_by:
        chunks = chunks.repartitionByRange(
            num_partitions, clustered_by, xxhash64(*chunks.columns)
        )
    else:
        chunks = chunks.repartition(num_partitions)
    last_index = least(col("_offset") + COPIES_PER_CHUNK, copies) - 1
    copy_index = explode(sequence("_offset", last_index))
    repeated = chunks.withColumn(number or "_number", copy_index)
    return repeated.drop("copies", "_offset", "_number")
