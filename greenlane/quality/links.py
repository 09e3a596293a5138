"""Referential integrity checks for null foreign keys, orphan rows and join fan-out."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from greenlane.functions.logic import all_not_null, total
from greenlane.operators.scenarios import summarise_scenarios
from greenlane.sources.inputs import Inputs, Source, load_inputs


class ForeignKey(NamedTuple):
    """A foreign key relationship from a child table to a parent table."""

    child: str
    child_key: str
    parent: str
    parent_key: str


FOREIGN_KEYS = (
    ForeignKey("intake", "first_leave_id", "leaves", "leave_id"),
    ForeignKey("revisions", "leave_id", "leaves", "leave_id"),
    ForeignKey("revisions", "cause_code", "causes", "cause_code"),
    ForeignKey("leaves", "cause_code", "causes", "cause_code"),
    ForeignKey("intake", "member_id", "contracts", "member_id"),
    ForeignKey("intake", "member_id", "beneficiaries", "member_id"),
)


def _get_key_occurrences(inputs: Inputs, fk_index: int, fk: ForeignKey) -> DataFrame:
    """Return one row per key occurrence in the child and parent tables of a foreign key."""
    child_df = inputs.table(fk.child).select(lit(fk_index), fk.child_key, lit(True))
    parent_df = inputs.table(fk.parent).filter(all_not_null(fk.parent_key))
    occurrences_df = child_df.union(
        parent_df.select(lit(fk_index), fk.parent_key, lit(False))
    )
    return occurrences_df.toDF("link", "key", "is_child")


def reference_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count child rows with a null key, no parent or multiple parents.

    ``joined_rows`` is the row count a left join would produce. It is computed from per-key counts
    on both sides, so the check itself never causes join fan-out.
    """
    inputs = load_inputs(spark, source)
    inputs.require(*{table for fk in FOREIGN_KEYS for table in (fk.child, fk.parent)})
    occurrences_df = reduce(
        DataFrame.union,
        (
            _get_key_occurrences(inputs, *indexed_fk)
            for indexed_fk in enumerate(FOREIGN_KEYS)
        ),
    )
    fan_out_df = (
        occurrences_df.groupBy("link", "key")
        .agg(
            count_if("is_child").alias("rows"),
            count_if(~col("is_child")).alias("matches"),
        )
        .groupBy("link", "matches", all_not_null("key").alias("has_key"))
        .agg(F.sum("rows").alias("rows"))
    )
    row_count = when(col("link") == col("number"), col("rows"))
    match_count = col("matches")
    return summarise_scenarios(
        fan_out_df,
        [(fk_index, fk.child, fk.parent) for fk_index, fk in enumerate(FOREIGN_KEYS)],
        "number int, child_table string, parent_table string",
        total(row_count).alias("child_rows"),
        total(row_count, where=~col("has_key")).alias("null_keys"),
        total(row_count, where=col("has_key") & (match_count == 0)).alias("orphans"),
        total(row_count, where=match_count > 1).alias("multiplied"),
        total(row_count * greatest(match_count, lit(1))).alias("joined_rows"),
    ).drop("number")
