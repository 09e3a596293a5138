"""Deduplicate the report and partition it into one worklist per submitting operator."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, left, lit, regexp_replace, sha2

from greenlane.plans.report import build_report_with_counts
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.snapshot import SNAPSHOT_DATE
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.schemas import BIGINT, REPORT_SCHEMA, TEXT, extend_schema
from greenlane.sources.scratch import scratch_folder
from greenlane.sources.stored import StoredTable

WORKLIST_SCHEMA = extend_schema(REPORT_SCHEMA, copies=BIGINT, worklist=TEXT)


def worklist_name(operator_name: Column) -> Column:
    """Build an operator's partition value from a sanitised prefix and a hash of the full name.

    The raw name is unsafe: partition directory names cannot distinguish null from an empty string,
    are limited in length, and are case-insensitive on some file systems.
    """
    prefix = left(regexp_replace(operator_name, "[^A-Za-z0-9]", "_"), lit(40))
    return coalesce(
        concat(prefix, lit("-"), sha2(operator_name, 224)), lit("no-operator")
    )


class Worklists:
    """The current worklists, stored as one Parquet partition per operator."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, WORKLIST_SCHEMA, partition_by=["worklist"]
        )

    def publish(
        self, inputs: Inputs, run_date: date, policy: Policy = STANDARD_POLICY
    ) -> None:
        """Overwrite all worklists at once. Operators with no claims for ``run_date`` get none."""
        worklists_df = (
            build_report_with_counts(inputs, run_date, policy)
            .groupBy(*REPORT_SCHEMA.names)
            .agg(F.sum("copies").alias("copies"))
            .withColumn("worklist", worklist_name(col("operator_name")))
        )
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        self.table.replace(worklists_df.hint("rebalance", "worklist"))

    def read(self) -> DataFrame:
        """Return all worklists; ``copies`` counts each row's occurrences in the report."""
        return self.table.read().drop("worklist")

    def read_one(self, operator_name: str | None) -> DataFrame:
        """Return one operator's worklist, using partition pruning to skip the others."""
        partition_value = worklist_name(lit(operator_name).cast("string"))
        return (
            self.table.read()
            .filter(col("worklist") == partition_value)
            .drop("worklist")
        )


def operator_worklists(
    spark: SparkSession,
    source: Source,
    run_date: date = SNAPSHOT_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Publish the worklists to a scratch directory and read them back."""
    worklists = Worklists(spark, scratch_folder(spark, "worklists"))
    worklists.publish(load_inputs(spark, source), run_date, policy)
    return worklists.read()
