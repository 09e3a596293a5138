"""Quarantine invalid leaves that the date rules cannot evaluate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from greenlane.functions.leaves import has_valid_period
from greenlane.functions.logic import all_not_null, concat_true_names
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.schemas import SCHEMAS, TEXT, extend_schema
from greenlane.sources.scratch import scratch_folder
from greenlane.sources.stored import StoredTable

VALIDATED_SCHEMA = extend_schema(SCHEMAS["leaves"], faults=TEXT, shelf=TEXT)


def leave_validation_errors() -> Column:
    """Return a leave's validation errors as a comma-separated string, empty if it is valid."""
    return concat_true_names(
        {
            "no_member": isnull("member_id"),
            "no_issue_date": isnull("issue_date"),
            "no_start_date": isnull("start_date"),
            "no_status": isnull("status_code"),
            "open_period": ~all_not_null("approved_from", "approved_to"),
            "reversed_period": ~has_valid_period(),
        }
    )


class ValidatedLeaves:
    """Clean and quarantined leaves, stored as two partitions of one table.

    A single write scans the leaves once and ensures readers see each in exactly one partition.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, VALIDATED_SCHEMA, partition_by=["shelf"])

    def publish(self, leaves_df: DataFrame) -> None:
        """Validate the leaves and overwrite both partitions."""
        partition_value = when(col("faults") == "", "clean").otherwise("quarantine")
        self.table.replace(
            leaves_df.withColumn("faults", leave_validation_errors()).withColumn(
                "shelf", partition_value
            )
        )

    def clean(self) -> DataFrame:
        """Return the valid leaves, unchanged."""
        return self.table.read().filter(col("shelf") == "clean").drop("shelf", "faults")

    def quarantine(self) -> DataFrame:
        """Return the invalid leaves, with all source columns and their errors in ``faults``."""
        return self.table.read().filter(col("shelf") == "quarantine").drop("shelf")


def leave_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the leaves, write them to a scratch folder and return the quarantined records."""
    validated_leaves = ValidatedLeaves(spark, scratch_folder(spark, "leaves"))
    validated_leaves.publish(load_inputs(spark, source).leaves)
    return validated_leaves.quarantine().select("leave_id", "member_id", "faults")
