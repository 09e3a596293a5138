"""Detect spelling variants of the canonical values used by the rules."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

from greenlane import codes
from greenlane.functions.logic import nested_literal
from greenlane.operators.copies import count_duplicates
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.sources.inputs import Source, load_inputs


def normalize_spelling(column: Column | str) -> Column:
    """Convert to uppercase and strip accents, surrounding spaces and any subcode after a dot."""
    unaccented_upper = translate(upper(column), "ÁÉÍÓÚÜ", "AEIOUU")
    return trim(substring_index(unaccented_upper, ".", 1))


def count_spelling_variants(
    df: DataFrame, canonical_values: dict[str, Collection[str]]
) -> DataFrame:
    """Count the values in each column that match a canonical value only after normalization."""
    unpivoted_df = df.unpivot([], list(canonical_values), "column_name", "spelling")
    value_counts_df = count_duplicates(
        unpivoted_df, "column_name", "spelling", name="row_count"
    )
    canonical_map = nested_literal(
        {name: list(v) for name, v in canonical_values.items()},
        "map<string, array<string>>",
    )
    normalized = col("meant")
    return value_counts_df.withColumn("meant", normalize_spelling("spelling")).filter(
        array_contains(canonical_map[col("column_name")], normalized)
        & (col("spelling") != normalized)
    )


def spelling_variants(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List the misspelt codes that the rules miss because they require an exact match.

    A misspelt required value ``rejects`` a claim that should pass. A misspelt exclusion, such as
    a midwife or a capped diagnosis, ``admits`` a claim by bypassing the corresponding check.
    """
    inputs = load_inputs(spark, source)
    canonical_intake_values = {
        "continuation": [codes.FIRST_LEAVE],
        "practitioner_type": [codes.MIDWIFE],
        "dx_group": [codes.PSYCHIATRIC],
        "dx_code": policy.diagnosis_caps,
    }
    variants_df = count_spelling_variants(inputs.intake, canonical_intake_values).union(
        count_spelling_variants(inputs.predictions, {"model_signal": [codes.GREEN]})
    )
    is_required = col("column_name").isin("continuation", "model_signal")
    effect = when(is_required, "rejects").otherwise("admits").alias("effect")
    return variants_df.select("column_name", "spelling", "meant", effect, "row_count")
