"""Column expressions for the ``intake`` and ``predictions`` tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, isnotnull, lit, try_element_at, when

from greenlane import codes
from greenlane.functions.logic import nested_literal

CLAIM_KEY = ("folio_no", "member_id")


def joined_key(separator: str = "") -> Column:
    """Concatenate the folio number and member ID; null if either is null.

    Without a separator, keys such as (12, 345) and (123, 45) collide.
    """
    folio_no, member_id = (col(column).cast("string") for column in CLAIM_KEY)
    return concat(folio_no, lit(separator), member_id)


def display_folio() -> Column:
    """Format the claim number as ``<form_code>-<folio_no>``; null if either part is null."""
    return concat(
        col("form_code").cast("string"), lit("-"), col("folio_no").cast("string")
    )


def is_auto_reviewed() -> Column:
    """Check whether an automated account reviewed the claim; never null."""
    return isnotnull("reviewer") & col("reviewer").ilike(
        f"%{codes.AUTO_ACCOUNT_MARKER}%"
    )


def final_signal() -> Column:
    """Return ``AUTO_SIGNAL`` for auto-reviewed claims and the model's signal otherwise."""
    return when(is_auto_reviewed(), codes.AUTO_SIGNAL).otherwise(col("model_signal"))


def has_usable_score() -> Column:
    """Check whether the risk score is in [0, 1], which excludes null, NaN and error sentinels."""
    return col("risk_score").between(0.0, 1.0)


def diagnosis_cap(caps: Mapping[str, int]) -> Column:
    """Return the maximum days allowed for ``dx_code``, or null. A map literal avoids a join."""
    return try_element_at(nested_literal(dict(caps), "map<string, int>"), "dx_code")
