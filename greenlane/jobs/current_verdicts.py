"""Maintain the latest model verdict per claim, handling duplicate, late and replayed batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from greenlane.functions.claims import CLAIM_KEY
from greenlane.functions.dates import wall_clock
from greenlane.functions.logic import is_true, all_not_null
from greenlane.operators.ordering import first_per_group
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.schemas import BIGINT, DOUBLE, TEXT, TIME, schema_of
from greenlane.sources.scratch import scratch_folder
from greenlane.sources.stored import KeyedTable

VERDICT_SCHEMA = schema_of(
    folio_no=BIGINT,
    member_id=BIGINT,
    model_signal=TEXT,
    risk_score=DOUBLE,
    scored_at=TIME,
)


def verdict_sort_order() -> list[Column]:
    """Order verdicts latest first, breaking ties by highest risk, then by signal code point."""
    return [
        desc_nulls_last("scored_at"),
        desc_nulls_last("risk_score"),
        asc_nulls_last("model_signal"),
    ]


class CurrentVerdicts:
    """A table with one verdict per claim, independent of how batches are split or ordered."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, VERDICT_SCHEMA, CLAIM_KEY)

    def read(self) -> DataFrame:
        """Return the current verdict for each claim."""
        return self.table.read()

    def merge(self, predictions: DataFrame) -> None:
        """Upsert each claim's top-ranked prediction if it ranks above any existing verdict."""
        incoming = predictions.filter(all_not_null(*CLAIM_KEY)).select(
            *VERDICT_SCHEMA.names
        )
        existing = self.table.read(matching=incoming.select(*CLAIM_KEY))
        candidates = incoming.withColumn("is_new", lit(True)).union(
            existing.withColumn("is_new", lit(False))
        )
        latest = first_per_group(
            candidates, CLAIM_KEY, [*verdict_sort_order(), "is_new"]
        )
        self.table.upsert(latest.filter("is_new"))


def latest_verdict_upsert(
    spark: SparkSession, source: Source, recent_from: date = date(2024, 1, 27)
) -> DataFrame:
    """Build the current verdicts table in a scratch directory and return it.

    Recent predictions are merged first, then the backlog, then the recent ones again to simulate
    a retry.
    """
    predictions = load_inputs(spark, source).predictions
    is_recent = col("scored_at") >= wall_clock(recent_from)
    verdicts = CurrentVerdicts(spark, scratch_folder(spark, "verdicts"))
    for batch_filter in (is_recent, ~is_true(is_recent), is_recent):
        verdicts.merge(predictions.filter(batch_filter))
    return verdicts.read()
