"""Utilities for reading corpus tables and sampling classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, pmod, xxhash64

from greenlane.llm.texts import sanitize_text
from greenlane.operators.ordering import first_per_group

_SAMPLE_HASH_RANGE = 1 << 62


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % folds == fold``. Null ids belong to every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(True))


def sample_by_key(
    df: DataFrame, candidates: DataFrame, key: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` ``candidates`` and join each to one row of ``df``.

    Candidate keys must be unique. The keys with the lowest hashes are selected, so the sample is
    independent of partitioning. A prefilter sends only about twice ``limit`` keys to a single task.
    """
    key_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * limit + 100) / max(candidates.count(), 1))
    sampled = (
        candidates.filter(key_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(limit)
    )
    return first_per_group(
        df.join(broadcast(sampled), key), [key], [xxhash64(*df.columns)]
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``limit`` documents labelled 0 or 1.

    Other labels and null ids are ignored. Ids are deduplicated, keeping the highest label.
    """
    label = col(label_col).cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    candidates = valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    return sample_by_key(texts, candidates, "doc_id", limit).select("text", "label")
