"""A content-addressed store for WARC records.

An archive consists of two Parquet tables. ``payloads`` holds deduplicated payloads keyed by their
SHA-256. ``headers`` holds each record's raw header and payload address. Joining them reconstructs
the records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, lit, raise_error, when

from greenlane.errors import SourceError
from greenlane.llm.warc_records import strong_digest, serialize_record
from greenlane.operators.joins import spread_join
from greenlane.operators.presence import split_by_presence
from greenlane.sources.files import Folder, with_success_marker
from greenlane.sources.scratch import materialise

PAYLOAD_ADDRESS_COLUMN = "payload_address"


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``header`` and ``payload`` rows to ``path``, which must not already hold an archive.

    All rows are kept, including duplicates, and extra columns are stored with the header. Null
    payloads are treated as empty, and empty payloads have no address and are not stored.
    ``records`` is scanned three times so that only duplicate payloads are shuffled.
    """
    spark = records.sparkSession
    payload = col("payload")
    hashed = records.withColumn(
        PAYLOAD_ADDRESS_COLUMN, when(length(payload) > 0, strong_digest(payload))
    )
    _write_table(hashed.drop("payload"), f"{path}/headers")

    ref_counts = (
        spark.read.parquet(f"{path}/headers").groupBy(PAYLOAD_ADDRESS_COLUMN).count()
    )
    duplicate_keys = materialise(
        ref_counts.filter("count > 1").select(PAYLOAD_ADDRESS_COLUMN)
    )
    payloads = hashed.filter(length(payload) > 0).select(
        PAYLOAD_ADDRESS_COLUMN, "payload"
    )
    duplicates, unique = split_by_presence(
        payloads, duplicate_keys, [PAYLOAD_ADDRESS_COLUMN]
    )
    all_equal = F.min(payload) == F.max(payload)
    deduplicated = duplicates.groupBy(PAYLOAD_ADDRESS_COLUMN).agg(
        _value_or_raise(
            all_equal, F.min(payload), "different payloads have the address"
        ).alias("payload")
    )
    _write_table(unique.unionByName(deduplicated), f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each archived ``record`` as bytes, along with any extra columns stored with it.

    Raises ``SourceError`` if the archive is incomplete. A missing or corrupt payload fails the job.
    """
    if not Folder(spark, f"{path}/payloads").is_complete():
        raise SourceError(f"{path} holds no complete archive")
    headers, payloads = (
        spark.read.parquet(f"{path}/{name}") for name in ("headers", "payloads")
    )
    has_payload = col(PAYLOAD_ADDRESS_COLUMN).isNotNull()

    digest_matches = strong_digest(col("payload")) == col(PAYLOAD_ADDRESS_COLUMN)
    verified = _value_or_raise(
        digest_matches, col("payload"), "no intact payload has the address"
    )
    joined = spread_join(
        headers.filter(has_payload), payloads, [PAYLOAD_ADDRESS_COLUMN], "left"
    )
    header_only = headers.filter(~has_payload).withColumn("payload", lit(b""))
    parts = joined.withColumn("payload", verified).unionByName(header_only)
    records = parts.withColumn(
        "record", serialize_record(col("header"), col("payload"))
    )
    return records.drop("header", "payload", PAYLOAD_ADDRESS_COLUMN)


def _write_table(df: DataFrame, path: str) -> None:
    with_success_marker(df.write).parquet(path, compression="zstd")


def _value_or_raise(condition: Column, value: Column, message: str) -> Column:
    error = raise_error(concat_ws(" ", lit(message), F.hex(PAYLOAD_ADDRESS_COLUMN)))
    return when(condition, value).otherwise(error)
