"""Byte-for-byte round-trip tests for WARC files and archives, using synthetic records."""

import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import lit, substring

from greenlane.errors import SourceError
from greenlane.llm import warc_archive
from greenlane.llm.queries import archive_round_trip
from greenlane.llm.warc_archive import read_archive, write_archive
from greenlane.llm.warc_files import read_warc_files, write_warc_files
from greenlane.llm.warc_records import (
    build_page_records,
    split_records,
    warc_field,
    serialize_record,
)
from tests.llm.samples import with_extra_columns
from tests.support import to_multiset, make_dataframe, to_tuples

PAGES_DDL = "page_id long, url string, html string"
AT_LIMIT, UNDER_LIMIT = "é" * 500, "x" * 999
ADVERSARIAL_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0" * 100_000

# (page_id, url, html, expected record type, expected ID of the referenced page)
EDGE_CASE_PAGES = [
    (1, "http://a.example/ü x\r\nWARC-Type: evil", AT_LIMIT, "revisit", 10),
    (9, None, AT_LIMIT, "revisit", 10),
    (10, "u", AT_LIMIT, "response", None),
    (10, "u", AT_LIMIT, "response", None),
    (None, "u", AT_LIMIT, "revisit", 10),
    (2, "u", UNDER_LIMIT, "response", None),
    (3, "u", UNDER_LIMIT, "response", None),
    (4, "", None, "response", None),
    (5, "u", "", "response", None),
    (6, "u", ADVERSARIAL_PAYLOAD, "response", None),
]


def make_external_record(kind: str, content_type: str, block: bytes) -> bytes:
    fields = f"warc-type:{kind}\r\ncontent-type:  {content_type}\r\nCONTENT-LENGTH: {len(block)}"
    return f"WARC/1.0\r\n{fields}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_round_trip_query_returns_metadata_for_every_page(spark, tmp_path, pages):
    pages_df = with_extra_columns(
        make_dataframe(spark, [page[:3] for page in pages], PAGES_DDL),
        "payload",
        "original",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = Counter()
    for page_id, _, html, *record_metadata in pages:
        payload = (html or "").encode()
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_metadata
        ] += 1
    assert to_multiset(archive_round_trip(spark, str(tmp_path))) == expected


def test_page_records_round_trip_through_warc_files(spark, tmp_path):
    pages_df = make_dataframe(spark, [page[:3] for page in EDGE_CASE_PAGES], PAGES_DDL)
    records_df = build_page_records(pages_df, datetime(2024, 1, 29, tzinfo=UTC)).cache()
    serialized_df = records_df.select(
        serialize_record(records_df.header, records_df.payload).alias("record")
    )
    write_warc_files(serialized_df, f"{tmp_path}/a b")
    actual_df = split_records(read_warc_files(spark, f"{tmp_path}/a b"))
    assert to_multiset(actual_df.select("header", "payload")) == to_multiset(records_df)

    field_names = ("warc-type", "warc-record-id", "warc-refers-to")
    rows = to_tuples(
        records_df.select(
            *(warc_field(records_df.header, name) for name in field_names)
        )
    )
    response_ids = {record_id for kind, record_id, _ in rows if kind == "response"}
    assert all(
        (refers_to in response_ids) == (kind == "revisit")
        for kind, _, refers_to in rows
    )
    records_df.unpersist()


def test_external_records_round_trip_with_deduplicated_payloads(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\n"
    records = [
        make_external_record(
            "response", "application/http", b"HTTP/1.0 200\r\nA: \xff\r\n\r\n" + body
        ),
        make_external_record(
            "response", "Application/HTTP", b"HTTP/1.1 404 No\r\n\r\n" + body
        ),
        make_external_record("resource", "image/png", body),
        make_external_record("request", "application/http", b"GET / HTTP/1.1"),
        make_external_record("metadata", "text/plain", b""),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    original_df = read_warc_files(spark, str(tmp_path))
    assert to_multiset(original_df.select("record")) == Counter(
        (record,) for record in records * 2
    )

    write_archive(split_records(original_df), f"{tmp_path}/archive")
    assert to_multiset(read_archive(spark, f"{tmp_path}/archive")) == to_multiset(
        original_df
    )
    payloads_df = spark.read.parquet(f"{tmp_path}/archive/payloads")
    assert to_multiset(payloads_df.select("payload")) == {
        (body,): 1,
        (b"GET / HTTP/1.1",): 1,
    }


def test_read_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_external_record("resource", "text/plain", b"abc")[:-2]
    )
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_read_rejects_corrupt_or_incomplete_archive(spark, tmp_path):
    write_archive(
        make_dataframe(spark, [(b"h", b"abc")], "header binary, payload binary"),
        f"{tmp_path}/a",
    )
    spark.read.parquet(f"{tmp_path}/a/headers").write.parquet(f"{tmp_path}/b/headers")
    with pytest.raises(SourceError):
        read_archive(spark, f"{tmp_path}/b")
    corrupted_df = spark.read.parquet(f"{tmp_path}/a/payloads").withColumn(
        "payload", lit(b"abd")
    )
    corrupted_df.write.parquet(f"{tmp_path}/b/payloads")
    with pytest.raises(SparkRuntimeException, match="no intact payload"):
        read_archive(spark, f"{tmp_path}/b").collect()


def test_write_detects_digest_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc_archive, "strong_digest", lambda payload: substring(payload, 1, 1)
    )
    records_df = make_dataframe(
        spark, [(b"h", b"abc"), (b"h", b"abd")], "header binary, payload binary"
    )
    with pytest.raises(SparkRuntimeException, match="different payloads"):
        write_archive(records_df, str(tmp_path))
