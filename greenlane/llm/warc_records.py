"""WARC records (ISO 28500) as columns: making them from pages, and taking them apart.

A record is its ``header``, its ``payload`` and a closing blank line. The header holds the exact
bytes of the WARC fields and, in an HTTP record, of the HTTP headers.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    get,
    length,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    split_part,
    substring,
    unhex,
    when,
)

from greenlane.functions.logic import unique_column_name
from greenlane.llm.texts import sanitize_text
from greenlane.operators.presence import bitmap_filtered_join
from greenlane.sources.scratch import materialise

BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1_000

# Fields of our own, which tie a record to the rows of ``pages``.
PAGE_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Return ``header`` and ``payload`` of a record for each ``page_id``, ``url`` and ``html``.

    Of the pages with equal payloads of ``min_revisit_bytes`` or more, that with the largest id is
    a response, and the others are revisits of it without a payload. Rows that tie for that id are
    all responses, and a null id is the lowest. A null page is empty, a null address is written as
    ``about:blank``, and other columns are ignored.
    """
    payload = sanitize_text("html").cast("binary")
    may_repeat = length(payload) >= min_revisit_bytes
    captures = pages.select(
        col("page_id").cast("long"),
        _target_uri(col("url")).alias("uri"),
        payload.alias("payload"),
        when(may_repeat, strong_digest(payload)).alias("content"),
    )
    groups = captures.groupBy("content").agg(
        F.max("page_id").alias("original"), count("content").alias("copies")
    )
    originals = materialise(groups.filter("copies > 1").drop("copies"))

    page = col("page_id")
    original = col("original")
    digest = col("sha1")
    is_revisit = original.isNotNull() & ~original.eqNullSafe(page)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(page, digest, date),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha1:"), digest),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id(original, digest, date)),
            PAGE_FIELD: page,
            REFERS_TO_PAGE_FIELD: when(is_revisit, original),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http) + length(body),
        },
    )
    paired = bitmap_filtered_join(captures, originals, ["content"], "left")
    return paired.withColumn("sha1", sha1("payload")).select(
        concat(warc, http).cast("binary").alias("header"), body.alias("payload")
    )


def serialize_record(header: Column, payload: Column) -> Column:
    """The bytes of the record."""
    return concat(header, payload, lit(BLANK_LINE.encode()))


def split_records(records: DataFrame) -> DataFrame:
    """Replace the binary column ``record`` by the ``header`` and ``payload`` that make it up."""
    record = col("record")
    cut = unique_column_name(records, "cut")
    # In this character set every byte is one character.
    characters = decode(record, "ISO-8859-1")
    lines = r"(?:[^\r\n]++\r\n)++\r\n"
    http_record = (
        rf"(?=(?:[^\r\n]++\r\n)*?(?i:content-type:\s*application/http)){lines}{lines}"
    )
    header = regexp_extract(characters, rf"(?s)^(?:{http_record}|{lines})(?=.{{4}})", 0)
    payload_size = length(record) - col(cut) - len(BLANK_LINE)
    parts = {
        "header": substring(record, 1, col(cut)),
        "payload": substring(record, col(cut) + 1, payload_size),
    }
    return (
        records.withColumn(cut, length(header)).withColumns(parts).drop("record", cut)
    )


def warc_field(header: Column, name: str) -> Column:
    """The value of a WARC field, whose name may be in any case; null if there is none."""
    return _extract_field(
        split_part(_decode_header(header), lit(BLANK_LINE), lit(1)), name
    )


def http_field(header: Column, name: str) -> Column:
    """The value of an HTTP header, whose name may be in any case; null if there is none."""
    return _extract_field(
        split_part(_decode_header(header), lit(BLANK_LINE), lit(2)), name
    )


def strong_digest(payload: Column) -> Column:
    """The SHA-256 of the bytes."""
    return unhex(sha2(payload, 256))


def _decode_header(header: Column) -> Column:
    return make_valid_utf8(header.cast("string"))


def _extract_field(lines: Column, name: str) -> Column:
    return get(regexp_extract_all(lines, lit(rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)")), 0)


def _format_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """A header and its closing blank line. Null fields are left out."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _target_uri(url: Column) -> Column:
    """The address, with the characters escaped that would end a field."""
    uri = coalesce(url.cast("string"), lit("about:blank"))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _record_id(page_id: Column, digest: Column, date: str) -> Column:
    """A name-based UUID, so that a task that is run again writes the same bytes."""
    name = md5(concat_ws("/", lit(date), page_id.cast("string"), digest))
    return regexp_replace(
        name, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
