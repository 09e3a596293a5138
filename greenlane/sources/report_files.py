"""Read and write the report files delivered to recipients."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from greenlane.sources.files import with_success_marker
from greenlane.sources.schemas import REPORT_SCHEMA, schema_of

# Maps each report column to the header that recipients expect.
COLUMN_HEADERS = {
    "member_id": "AFILIADO_RUT",
    "folio": "FOLIO",
    "operator_name": "OPERADOR",
    "first_leave_id": "FOLIO_INTERNO",
    "form_code": "lcc_comcod",
    "final_signal": "SEMAFORO_OVERWRITE",
}

# Spreadsheet-compatible CSV: quotes are escaped by doubling and whitespace is preserved. Nulls are
# written as empty fields, and empty strings as a pair of quotes.
FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "parquet": {},
}

# The spreadsheet row limit per sheet, minus one row for the header.
ROWS_PER_FILE = 1_048_575


def write_report(report_df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write the report to a new folder. An empty report still produces a header-only file."""
    output_df = report_df.select(
        *(col(name).alias(header) for name, header in COLUMN_HEADERS.items())
    )
    writer = with_success_marker(output_df.hint("rebalance").write)
    writer.save(
        path,
        file_format,
        maxRecordsPerFile=ROWS_PER_FILE,
        **FORMAT_OPTIONS[file_format],
    )


def read_report(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read a report written by ``write_report``, restoring its original columns and values."""
    schema = schema_of(
        **{COLUMN_HEADERS[field.name]: field.dataType for field in REPORT_SCHEMA}
    )
    # The reader parses empty strings as null by default; a unique nullValue sentinel prevents that.
    reader = spark.read.options(nullValue=uuid.uuid4().hex, mode="FAILFAST")
    return reader.load(path, file_format, schema, **FORMAT_OPTIONS[file_format]).toDF(
        *COLUMN_HEADERS
    )
