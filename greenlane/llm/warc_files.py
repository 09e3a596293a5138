"""Read and write standard ``.warc.gz`` files for interoperability with other tools."""

from __future__ import annotations

import gzip
import io
import itertools
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from greenlane.errors import SourceError
from greenlane.llm.task_files import create_empty_folder, open_file, publishing
from greenlane.llm.texts import SLICE_BYTES, map_batches
from greenlane.llm.warc_records import BLANK_LINE
from greenlane.sources.files import with_success_marker

# Spark readers skip names that start with an underscore.
INDEX_FOLDER = "_index"


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the non-null ``record`` values to a new folder, one file per partition.

    Each record is a separate gzip member. An index with each record's ``file``, ``offset`` and
    ``size`` is written last.
    """
    folder = create_empty_folder(records.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with publishing(folder, file_name) as stream:
            for batch in itertools.chain([first_batch], batches):
                index_entries = []
                for record in batch["record"].to_pylist():
                    offset, size = stream.tell(), stream.write(
                        gzip.compress(record, 6, mtime=0)
                    )
                    index_entries.append(
                        {"file": file_name, "offset": offset, "size": size}
                    )
                yield pa.RecordBatch.from_pylist(index_entries)

    non_null_records = records.select("record").filter(col("record").isNotNull())
    index = map_batches(
        non_null_records, write_partition, "file string, offset long, size long"
    )
    with_success_marker(index.write).parquet(f"{path}/{INDEX_FOLDER}")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``position`` and ``record`` from the folder's .warc and .warc.gz files.

    Each file is streamed by a single task. A truncated or non-WARC file fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in itertools.chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with open_file(uri) as file:
                is_gzipped = uri.endswith(".gz")
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if is_gzipped
                    else io.BufferedReader(file)
                )
                records = _iter_records(stream, uri)
                for _, group in itertools.groupby(
                    records, lambda pair: pair[0] // SLICE_BYTES
                ):
                    rows = [
                        {"file": uri, "position": pos, "record": record}
                        for pos, record in group
                    ]
                    yield pa.RecordBatch.from_pylist(rows)

    listing = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    files = listing.select(col("_metadata.file_path").alias("file"))
    return map_batches(
        files, read_partition, "file string, position long, record binary"
    )


def _iter_records(stream: BinaryIO, uri: str) -> Iterator[tuple[int, bytes]]:
    """Yield each record with its byte offset in the uncompressed file."""
    position, terminator = 0, BLANK_LINE.encode()
    while version := stream.readline():
        lines, length = [version], None
        while lines[-1].strip():
            lines.append(stream.readline())
            field, _, value = lines[-1].partition(b":")
            if field.lower() == b"content-length":
                length = int(value) + len(terminator)
        body = stream.read(length or 0)
        if (
            not version.startswith(b"WARC/")
            or len(body) != length
            or not body.endswith(terminator)
        ):
            raise SourceError(f"{uri} has no whole WARC record at byte {position}")
        record = b"".join([*lines, body])
        yield position, record
        position += len(record)
