"""Read source tables as Parquet file streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from greenlane.sources.files import Folder
from greenlane.sources.inputs import Inputs, Source, load_inputs, parquet_path
from greenlane.sources.schemas import SCHEMAS
from greenlane.sources.scratch import scratch_folder

REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession, table: str, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the files that arrive in ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder).select(*SCHEMAS[table].names)


def replay(
    spark: SparkSession, source: Source, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream an entire stored table in several micro-batches, for a backfill or test run.

    A Parquet table with enough files is streamed in place. Any other source is first split into
    enough files in the shared scratch directory.
    """
    df = load_inputs(spark, source).table(table)
    num_files = 0 if isinstance(source, Inputs) else len(df.inputFiles())
    if num_files >= num_batches:
        folder = parquet_path(source, table)
    else:
        folder = scratch_folder(spark, f"{table}-feed")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
        Folder(spark, folder).remove_at_exit()
        num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_feed(spark, table, folder, math.ceil(num_files / num_batches))
