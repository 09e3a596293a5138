"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from greenlane.errors import SettingError
from greenlane.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _process_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="greenlane-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if not sc.master.startswith("local"):
        raise SettingError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _process_folder().name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def materialise(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder. The files are deleted on exit.

    Unlike a checkpoint, this gives Spark accurate size statistics before it plans the next join.
    If the result is small enough to broadcast, the other side avoids a shuffle. Iterative
    self-joins need this too: a checkpoint retains the size estimate, which is squared by each join
    until planning stalls. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "interim")
    df.write.options(**(options or {})).parquet(path)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)
