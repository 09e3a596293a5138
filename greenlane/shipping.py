"""Distribute this package to the executors so their Python workers can import it."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from greenlane.sources.files import Folder
from greenlane.sources.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per application.

    This is a no-op if the package was imported from an archive, as it was submitted with the job.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    archive_path = Folder(spark, f"{scratch_folder(spark, _PACKAGE_DIR.name)}.zip")
    archive_path.write_file(buffer.getvalue())
    archive_path.remove_at_exit()
    sc.addPyFile(archive_path.uri)
    _shipped_contexts.add(sc)
