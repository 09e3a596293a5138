"""Save and load bounded-size model parameters on any file system that Spark can read."""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from greenlane.errors import SourceError
from greenlane.sources.files import Folder

PARAMETERS_FILE = "parameters.npz"


def save_parameters(spark: SparkSession, path: str, **parameters: ArrayLike) -> None:
    """Write the parameters without overwriting. Call this last, as it marks the model complete."""
    target = Folder(spark, path) / PARAMETERS_FILE
    if target.exists():
        raise FileExistsError(f"{path} already holds a model")
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **parameters)
    target.write_file(buffer.getvalue())


def load_parameters(spark: SparkSession, path: str, *names: str) -> list[np.ndarray]:
    """Load the named parameters. Raise ``SourceError`` for an incomplete or incompatible model."""
    source = Folder(spark, path) / PARAMETERS_FILE
    file = source.exists() and spark.read.format("binaryFile").load(source.path).first()
    if not file:
        raise SourceError(f"{path} holds no complete model")
    with np.load(io.BytesIO(file.content)) as parameters:
        if not parameters.keys() >= set(names):
            raise SourceError(f"{path} holds another kind of model")
        return [parameters[name] for name in names]
