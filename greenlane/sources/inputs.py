"""Load source tables lazily and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from greenlane.errors import SourceError
from greenlane.sources.schemas import SCHEMAS, TIME, enforce_schema, schema_of


@dataclass(frozen=True)
class TableMapping:
    """A mapping from a catalog or database table to a declared source schema.

    Attributes:
        table: The fully qualified name of the external table.
        columns: A map from declared to external column names, for those that differ.
        split_column: The database column used to partition reads.
    """

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)
    split_column: str | None = None

    def adapt(self, name: str, df: DataFrame) -> DataFrame:
        """Rename and cast the columns of ``df`` to match the declared schema of source ``name``."""
        available_columns = {column.lower() for column in df.columns}
        columns = []
        for target_field in SCHEMAS[name]:
            source_column = self.columns.get(target_field.name, target_field.name)
            if source_column.lower() not in available_columns:
                raise SourceError(
                    f"column {name}.{target_field.name} is missing: no {source_column} there"
                )
            columns.append(
                df[f"`{source_column}`"]
                .cast(target_field.dataType)
                .alias(target_field.name)
            )
        return df.select(*columns)


def _source_table(name: str) -> property:
    return property(lambda inputs: inputs.table(name))


class Inputs:
    """Source tables and logs from any backend. Each table is loaded on first access."""

    leaves = _source_table("leaves")
    intake = _source_table("intake")
    predictions = _source_table("predictions")
    revisions = _source_table("revisions")
    causes = _source_table("causes")
    beneficiaries = _source_table("beneficiaries")
    contracts = _source_table("contracts")
    actions = _source_table("actions")
    leave_changes = _source_table("leave_changes")
    contract_arrivals = _source_table("contract_arrivals")
    beneficiary_arrivals = _source_table("beneficiary_arrivals")

    def __init__(self, table_loader: Callable[[str], DataFrame]) -> None:
        self._open_table = table_loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str | PathLike) -> Inputs:
        """Read each table from ``<folder>/<table>.parquet``, which may be a file or a folder."""

        def load_table(name: str) -> DataFrame:
            path = parquet_path(folder, name)
            df = spark.read.parquet(path)
            ntz_overrides = {
                column: TIME for column, dtype in df.dtypes if dtype == "timestamp"
            }
            if not ntz_overrides:
                return df
            # Some writers and sessions make every timestamp timezone-aware. A cast would shift the
            # values, whereas an explicit TIMESTAMP_NTZ read schema preserves them as written.
            inferred_types = {column.name: column.dataType for column in df.schema}
            return spark.read.schema(
                schema_of(**inferred_types | ntz_overrides)
            ).parquet(path)

        return cls(load_table)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, mappings: Mapping[str, TableMapping]
    ) -> Inputs:
        """Read from the session's catalog. Unmapped tables are looked up by their source name."""

        def load_table(name: str) -> DataFrame:
            mapping = mappings.get(name, TableMapping(name))
            return mapping.adapt(name, spark.table(mapping.table))

        return cls(load_table)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Inputs:
        """Create inputs from existing DataFrames."""

        def load_table(name: str) -> DataFrame:
            if name not in frames:
                raise SourceError(f"table {name} was not given")
            return frames[name]

        return cls(load_table)

    def table(self, name: str) -> DataFrame:
        """Return a table with exactly its declared columns, or raise ``SourceError``."""
        if name not in self._opened:
            try:
                self._opened[name] = enforce_schema(name, self._open_table(name))
            except AnalysisException as error:
                raise SourceError(
                    f"table {name} cannot be read: {error.getMessage()}"
                ) from error
        return self._opened[name]

    def require(self, *names: str) -> None:
        """Load and validate the tables in parallel to fail fast before processing starts."""
        with ThreadPoolExecutor() as pool:
            list(pool.map(self.table, names))

    def replace(self, **frames: DataFrame) -> Inputs:
        """Return a copy of the inputs with the given tables overridden."""
        return Inputs(lambda name: frames[name] if name in frames else self.table(name))


Source = str | PathLike | Inputs


def parquet_path(folder: str | PathLike, table: str) -> str:
    """Return the Parquet path of a source table within ``folder``."""
    return f"{folder}/{table}.parquet"


def load_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Load inputs from a folder of Parquet tables, or return an existing ``Inputs`` unchanged."""
    return source if isinstance(source, Inputs) else Inputs.from_parquet(spark, source)
