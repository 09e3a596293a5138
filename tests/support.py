"""Test helpers for building small tables and comparing results as multisets of rows."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from greenlane.sources.inputs import Inputs
from greenlane.sources.schemas import SCHEMAS


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a source table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the whitespace-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables and logs as Parquet; omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_inputs(spark: SparkSession, **tables: list[dict]) -> Inputs:
    """Build all source tables and logs in memory; omitted tables are empty."""
    return Inputs(
        lambda name: spark.createDataFrame(
            make_arrow_table(name, tables.get(name, [])), SCHEMAS[name]
        )
    )


def make_dataframe(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    return Counter(to_tuples(table))


def run_duckdb(statement: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(to_tuples(table), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a crash of the process running a job."""


def inject_failure(
    monkeypatch: pytest.MonkeyPatch,
    target_class: type,
    method_name: str,
    fail_on_call: int,
    afterwards: bool = False,
) -> None:
    """Patch a method to raise ``Stopped`` before its nth call, or after it if ``afterwards``."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def call_with_failure(*args: object, **kwargs: object) -> None:
        should_fail = next(call_counter) == fail_on_call
        if afterwards or not should_fail:
            original(*args, **kwargs)
        if should_fail:
            raise Stopped

    monkeypatch.setattr(target_class, method_name, call_with_failure)


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final AQE plan once ``df`` is collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def counting_reads(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting each row Spark reads from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
    return non_floats, floats


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
