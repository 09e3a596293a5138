"""Helpers for building predicates and aggregate expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    from_json,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not among the lower-cased column names of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Build a literal from nested lists and dictionaries, parsed once during query planning."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def all_of(conditions: Iterable[Column | str]) -> Column:
    """Combine conditions or boolean columns with three-valued AND; true if there are none."""
    columns = [as_column(condition) for condition in conditions]
    return reduce(operator.and_, columns) if columns else lit(True)


def all_not_null(*columns: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this is pushed down to scans."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns) or "true")


def is_true(condition: Column | str) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def concat_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, in order, as a comma-separated string."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching ``where``; 0 if there are no non-null values."""
    values = column if where is None else when(where, as_column(column))
    return coalesce(F.sum(values), lit(0))


def nulls_last_key(*columns: str) -> Column:
    """Build a struct sort key equivalent to ordering by each column ``ASC NULLS LAST``."""
    fields = []
    for column in columns:
        fields += [isnull(column).alias(f"no_{column}"), col(column)]
    return struct(*fields)
