"""Finding the keys that hold more rows than a task should take, and dealing their rows out."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from greenlane.functions.logic import is_true, all_not_null
from greenlane.session import shuffle_partitions

MAX_UNSKEWED_GROUP_ROWS = 25_000
SAMPLE_FRACTION = 0.005

# A salted join gives each task about this many rows.
ROWS_PER_TASK = 500_000

# A key with a smaller share of the rows is not hot, so the list of hot keys stays short.
HOT_KEY_FRACTION = 0.001

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class SaltingStrategy:
    """How to deal out a table's rows evenly. It only picks between plans with the same result.

    Attributes:
        key: The column that has hot values.
        identifier: A unique column, whose hash picks a row's salt.
        salts: The number of salts of each hot value. All others have one.
        tasks: How many tasks the table needs.
    """

    key: str
    identifier: str
    salts: Mapping[object, int]
    tasks: int

    @classmethod
    def of(cls, rows: DataFrame, key: str, identifier: str) -> SaltingStrategy:
        """Find the hot values in a sample. This runs jobs over the key, so give it a scan."""
        everything = rows.count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        tasks = max(math.ceil(everything / ROWS_PER_TASK), parallelism)
        if everything <= MAX_UNSKEWED_GROUP_ROWS:
            return cls(key, identifier, {}, tasks)
        sample = (
            rows.select(key).filter(all_not_null(key)).sample(SAMPLE_FRACTION, seed=0)
        )
        sizes = sample.groupBy(key).agg((count("*") / SAMPLE_FRACTION).alias("_rows"))
        hot = sizes.filter(
            col("_rows") > max(everything * HOT_KEY_FRACTION, MAX_UNSKEWED_GROUP_ROWS)
        )
        salts = {
            value: math.ceil(size / MAX_UNSKEWED_GROUP_ROWS)
            for value, size in hot.collect()
        }
        return cls(key, identifier, salts, tasks)

    def is_hot(self) -> Column:
        """Whether the row has a hot key; never null."""
        return is_true(col(self.key).isin(list(self.salts)))

    def with_own_salt(self, rows: DataFrame) -> DataFrame:
        """Give each row one ``SALT``. Null keys match nothing, and so may go anywhere."""
        mixed = xxhash64(self.identifier)
        salt = when(all_not_null(self.key), pmod(mixed, self._count())).otherwise(mixed)
        return rows.withColumn(SALT_COLUMN, salt)

    def with_every_salt(self, rows: DataFrame) -> DataFrame:
        """Repeat each row for every ``SALT`` of its key."""
        return rows.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._count() - 1))
        )

    def _count(self) -> Column:
        salts = create_map(
            *(lit(part) for entry in self.salts.items() for part in entry)
        )
        return (
            when(self.is_hot(), try_element_at(salts, self.key))
            .otherwise(1)
            .cast("long")
        )


def estimate_group_sizes(rows: DataFrame) -> tuple[float, float]:
    """Estimate from a sample the size of the largest group of equal rows, and of all together."""
    sizes = rows.sample(SAMPLE_FRACTION, seed=0).groupBy(*rows.columns).count()
    largest, everything = sizes.agg(F.max("count"), F.sum("count")).first()
    return (largest or 0) / SAMPLE_FRACTION, (everything or 0) / SAMPLE_FRACTION


def has_hot_key(keys: Sequence[str], *tables: DataFrame) -> bool:
    """Tell whether one non-null key outweighs an average shuffle partition of the tables.

    This runs a job over the key columns, so give it scans and not the results of joins. The
    answer only picks between plans that return the same rows.
    """
    rows = reduce(DataFrame.union, (table.select(*keys) for table in tables))
    largest, everything = estimate_group_sizes(rows.filter(all_not_null(*keys)))
    return largest > max(
        everything / shuffle_partitions(rows.sparkSession), MAX_UNSKEWED_GROUP_ROWS
    )
