"""A join whose result is meant to hold every combination of a key's rows on both sides.

Adaptive execution judges skew by the size of a join's input. It misses a key whose few thousand
rows on each side make billions of combinations, and it cannot split the right side of a left join.
Such keys are salted explicitly here: their combinations are laid out as a grid, a row of the left
side goes to all cells of one grid row, and a row of the right side to all cells of one grid column.
Every combination then arises in exactly one cell, and the cells are dealt out to all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from greenlane.functions.logic import all_not_null
from greenlane.operators.copies import repeat_rows, count_duplicates
from greenlane.operators.joins import spread_join
from greenlane.session import shuffle_partitions
from greenlane.sources.scratch import materialise

# With no more matches per row than this, output follows input closely enough to need no salt.
HARMLESS_MATCHES = 32

# A cell takes about this many rows of each side.
CELL_SIDE = 500


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Do a left or inner join of two tables that may both have any number of rows per key.

    Only the keys that need several cells are salted. Counting the right side's keys runs a job.
    """
    matches = count_duplicates(
        right.filter(all_not_null(*keys)), *keys, name="_right_rows"
    )
    crowded = matches.filter(col("_right_rows") > HARMLESS_MATCHES)
    if crowded.isEmpty():
        return spread_join(left, right, keys, how)

    sizes = count_duplicates(left, *keys, name="_left_rows").join(crowded, list(keys))
    grids = materialise(sizes.filter(greatest("_left_rows", "_right_rows") > CELL_SIDE))
    cold = [spread_join(side, grids, keys, "left_anti") for side in (left, right)]
    plain = spread_join(*cold, keys, how)
    ours = _salt_and_replicate(left, grids, keys, "_left", "_right")
    theirs = _salt_and_replicate(right, grids, keys, "_right", "_left")
    salted = ours.join(theirs, [*keys, "_left_salt", "_right_salt"])
    return plain.union(salted.select(*plain.columns))


def _salt_and_replicate(
    rows: DataFrame, grids: DataFrame, keys: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Give each row of a grid one salt for its own side, and repeat it for each of the other's."""
    own_salts, other_salts = (
        ceil(col(f"{n}_rows") / CELL_SIDE) for n in (side, other_side)
    )
    hot = spread_join(rows, grids, keys)
    # Numbering equal rows spreads them over the salts, and does so the same way if a task reruns.
    numbered = repeat_rows(count_duplicates(hot, *hot.columns), number="_copy")
    return (
        numbered.withColumn(
            f"{side}_salt", pmod(xxhash64(*numbered.columns), own_salts)
        )
        .withColumn(f"{other_side}_salt", explode(sequence(lit(0), other_salts - 1)))
        .select(*rows.columns, "_left_salt", "_right_salt")
        .repartition(
            shuffle_partitions(rows.sparkSession), *keys, "_left_salt", "_right_salt"
        )
    )
