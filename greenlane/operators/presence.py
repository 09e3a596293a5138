"""Bitmap prefiltering to reduce shuffle in selective joins on large, wide tables.

The right side's join keys are hashed into a fixed-size bitmap (a single-hash Bloom filter). A row
whose bit is unset has no match and skips the shuffle. More keys raise the false positive rate,
which shuffles more rows but never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from greenlane.functions.logic import is_true, unique_column_name
from greenlane.operators.joins import semi_join, spread_join

# The bitmap is broadcast as at most one row per 64-bit word.
BITMAP_BITS_SETTING = "spark.greenlane.presenceBitmapBits"
DEFAULT_BITMAP_BITS = 1 << 26


def split_by_presence(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into rows that may have a match in ``right`` and rows that definitely do not.

    The join keys must have the same types on both sides.
    """
    num_bits = int(
        left.sparkSession.conf.get(BITMAP_BITS_SETTING, str(DEFAULT_BITMAP_BITS))
    )
    bit_index = pmod(xxhash64(*join_keys), lit(num_bits))
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    index_col = unique_column_name(left, "word")
    bits_col = unique_column_name(left, "bits")

    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    bitmap = right.groupBy(word_index.alias(index_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    probed = left.join(broadcast(bitmap), word_index == col(index_col), "left")
    is_set = is_true(bit_get(bits_col, bit_offset) == 1)
    return probed.filter(is_set).drop(index_col, bits_col), probed.filter(~is_set).drop(
        index_col, bits_col
    )


def bitmap_filtered_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, ``left``, ``left_semi`` or ``left_anti`` join, shuffling only possible matches.

    ``right`` is read twice, as is ``left`` if the join retains unmatched rows, so both should be
    table scans.
    """
    candidates, unmatched = split_by_presence(left, right, join_keys)
    joined = spread_join(candidates, right, join_keys, how)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def prefilter_for_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop most rows with no match in the materialised table ``right`` ahead of a shuffle join.

    If ``right`` is within the auto-broadcast threshold, ``left`` is returned unchanged.
    """
    size_bytes = right._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        left.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        left
        if size_bytes <= threshold
        else split_by_presence(left, right, join_keys)[0]
    )


def selective_semi_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Prefilter and semi-join against the materialised table ``right``. Use when few rows match."""
    return semi_join(prefilter_for_join(left, right, join_keys), right, join_keys)
