"""Equi-joins that handle skewed join keys.

None of these forces a broadcast: Spark broadcasts a side only if it is below the session's
broadcast threshold, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from greenlane.functions.logic import all_not_null
from greenlane.operators.skew import SALT_COLUMN, SaltingStrategy


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
    salting: SaltingStrategy | None = None,
) -> DataFrame:
    """Join on ``keys`` and the optional condition ``also``, letting hot keys split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if the join reads both sides
    directly from its own shuffles. It does not when the join shares its partitioning with an
    upstream aggregation, or a downstream join or aggregation, which is typical of lookups.
    Joining on the key copy ``greatest(key, NULL)`` matches the same rows but prevents that sharing.

    An inner join can be split on both sides. Left, semi and anti joins are split on the left
    only, so their right side should have few rows per key. Null keys never match.

    AQE measures skew in compressed bytes, so it can leave many millions of narrow rows in one
    task. Pass the left side's ``salting`` strategy to distribute hot keys by row count instead.
    The right side's rows for those keys are then replicated for each salt.
    """
    is_salted = salting is not None and bool(salting.salts)
    if is_salted:
        left = salting.with_own_salt(left)
        right = salting.with_every_salt(right)
        keys = [*keys, SALT_COLUMN]

    def build_key_exprs(side: str) -> list[str]:
        return [f"greatest({key}, NULL) AS _{side}_{key}" for key in keys]

    # Filter nulls explicitly for predicate pushdown; Spark cannot infer this from the key copies.
    right = right.filter(all_not_null(*keys))
    if how in ("inner", "left_semi"):
        left = left.filter(all_not_null(*keys))
    left = left.selectExpr("*", *build_key_exprs("left"))
    right = right.selectExpr(f"* EXCEPT ({', '.join(keys)})", *build_key_exprs("right"))
    if is_salted:
        left = left.repartition(salting.tasks, *(f"_left_{key}" for key in keys))
        right = right.repartition(salting.tasks, *(f"_right_{key}" for key in keys))
    keys_match = expr(" AND ".join(f"_left_{key} = _right_{key}" for key in keys))
    joined = left.join(right, keys_match if also is None else keys_match & also, how)
    joined = joined.drop(
        *(f"_{side}_{key}" for side in ("left", "right") for key in keys)
    )
    return joined.drop(SALT_COLUMN) if is_salted else joined


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key exists in ``right``, like SQL ``EXISTS``."""
    return spread_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key exists in ``right``. Null keys are kept, as with SQL ``NOT EXISTS``."""
    return spread_join(left, right.select(*keys).distinct(), keys, "left_anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= conf.autoBroadcastJoinThreshold()
