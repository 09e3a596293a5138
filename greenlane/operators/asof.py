"""As-of join that matches each row to the nearest preceding or following event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, isnull, lit, struct, when, xxhash64

from greenlane.functions.logic import all_not_null
from greenlane.operators.ordering import with_previous


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    event_at: str,
    *,
    forward: bool = False,
    strict: bool = False,
    split: bool = True,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before ``at``.

    Both sides are unioned and sorted, and events are forward-filled. This avoids generating
    row-event pairs, so the work is linear in both inputs.

    Args:
        df: Left side. Each row is returned exactly once. A null key or ``at`` never matches.
        events: Right side, with at most one row per key and ``event_at`` value.
        keys: Join key columns, present on both sides.
        at: Ordering column of ``df``: a timestamp, date or any other sortable type.
        event_at: Ordering column of ``events``.
        forward: Match the earliest event at or after the row instead.
        strict: Exclude events whose ``event_at`` equals the row's ``at``.
        split: Split hot keys across tasks; see ``greenlane.operators.ordering``.
    """
    payload_cols = [column for column in events.columns if column not in keys]
    is_matchable = all_not_null(*keys, at)
    # Salt unmatchable rows so that null keys do not all end up in one group.
    left = df.withColumns(
        {
            "_at": col(at),
            "_turn": lit(0),
            "_scatter": when(~is_matchable, xxhash64(*df.columns)),
        }
    )
    right = events.filter(all_not_null(*keys, event_at)).select(
        *keys,
        col(event_at).alias("_at"),
        lit(1 if strict else -1).alias("_turn"),
        struct(*payload_cols).alias("_event"),
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    order_by = [desc("_at") if forward else asc("_at"), "_turn"]
    matched = with_previous(
        combined, [*keys, "_scatter"], order_by, {"_match": col("_event")}, split
    )
    return matched.filter(isnull("_event")).select(*df.columns, "_match.*")
