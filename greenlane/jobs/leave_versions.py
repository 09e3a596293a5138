"""Maintain an SCD Type 2 history of leaves, handling late, duplicate and replayed changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from greenlane.functions.dates import wall_clock
from greenlane.functions.logic import all_of, all_not_null
from greenlane.operators.joins import fits_broadcast, semi_join
from greenlane.operators.ordering import (
    first_per_group,
    with_row_numbers,
    with_previous,
)
from greenlane.operators.skew import has_hot_key
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.schemas import BIGINT, INT, LEAVE_STATE, SCHEMAS, TIME, schema_of
from greenlane.sources.scratch import materialise, scratch_folder
from greenlane.sources.stored import KeyedTable

CHANGE_KEY = ["leave_id", "known_at"]
VERSION_KEY = ["leave_id", "version_no"]
VERSION_SCHEMA = schema_of(
    leave_id=BIGINT, version_no=INT, known_from=TIME, known_until=TIME, **LEAVE_STATE
)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep the row with the highest ``change_id`` for each ``leave_id`` and ``known_at``."""
    return first_per_group(changes, CHANGE_KEY, [desc("change_id")])


def versions_of(changes: DataFrame) -> DataFrame:
    """Collapse each leave's consecutive changes with the same state into numbered versions."""
    leave_key = ["leave_id"]
    state = struct(*LEAVE_STATE)
    is_skewed = has_hot_key(leave_key, changes)
    # Unless the key is skewed, repartition once so that all window functions share one shuffle.
    deduplicated = deduplicate_changes(
        changes if is_skewed else changes.repartition(*leave_key)
    )
    lagged = with_previous(
        deduplicated, leave_key, ["known_at"], {"before": state}, is_skewed
    )
    transitions = lagged.filter(~state.eqNullSafe(col("before")))
    numbered = with_row_numbers(
        transitions, leave_key, ["known_at"], "version_no", is_skewed
    )
    lead_columns = {"known_until": col("known_at")}
    versions = with_previous(
        numbered, leave_key, [desc("known_at")], lead_columns, is_skewed
    )
    columns = {
        "version_no": col("version_no").cast("int"),
        "known_from": col("known_at"),
    }
    return versions.withColumns(columns).select(*VERSION_SCHEMA.names)


def corrections(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows to upsert so that the ``existing`` versions match ``expected``.

    A row whose non-key columns are all null is a tombstone for a version that no longer exists.
    """
    values = struct(*(name for name in VERSION_SCHEMA.names if name not in VERSION_KEY))
    joined = expected.join(
        existing.select(*VERSION_KEY, values.alias("present")), VERSION_KEY, "full"
    )
    return joined.filter(~values.eqNullSafe(col("present"))).drop("present")


class LeaveVersions:
    """The version history of all leaves, independent of how batches are split or ordered.

    The change records are also stored, including no-ops: a late-arriving change can land just
    before a no-op and turn it into the start of a new version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.changes = KeyedTable(
            spark, f"{path}/changes", SCHEMAS["leave_changes"], CHANGE_KEY
        )
        self.versions = KeyedTable(
            spark, f"{path}/versions", VERSION_SCHEMA, VERSION_KEY
        )

    def read(self, leaves: DataFrame | None = None) -> DataFrame:
        """Return all versions, optionally filtered to the ``leave_id`` values in ``leaves``."""
        return self.versions.read(matching=leaves).filter(all_not_null("known_from"))

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert new changes and recompute the versions of the affected leaves. Idempotent.

        Both tables are written with the same batch ID. If they are out of sync, an earlier merge
        was interrupted between the two writes, so this one recomputes all leaves.
        """
        batch_id = self.changes.next_number()
        start_batch_id = batch_id if self.versions.next_number() == batch_id else 0
        self.changes.make_room()
        self.changes.upsert(
            self._news(batch_df.filter(all_not_null(*CHANGE_KEY))), batch_id
        )

        new_changes = self.changes.written(start_batch_id)
        leave_ids = new_changes.select("leave_id")
        prior_changes = materialise(
            self.changes.read(before=start_batch_id, matching=leave_ids)
        )
        expected = versions_of(new_changes.unionByName(prior_changes))
        self.versions.upsert(corrections(expected, self.read(leave_ids)), batch_id)

    def _news(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and keep the changes that are new or supersede a stored change."""
        existing = self.changes.written()
        keys = batch_df.select(*CHANGE_KEY)
        if fits_broadcast(keys):
            # Reading a small batch twice is cheaper than shuffling the whole table.
            existing = semi_join(existing, keys, CHANGE_KEY)
        keys_match = all_of(
            col(f"new.{key}") == col(f"stored.{key}") for key in CHANGE_KEY
        )
        change_id = col("new.change_id")
        is_stale = change_id.isNull() | (change_id <= col("stored.change_id"))
        deduplicated = deduplicate_changes(batch_df).alias("new")
        return deduplicated.join(
            existing.alias("stored"), keys_match & is_stale, "left_anti"
        )


def leave_version_history(
    spark: SparkSession, source: Source, recent_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Build the leave version history in a scratch directory and return it.

    Merges recent changes first, then the backlog, then the recent ones again to simulate a retry.
    """
    changes = load_inputs(spark, source).leave_changes
    is_recent = col("known_at") >= wall_clock(recent_from)
    history = LeaveVersions(spark, scratch_folder(spark, "leave-versions"))
    for batch_filter in (is_recent, ~is_recent, is_recent):
        history.merge(changes.filter(batch_filter))
    return history.read()
