"""Tests for reads, writes and edge cases when merging batches of synthetic leave changes."""

from datetime import datetime

import pytest

from greenlane.jobs import leave_versions
from greenlane.jobs.leave_versions import LeaveVersions
from greenlane.sources.stored import KeyedTable
from tests.support import (
    Stopped,
    counting_reads,
    make_inputs,
    make_records,
    session_settings,
    inject_failure,
    to_tuples,
)

FIRST = datetime(2024, 1, 1)
SECOND = datetime(2024, 1, 2)


def build_leave_changes(spark, *changes):
    rows = make_records("change_id leave_id known_at decision_code", *changes)
    return make_inputs(spark, leave_changes=rows).leave_changes


def collect_decisions(history):
    return sorted(
        to_tuples(history.read().select("leave_id", "version_no", "decision_code"))
    )


@pytest.fixture
def history(spark, tmp_path):
    return LeaveVersions(spark, str(tmp_path))


def test_batch_is_read_once_with_auto_broadcast_disabled(spark, history):
    history.merge(build_leave_changes(spark, (1, 7, FIRST, 1)))
    batch_df, rows_read = counting_reads(
        build_leave_changes(spark, (2, 7, SECOND, 2), (3, 8, FIRST, 1))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        history.merge(batch_df)
    assert collect_decisions(history) == [(7, 1, 1), (7, 2, 2), (8, 1, 1)]
    assert rows_read.value == 2


def test_only_changed_leaves_are_rebuilt_even_during_compaction(
    spark, history, monkeypatch
):
    rebuilt_ids = []
    original_versions_of = leave_versions.versions_of

    def versions_of_spy(changes_df):
        rebuilt_ids.append(to_tuples(changes_df.select("leave_id")))
        return original_versions_of(changes_df)

    monkeypatch.setattr(leave_versions, "versions_of", versions_of_spy)
    history.changes.max_loads = 2
    old_change = (1, 7, FIRST, 1)
    new_change = (2, 8, FIRST, 1)
    for changes in ([old_change], [old_change], [old_change, new_change]):
        history.merge(build_leave_changes(spark, *changes))
    assert rebuilt_ids == [[(7,)], [], [(8,)]]
    assert history.changes.unused_folders()
    assert history.versions.written().count() == 2


def test_failed_batch_can_be_retried_after_another_batch(spark, history, monkeypatch):
    failed_batch_df = build_leave_changes(spark, (1, 7, FIRST, 1))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure(patch, KeyedTable, "upsert", 2)
        history.merge(failed_batch_df)
    history.merge(build_leave_changes(spark, (2, 8, FIRST, 2)))
    history.merge(failed_batch_df)
    assert collect_decisions(history) == [(7, 1, 1), (8, 1, 2)]


def test_null_change_ids_rank_lowest_and_ties_keep_stored_change(spark, history):
    history.merge(build_leave_changes(spark))
    assert collect_decisions(history) == []
    change_ids = {
        1: (None, None),
        2: (None, 5),
        3: (5, None),
        4: (5, 5),
        5: (5, 6),
        6: (5, 4),
    }
    for batch_index in (0, 1):
        changes = [
            (pair[batch_index], leave_id, FIRST, batch_index)
            for leave_id, pair in change_ids.items()
        ]
        history.merge(
            build_leave_changes(
                spark, *changes, *changes, (8, None, FIRST, 3), (9, 1, None, 3)
            )
        )
    assert collect_decisions(history) == [
        (leave_id, 1, int(leave_id in (2, 5))) for leave_id in change_ids
    ]
