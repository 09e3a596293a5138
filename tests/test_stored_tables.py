"""Tests that writes to stored tables are atomic and that repeated loads are idempotent."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from greenlane.sources.files import Folder
from greenlane.sources.schemas import BIGINT, DATE, INT, TEXT, extend_schema, schema_of
from greenlane.sources.stored import (
    BlockPartitionedTable,
    DatePartitionedTable,
    KeyedTable,
    StoredTable,
)
from tests.support import make_dataframe, session_settings, to_tuples

SCHEMA = schema_of(k=TEXT, v=BIGINT)


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, list(values), "k string, v long")


def test_table_is_empty_before_first_load(spark, tmp_path):
    df = StoredTable(spark, f"{tmp_path}/nothing", SCHEMA).read()
    assert df.isEmpty()
    assert df.schema == StructType.fromDDL("k string, v long")


def test_append_is_idempotent_per_load_number(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, SCHEMA)
    table.append(rows(("a", 1)), number=9)
    table.append(rows(("b", 2)), number=10)
    StoredTable(spark, tmp_path, SCHEMA).append(rows(("b", 2)), number=10)
    assert sorted(to_tuples(table.read())) == [("a", 1), ("b", 2)]
    assert to_tuples(table.read(before=10)) == [("a", 1)]


def test_failed_overwrite_preserves_existing_data(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, SCHEMA)
    table.replace(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            rows(("b", 1), ("c", 0)).withColumn("v", expr("1 DIV v")).repartition(2)
        )
    assert to_tuples(table.read()) == [("a", 1)]

    table.replace(rows(("b", 2)))
    assert to_tuples(table.read()) == [("b", 2)]
    assert len(table.unused_folders()) == len(list(tmp_path.iterdir())) - 1


def test_load_commits_when_success_markers_are_disabled(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, SCHEMA)
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.append(rows(("a", 1)))
    assert to_tuples(table.read()) == [("a", 1)]


def test_upserts_keep_the_latest_row_through_compaction(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["k"], max_loads=2)
    expected = {}
    for updates in (
        {"a": 9, None: 1},
        {"a": 2, "b": 2},
        {"b": None, None: 3},
        {"c": 4},
    ):
        table.upsert(rows(*updates.items()))
        expected |= updates
        assert sorted(to_tuples(table.read()), key=repr) == sorted(
            expected.items(), key=repr
        )
    assert len(list(tmp_path.iterdir())) - len(table.unused_folders()) == 2
    assert to_tuples(table.read(matching=rows(("a", 0), ("a", 1)).select("k"))) == [
        ("a", 2)
    ]


def test_compaction_supersedes_earlier_loads_and_retains_latest_load_number(
    spark, tmp_path, rows
):
    table = StoredTable(spark, tmp_path, SCHEMA, partition_by=["k"])
    for load_number in range(3):
        table.append(rows(("a", load_number)), load_number)
    table.compact()
    table.append(rows(("a", 2)), number=2)
    assert sorted(to_tuples(table.read())) == [("a", 0), ("a", 1), ("a", 2)]
    assert len(table.read().inputFiles()) == 1
    assert len(table.unused_folders()) == 3


def test_append_auto_compacts_and_stays_idempotent(spark, tmp_path, rows):
    for load_number in (0, 1, 2, 2, 3):
        table = StoredTable(spark, tmp_path, SCHEMA, max_loads=2)
        table.append(
            rows(("a", load_number), ("a", load_number)).coalesce(1), load_number
        )
        assert len(table.read().inputFiles()) <= 2
    assert sorted(to_tuples(table.read())) == [("a", i // 2) for i in range(8)]


def test_replace_dates_overwrites_only_given_partitions_and_can_empty_one(
    spark, tmp_path
):
    first, second, third = (date(2024, 1, day) for day in (1, 2, 3))
    table = DatePartitionedTable(spark, tmp_path, schema_of(day=DATE, v=BIGINT), "day")
    loads = [([(first, 1), (second, 1), (third, 1)], [first, second, third])]
    loads.append(([(second, 2)], [second, third]))
    for values, dates in loads:
        table.replace_dates(make_dataframe(spark, values, "day date, v long"), dates)
    assert sorted(to_tuples(table.read())) == [(first, 1), (second, 2)]
    assert table.dates() == {first, second, third}


def test_hot_block_is_compacted_and_directory_listings_are_cached(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return BlockPartitionedTable(
            spark, tmp_path, extend_schema(SCHEMA, block=INT), ["k"], max_parts=2
        )

    def write_load(load_number, *values):
        df = make_dataframe(spark, list(values), "k string, v long, block int")
        table.extend(df, load_number, BlockPartitionedTable.blocks_of(df))

    table = open_table()
    listed_paths = []
    original_names = Folder.names
    write_load(0, ("quiet", 0, -1))
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    for load_number in range(1, 6):
        write_load(
            load_number, ("busy", load_number, 7), (str(load_number), load_number, 7)
        )
        assert len(table.read(load_number + 1, [7]).inputFiles()) <= 2
    assert str(tmp_path) not in listed_paths and len(listed_paths) == len(
        set(listed_paths)
    )
    expected = {"quiet": 0, "busy": 5} | {str(n): n for n in range(1, 6)}
    assert sorted(to_tuples(open_table().read().drop("block"))) == sorted(
        expected.items()
    )
