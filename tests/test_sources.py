"""Tests for reading source tables from files or a catalog and running SQL over them."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from greenlane.errors import SettingError, SourceError
from greenlane.plans.rules import recently_received
from greenlane.policy import STANDARD_POLICY
from greenlane.sources.inputs import Inputs, TableMapping, load_inputs
from greenlane.sources.scratch import materialise, shared_folder
from greenlane.sources.statements import run_sql
from tests.support import to_multiset, physical_plan, session_settings, to_tuples


@pytest.fixture(scope="module")
def inputs(spark, messy):
    return load_inputs(spark, messy)


def test_schema_error_lists_every_invalid_column(inputs):
    invalid_df = inputs.actions.drop("recorded_at").withColumn("action_code", lit("27"))
    with pytest.raises(SourceError) as exc_info:
        Inputs.from_frames(actions=invalid_df).require("actions")
    assert "actions.action_code is string, not int" in str(exc_info.value)
    assert "actions.recorded_at is missing" in str(exc_info.value)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="table leaves"):
        load_inputs(spark, tmp_path).require("leaves")


def test_columns_not_in_schema_are_dropped(inputs):
    extra_column_df = inputs.actions.select(lit(1).alias("extra"), "*")
    assert (
        Inputs.from_frames(actions=extra_column_df).actions.columns
        == inputs.actions.columns
    )


def test_received_at_filter_is_pushed_down(spark, inputs):
    recent_df = inputs.intake.filter(
        recently_received(lit(date(2024, 1, 29)), STANDARD_POLICY)
    )
    assert "GreaterThanOrEqual(received_at,2024-01-26T00:00)" in physical_plan(
        recent_df
    )


def test_catalog_columns_are_renamed_and_cast(spark, inputs):
    source_columns = (
        col("member_id").cast("decimal(20,0)").alias("PERSON"),
        "credited_months",
    )
    inputs.beneficiaries.select(*source_columns).createOrReplaceTempView("people")
    mappings = {"beneficiaries": TableMapping("people", {"member_id": "person"})}
    assert to_multiset(
        Inputs.from_catalog(spark, mappings).beneficiaries
    ) == to_multiset(inputs.beneficiaries)
    with pytest.raises(SourceError, match="beneficiaries.member_id"):
        Inputs.from_catalog(spark, {"beneficiaries": TableMapping("people")}).require(
            "beneficiaries"
        )


def test_sql_preserves_column_names_and_binds_parameters(spark, inputs):
    # A sample SQL injection payload, which must be treated as a string literal.
    payload = "x' OR '1' = '1"
    timestamp = datetime(2023, 9, 3, 0, 30)
    statement = "SELECT count(*) AS `How many`, :at AS at FROM Intake WHERE operator_name = :name"
    result = run_sql(spark, inputs, statement, {"name": payload, "at": timestamp})
    assert result.columns == ["How many", "at"]
    assert to_tuples(result) == [(0, timestamp)]


def test_sql_does_not_overwrite_or_leak_temp_views(spark, inputs):
    spark.range(3).createOrReplaceTempView("causes")
    result = run_sql(
        spark, inputs, "SELECT * FROM causes SEMI JOIN leaves USING (cause_code)"
    )
    assert spark.table("causes").columns == ["id"]
    assert not spark.catalog.tableExists("leaves")
    assert result.count() == 5
    spark.catalog.dropTempView("causes")


def test_sql_requires_only_referenced_tables(spark, inputs):
    only_intake = Inputs.from_frames(intake=inputs.intake)
    statement = "SELECT count(*) AS transactions, 'no leaves' AS causes FROM intake"
    assert to_tuples(run_sql(spark, only_intake, statement)) == [
        (inputs.intake.count(), "no leaves")
    ]
    with pytest.raises(SourceError, match="actions was not given"):
        run_sql(spark, only_intake, "SELECT * FROM Actions")


def test_materialise_writes_to_checkpoint_dir(spark):
    files = materialise(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_timestamp_ntz_is_preserved_when_inference_is_disabled(spark, messy, inputs):
    expected = to_multiset(inputs.actions)
    with session_settings(
        spark, {"spark.sql.parquet.inferTimestampNTZ.enabled": "false"}
    ):
        assert to_multiset(load_inputs(spark, messy).actions) == expected
