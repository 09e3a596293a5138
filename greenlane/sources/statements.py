"""Run user-supplied SQL against the source tables."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from greenlane.errors import SourceError
from greenlane.sources.inputs import Inputs, Source, load_inputs
from greenlane.sources.schemas import SCHEMAS

INTAKE_WITHOUT_ACTION_SQL = """
    SELECT operator_name, count(*) AS intake_rows, sum(days_requested) AS total_days
    FROM intake
    LEFT ANTI JOIN actions ON actions.member_id = intake.member_id AND actions.action_code = :code
    WHERE received_at >= :since
    GROUP BY operator_name
"""


def run_sql(
    spark: SparkSession,
    inputs: Inputs,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement with the source tables registered as temporary views.

    Named parameters such as ``:since`` are bound by Spark, never interpolated into the SQL. A
    naive ``datetime`` is bound as ``TIMESTAMP_NTZ`` to match the tables. Only tables named in
    the statement are loaded, and any existing temporary views are restored afterwards.
    """
    sql_args = {
        name: _to_sql_parameter(value) for name, value in (parameters or {}).items()
    }
    load_errors: dict[str, SourceError] = {}
    with ExitStack() as stack:
        for name in SCHEMAS.keys() & re.findall(r"\w+", statement.lower()):
            try:
                stack.enter_context(_temp_view(spark, name, inputs.table(name)))
            except SourceError as error:
                # Defer the error: only Spark can tell if the token is a table, alias or literal.
                load_errors[f"`{name}`"] = error
        try:
            return spark.sql(statement, args=sql_args)
        except AnalysisException as error:
            relation = (
                (error.getMessageParameters() or {}).get("relationName", "").lower()
            )
            if relation in load_errors:
                raise load_errors[relation] from error
            raise


def sql_over_inputs(
    spark: SparkSession,
    source: Source,
    since: datetime = datetime(2024, 1, 26),
    code: int = 27,
) -> DataFrame:
    """Aggregate recent claims by operator via ``run_sql``, for members without action ``code``."""
    parameters = {"since": since, "code": code}
    return run_sql(
        spark, load_inputs(spark, source), INTAKE_WITHOUT_ACTION_SQL, parameters
    )


def _to_sql_parameter(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo is None:
        return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    return value


@contextmanager
def _temp_view(spark: SparkSession, name: str, rows: DataFrame) -> Iterator[None]:
    view_exists = (
        spark._jsparkSession.sessionState().catalog().getTempView(name).isDefined()
    )
    shadowed_df = spark.table(name) if view_exists else None
    rows.createOrReplaceTempView(name)
    try:
        yield
    finally:
        spark.catalog.dropTempView(name)
        if shadowed_df is not None:
            shadowed_df.createTempView(name)
