"""Schemas for the eight source tables, their three logs and the report.

Only ``leaves.leave_id`` and ``leave_changes.change_id`` are assumed to be non-null and unique. Any
other column may be null, other tables may contain duplicates, and any foreign key may be orphaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from greenlane.errors import SourceError

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType([*schema, *schema_of(**columns)])


SOURCE_SCHEMAS = {
    "leaves": schema_of(
        leave_id=BIGINT,
        member_id=BIGINT,
        employer_id=BIGINT,
        decision_code=INT,
        status_code=INT,
        start_date=DATE,
        issue_date=DATE,
        approved_from=DATE,
        approved_to=DATE,
        cause_code=BIGINT,
        remark=TEXT,
    ),
    "intake": schema_of(
        folio_no=BIGINT,
        member_id=BIGINT,
        form_code=INT,
        operator_name=TEXT,
        first_leave_id=BIGINT,
        reviewer=TEXT,
        received_at=TIME,
        continuation=TEXT,
        days_requested=INT,
        practitioner_type=TEXT,
        dx_group=TEXT,
        dx_code=TEXT,
    ),
    "predictions": schema_of(
        folio_no=BIGINT,
        member_id=BIGINT,
        model_signal=TEXT,
        leave_type=INT,
        channel_code=INT,
        doctor_id=BIGINT,
        risk_score=DOUBLE,
        scored_at=TIME,
    ),
    "revisions": schema_of(
        leave_id=BIGINT, justification=TEXT, cause_code=BIGINT, entered_at=TIME
    ),
    "causes": schema_of(cause_code=BIGINT, cause_label=TEXT, cause_label2=TEXT),
    "beneficiaries": schema_of(member_id=BIGINT, credited_months=INT),
    "contracts": schema_of(member_id=BIGINT, valid_from=DATE, valid_to=DATE),
    "actions": schema_of(member_id=BIGINT, action_code=INT, recorded_at=TIME),
}

# The columns of a leave that change over time.
LEAVE_STATE = {
    "decision_code": INT,
    "status_code": INT,
    "approved_from": DATE,
    "approved_to": DATE,
    "cause_code": BIGINT,
}

# In each log, ``known_at`` is the time at which the row became visible to job runs.
LOG_SCHEMAS = {
    "leave_changes": schema_of(
        change_id=BIGINT, leave_id=BIGINT, known_at=TIME, **LEAVE_STATE
    ),
    "contract_arrivals": extend_schema(SOURCE_SCHEMAS["contracts"], known_at=TIME),
    "beneficiary_arrivals": extend_schema(
        SOURCE_SCHEMAS["beneficiaries"], known_at=TIME
    ),
}

SCHEMAS = SOURCE_SCHEMAS | LOG_SCHEMAS

REPORT_SCHEMA = schema_of(
    member_id=BIGINT,
    folio=TEXT,
    operator_name=TEXT,
    first_leave_id=BIGINT,
    form_code=INT,
    final_signal=TEXT,
)


def enforce_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns, or raise ``SourceError`` listing all missing or mistyped ones.

    Reading with an explicit schema is not enough: it fills missing columns with nulls, which
    silently exclude claims from the report.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {table}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SourceError("; ".join(errors))
    expected_columns = SCHEMAS[table].names
    return df if df.columns == expected_columns else df.select(*expected_columns)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)
