"""Schema storage and validation: save a table's schema and fail later runs on schema drift."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep.sources import files


class ColumnCheck(NamedTuple):
    """The result of checking one expected column against a table."""

    column_name: str
    expected_type: str
    actual_type: str | None

    @property
    def status(self) -> str:
        """One of 'missing', 'retyped' (including type widening) or 'ok'."""
        if self.actual_type is None:
            return "missing"
        return "ok" if self.actual_type == self.expected_type else "retyped"


class SchemaValidationError(ValueError):
    """Raised when expected columns are missing or have the wrong type. The message lists every violation."""

    def __init__(self, table_name: str, violations: list[ColumnCheck]):
        details = (
            f"{check.column_name} should be {check.expected_type} but is {check.actual_type or 'missing'}"
            for check in violations
        )
        super().__init__(f"{table_name}: {'; '.join(details)}")
        self.violations = violations


def schema_path(folder: str, table_name: str) -> str:
    """Return the path of a table's stored schema."""
    return files.join_path(folder, f"{table_name}.json")


def save_schema(
    spark: SparkSession, schema: StructType, folder: str, table_name: str
) -> None:
    """Save a schema as JSON, so that later sessions can load it without reading the table."""
    files.write_json(spark, schema_path(folder, table_name), schema.jsonValue())


def load_schema(spark: SparkSession, folder: str, table_name: str) -> StructType:
    """Read a stored schema."""
    return StructType.fromJson(
        json.loads(files.read_text(spark, schema_path(folder, table_name)))
    )


def check_columns(df: DataFrame, expected: StructType) -> list[ColumnCheck]:
    """Compare columns by exact name and type, ignoring extra columns, column order and nullability."""
    actual_types = dict(df.dtypes)
    return [
        ColumnCheck(
            field.name, field.dataType.simpleString(), actual_types.get(field.name)
        )
        for field in expected
    ]


def validate_schema(df: DataFrame, expected: StructType, table_name: str) -> DataFrame:
    """Return ``df`` if it matches the expected schema, otherwise raise SchemaValidationError. No data is read."""
    violations = [
        check for check in check_columns(df, expected) if check.status != "ok"
    ]
    if violations:
        raise SchemaValidationError(table_name, violations)
    return df


def validate_columns(df: DataFrame, expected: StructType, table_name: str) -> DataFrame:
    """Like ``validate_schema``, but check only that the columns exist, ignoring their types."""
    missing = [
        check for check in check_columns(df, expected) if check.status == "missing"
    ]
    if missing:
        raise SchemaValidationError(table_name, missing)
    return df
