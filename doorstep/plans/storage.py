"""Schema snapshots, schema validation and partitioned table writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from doorstep.sources import layouts
from doorstep.sources.inputs import read_tables
from doorstep.sources.schemas import (
    check_columns,
    load_schema,
    validate_schema,
    save_schema,
)
from doorstep.sources.tables import read_table, save_table, create_small_dataframe
from doorstep.sources.workspace import new_folder_path


def schema_snapshot(
    spark: SparkSession, data_dir: str, schema_dir: str | None = None
) -> DataFrame:
    """Save the schema of every input table, then reload the schemas and return one row per column."""
    schema_dir = schema_dir or new_folder_path(spark, "schemas")
    tables = read_tables(
        spark, data_dir, (*layouts.TELEMETRY, *layouts.LABELLED_TABLES)
    )
    for table_name, df in tables.items():
        save_schema(spark, df.schema, schema_dir, table_name)
    column_rows = (
        (table_name, field.name, position, field.dataType.simpleString())
        for table_name in tables
        for position, field in enumerate(
            load_schema(spark, schema_dir, table_name), start=1
        )
    )
    return create_small_dataframe(
        spark,
        column_rows,
        "table_name string, column_name string, place int, data_type string",
    )


def schema_validate(
    spark: SparkSession,
    data_dir: str,
    like: str = "env_indoor",
    checked: tuple[str, ...] = ("env_outdoor", "geo_labeled", "man_labeled", "states"),
    schema_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the ``checked`` tables column by column against the saved schema of the reference table ``like``.

    By default, this checks the other labelled tables plus ``states``, which demonstrates a schema mismatch.
    If ``schema_dir`` is omitted, the schema is saved first. If ``strict``, a failing table raises SchemaViolation.
    """
    if schema_dir is None:
        schema_dir = new_folder_path(spark, "schemas")
        save_schema(spark, read_table(spark, data_dir, like).schema, schema_dir, like)
    expected_schema = load_schema(spark, schema_dir, like)
    result_rows = []
    for table_name, df in read_tables(spark, data_dir, checked).items():
        checks = check_columns(
            validate_schema(df, expected_schema, table_name) if strict else df,
            expected_schema,
        )
        table_passes = all(check.status == "ok" for check in checks)
        result_rows += [
            (table_name, *check, check.status, table_passes) for check in checks
        ]
    base_schema = "table_name string, column_name string, expected_type string, actual_type string, status string"
    return create_small_dataframe(
        spark, result_rows, f"{base_schema}, table_passes boolean"
    )


def partitioned_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``states`` partitioned by month, overwrite it to simulate a rerun, and summarise each partition."""
    output_dir = output_dir or new_folder_path(spark, "by-month")
    states_df = read_table(spark, data_dir, "states")
    partition_columns = ["year", "month"]
    save_table(states_df, output_dir, "states_by_month", partition_by=partition_columns)
    saved_df = save_table(
        states_df,
        output_dir,
        "states_by_month",
        mode="overwrite",
        partition_by=partition_columns,
    )
    return saved_df.groupBy(*partition_columns).agg(
        count("*").alias("n_rows"),
        count_distinct("id_file").alias("n_files"),
        F.min("stime").alias("first_stime"),
        F.max("stime").alias("last_stime"),
    )
