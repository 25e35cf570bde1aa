"""Extract data from the input tables, validate its schema and save it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from doorstep.jobs.config import JobConfig
from doorstep.operators.audits import count_nulls
from doorstep.operators.extraction import extract_traces
from doorstep.operators.labelled import (
    STRATUM_RATES,
    format_for_export,
    prepare_labelled,
    rebalance,
    binary_label,
)
from doorstep.operators.sampling import replicate
from doorstep.operators.slices import Traces
from doorstep.sources import files, layouts
from doorstep.sources.inputs import Telemetry, read_tables, union_labelled
from doorstep.sources.schemas import (
    load_schema,
    validate_columns,
    validate_schema,
    save_schema,
    schema_path,
)
from doorstep.sources.tables import read_table, save_table, save_tables

MEASUREMENTS = "measurements"
TRAINING_SET = "training_set"
TRAINING_EXPORT = "training_export"
LABEL_REPORT = "training_export_labels"
NULL_REPORT = "training_export_nulls"
EXPORT_TABLES = (TRAINING_EXPORT, LABEL_REPORT, NULL_REPORT)


def save_default_schemas(spark: SparkSession, config: JobConfig) -> None:
    """Save the default schemas of the two extracted tables without overwriting existing ones."""
    for table_name, ddl in (
        (MEASUREMENTS, layouts.MEASUREMENTS),
        (TRAINING_SET, layouts.TRAINING_SET),
    ):
        if not files.exists(spark, schema_path(config.schema_dir, table_name)):
            save_schema(spark, StructType.fromDDL(ddl), config.schema_dir, table_name)


def _read_inputs(
    spark: SparkSession, config: JobConfig, needed: dict[str, str]
) -> dict[str, DataFrame]:
    tables = read_tables(spark, config.input_dir, tuple(needed))
    return {
        name: validate_columns(df, StructType.fromDDL(needed[name]), name)
        for name, df in tables.items()
    }


def _validate_stored_schema(
    df: DataFrame, config: JobConfig, table_name: str
) -> DataFrame:
    return validate_schema(
        df, load_schema(df.sparkSession, config.schema_dir, table_name), table_name
    )


def extract_validated_traces(spark: SparkSession, config: JobConfig) -> Traces:
    """Extract geolocated measurements and validate them against the stored schema, for direct feature computation."""
    traces = extract_traces(
        Telemetry(**_read_inputs(spark, config, layouts.TELEMETRY)), config.rules
    )
    _validate_stored_schema(traces.rows(), config, MEASUREMENTS)
    return traces


def save_measurements(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Extract and save geolocated measurements. Nothing is written if schema validation fails."""
    return save_table(
        extract_validated_traces(spark, config).rows(), config.output_dir, MEASUREMENTS
    )


def save_training_set(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Union, rebalance and save the labelled tables. Nothing is written if schema validation fails."""
    tables = _read_inputs(
        spark, config, dict.fromkeys(layouts.LABELLED_TABLES, layouts.LABELLED)
    )
    training_df = rebalance(
        prepare_labelled(union_labelled(tables)),
        {**STRATUM_RATES, **config.rates},
        config.seed,
    )
    if config.copies:
        training_df = replicate(training_df, config.copies).drop("copy_no")
    return save_table(
        _validate_stored_schema(training_df, config, TRAINING_SET),
        config.output_dir,
        TRAINING_SET,
    )


def export_training_table(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Export the saved training set with binary labels and unencoded features, plus label and null count reports.

    In the label report, rows with a null origin are the totals for each label.
    """
    training_df = read_table(spark, config.output_dir, TRAINING_SET)
    export_df = format_for_export(training_df, config.rules)
    label_counts_df = (
        training_df.withColumn("env_label", binary_label())
        .groupingSets([["env_label"], ["env_label", "origin"]], "env_label", "origin")
        .agg(count("*").alias("n_rows"))
    )
    tables = {
        TRAINING_EXPORT: export_df,
        LABEL_REPORT: label_counts_df,
        NULL_REPORT: count_nulls(export_df),
    }
    return save_tables(tables, config.output_dir)[TRAINING_EXPORT]
