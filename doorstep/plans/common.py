"""Input loaders and run configuration shared by the predefined queries."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.config import JobConfig
from doorstep.jobs.extraction import save_default_schemas
from doorstep.operators.features import (
    add_labelled_features,
    extract_measurement_features,
)
from doorstep.operators.labelled import prepare_labelled
from doorstep.sources import files, layouts
from doorstep.sources.inputs import read_labelled, read_telemetry
from doorstep.sources.tables import table_path
from doorstep.sources.workspace import get_application_folder, new_folder_path


def load_telemetry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all measurements that have a valid position, with their unencoded features."""
    return extract_measurement_features(read_telemetry(spark, data_dir))


def load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all labelled rows with their origin, class and parsed timestamp."""
    return prepare_labelled(read_labelled(spark, data_dir))


def load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all labelled rows with their unencoded features."""
    return add_labelled_features(load_labelled_rows(spark, data_dir))


def create_run_config(
    spark: SparkSession, data_dir: str, models: str | None = None, **settings
) -> JobConfig:
    """Create a job config with a new output directory and save the default schemas.

    Runs in one application that pass the same ``models`` name share a model directory until the labelled tables change.
    """
    run_dir = new_folder_path(spark, "run")
    model_dir = files.join_path(run_dir, "models")
    if models:
        fingerprints = [
            files.get_path_fingerprint(spark, table_path(data_dir, name))
            for name in layouts.LABELLED_TABLES
        ]
        digest = hashlib.sha256(
            repr((files.join_path(data_dir), fingerprints)).encode()
        ).hexdigest()[:16]
        model_dir = files.join_path(
            get_application_folder(spark), f"models-{digest}", models
        )
    schema_dir = files.join_path(run_dir, "schemas")
    output_dir = files.join_path(run_dir, "output")
    config = JobConfig(str(data_dir), schema_dir, model_dir, output_dir, **settings)
    save_default_schemas(spark, config)
    return config
