"""Test helpers for building small DataFrames and job configs, and for inspecting query plans."""

from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.config import JobConfig
from doorstep.jobs.extraction import save_default_schemas
from doorstep.ml.forests import StoredForests
from doorstep.sources import layouts
from doorstep.sources.inputs import Telemetry
from doorstep.sources.tables import create_small_dataframe


def make_table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame with one of the declared schemas. IDs default to 1 and all other columns to null."""
    columns = layouts.column_names(schema)
    rows_with_defaults = ({"id": 1, "id_file": 1, "id_state": 1, **row} for row in rows)
    return create_small_dataframe(
        spark,
        ([row.get(name) for name in columns] for row in rows_with_defaults),
        schema,
    )


def make_telemetry(spark: SparkSession, **overrides: Iterable[Mapping]) -> Telemetry:
    """Create raw telemetry tables from the given rows. By default, file 1 has one measurement with a GPS fix."""
    rows_by_table = {
        "upload_files": [{}],
        "states": [{}],
        "state_gps": [{"lat": 50.0, "lon": 8.0}],
        **overrides,
    }
    return Telemetry(
        **{
            name: make_table(spark, schema, rows_by_table.get(name, ()))
            for name, schema in layouts.TELEMETRY.items()
        }
    )


def make_measurement(
    id_file: int,
    id_state: int,
    second: int | None,
    fix_age: int | None = 0,
    **overrides
) -> dict:
    """Create an extracted measurement record sampled at ``second``."""
    fix_second = None if second is None or fix_age is None else second - fix_age
    times_sec = {"stime_sec": second, "ltime_sec": fix_second}
    times_ms = {
        name.removesuffix("_sec"): None if value is None else value * 1000
        for name, value in times_sec.items()
    }
    readings = {
        "speed": 1.5,
        "lat": 50.0,
        "lon": 8.0,
        "activity_state": "STILL",
        "wifi_connected_int": 0,
    }
    return {
        "id_file": id_file,
        "id_state": id_state,
        **times_sec,
        **times_ms,
        **readings,
        **overrides,
    }


def make_decision_stump(
    spark: SparkSession, feature: str, threshold: float
) -> StoredForests:
    """Create a single-split forest that predicts outdoor when the feature exceeds the threshold."""
    nodes = [
        ("stump", 0, *node)
        for node in (
            (1, feature, threshold, 500),
            (2, None, None, 0),
            (3, None, None, 1000),
        )
    ]
    return StoredForests(create_small_dataframe(spark, nodes, layouts.FOREST_NODES))


def make_job_config(
    spark: SparkSession, input_dir: str, base_dir: Path, **settings
) -> JobConfig:
    """Create a job config that writes under ``base_dir``, and save the default schemas there."""
    config = JobConfig(
        str(input_dir),
        *(str(base_dir / name) for name in ("schemas", "models", "output")),
        **settings
    )
    save_default_schemas(spark, config)
    return config


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
