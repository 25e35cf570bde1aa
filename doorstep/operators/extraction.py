"""Join the raw telemetry tables into one row per measurement with a valid GPS position."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, zeroifnull

from doorstep.columns import MAGNET_AXES, MEASUREMENT_KEY_COLUMNS
from doorstep.functions.geo import is_valid_position
from doorstep.functions.readings import without_spikes
from doorstep.functions.times import round_to_seconds
from doorstep.operators import narrowing
from doorstep.operators.skew import SALT, Salting
from doorstep.operators.slices import (
    BORROWED,
    PLACEMENT_COLUMNS,
    SlicePlan,
    Traces,
    plan_slices,
)
from doorstep.rules import DEFAULT_RULES, FeatureRules
from doorstep.sources import layouts
from doorstep.sources.inputs import Telemetry
from doorstep.sources.workspace import materialize

PRIMARY_SLOT = 0

# A measurement requires a GPS position. All other sensors are optional.
REQUIRED_TABLES = ("states", "state_gps")
OPTIONAL_SENSORS = ("state_cell", "state_wifi", "state_sens", "state_batt")
SENSORS = ("state_gps", *OPTIONAL_SENSORS)


def normalize_telemetry_tables(telemetry: Telemetry) -> dict[str, DataFrame]:
    """Return ``states`` and the sensor tables with their declared columns, a common join key and only the primary cell."""
    tables = {
        name: getattr(telemetry, name).selectExpr(
            *layouts.column_names(layouts.TELEMETRY[name])
        )
        for name in ("states", *SENSORS)
    }
    tables["states"] = tables["states"].withColumnRenamed("id", "id_state")
    tables["state_cell"] = tables["state_cell"].filter(f"slot = {PRIMARY_SLOT}")
    return tables


def _prepare_join_inputs(telemetry: Telemetry) -> dict[str, DataFrame]:
    tables = normalize_telemetry_tables(telemetry)
    tables["state_gps"] = tables["state_gps"].filter(
        is_valid_position(col("lat"), col("lon"))
    )
    tables["state_wifi"] = tables["state_wifi"].withColumn("wifi_connected_int", lit(1))
    return tables


def _join_sensors(
    states_df: DataFrame,
    sensor_tables: Mapping[str, DataFrame],
    join_keys: Sequence[str],
) -> DataFrame:
    for name in SENSORS:
        if name in sensor_tables:
            states_df = states_df.join(
                sensor_tables[name],
                list(join_keys),
                "left" if name in OPTIONAL_SENSORS else "inner",
            )
    return states_df


def _join_in_slices(
    tables: Mapping[str, DataFrame], upload_files_df: DataFrame, slice_plan: SlicePlan
) -> DataFrame:
    """Sort-merge join the tables by slice, which also leaves the rows in measurement order.

    Every table grows with the data volume, so none is broadcast.
    """
    sensor_tables = {
        name: slice_plan.deal(tables[name]).drop(BORROWED).hint("merge")
        for name in SENSORS
        if name in tables
    }
    joined_df = _join_sensors(
        slice_plan.deal(tables["states"]), sensor_tables, [*slice_plan.key, "id_state"]
    )
    # Use an inner join: a semi join would be pushed below the other joins, causing the states to be sorted twice.
    return joined_df.join(
        slice_plan.deal_files(upload_files_df).hint("merge"), slice_plan.key
    )


def _join_skewed_files(
    tables: Mapping[str, DataFrame], upload_files_df: DataFrame, slice_plan: SlicePlan
) -> DataFrame:
    salting = Salting(upload_files_df.sparkSession, slice_plan.owners)
    salted_tables = {
        name: salting.salted(name, slice_plan.of_lumpy_files(df))
        for name, df in tables.items()
    }
    skewed_file_ids_df = broadcast(
        slice_plan.of_lumpy_files(upload_files_df).select("id_file").distinct()
    )
    states_df = salted_tables["states"].join(skewed_file_ids_df, "id_file", "left_semi")
    return salting.unsalted(
        _join_sensors(states_df, salted_tables, [*MEASUREMENT_KEY_COLUMNS, SALT]),
        list(tables),
    )


def _project_measurements(joined_df: DataFrame, rules: FeatureRules) -> DataFrame:
    derived_columns = {
        "stime_sec": round_to_seconds(col("stime")),
        "ltime_sec": round_to_seconds(col("ltime")),
        "wifi_connected_int": zeroifnull("wifi_connected_int"),
        **{
            axis: without_spikes(col("magnet_x" if rules.copy_magnet_x else axis))
            for axis in MAGNET_AXES
        },
    }
    placement_columns = [
        name for name in PLACEMENT_COLUMNS if name in joined_df.columns
    ]
    return joined_df.withColumns(derived_columns).selectExpr(
        *layouts.column_names(layouts.MEASUREMENTS), *placement_columns
    )


def _build_traces(
    tables: Mapping[str, DataFrame],
    upload_files_df: DataFrame,
    rules: FeatureRules,
    unfiltered_tables: Sequence[DataFrame] = (),
) -> Traces:
    slice_plan = plan_slices(
        tables, [name for name in REQUIRED_TABLES if name in tables], unfiltered_tables
    )
    sliced_df = _project_measurements(
        _join_in_slices(tables, upload_files_df, slice_plan), rules
    )
    skewed_df = (
        _project_measurements(
            _join_skewed_files(tables, upload_files_df, slice_plan), rules
        )
        if slice_plan.lumpy
        else None
    )
    return Traces(slice_plan, sliced_df, skewed_df)


def extract_traces(telemetry: Telemetry, rules: FeatureRules = DEFAULT_RULES) -> Traces:
    """Return the rows of ``extract_measurements``, preserving the partitioning and sort order of the joins.

    In a session from ``build_session`` each table is shuffled once, and neighbour features need no further shuffle.
    """
    tables = _prepare_join_inputs(telemetry)
    return _build_traces(
        tables,
        telemetry.upload_files,
        rules,
        [getattr(telemetry, name) for name in tables],
    )


def extract_measurements(
    telemetry: Telemetry, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return measurements that have a valid position and a file in ``upload_files``, with all their sensor readings.

    Nothing is deduplicated, so duplicate rows and join keys fan out as in any join.
    """
    return extract_traces(telemetry, rules).rows()


def join_states_with_gps(telemetry: Telemetry) -> DataFrame:
    """Join ``states`` with their valid GPS positions.

    This is the first step of ``extract_measurements``. Both tables may be streaming DataFrames.
    """
    tables = _prepare_join_inputs(telemetry)
    return tables["states"].join(tables["state_gps"], list(MEASUREMENT_KEY_COLUMNS))


def enrich_located_states(
    located_df: DataFrame, telemetry: Telemetry, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Join a batch from ``join_states_with_gps`` with the remaining telemetry tables.

    This is the second step of ``extract_measurements``. The other tables are pre-filtered to the batch as they are read.
    """
    located_df = materialize(located_df)
    measurement_filter = narrowing.build_measurement_filter(located_df)
    tables = _prepare_join_inputs(telemetry)
    upload_files_df = narrowing.build_file_filter(located_df)(telemetry.upload_files)
    sensor_tables = {
        name: measurement_filter(tables[name]) for name in OPTIONAL_SENSORS
    }
    return _build_traces(
        {"states": located_df, **sensor_tables}, upload_files_df, rules
    ).rows()


def filter_telemetry_by_files(
    telemetry: Telemetry,
    files_df: DataFrame,
    max_broadcast: int = narrowing.MAX_BROADCAST_KEYS,
) -> Telemetry:
    """Restrict ``upload_files`` to the files in ``files_df``, and pre-filter every table before it is shuffled."""
    file_ids_df = materialize(files_df.select("id_file").distinct())
    file_filter = narrowing.build_file_filter(file_ids_df, max_broadcast)
    filtered = Telemetry(
        **{name: file_filter(df) for name, df in vars(telemetry).items()}
    )
    return replace(
        filtered,
        upload_files=filtered.upload_files.join(file_ids_df, "id_file", "left_semi"),
    )
