"""Measurement extraction and feature engineering on the raw telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.columns import MAGNET_AXES, MEASUREMENT_KEY_COLUMNS
from doorstep.functions import readings, times
from doorstep.jobs.extraction import extract_validated_traces, save_measurements
from doorstep.jobs.features import save_measurement_features
from doorstep.operators import extraction, insights
from doorstep.operators.features import (
    build_calendar_columns,
    extract_measurement_features,
)
from doorstep.operators.neighbours import (
    LAG_FEATURES,
    LEAD_FEATURES,
    add_neighbour_features,
)
from doorstep.plans.common import create_run_config, load_telemetry_features
from doorstep.rules import FeatureRules
from doorstep.sources.inputs import read_telemetry
from doorstep.sources.tables import read_table

_KEY_AND_TIME_COLUMNS = (*MEASUREMENT_KEY_COLUMNS, "stime_sec", "ltime_sec")


def _load_states(spark: SparkSession, data_dir: str) -> DataFrame:
    states_df = read_table(spark, data_dir, "states").withColumnRenamed(
        "id", "id_state"
    )
    return states_df.withColumn("stime_sec", times.round_to_seconds(col("stime")))


def _load_neighbour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_neighbour_features(
        extraction.extract_traces(read_telemetry(spark, data_dir))
    )


def extract_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the seven raw tables into one table of geolocated measurements, then validate and save it."""
    return save_measurements(spark, create_run_config(spark, data_dir))


def measurement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag/lead, distance, delay, calendar and signal features to the measurements and save the result."""
    config = create_run_config(spark, data_dir)
    return save_measurement_features(
        spark, config, extract_validated_traces(spark, config)
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's lag features, taken from the previous measurement if within the allowed time gap."""
    return _load_neighbour_features(spark, data_dir).select(
        *_KEY_AND_TIME_COLUMNS, *LAG_FEATURES
    )


def lead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's lead features, taken from the next measurement if within the allowed time gap."""
    return _load_neighbour_features(spark, data_dir).select(
        *_KEY_AND_TIME_COLUMNS, *LEAD_FEATURES
    )


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's haversine distance in metres from the previous usable GPS fix."""
    return load_telemetry_features(spark, data_dir).select(
        *MEASUREMENT_KEY_COLUMNS, "lat", "lon", "lag_lat", "lag_lon", "distance"
    )


def gps_delay_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age in seconds of each GPS fix at measurement time, including fixes with invalid coordinates."""
    gps_df = read_table(spark, data_dir, "state_gps").withColumn(
        "ltime_sec", times.round_to_seconds(col("ltime"))
    )
    delay_col = times.gps_delay(col("stime_sec"), col("ltime_sec")).alias("gps_delay")
    return (
        _load_states(spark, data_dir)
        .join(gps_df, list(MEASUREMENT_KEY_COLUMNS))
        .select(*_KEY_AND_TIME_COLUMNS, delay_col)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each measurement's local hour, weekday and time of day, using the UTC offset in effect at the time."""
    timestamps_df = _load_states(spark, data_dir).select(
        *MEASUREMENT_KEY_COLUMNS, "stime_sec"
    )
    return timestamps_df.withColumns(build_calendar_columns(col("stime_sec")))


def old_rule_features(
    spark: SparkSession, data_dir: str, utc_offset: int = 2
) -> DataFrame:
    """Reproduce legacy scoring features: the magnetometer x value on all three axes, and a fixed UTC offset."""
    rules = FeatureRules(fixed_utc_offset=utc_offset, copy_magnet_x=True)
    measurements_df = extraction.extract_measurements(
        read_telemetry(spark, data_dir), rules
    )
    return measurements_df.withColumns(
        build_calendar_columns(col("stime_sec"), rules)
    ).select(
        *MEASUREMENT_KEY_COLUMNS,
        *MAGNET_AXES,
        col("local_hour").alias("utc_hour"),
        "weekday",
        "weekend",
        "time_day"
    )


def dbm_to_mw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the signal level of each ``state_cell`` row from dBm to milliwatts."""
    cell_df = read_table(spark, data_dir, "state_cell")
    return cell_df.select(
        *MEASUREMENT_KEY_COLUMNS,
        "slot",
        "level",
        readings.dbm_to_mw(col("level")).alias("level_mw")
    )


def epoch_ms_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample timestamps truncated to seconds, alongside the rounded values used for scoring."""
    truncated_col = times.cut_to_seconds(col("stime")).alias("sec_cut")
    return _load_states(spark, data_dir).select(
        *MEASUREMENT_KEY_COLUMNS,
        "stime",
        truncated_col,
        col("stime_sec").alias("sec_rounded")
    )


def first_movements(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the earliest ``count`` measurements where a phone had moved, for spot-checking the lag/lead features."""
    return insights.get_earliest_movements(
        load_telemetry_features(spark, data_dir), count
    )


def point_lookup(
    spark: SparkSession, data_dir: str, lat: float = 0.0, lon: float = 0.0
) -> DataFrame:
    """Return measurements whose current or previous position is (lat, lon). Phones without a GPS fix report (0, 0).

    Features are computed within each file, so only files with a fix at that position are joined and sorted.
    """
    telemetry = read_telemetry(spark, data_dir)
    filtered_telemetry = extraction.filter_telemetry_by_files(
        telemetry, telemetry.state_gps.filter(insights.is_at_position(lat, lon))
    )
    return insights.find_visits(
        extract_measurement_features(filtered_telemetry), lat, lon
    )


def movement_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise distance moved and signal strength by time of day and Wi-Fi state."""
    return insights.summarize_movement_and_signal(
        load_telemetry_features(spark, data_dir)
    )
