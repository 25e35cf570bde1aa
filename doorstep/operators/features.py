"""Derive unencoded features from telemetry and labelled data. No imputation or cleaning is done here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from doorstep.functions import times
from doorstep.functions.geo import haversine_metres
from doorstep.functions.readings import dbm_to_mw
from doorstep.operators.extraction import extract_traces
from doorstep.operators.neighbours import LEAD_FEATURES, add_neighbour_features
from doorstep.operators.slices import Traces
from doorstep.rules import DEFAULT_RULES, FeatureRules
from doorstep.sources import layouts
from doorstep.sources.inputs import Telemetry


def build_calendar_columns(
    epoch_seconds: Column, rules: FeatureRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Derive ``utc_offset``, ``local_hour``, ``weekday``, ``weekend`` and ``time_day`` from epoch seconds."""
    has_fixed_offset = rules.fixed_utc_offset is not None
    clock_seconds = (
        times.valid_epoch_or_null(epoch_seconds)
        if has_fixed_offset
        else times.to_local_seconds(epoch_seconds, rules.zone)
    )
    hour = times.hour_of_day(clock_seconds)
    day = times.weekday(clock_seconds)
    return {
        "utc_offset": ((clock_seconds - epoch_seconds) / times.HOUR).cast("int"),
        "local_hour": hour,
        "weekday": day,
        "weekend": times.weekend_flag(day),
        "time_day": times.time_of_day(
            hour + rules.fixed_utc_offset if has_fixed_offset else hour
        ),
    }


def _build_row_features(rules: FeatureRules) -> dict[str, Column]:
    return {
        **build_calendar_columns(col("stime_sec"), rules),
        "level_mw": dbm_to_mw(col("level")),
    }


def add_measurement_features(
    measurements: DataFrame | Traces, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add the neighbour, distance, delay, calendar and signal features to extracted measurements.

    Any extra input columns are passed through after the declared schema columns.
    """
    coordinates = [col(name) for name in ("lat", "lon", "lag_lat", "lag_lon")]
    derived_columns = {
        "distance": haversine_metres(*coordinates, nearest=rules.nearest_metre),
        "gps_delay": times.gps_delay(col("stime_sec"), col("ltime_sec")),
        **_build_row_features(rules),
    }
    features_df = add_neighbour_features(measurements, rules).withColumns(
        derived_columns
    )
    schema_columns = layouts.column_names(layouts.MEASUREMENT_FEATURES)
    extra_columns = [
        f"`{name}`"
        for name in features_df.columns
        if name not in (*schema_columns, *derived_columns, *LEAD_FEATURES)
    ]
    return features_df.selectExpr(*schema_columns, *extra_columns)


def extract_measurement_features(
    telemetry: Telemetry, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute measurement features from the raw telemetry tables, shuffling each table only once."""
    return add_measurement_features(extract_traces(telemetry, rules), rules)


def add_labelled_features(
    labelled_df: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``weekend``, ``time_day`` and ``level_mw``. Labelled data already includes all other features."""
    derived_columns = _build_row_features(rules)
    return labelled_df.withColumns(
        {name: derived_columns[name] for name in ("weekend", "time_day", "level_mw")}
    )
