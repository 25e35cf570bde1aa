"""Cleaning, imputation and encoding of the model input features."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from doorstep.columns import (
    CATEGORICAL_COLUMNS,
    RAW_CATEGORICAL_COLUMNS,
    IMPUTED_INPUTS,
    MEASUREMENT_KEY_COLUMNS,
    READING_COLUMNS,
)
from doorstep.jobs.config import JobConfig
from doorstep.jobs.extraction import extract_validated_traces, save_measurements
from doorstep.jobs.features import save_labelled_features, save_scoring_features
from doorstep.ml import column_stages as stages
from doorstep.ml.dummies import to_dummies
from doorstep.ml.encoder import (
    FEATURES,
    InputEncoder,
    InputEncoderModel,
    fit_category_labels,
    explode_nonzero_features,
)
from doorstep.ml.stages import build_feature_pipeline
from doorstep.ml.store import load_model, save_model
from doorstep.operators import cleaning, medians
from doorstep.operators.ordering import TRACE_POSITION
from doorstep.operators.skew import join_by_file
from doorstep.operators.slices import find_skewed_files
from doorstep.plans.common import (
    load_labelled_features,
    load_labelled_rows,
    create_run_config,
    load_telemetry_features,
)
from doorstep.sources import files
from doorstep.sources.inputs import read_labelled
from doorstep.sources.tables import read_table
from doorstep.sources.workspace import materialize

_ROW_KEY = ("origin", *MEASUREMENT_KEY_COLUMNS)


def category_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight categorical features per labelled row, mapping null and out-of-vocabulary values to UNKNOWN."""
    cleaned_df = cleaning.add_clean_categories(load_labelled_features(spark, data_dir))
    return cleaned_df.select(
        *_ROW_KEY, *(f"{name}_cat" for name in CATEGORICAL_COLUMNS)
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the labelled rows with -1 for numeric columns and UNKNOWN for categorical columns."""
    labelled_df = read_labelled(spark, data_dir).select(
        *_ROW_KEY,
        "env_label",
        "wifi_connected",
        *READING_COLUMNS,
        *RAW_CATEGORICAL_COLUMNS,
    )
    return cleaning.fill_categorical_nulls(
        cleaning.fill_numeric_nulls(labelled_df, READING_COLUMNS),
        RAW_CATEGORICAL_COLUMNS,
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten imputed features per labelled row, with missing values replaced by the exact median."""
    features_df = load_labelled_features(spark, data_dir).select(
        *_ROW_KEY, *IMPUTED_INPUTS
    )
    return cleaning.impute(
        features_df, medians.compute_exact_medians(features_df, IMPUTED_INPUTS)
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the ten imputed features in a single pass."""
    return medians.estimate_medians(
        load_labelled_features(spark, data_dir), IMPUTED_INPUTS
    )


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical column by descending frequency in the labelled data."""
    return cleaning.index_categories(load_labelled_features(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each labelled row's feature vector and explode it into one row per named non-zero feature."""
    features_df = load_labelled_features(spark, data_dir)
    return explode_nonzero_features(
        InputEncoder(rankError=0).fit(features_df).encode(features_df, _ROW_KEY),
        _ROW_KEY,
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 26 imputed and indexed features per labelled row, saving them with their vectors and encoder."""
    return save_labelled_features(
        spark, create_run_config(spark, data_dir), load_labelled_rows(spark, data_dir)
    ).drop(FEATURES)


def _get_labelled_categories(
    spark: SparkSession, config: JobConfig
) -> dict[str, list[str]]:
    """Return the category labels fitted on all labelled rows, cached until the labelled data changes."""
    path = files.join_path(config.model_dir, "categories.json")
    if files.read_marker(spark, path) is None:
        files.write_json(
            spark,
            path,
            fit_category_labels(load_labelled_features(spark, config.input_dir)),
        )
    return files.read_marker(spark, path)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 26 features per geolocated measurement, indexed as in the labelled data and saved with vectors."""
    config = create_run_config(spark, data_dir, models="indexes")
    encoder = InputEncoderModel(categories=_get_labelled_categories(spark, config))
    return save_scoring_features(
        spark, config, extract_validated_traces(spark, config), encoder
    ).drop(FEATURES)


def fixed_vocab_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each geolocated measurement as the 63 features expected by models trained outside Spark."""
    return to_dummies(load_telemetry_features(spark, data_dir), MEASUREMENT_KEY_COLUMNS)


def feature_stages_reload(
    spark: SparkSession, data_dir: str, fill_value: float = -9
) -> DataFrame:
    """Save the feature pipeline with its parameters, reload it and apply it to the measurements."""
    config = create_run_config(spark, data_dir)
    pipeline_path = files.join_path(config.model_dir, "feature_chain")
    save_model(spark, build_feature_pipeline(fill_value=fill_value), pipeline_path)
    features_df = load_model(spark, pipeline_path).transform(
        save_measurements(spark, config)
    )
    numeric_columns = (
        "lag_speed",
        "lead_speed",
        "distance",
        "gps_delay",
        "weekend",
        "level_mw",
    )
    return features_df.select(
        *MEASUREMENT_KEY_COLUMNS,
        *numeric_columns,
        "type_cat",
        "lag_activity_cat",
        "time_day_cat",
    )


def _build_upload_feature_pipeline() -> PipelineModel:
    return PipelineModel(
        [
            stages.Lag(["lat", "lon"], ["lag_lat", "lag_lon"]),
            stages.Lead(["lat", "lon"], ["lead_lat", "lead_lon"]),
            stages.Distance(["lat", "lon", "lead_lat", "lead_lon"], "lead_distance"),
            stages.Distance(
                ["lag_lat", "lag_lon", "lead_lat", "lead_lon"], "span_distance"
            ),
            stages.Delay(["uploaded_sec", "stime_sec"], "upload_delay"),
            stages.Weekend(["uploaded_sec"], "upload_weekend"),
            stages.TimeOfDay(["uploaded_sec"], "upload_time_day"),
            stages.LinearLevel(["qual"], "qual_ratio"),
            stages.CategoryAllowlist(["type"], "type_cat", ["LTE", "NR"]),
            stages.FillMissing(["span_distance", "qual_ratio"]),
        ]
    )


def column_feature_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route and upload features per measurement with a saved and reloaded pipeline of column transformers."""
    config = create_run_config(spark, data_dir)
    pipeline_path = files.join_path(config.model_dir, "upload_features")
    save_model(spark, _build_upload_feature_pipeline(), pipeline_path)
    measurements_df = save_measurements(spark, config)
    upload_files_df = read_table(spark, data_dir, "upload_files")
    upload_times_df = upload_files_df.selectExpr(
        "id_file", "unix_seconds(uploaded_at) AS uploaded_sec"
    )
    joined_df = materialize(
        join_by_file(
            measurements_df,
            upload_times_df,
            find_skewed_files({"measurements": measurements_df}),
        )
    )
    features_df = load_model(spark, pipeline_path).transform(joined_df)
    return features_df.select(
        *MEASUREMENT_KEY_COLUMNS,
        *features_df.drop(*measurements_df.columns, TRACE_POSITION).columns,
    )
