"""Build and save feature tables. Each job takes its input as an argument or defaults to the saved extraction output."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.columns import MEASUREMENT_KEY_COLUMNS
from doorstep.jobs.config import JobConfig
from doorstep.jobs.extraction import MEASUREMENTS, TRAINING_SET
from doorstep.ml.classifiers import order_deterministically
from doorstep.ml.encoder import FEATURES, InputEncoder, InputEncoderModel
from doorstep.ml.store import load_model, save_model
from doorstep.operators.features import add_labelled_features, add_measurement_features
from doorstep.operators.sampling import add_train_test_split, get_train_split
from doorstep.operators.slices import Traces
from doorstep.sources import files
from doorstep.sources.tables import read_table, save_table

MEASUREMENT_FEATURES = "measurement_features"
SCORING_FEATURES = "scoring_features"
LABELLED_FEATURES = "labelled_features"
TRAINING_FEATURES = "training_features"

LABELLED_ID_COLUMNS = ("origin", *MEASUREMENT_KEY_COLUMNS, "y")


def get_encoder_dir(config: JobConfig, table_name: str) -> str:
    """Return the directory of a table's fitted encoder, which stores its medians and category indexes."""
    return files.join_path(config.output_dir, f"{table_name}.encoder")


def _build_measurement_features(
    spark: SparkSession, config: JobConfig, measurements: DataFrame | Traces | None
) -> DataFrame:
    source = (
        read_table(spark, config.output_dir, MEASUREMENTS)
        if measurements is None
        else measurements
    )
    return add_measurement_features(source, config.rules)


def _build_labelled_features(
    spark: SparkSession, config: JobConfig, labelled: DataFrame | None
) -> DataFrame:
    source_df = (
        read_table(spark, config.output_dir, TRAINING_SET)
        if labelled is None
        else labelled
    )
    return add_labelled_features(source_df, config.rules)


def _apply_configured_column_names(
    encoded_df: DataFrame, config: JobConfig
) -> DataFrame:
    return encoded_df.withColumnsRenamed(
        {"y": config.label_column, FEATURES: config.vector_column}
    )


def save_measurement_features(
    spark: SparkSession,
    config: JobConfig,
    measurements: DataFrame | Traces | None = None,
) -> DataFrame:
    """Save extracted measurements with their unencoded features."""
    return save_table(
        _build_measurement_features(spark, config, measurements),
        config.output_dir,
        MEASUREMENT_FEATURES,
    )


def save_labelled_features(
    spark: SparkSession, config: JobConfig, labelled: DataFrame | None = None
) -> DataFrame:
    """Fit an encoder with exact medians on all labelled rows, then save the encoder and the encoded rows."""
    features_df = _build_labelled_features(spark, config, labelled)
    encoder = InputEncoder(rankError=0).fit(features_df)
    save_model(spark, encoder, get_encoder_dir(config, LABELLED_FEATURES))
    encoded_df = encoder.encode(features_df, LABELLED_ID_COLUMNS)
    return save_table(
        _apply_configured_column_names(encoded_df, config),
        config.output_dir,
        LABELLED_FEATURES,
    )


def save_scoring_features(
    spark: SparkSession,
    config: JobConfig,
    measurements: DataFrame | Traces | None = None,
    encoder: InputEncoderModel | None = None,
) -> DataFrame:
    """Encode and save extracted measurements, filling missing values with -1.

    Category indexes come from ``encoder``, which defaults to the one saved by ``save_labelled_features``.
    """
    encoder = encoder or load_model(spark, get_encoder_dir(config, LABELLED_FEATURES))
    encoded_df = encoder.without_medians().encode(
        _build_measurement_features(spark, config, measurements),
        MEASUREMENT_KEY_COLUMNS,
    )
    return save_table(
        _apply_configured_column_names(encoded_df, config),
        config.output_dir,
        SCORING_FEATURES,
    )


def encode_training_set(
    spark: SparkSession, config: JobConfig, labelled: DataFrame | None = None
) -> InputEncoderModel:
    """Split labelled rows, fit an encoder on the train split only, save both encoded splits and return the encoder.

    The split assignment is saved with each row so downstream tasks use the same split. Rows are saved in the order
    required for fitting, and as flat columns because assembling vectors is faster than reading stored ones.
    """
    split_df = add_train_test_split(
        _build_labelled_features(spark, config, labelled), seed=config.seed
    )
    encoder = InputEncoder().fit(get_train_split(split_df))
    save_model(spark, encoder, get_encoder_dir(config, TRAINING_FEATURES))
    encoded_df = encoder.encode(split_df, (*LABELLED_ID_COLUMNS, "side")).drop(FEATURES)
    save_table(
        order_deterministically(encoded_df), config.output_dir, TRAINING_FEATURES
    )
    return encoder


def save_training_features(
    spark: SparkSession, config: JobConfig, labelled: DataFrame | None = None
) -> DataFrame:
    """Run ``encode_training_set`` and return the saved table."""
    encode_training_set(spark, config, labelled)
    return read_table(spark, config.output_dir, TRAINING_FEATURES)
