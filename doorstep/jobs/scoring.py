"""Classify telemetry and save the predictions. No model or encoder is fitted on the scoring data."""

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from doorstep.columns import MEASUREMENT_KEY_COLUMNS, MODEL_INPUTS
from doorstep.jobs.config import JobConfig
from doorstep.jobs.extraction import extract_validated_traces
from doorstep.jobs.features import MEASUREMENT_FEATURES
from doorstep.jobs.training import distinct_forest_folder
from doorstep.ml.classifiers import get_classifier_stage, score
from doorstep.ml.encoder import FEATURES
from doorstep.ml.forests import StoredForests
from doorstep.ml.inspection import encoder_of
from doorstep.ml.networks import StoredNetwork
from doorstep.ml.store import load_model
from doorstep.operators.features import (
    add_measurement_features,
    extract_measurement_features,
)
from doorstep.operators.metrics import count_classes
from doorstep.operators.stays import find_stays
from doorstep.sources import layouts
from doorstep.sources.inputs import read_telemetry
from doorstep.sources.tables import read_table, save_table

PREDICTIONS = "predictions"
LEGACY_PREDICTIONS = "legacy_predictions"
NETWORK_PREDICTIONS = "network_predictions"
COMBINATION_CLASSES = "combination_classes"
STAYS = "stays"

PREDICTION_COLUMNS = layouts.column_names(layouts.VERDICTS)


def _save_scores(model: Model, features_df: DataFrame, config: JobConfig) -> DataFrame:
    if not config.score_with_medians:
        model = PipelineModel(
            [encoder_of(model).without_medians(), get_classifier_stage(model)]
        )
    # Drop the feature vector: it would double the table size and can be rebuilt from the feature columns and the model.
    return save_table(
        score(model, features_df).drop(FEATURES), config.output_dir, PREDICTIONS
    )


def run_scoring(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Score the raw tables with the published model and save the measurements, features and scores."""
    model = load_model(spark, config.published_model)
    return _save_scores(
        model,
        add_measurement_features(extract_validated_traces(spark, config), config.rules),
        config,
    )


def save_predictions(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Score the saved features with the published model, which includes its own medians and category indexes."""
    features_df = read_table(spark, config.output_dir, MEASUREMENT_FEATURES)
    return _save_scores(load_model(spark, config.published_model), features_df, config)


def run_legacy_scoring(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Score the raw tables with the latest stored forest and save the predictions."""
    forest = StoredForests.read(spark, config.input_dir).newest()
    features_df = extract_measurement_features(
        read_telemetry(spark, config.input_dir), config.rules
    )
    return save_table(
        forest.score(features_df).select(*PREDICTION_COLUMNS),
        config.output_dir,
        LEGACY_PREDICTIONS,
    )


def run_network_scoring(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Score the raw tables with the stored neural network and save its raw scores and predictions."""
    network = StoredNetwork.read(spark, config.input_dir)
    features_df = extract_measurement_features(
        read_telemetry(spark, config.input_dir), config.rules
    )
    scored_df = network.score(features_df).select(
        *MEASUREMENT_KEY_COLUMNS, "raw_score", "prediction"
    )
    return save_table(scored_df, config.output_dir, NETWORK_PREDICTIONS)


def save_stays(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Score the raw tables with the latest stored forest, sessionize into indoor and outdoor stays and save them."""
    forest = StoredForests.read(spark, config.input_dir).newest()
    features_df = add_measurement_features(
        extract_validated_traces(spark, config).numbered(), config.rules
    )
    return save_table(
        find_stays(forest.score(features_df), config.rules.max_stay_gap),
        config.output_dir,
        STAYS,
    )


def classify_combinations(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Score the distinct saved feature combinations with the forest trained on distinct rows and save class counts."""
    model = load_model(spark, distinct_forest_folder(config))
    combinations_df = (
        read_table(spark, config.output_dir, MEASUREMENT_FEATURES)
        .select("level", *MODEL_INPUTS)
        .distinct()
    )
    return save_table(
        count_classes(score(model, combinations_df)),
        config.output_dir,
        COMBINATION_CLASSES,
    )


def crosstab_predictions(
    features_df: DataFrame, model: Model, forest: StoredForests
) -> DataFrame:
    """Cross-tabulate the predictions of a model and one stored forest, scoring both in one pass to avoid a join."""
    legacy_df = forest.score(features_df).select(
        *features_df.columns, col("prediction").alias("legacy_prediction")
    )
    scored_df = score(model, legacy_df).withColumnRenamed(
        "prediction", "new_prediction"
    )
    crosstab_df = count_classes(
        scored_df, ["legacy_prediction", "new_prediction"]
    ).drop("total_rows")
    return crosstab_df.withColumn(
        "legacy_rows", F.sum("n_rows").over(Window.partitionBy("legacy_prediction"))
    )
