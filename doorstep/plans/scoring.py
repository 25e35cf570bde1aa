"""Telemetry scoring with trained models. Missing models are trained on demand."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorstep.columns import MEASUREMENT_KEY_COLUMNS
from doorstep.jobs.config import JobConfig, save_config
from doorstep.jobs.extraction import extract_validated_traces
from doorstep.jobs.features import save_measurement_features
from doorstep.jobs.scoring import (
    PREDICTIONS,
    PREDICTION_COLUMNS,
    crosstab_predictions,
    classify_combinations,
    run_network_scoring,
    run_scoring,
)
from doorstep.jobs.staged import run_config_file
from doorstep.jobs.training import distinct_forest_folder
from doorstep.jobs.vectors import run_vector_scoring
from doorstep.ml.encoder import FEATURES
from doorstep.ml.external import (
    Predictor,
    score_wifi_baseline,
    score_with_external_model,
)
from doorstep.ml.forests import StoredForests
from doorstep.ml.networks import StoredNetwork
from doorstep.ml.store import load_model, load_model_card
from doorstep.operators import metrics
from doorstep.plans.common import (
    load_labelled_features,
    create_run_config,
    load_telemetry_features,
)
from doorstep.plans.training import (
    DISTINCT_ROWS,
    PRODUCTION,
    forest_training_job,
    training_job_gbt,
)
from doorstep.sources import files
from doorstep.sources.tables import read_table


def _prepare_run_with_published_model(
    spark: SparkSession, data_dir: str, **config_overrides
) -> JobConfig:
    config = create_run_config(spark, data_dir, PRODUCTION, **config_overrides)
    if load_model_card(spark, config.published_model) is None:
        training_job_gbt(spark, data_dir)
    return config


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every geolocated measurement with the published model and save the predictions."""
    return run_scoring(
        spark, _prepare_run_with_published_model(spark, data_dir)
    ).select(*PREDICTION_COLUMNS)


def staged_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the same predictions as ``scoring_job`` from a config file, stopping after extraction and resuming."""
    config = _prepare_run_with_published_model(
        spark, data_dir, job="scoring", tasks=["extract", "transform", "predict"]
    )
    config_path = files.join_path(config.output_dir, "scoring.json")
    save_config(spark, config, config_path)
    run_config_file(spark, config_path, stop_after="extract")
    run_config_file(spark, config_path)
    return read_table(spark, config.output_dir, PREDICTIONS).select(*PREDICTION_COLUMNS)


def encoded_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the saved labelled vectors, score the telemetry vectors and save the results."""
    return run_vector_scoring(spark, create_run_config(spark, data_dir)).drop(FEATURES)


def forest_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the telemetry's distinct feature combinations with the forest trained on deduplicated rows."""
    config = create_run_config(spark, data_dir, DISTINCT_ROWS)
    if load_model_card(spark, distinct_forest_folder(config)) is None:
        forest_training_job(spark, data_dir)
    save_measurement_features(spark, config, extract_validated_traces(spark, config))
    return classify_combinations(spark, config)


def new_vs_legacy_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate telemetry predictions of the published model and latest stored forest as a pre-cutover check."""
    model = load_model(
        spark, _prepare_run_with_published_model(spark, data_dir).published_model
    )
    return crosstab_predictions(
        load_telemetry_features(spark, data_dir),
        model,
        StoredForests.read(spark, data_dir).newest(),
    )


def external_model_score(
    spark: SparkSession, data_dir: str, load: Callable[[], Predictor] | None = None
) -> DataFrame:
    """Score every geolocated measurement with an external Python model, defaulting to the Wi-Fi baseline."""
    features_df = load_telemetry_features(spark, data_dir)
    scored_df = (
        score_with_external_model(features_df, load)
        if load
        else score_wifi_baseline(features_df)
    )
    return scored_df.select(*MEASUREMENT_KEY_COLUMNS, "prediction")


def network_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every geolocated measurement with the stored neural network and save the raw scores and predictions."""
    return run_network_scoring(spark, create_run_config(spark, data_dir))


def network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored network's confusion counts and accuracy per labelled table, to validate it before use."""
    scored_df = StoredNetwork.read(spark, data_dir).score(
        load_labelled_features(spark, data_dir)
    )
    return metrics.confusion_counts(scored_df, ["origin"]).withColumn(
        "accuracy", metrics.accuracy()
    )
