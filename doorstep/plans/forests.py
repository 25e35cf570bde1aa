"""Scoring with the stored forest models and their evaluation on the labelled data."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.columns import READING_COLUMNS
from doorstep.jobs.comparison import publish_best_forest
from doorstep.jobs.features import LABELLED_ID_COLUMNS
from doorstep.jobs.scoring import run_legacy_scoring, save_stays
from doorstep.ml.forests import StoredForests
from doorstep.operators import insights, metrics, roc
from doorstep.plans.common import (
    load_labelled_features,
    load_labelled_rows,
    create_run_config,
    load_telemetry_features,
)
from doorstep.rules import DEFAULT_RULES, FeatureRules


def _score_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return StoredForests.read(spark, data_dir).score(
        load_labelled_features(spark, data_dir)
    )


def _score_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        StoredForests.read(spark, data_dir)
        .newest()
        .score(load_telemetry_features(spark, data_dir))
    )


def legacy_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every geolocated measurement with the latest stored forest and save the predictions."""
    return run_legacy_scoring(spark, create_run_config(spark, data_dir))


def indoor_outdoor_stays(
    spark: SparkSession, data_dir: str, max_gap: int = DEFAULT_RULES.max_stay_gap
) -> DataFrame:
    """Sessionize predictions into continuous indoor or outdoor stays and save them with duration and signal level."""
    return save_stays(
        spark,
        create_run_config(spark, data_dir, rules=FeatureRules(max_stay_gap=max_gap)),
    )


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements per class predicted by the latest stored forest, least frequent first."""
    return insights.class_shares(_score_telemetry(spark, data_dir))


def indoor_coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare indoor and outdoor signal strength per map tile and radio technology."""
    return insights.build_coverage_grid(_score_telemetry(spark, data_dir))


def indoor_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indoor and outdoor signal strength percentiles for each radio technology."""
    return insights.compute_signal_percentiles(_score_telemetry(spark, data_dir))


def score_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled row with every stored forest."""
    return _score_labelled(spark, data_dir).select(
        "model", *LABELLED_ID_COLUMNS, "probability", "prediction"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indoor/outdoor confusion matrix for each stored forest."""
    return metrics.confusion_counts(_score_labelled(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1, precision and recall, and ROC AUC from each stored forest's hard predictions."""
    return metrics.add_metrics(confusion_matrix(spark, data_dir)).select(
        "model", *metrics.METRICS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus macro and weighted averages, for each stored forest."""
    return metrics.build_classification_report(confusion_matrix(spark, data_dir))


def metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored forest by label source, time of day, radio technology, location source and activity."""
    return metrics.compute_confusion_by_slice(_score_labelled(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each stored forest."""
    return roc.compute_roc_points(
        roc.compute_roc_steps(_score_labelled(spark, data_dir))
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each stored forest's ROC curve at 101 points for plotting."""
    return roc.interpolate_roc_curve(
        roc.compute_roc_steps(_score_labelled(spark, data_dir))
    )


def roc_trapezoid_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored forest's exact ROC AUC from both probabilities and hard predictions."""
    return roc.compute_roc_auc(roc.compute_roc_steps(_score_labelled(spark, data_dir)))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric reading as a baseline for the models."""
    return roc.compute_feature_auc(load_labelled_rows(spark, data_dir), READING_COLUMNS)


def select_best_model(
    spark: SparkSession, data_dir: str, metric: str = "auc_hard"
) -> DataFrame:
    """Rank the stored forests by each selection metric and publish the best one by ``metric``."""
    return publish_best_forest(
        spark, create_run_config(spark, data_dir, models="stored", metric=metric)
    )
