"""Evaluate and compare saved models on labelled data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.jobs.config import JobConfig
from doorstep.ml.classifiers import score_with_models
from doorstep.ml.forests import FOREST_TABLE, StoredForests
from doorstep.ml.inspection import settings_table, top_inputs
from doorstep.ml.store import load_models
from doorstep.operators.features import add_labelled_features
from doorstep.operators.labelled import prepare_labelled
from doorstep.operators.metrics import (
    add_metrics,
    build_classification_report,
    confusion_counts,
    rank_models,
)
from doorstep.operators.roc import (
    compute_confusion_at_threshold,
    compute_roc_auc,
    compute_roc_points,
    compute_roc_steps,
)
from doorstep.operators.sampling import add_train_test_split, get_holdout_split
from doorstep.sources import files
from doorstep.sources.inputs import read_labelled
from doorstep.sources.tables import save_table, save_tables, create_small_dataframe

COMPARISON = "comparison"
CLASS_REPORT = "comparison_class_report"
ROC_POINTS = "comparison_roc_points"
TOP_INPUTS = "comparison_top_inputs"
SETTINGS = "comparison_settings"
REPORTS = (COMPARISON, CLASS_REPORT, ROC_POINTS, TOP_INPUTS, SETTINGS)
FOREST_RANKING = "forest_ranking"


def _load_labelled_features(spark: SparkSession, config: JobConfig) -> DataFrame:
    return add_labelled_features(
        prepare_labelled(read_labelled(spark, config.input_dir)), config.rules
    )


def compare_candidates(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Evaluate the saved candidates on the holdout split of all labelled data and return one summary row per model.

    Saves the summary along with the classification report, ROC points, top features and hyperparameters.
    """
    models = load_models(spark, config.candidates, config.candidate_model)
    roc_steps_df = compute_roc_steps(
        score_with_models(
            models,
            get_holdout_split(
                add_train_test_split(
                    _load_labelled_features(spark, config), seed=config.seed
                )
            ),
        )
    )
    model_names_df = create_small_dataframe(spark, zip(models), "model string")
    confusion_df = model_names_df.join(
        compute_confusion_at_threshold(roc_steps_df), "model", "left"
    ).fillna(0)
    top_features_df = top_inputs(spark, models)
    summary_df = (
        add_metrics(confusion_df)
        .join(compute_roc_auc(roc_steps_df).select("model", "auc"), "model", "left")
        .join(
            top_features_df.filter(col("place") == 1).select(
                "model", col("slot_name").alias("top_input")
            ),
            "model",
        )
    )
    reports = {
        COMPARISON: summary_df,
        CLASS_REPORT: build_classification_report(confusion_df),
        ROC_POINTS: compute_roc_points(roc_steps_df),
        TOP_INPUTS: top_features_df,
        SETTINGS: settings_table(spark, models),
    }
    return save_tables(reports, config.output_dir)[COMPARISON]


def get_best_forest_dir(config: JobConfig) -> str:
    """Return the directory of the best forest, which can be loaded with ``StoredForests.read``."""
    return files.join_path(config.model_dir, "best_forest")


def publish_best_forest(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Rank the stored forests on all labelled data and save the nodes of the best one by ``config.metric``."""
    forests = StoredForests.read(spark, config.input_dir)
    ranked_df = rank_models(
        confusion_counts(forests.score(_load_labelled_features(spark, config)))
    )
    is_best = (col("metric") == config.metric) & (col("place") == 1)
    saved_ranking_df = save_table(
        ranked_df.withColumn("published", is_best), config.output_dir, FOREST_RANKING
    )
    best_row = saved_ranking_df.filter("published").first()
    if best_row:
        save_table(
            forests.only(best_row.model).nodes,
            get_best_forest_dir(config),
            FOREST_TABLE,
        )
    return saved_ranking_df
