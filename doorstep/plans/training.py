"""Training, tuning and inspection of classifiers.

The jobs train on the rebalanced training set; the other queries train on the full labelled dataset.
"""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from doorstep.columns import MODEL_INPUTS
from doorstep.jobs.comparison import compare_candidates
from doorstep.jobs.config import JobConfig, save_config
from doorstep.jobs.extraction import export_training_table, save_training_set
from doorstep.jobs.features import LABELLED_ID_COLUMNS
from doorstep.jobs.staged import run_config_file
from doorstep.jobs.training import run_training, search_report, train_distinct_forest
from doorstep.ml import inspection
from doorstep.ml.classifiers import GBT, RANDOM_FOREST, fit_models, score
from doorstep.ml.store import load_models, load_model_card, save_models
from doorstep.ml.tuning import DEFAULT_NUM_FOLDS, ParamGrid
from doorstep.operators.sampling import add_train_test_split, get_train_split
from doorstep.plans.common import load_labelled_features, create_run_config
from doorstep.sources import files
from doorstep.sources.workspace import materialize

MODEL_NAMES = (GBT, RANDOM_FOREST)

# Model folders shared between queries.
PRODUCTION = "production"
ALL_LABELLED = "all_labelled"
DISTINCT_ROWS = "distinct_rows"
CONTEST, TUNED_FOREST = "contest", "tuned_forest"


def _load_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each labelled row's features and train/test split, materialized for reuse in fitting and scoring."""
    df = add_train_test_split(load_labelled_features(spark, data_dir))
    return materialize(df.selectExpr(*LABELLED_ID_COLUMNS, "side", *MODEL_INPUTS))


def _fit_and_save(
    df: DataFrame, config: JobConfig, model_names: Sequence[str]
) -> dict[str, Model]:
    models = fit_models(get_train_split(df), model_names)
    save_models(df.sparkSession, models, config.candidate_model)
    return models


def _prepare_run_with_saved_models(
    spark: SparkSession, data_dir: str, model_names: Sequence[str]
) -> JobConfig:
    """Return a run config with the named ALL_LABELLED models as candidates, training any that are missing."""
    config = create_run_config(spark, data_dir, ALL_LABELLED, candidates=model_names)
    missing = [
        name
        for name in model_names
        if load_model_card(spark, config.candidate_model(name)) is None
    ]
    if missing:
        _fit_and_save(_load_split_rows(spark, data_dir), config, missing)
    return config


def _load_or_train_models(
    spark: SparkSession, data_dir: str, model_names: Sequence[str]
) -> dict[str, Model]:
    return load_models(
        spark,
        model_names,
        _prepare_run_with_saved_models(spark, data_dir, model_names).candidate_model,
    )


def _train_and_score(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = _load_split_rows(spark, data_dir)
    model = _fit_and_save(df, create_run_config(spark, data_dir, ALL_LABELLED), [name])[
        name
    ]
    return score(model, df).select(
        *LABELLED_ID_COLUMNS, "side", "probability", "prediction"
    )


def _tune(
    spark: SparkSession,
    data_dir: str,
    name: str,
    model_folder: str,
    grid: ParamGrid | None,
    folds: int,
) -> DataFrame:
    grids = {name: grid} if grid else {}
    config = create_run_config(
        spark,
        data_dir,
        model_folder,
        candidates=[name],
        tune=True,
        grids=grids,
        folds=folds,
    )
    run_training(spark, config)
    return search_report(spark, config.published_model)


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a gradient-boosted trees (GBT) model, and score the training and holdout sets."""
    return _train_and_score(spark, data_dir, GBT)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest, and score the training and holdout sets."""
    return _train_and_score(spark, data_dir, RANDOM_FOREST)


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout loss per boosting iteration, to show whether more trees would help."""
    return inspection.loss_curve(
        _load_or_train_models(spark, data_dir, [GBT])[GBT],
        _load_split_rows(spark, data_dir),
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features of each trained model."""
    return inspection.top_inputs(
        spark, _load_or_train_models(spark, data_dir, MODEL_NAMES)
    )


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved GBT and random forest models on the holdout set."""
    return compare_candidates(
        spark, _prepare_run_with_saved_models(spark, data_dir, MODEL_NAMES)
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled row with both models, before and after a save/load round trip."""
    df = _load_split_rows(spark, data_dir)
    config = create_run_config(spark, data_dir)
    fitted_models = _fit_and_save(df, config, MODEL_NAMES)
    loaded_models = load_models(spark, MODEL_NAMES, config.candidate_model)

    def compare_scores(name: str) -> DataFrame:
        before_df = score(fitted_models[name], df).select(
            *df.columns, struct("probability", "prediction").alias("before")
        )
        return score(loaded_models[name], before_df).select(
            lit(name).alias("model"),
            *LABELLED_ID_COLUMNS,
            col("before.probability").alias("probability_before"),
            col("probability").alias("probability_after"),
            (col("before.prediction") == col("prediction")).alias("same_prediction"),
        )

    return compare_scores(GBT).unionByName(compare_scores(RANDOM_FOREST))


def training_job_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a GBT model, evaluate it on the holdout set and publish it for scoring."""
    return run_training(spark, create_run_config(spark, data_dir, PRODUCTION))


def training_job_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train GBT and random forest models, compare them on the same holdout set and publish the better one."""
    return run_training(
        spark, create_run_config(spark, data_dir, CONTEST, candidates=MODEL_NAMES)
    )


def training_job_gbt_tuned(
    spark: SparkSession,
    data_dir: str,
    grid: ParamGrid | None = None,
    folds: int = DEFAULT_NUM_FOLDS,
) -> DataFrame:
    """Tune a GBT model by grid search, publish the best model for scoring and report every grid point."""
    return _tune(spark, data_dir, GBT, PRODUCTION, grid, folds)


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    grid: ParamGrid | None = None,
    folds: int = DEFAULT_NUM_FOLDS,
) -> DataFrame:
    """Tune a random forest by grid search, publish the best model and report every grid point."""
    return _tune(spark, data_dir, RANDOM_FOREST, TUNED_FOREST, grid, folds)


def forest_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a random forest on the distinct rows of the exported training table."""
    config = create_run_config(spark, data_dir, DISTINCT_ROWS)
    save_training_set(spark, config)
    export_training_table(spark, config)
    return train_distinct_forest(spark, config)


def staged_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a config file's training tasks, stopping and resuming once, and report which run completed each task."""
    config = create_run_config(
        spark,
        data_dir,
        job="training",
        tasks=["extract", "transform", "train", "evaluate"],
    )
    config_path = files.join_path(config.output_dir, "training.json")
    save_config(spark, config, config_path)
    run_config_file(spark, config_path, stop_after="transform")
    return run_config_file(spark, config_path)
