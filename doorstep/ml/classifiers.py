"""Fit and apply tree ensembles. Each model is a PipelineModel of an input encoder and a classifier."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from doorstep.concurrency import map_concurrently
from doorstep.functions.draws import SEED
from doorstep.ml.encoder import (
    ENCODED_INPUTS,
    FEATURES,
    InputEncoder,
    InputEncoderModel,
    clip_to_finite,
)
from doorstep.operators.metrics import predicted_class
from doorstep.sources.workspace import materialize

GBT, RANDOM_FOREST = "gbt", "random_forest"

_ESTIMATORS = {GBT: GBTClassifier, RANDOM_FOREST: RandomForestClassifier}

DEFAULT_SETTINGS = {
    GBT: {"iterations": 20, "max_depth": 5, "step_size": 0.1, "min_leaf_rows": 1},
    RANDOM_FOREST: {
        "num_trees": 20,
        "max_depth": 5,
        "min_leaf_rows": 1,
        "bootstrap": True,
        "impurity": "gini",
    },
}

MLLIB_PARAMS = {
    "iterations": "maxIter",
    "num_trees": "numTrees",
    "max_depth": "maxDepth",
    "step_size": "stepSize",
    "min_leaf_rows": "minInstancesPerNode",
    "bootstrap": "bootstrap",
    "impurity": "impurity",
}

# During training, MLlib uses many times a row's Parquet size in memory, so tasks are sized by row count.
ROWS_PER_TASK_SETTING = "spark.doorstep.fittingRowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# Declaring both classes saves MLlib a pass, and keeps two probabilities even if a class is missing from the data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def validate_classifier_settings(name: str, settings: Mapping[str, Any] = ()) -> None:
    """Raise ValueError unless ``name`` is a known classifier that supports all of ``settings``."""
    if name not in DEFAULT_SETTINGS:
        raise ValueError(
            f"unknown classifier {name!r}; choose from {', '.join(DEFAULT_SETTINGS)}"
        )
    unknown = sorted(set(settings) - set(DEFAULT_SETTINGS[name]))
    if unknown:
        raise ValueError(f"{name} has no setting {', '.join(unknown)}")


def create_classifier(
    name: str, settings: Mapping[str, Any] | None = None, seed: int = SEED
) -> Estimator:
    """Create an unfitted classifier for the label ``y``; ``settings`` override its DEFAULT_SETTINGS."""
    validate_classifier_settings(name, settings or {})
    merged_settings = {**DEFAULT_SETTINGS[name], **(settings or {})}
    params = {
        MLLIB_PARAMS[setting]: value for setting, value in merged_settings.items()
    }
    return _ESTIMATORS[name](labelCol="y", featuresCol=FEATURES, seed=seed, **params)


def order_deterministically(df: DataFrame) -> DataFrame:
    """Rebalance rows into even partitions, ordered only by their values, ready to be materialized for training.

    Training reads the data several times and samples by position. With a table materialized this way, losing an
    executor only requires re-reading one partition, and the recomputed sample is identical.
    """
    hashed_df = df.selectExpr("*", "xxhash64(*) AS _hash")
    return (
        hashed_df.hint("rebalance", "_hash").sortWithinPartitions("_hash").drop("_hash")
    )


def repartition_if_oversized(materialized_df: DataFrame) -> DataFrame:
    """Repartition a materialized table if any partition exceeds the ROWS_PER_TASK_SETTING row limit.

    The new partition count is a multiple of the core count. Rows are partitioned by position, which also spreads out
    duplicates and is stable when a task re-reads its files.
    """
    spark = materialized_df.sparkSession
    max_rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    partition_sizes = [
        size
        for _, size in materialized_df.groupBy(spark_partition_id()).count().collect()
    ]
    if max(partition_sizes, default=0) <= max_rows:
        return materialized_df
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * ceil(sum(partition_sizes) / (num_cores * max_rows))
    indexed_df = materialized_df.withColumn("_position", monotonically_increasing_id())
    return (
        indexed_df.repartition(num_partitions, "_position")
        .sortWithinPartitions("_position")
        .drop("_position")
    )


def _select_label_and_features(
    features_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    if features_df.isEmpty():
        raise ValueError("there are no rows to train on")
    return features_df.select(
        col("y").alias("y", metadata=_BINARY_LABEL_METADATA),
        *passthrough_columns,
        FEATURES,
    )


def assemble_saved_matrix(
    encoder: InputEncoderModel,
    materialized_df: DataFrame,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``y``, ``passthrough_columns`` and FEATURES for encoded rows saved after ``order_deterministically``."""
    return _select_label_and_features(
        encoder.assemble(repartition_if_oversized(materialized_df)), passthrough_columns
    )


def build_training_matrix(
    encoder: InputEncoderModel,
    encoded_df: DataFrame,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Materialize encoded rows and pass them to ``assemble_saved_matrix``.

    Flat columns are materialized because vectors are slow to write.
    """
    return assemble_saved_matrix(
        encoder,
        materialize(
            order_deterministically(
                encoded_df.selectExpr("y", *passthrough_columns, *ENCODED_INPUTS)
            )
        ),
        passthrough_columns,
    )


def fit_on_vectors(
    classifier: Estimator,
    df: DataFrame,
    label_column: str = "y",
    features_column: str = FEATURES,
) -> Model:
    """Fit a ``create_classifier`` estimator on preassembled vectors. The fitted model reads ``features_column``."""
    materialized_df = materialize(
        order_deterministically(
            df.select(
                col(label_column).alias("y"),
                vector_to_array(features_column).alias("slots"),
            )
        )
    )
    clipped_features = array_to_vector(
        expr(f"transform(slots, slot -> {clip_to_finite('slot')})")
    )
    return classifier.fit(
        _select_label_and_features(
            repartition_if_oversized(materialized_df).withColumn(
                FEATURES, clipped_features
            )
        )
    ).setFeaturesCol(features_column)


def fit_models(
    df: DataFrame, names: Sequence[str], seed: int = SEED
) -> dict[str, PipelineModel]:
    """Fit a shared encoder on labelled feature rows, then fit the named classifiers concurrently."""
    encoder = InputEncoder().fit(df)
    training_df = build_training_matrix(encoder, encoder.encode(df, ["y"]))
    fitted_classifiers = map_concurrently(
        df.sparkSession,
        lambda name: create_classifier(name, seed=seed).fit(training_df),
        names,
    )
    return {
        name: PipelineModel([encoder, classifier])
        for name, classifier in zip(names, fitted_classifiers, strict=True)
    }


def get_classifier_stage(model: Model) -> Model:
    """Return the last stage of a pipeline, which scores already encoded rows. Other models are returned as is."""
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def score(model: Model, df: DataFrame, raw: bool = False) -> DataFrame:
    """Add the outdoor-class ``probability`` and the 0/1 ``prediction`` to a batch or streaming DataFrame.

    With ``raw``, they are preceded by ``raw_score``: the weighted sum of boosted tree outputs, or a forest's votes.
    """
    scored_df = model.transform(df).drop("prediction")
    if raw:
        scored_df = scored_df.withColumnRenamed("rawPrediction", "raw_score")
        scored_df = scored_df.withColumn("raw_score", vector_to_array("raw_score")[1])
    return (
        scored_df.drop("rawPrediction")
        .withColumn("probability", vector_to_array("probability")[1])
        .withColumn("prediction", predicted_class(col("probability")))
    )


def score_with_models(
    models: Mapping[str, Model],
    df: DataFrame,
    passthrough_columns: Sequence[str] = ("y",),
) -> DataFrame:
    """Return ``model``, ``passthrough_columns`` and the scores, with one row per input row and model."""
    scored_dfs = (
        score(model, df).select(
            lit(name).alias("model"), *passthrough_columns, "probability", "prediction"
        )
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, scored_dfs)
