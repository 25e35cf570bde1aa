"""Fit and apply a classifier on saved tables of precomputed feature vectors.

Feature derivation, imputation and encoding are not repeated, so many models can reuse one expensive encoding.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.config import JobConfig
from doorstep.jobs.extraction import extract_validated_traces
from doorstep.jobs.features import (
    LABELLED_FEATURES,
    SCORING_FEATURES,
    save_labelled_features,
    save_scoring_features,
)
from doorstep.ml.classifiers import fit_on_vectors, create_classifier, score
from doorstep.ml.encoder import slot_names
from doorstep.ml.store import load_model, load_model_card, save_model
from doorstep.operators.labelled import prepare_labelled
from doorstep.operators.sampling import add_train_test_split, get_train_split
from doorstep.sources import files
from doorstep.sources.inputs import read_labelled
from doorstep.sources.tables import read_table, save_table, table_path

VECTOR_PREDICTIONS = "vector_predictions"


def get_classifier_dir(config: JobConfig) -> str:
    """Return the directory of the classifier trained on precomputed feature vectors."""
    return files.join_path(config.model_dir, "vector_classifier")


def encode_labelled(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Encode all labelled rows and save their feature vectors."""
    return save_labelled_features(
        spark, config, prepare_labelled(read_labelled(spark, config.input_dir))
    )


def encode_telemetry(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Save the feature vectors of all geolocated measurements, using the same layout as the labelled vectors."""
    return save_scoring_features(spark, config, extract_validated_traces(spark, config))


def train_on_vectors(spark: SparkSession, config: JobConfig) -> int:
    """Fit and save the first candidate on the labelled vectors' training split, and return the split's row count."""
    train_df = get_train_split(
        add_train_test_split(
            read_table(spark, config.output_dir, LABELLED_FEATURES), seed=config.seed
        )
    )
    model_name = config.candidates[0]
    classifier = create_classifier(
        model_name, config.settings.get(model_name), config.seed
    )
    model = fit_on_vectors(
        classifier, train_df, config.label_column, config.vector_column
    )
    model_card = {
        "model": model_name,
        "n_train": train_df.count(),
        "slots": slot_names(train_df, config.vector_column),
    }
    save_model(spark, model, get_classifier_dir(config), model_card)
    return model_card["n_train"]


def score_vectors(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Score the telemetry vectors and save them with ``raw_score``, ``probability`` and ``prediction``.

    Raises ``ValueError`` if the vector slots differ from those the classifier was fitted on.
    """
    features_df = read_table(spark, config.output_dir, SCORING_FEATURES)
    model = load_model(spark, get_classifier_dir(config))
    if (
        slot_names(features_df, config.vector_column)
        != load_model_card(spark, get_classifier_dir(config))["slots"]
    ):
        raise ValueError(
            f"the slots of {SCORING_FEATURES} are not those that the classifier was fitted on"
        )
    scored_df = score(model.setFeaturesCol(config.vector_column), features_df, raw=True)
    return save_table(scored_df, config.output_dir, VECTOR_PREDICTIONS)


def run_vector_scoring(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Build any missing feature tables, train on the labelled vectors and score the telemetry vectors."""
    for table, encode in (
        (LABELLED_FEATURES, encode_labelled),
        (SCORING_FEATURES, encode_telemetry),
    ):
        if not files.exists(
            spark, files.join_path(table_path(config.output_dir, table), "_SUCCESS")
        ):
            encode(spark, config)
    train_on_vectors(spark, config)
    return score_vectors(spark, config)
