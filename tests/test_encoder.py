"""Tests for the input encoder and the feature pipeline stages."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql.functions import avg, expr

from doorstep.columns import (
    CATEGORICAL_COLUMNS,
    IMPUTED_INPUTS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
)
from doorstep.ml.classifiers import RANDOM_FOREST, create_classifier, score
from doorstep.ml.encoder import FEATURES, InputEncoder, slot_names
from doorstep.ml.stages import (
    CategoryCleaner,
    ConstantImputer,
    LabelledFeatures,
    build_feature_pipeline,
)
from doorstep.ml.store import load_model, save_model
from doorstep.plans.common import load_labelled_features, load_labelled_rows
from doorstep.rules import FeatureRules
from doorstep.sources import layouts
from doorstep.sources.tables import read_table, save_table
from tests.builders import make_measurement, make_table
from tests.compare import assert_same_rows


def make_features(spark, *rows: dict):
    return make_table(spark, layouts.MEASUREMENT_FEATURES, rows)


@pytest.fixture(scope="module")
def encoder(spark):
    network_types = ["WCDMA", "WCDMA", "GSM", "GSM", "5G", "LTE"]
    speeds = [1, 2, 3, 4, None, math.nan]
    rows = (
        {"type": network_type, "speed": speed, "accuracy": 9, "source": "GPS"}
        for network_type, speed in zip(network_types, speeds)
    )
    return InputEncoder(rankError=0).fit(make_features(spark, *rows))


def test_feature_vectors_match_mllib_pipeline(spark, small_dir):
    def get_categorical_cols(suffix: str) -> list[str]:
        return [name + suffix for name in CATEGORICAL_COLUMNS]

    features_df = load_labelled_features(spark, small_dir)
    encoded_df = InputEncoder(rankError=0).fit(features_df).transform(features_df)
    imputed_cols = {name: f"{name}_imputed" for name in IMPUTED_INPUTS}
    input_cols = imputed_cols | dict(
        zip(CATEGORICAL_COLUMNS, get_categorical_cols("_hot"))
    )
    stages = [
        CategoryCleaner(),
        Imputer(
            strategy="median",
            relativeError=1e-9,
            inputCols=list(imputed_cols),
            outputCols=list(imputed_cols.values()),
        ),
        ConstantImputer(),
        StringIndexer(
            inputCols=get_categorical_cols("_cat"),
            outputCols=get_categorical_cols("_index"),
        ),
        OneHotEncoder(
            inputCols=get_categorical_cols("_index"),
            outputCols=get_categorical_cols("_hot"),
        ),
        VectorAssembler(
            inputCols=[input_cols.get(name, name) for name in MODEL_INPUTS],
            outputCol="expected",
        ),
    ]
    vector_pairs = (
        Pipeline(stages=stages)
        .fit(encoded_df)
        .transform(encoded_df)
        .select(FEATURES, "expected")
        .collect()
    )
    assert vector_pairs and all(
        np.array_equal(actual.toArray(), expected.toArray())
        for actual, expected in vector_pairs
    )


def test_one_hot_slots_are_ordered_by_frequency_and_drop_rarest_category(encoder):
    assert [name for name in encoder.slot_names if name not in NUMERIC_INPUTS] == [
        "type=GSM",
        "type=WCDMA",
        "type=LTE",
    ]


def test_missing_and_unseen_values_are_encoded_with_fitted_statistics(spark, encoder):
    features_df = make_features(
        spark, {"type": "lte", "source": "NET", "speed": math.nan}
    )
    columns = ["speed", "light", "accuracy", "type_index", "source_index"]
    assert_same_rows(encoder.encode(features_df).select(*columns), [(2, -1, -1, 3, 0)])
    assert encoder.without_medians().encode(features_df).first().speed == -1


def test_slot_names_persist_in_saved_table(spark, encoder, tmp_path):
    save_table(encoder.encode(make_features(spark, {})), str(tmp_path), "encoded")
    assert slot_names(read_table(spark, str(tmp_path), "encoded")) == encoder.slot_names


def test_pipeline_parameters_persist_through_save_and_load(spark, tmp_path):
    measurements_df = make_table(
        spark,
        layouts.MEASUREMENTS,
        [make_measurement(1, 1, 0), make_measurement(1, 2, 20, type="nr")],
    )
    pipeline = build_feature_pipeline(
        FeatureRules(max_lag_gap=10, zone="Asia/Tokyo"), fill_value=-9
    )
    save_model(spark, pipeline, str(tmp_path / "chain"))
    result_df = load_model(spark.newSession(), str(tmp_path / "chain")).transform(
        measurements_df
    )
    assert_same_rows(result_df, pipeline.copy().transform(measurements_df))
    selected_df = result_df.select(
        "lag_speed", "lead_speed", "time_day_cat", "type_cat"
    )
    assert_same_rows(
        selected_df, [(-9, 1.5, "MORNING", "UNKNOWN"), (-9, -9, "MORNING", "UNKNOWN")]
    )


def test_stages_work_in_pipeline_with_classifier(spark, awkward_dir):
    labelled_df = load_labelled_rows(spark, awkward_dir)
    model = Pipeline(
        stages=[LabelledFeatures(), InputEncoder(), create_classifier(RANDOM_FOREST)]
    ).fit(labelled_df)
    assert (
        score(model, labelled_df).agg(avg(expr("int(prediction = y)"))).first()[0] > 0.8
    )
