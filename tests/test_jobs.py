"""End-to-end tests for the training and scoring jobs."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from doorstep.columns import IMPUTED_INPUTS, MEASUREMENT_KEY_COLUMNS, MODEL_INPUTS
from doorstep.jobs import comparison, extraction, features
from doorstep.jobs.scoring import PREDICTION_COLUMNS, run_scoring
from doorstep.ml.classifiers import GBT, RANDOM_FOREST, score
from doorstep.ml.encoder import FEATURES, slot_names
from doorstep.ml.forests import StoredForests
from doorstep.ml.store import load_model
from doorstep.operators.labelled import format_for_export, rebalance
from doorstep.operators.sampling import add_train_test_split
from doorstep.plans import encoding_sql, forests, scoring, training
from doorstep.plans.common import (
    load_labelled_rows,
    create_run_config,
    load_telemetry_features,
)
from doorstep.sources.schemas import SchemaValidationError, save_schema
from doorstep.sources.tables import read_table
from tests.builders import make_job_config
from tests.compare import assert_matches_sql, assert_same_rows
from tests.quality import wifi_baseline_score


@pytest.fixture(scope="module")
def training_set(spark, medium_dir):
    return rebalance(load_labelled_rows(spark, medium_dir))


@pytest.fixture(scope="module")
def published(spark, medium_dir):
    (report,) = training.training_job_gbt(spark, medium_dir).collect()
    return report


@pytest.fixture(scope="module")
def verdicts(spark, medium_dir, published):
    return scoring.scoring_job(spark, medium_dir).collect()


def test_training_publishes_model_that_beats_wifi_baseline(published, training_set):
    split_counts = Counter(
        row.side for row in add_train_test_split(training_set).collect()
    )
    assert (published.model, published.n_train, published.n_test) == (
        GBT,
        split_counts["train"],
        split_counts["test"],
    )
    assert published.published and published.auc_hard > wifi_baseline_score(
        training_set
    )


def test_staged_training_matches_single_job(spark, medium_dir, published):
    total_rows = published.n_train + published.n_test
    expected = [
        ("extract", 1, 1, total_rows, None),
        ("transform", 2, 1, total_rows, None),
        ("train", 3, 2, published.n_train, None),
        ("evaluate", 4, 2, published.n_test, published.auc_hard),
    ]
    assert_same_rows(training.staged_training_run(spark, medium_dir), expected)


def test_publishes_candidate_with_highest_auc(spark, awkward_dir):
    report = training.training_job_multi(spark, awkward_dir).orderBy("model").collect()
    assert [row.model for row in report] == [GBT, RANDOM_FOREST]
    assert len({(row.n_train, row.tn + row.fp, row.fn + row.tp) for row in report}) == 1
    assert [row for row in report if row.published] == [
        max(report, key=lambda row: row.auc_hard)
    ]


def test_published_candidate_matches_report_and_beats_wifi_baseline(
    spark, medium_dir, training_set
):
    (best,) = (
        training.training_job_multi(spark, medium_dir).filter("published").collect()
    )
    config = create_run_config(spark, medium_dir, training.CONTEST)
    assert (
        load_model(spark, config.published_model).uid
        == load_model(spark, config.candidate_model(best.model)).uid
    )
    assert best.auc_hard > wifi_baseline_score(training_set)


def test_scoring_can_impute_missing_values_with_minus_one(spark, medium_dir, verdicts):
    config = create_run_config(
        spark, medium_dir, training.PRODUCTION, score_with_medians=False
    )
    imputed_df = load_telemetry_features(spark, medium_dir).fillna(
        -1, list(IMPUTED_INPUTS)
    )
    expected = (
        score(load_model(spark, config.published_model), imputed_df)
        .select(*PREDICTION_COLUMNS)
        .collect()
    )
    assert set(expected) != set(verdicts)
    assert_same_rows(run_scoring(spark, config).select(*PREDICTION_COLUMNS), expected)


def test_every_geolocated_measurement_gets_a_prediction(spark, medium_dir, verdicts):
    assert_same_rows(
        [row[:2] for row in verdicts],
        load_telemetry_features(spark, medium_dir).select(*MEASUREMENT_KEY_COLUMNS),
    )
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in verdicts
    )


def test_staged_scoring_matches_single_job(spark, medium_dir, verdicts):
    assert_same_rows(scoring.staged_scoring_run(spark, medium_dir), verdicts)


def test_new_model_mostly_agrees_with_legacy_forest(spark, medium_dir, verdicts):
    rows = scoring.new_vs_legacy_predictions(spark, medium_dir).collect()
    crosstab = {row[:2]: row.n_rows for row in rows}
    legacy_counts = {
        row.prediction: row.n_rows
        for row in forests.prediction_counts(spark, medium_dir).collect()
    }
    assert all(row.legacy_rows == legacy_counts[row.legacy_prediction] for row in rows)
    assert crosstab[0, 1] + crosstab[1, 1] == sum(row.prediction for row in verdicts)
    assert crosstab[0, 0] + crosstab[1, 1] >= 0.8 * len(verdicts)


def test_forest_jobs_train_and_score_on_deduplicated_rows(
    spark, medium_dir, training_set
):
    (report,) = training.forest_training_job(spark, medium_dir).collect()
    distinct_rows = {
        repr(row)
        for row in format_for_export(training_set)
        .drop(*MEASUREMENT_KEY_COLUMNS, "level")
        .collect()
    }
    assert report.n_distinct == report.n_train + report.n_test == len(distinct_rows)
    assert abs(report.n_test - len(distinct_rows) / 5) < 2 * len(distinct_rows) ** 0.5
    assert report.auc_hard > wifi_baseline_score(training_set)

    class_counts = scoring.forest_scoring_job(spark, medium_dir).collect()
    distinct_inputs = {
        repr(row)
        for row in load_telemetry_features(spark, medium_dir)
        .select("level", *MODEL_INPUTS)
        .collect()
    }
    assert (
        sum(row.n_rows for row in class_counts)
        == class_counts[0].total_rows
        == len(distinct_inputs)
    )
    assert [row.n_rows >= 0.15 * row.total_rows for row in class_counts] == [True, True]


@pytest.mark.parametrize(
    "job, table",
    [
        (extraction.save_measurements, extraction.MEASUREMENTS),
        (extraction.save_training_set, extraction.TRAINING_SET),
    ],
)
def test_schema_mismatch_fails_before_writing(spark, small_dir, tmp_path, job, table):
    config = make_job_config(spark, small_dir, tmp_path)
    save_schema(
        spark,
        StructType.fromDDL("level bigint, altitude double"),
        config.schema_dir,
        table,
    )
    with pytest.raises(SchemaValidationError, match="level.*altitude"):
        job(spark, config)
    assert not Path(config.output_dir).exists()


def test_scoring_features_from_saved_tables_match_training_vector_layout(
    spark, small_dir, tmp_path
):
    config = make_job_config(spark, small_dir, tmp_path)
    labelled_df = features.save_labelled_features(
        spark, config, load_labelled_rows(spark, small_dir)
    )
    extraction.save_measurements(spark, config)
    encoded_df = features.save_scoring_features(spark, config)
    assert slot_names(
        read_table(spark, config.output_dir, features.SCORING_FEATURES)
    ) == slot_names(labelled_df)
    assert_matches_sql(
        encoded_df.drop(FEATURES), encoding_sql.SCORING_INPUTS, small_dir
    )


def test_holdout_does_not_leak_into_encoder(spark, small_dir, tmp_path):
    config = make_job_config(spark, small_dir, tmp_path)
    labelled_df = load_labelled_rows(spark, small_dir)
    holdout_overrides = {
        "speed": expr("if(side = 'test', 1e6, speed)"),
        "type": expr("if(side = 'test', 'GSM', type)"),
    }

    def fit_encoder_params(df) -> list:
        features.save_training_features(spark, config, df)
        encoder = load_model(
            spark, features.get_encoder_dir(config, features.TRAINING_FEATURES)
        )
        return [encoder.getOrDefault(param) for param in encoder.params]

    assert fit_encoder_params(
        add_train_test_split(labelled_df).withColumns(holdout_overrides).drop("side")
    ) == fit_encoder_params(labelled_df)


def test_publishes_only_best_stored_forest(spark, small_dir, tmp_path):
    config = make_job_config(spark, small_dir, tmp_path, metric="f1")
    (best,) = (
        comparison.publish_best_forest(spark, config).filter("published").collect()
    )
    assert (best.metric, best.place) == ("f1", 1)
    saved_forest = StoredForests.read(spark, comparison.get_best_forest_dir(config))
    assert_same_rows(
        saved_forest.nodes, StoredForests.read(spark, small_dir).only(best.model).nodes
    )
