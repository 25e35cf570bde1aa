"""Tests for classifiers trained on the full labelled dataset: quality, persistence and reports."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.ml.feature import Binarizer

from doorstep.jobs import comparison
from doorstep.ml.classifiers import (
    GBT,
    RANDOM_FOREST,
    get_classifier_stage,
    fit_models,
    create_classifier,
    score,
)
from doorstep.ml.store import load_model, load_model_card, save_model
from doorstep.plans import training
from doorstep.plans.common import (
    load_labelled_features,
    load_labelled_rows,
    create_run_config,
)
from doorstep.sources import files
from doorstep.sources.inputs import read_tables
from tests.compare import assert_same_rows
from tests.quality import balanced_accuracy, wifi_baseline_score


@pytest.fixture(scope="module")
def scores(spark, medium_dir) -> dict[str, list]:
    queries = {GBT: training.train_gbt, RANDOM_FOREST: training.train_random_forest}
    return {name: query(spark, medium_dir).collect() for name, query in queries.items()}


@pytest.fixture(scope="module")
def few_rows(spark, awkward_dir):
    return load_labelled_features(spark, awkward_dir)


@pytest.fixture(scope="module")
def forest(few_rows):
    return fit_models(few_rows, [RANDOM_FOREST])[RANDOM_FOREST]


@pytest.mark.parametrize("name", [GBT, RANDOM_FOREST])
def test_model_scores_every_row_and_beats_wifi_baseline_on_holdout(
    spark, medium_dir, scores, name
):
    rows = scores[name]
    labelled_df = load_labelled_rows(spark, medium_dir)
    assert_same_rows(
        [row[:4] for row in rows],
        labelled_df.select("origin", "id_file", "id_state", "y"),
    )
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )
    assert balanced_accuracy(
        (row.y, row.prediction) for row in rows if row.side == "test"
    ) > wifi_baseline_score(labelled_df)


def test_final_boosting_loss_matches_log_loss_of_predictions(spark, medium_dir, scores):
    curve = (
        training.boosting_loss_curve(spark, medium_dir).orderBy("round_no").collect()
    )
    assert [point.round_no for point in curve] == list(range(1, 21))
    assert curve[-1].train_loss < curve[0].train_loss
    for split in ("train", "test"):
        likelihoods = (
            row.probability if row.y else 1 - row.probability
            for row in scores[GBT]
            if row.side == split
        )
        losses = (-math.log(likelihood) for likelihood in likelihoods)
        assert curve[-1][f"{split}_loss"] == pytest.approx(fmean(losses), rel=1e-9)


def test_comparison_report_matches_predictions_and_feature_importances(
    spark, medium_dir, scores
):
    importances = (
        training.feature_importance(spark, medium_dir).orderBy("place").collect()
    )
    report = {
        row.model: row
        for row in training.model_comparison_report(spark, medium_dir).collect()
    }
    assert set(report) == set(scores)
    for name, metrics in report.items():
        holdout_rows = [row for row in scores[name] if row.side == "test"]
        confusion = Counter((row.y, row.prediction) for row in holdout_rows)
        assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (
            confusion[0, 0],
            confusion[0, 1],
            confusion[1, 0],
            confusion[1, 1],
        )
        indoor_probs, outdoor_probs = (
            [row.probability for row in holdout_rows if row.y == y] for y in (0, 1)
        )
        assert metrics.auc == pytest.approx(
            fmean(
                (pos > neg) + (pos == neg) / 2
                for pos in outdoor_probs
                for neg in indoor_probs
            )
        )

        top_features = {
            row.slot_name: row.importance for row in importances if row.model == name
        }
        assert len(top_features) == 10 and next(iter(top_features)) == metrics.top_input
        assert (
            list(top_features.values()) == sorted(top_features.values(), reverse=True)
            and 0.5 < sum(top_features.values()) <= 1
        )


def test_comparison_saves_detail_reports(spark, medium_dir, scores):
    config = create_run_config(
        spark, medium_dir, training.ALL_LABELLED, candidates=list(scores)
    )
    summary = comparison.compare_candidates(spark, config).collect()
    saved_reports = {
        name: df.collect()
        for name, df in read_tables(
            spark, config.output_dir, comparison.REPORTS
        ).items()
    }
    for metrics in summary:
        model_reports = {
            name: [row for row in rows if row.model == metrics.model]
            for name, rows in saved_reports.items()
        }
        assert metrics.tp / (metrics.tp + metrics.fn) in [
            pytest.approx(row.recall_score)
            for row in model_reports[comparison.CLASS_REPORT]
        ]
        roc_curve = sorted(
            {
                (0, 0),
                *((row.fpr, row.tpr) for row in model_reports[comparison.ROC_POINTS]),
            }
        )
        assert sum(
            (b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(roc_curve, roc_curve[1:])
        ) == pytest.approx(metrics.auc)
        assert (
            min(
                model_reports[comparison.TOP_INPUTS], key=lambda row: row.place
            ).slot_name
            == metrics.top_input
        )
        assert ("max_depth", "5") in [
            row[1:] for row in model_reports[comparison.SETTINGS]
        ]


def test_save_load_round_trip_preserves_predictions(spark, awkward_dir, few_rows):
    rows = training.model_save_load(spark, awkward_dir).collect()
    assert Counter(row.model for row in rows) == dict.fromkeys(
        (GBT, RANDOM_FOREST), few_rows.count()
    )
    assert all(
        row.probability_before == row.probability_after and row.same_prediction
        for row in rows
    )


def test_row_score_is_independent_of_batch(few_rows, forest):
    scored_subset_df = score(forest, few_rows.filter("type = 'GSM'")).drop("features")
    assert_same_rows(
        scored_subset_df,
        [
            row
            for row in score(forest, few_rows).drop("features").collect()
            if row.type == "GSM"
        ],
    )


def test_fit_accepts_single_class_but_rejects_empty_input(few_rows):
    indoor_only_model = fit_models(few_rows.filter("y = 0"), [RANDOM_FOREST])[
        RANDOM_FOREST
    ]
    assert_same_rows(
        score(indoor_only_model, few_rows).select("probability").distinct(), [(0,)]
    )
    with pytest.raises(ValueError, match="no rows to train on"):
        fit_models(few_rows.limit(0), [RANDOM_FOREST])


def test_interrupted_save_preserves_previous_model(
    spark, forest, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def crash_while_saving(model) -> None:
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(files, "switch_pointer", raise_interrupted)
            save_model(spark, model, str(tmp_path), {"model": "unfinished"})

    crash_while_saving(forest)
    with pytest.raises(FileNotFoundError, match="no model"):
        load_model(spark, str(tmp_path))
    save_model(spark, forest, str(tmp_path), {"model": "earlier"})
    crash_while_saving(get_classifier_stage(forest))
    assert load_model(spark, str(tmp_path)).uid == forest.uid
    assert load_model_card(spark, str(tmp_path)) == {"model": "earlier"}


def test_non_model_directory_is_neither_loaded_nor_overwritten(spark, forest, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileNotFoundError, match="no model"):
        load_model(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(spark, forest, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
    Binarizer().save(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="Binarizer"):
        load_model(spark, str(tmp_path / "other"))
