"""Test metrics, ROC curves and drift against MLlib evaluators and hand-computed values."""

import math
import random
from itertools import product

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import DataFrame

from doorstep.operators import metrics, roc
from doorstep.operators.drift import compute_numeric_drift
from doorstep.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows

CONFUSION_COUNTS_SCHEMA = "model string, tn bigint, fp bigint, fn bigint, tp bigint"


def make_predictions(spark, pairs: list[tuple[int, float]]) -> DataFrame:
    rows = (("m", y, probability, float(probability > 0.5)) for y, probability in pairs)
    return create_small_dataframe(
        spark, rows, "model string, y int, probability double, prediction double"
    )


@pytest.fixture(scope="module")
def pairs() -> list[tuple[int, float]]:
    rng = random.Random(3)
    return [
        (y, round(rng.betavariate(2 + y, 3 - y), 2))
        for y in rng.choices([0, 1], [3, 2], k=400)
    ]


def test_metrics_match_mllib_evaluators(spark, pairs):
    predictions_df = make_predictions(spark, pairs).drop("probability")
    metric_names = ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    expected = [
        MulticlassClassificationEvaluator(labelCol="y", metricName=name).evaluate(
            predictions_df
        )
        for name in metric_names
    ]
    expected.append(
        BinaryClassificationEvaluator(
            labelCol="y", rawPredictionCol="prediction"
        ).evaluate(predictions_df)
    )
    assert_same_rows(
        metrics.add_metrics(metrics.confusion_counts(predictions_df)).select(
            *metrics.METRICS
        ),
        [expected],
    )


def test_missing_class_scores_zero_and_auc_is_null(spark):
    counts_df = create_small_dataframe(
        spark, [("m", 0, 0, 1, 3)], CONFUSION_COUNTS_SCHEMA
    )
    outdoor_metrics = (1.0, 0.75, 6 / 7, 4)
    expected = [
        ("indoor", 0, 0, 0, 0),
        ("outdoor", *outdoor_metrics),
        ("macro", 0.5, 0.375, 3 / 7, 4),
        ("weighted", *outdoor_metrics),
    ]
    assert_same_rows(
        metrics.build_classification_report(counts_df).drop("model"), expected
    )
    assert metrics.add_metrics(counts_df).first().auc_hard is None


def test_ranking_breaks_ties_by_name_and_puts_nulls_last(spark):
    counts_df = create_small_dataframe(
        spark,
        [("b", 3, 1, 2, 4), ("a", 0, 0, 0, 4), ("B", 3, 1, 2, 4), ("c", 4, 0, 1, 5)],
        CONFUSION_COUNTS_SCHEMA,
    )
    ranking = (
        metrics.rank_models(counts_df)
        .filter("metric = 'auc_hard'")
        .orderBy("place")
        .collect()
    )
    assert [row.model for row in ranking] == ["c", "B", "b", "a"]


def test_class_counts_include_classes_with_no_rows(spark):
    predictions_df = create_small_dataframe(spark, [(1,), (1,)], "prediction int")
    assert_same_rows(metrics.count_classes(predictions_df), [(0, 0, 2), (1, 2, 2)])


def test_roc_curve_and_auc_across_many_range_partitions(spark, pairs, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    indoor_scores, outdoor_scores = (
        [score for y, score in pairs if y == label] for label in (0, 1)
    )
    thresholds = sorted({*indoor_scores, *outdoor_scores}, reverse=True)
    expected_points = [(0, None, 0, 0, 0.0, 0.0)]
    for rank, threshold in enumerate(thresholds, start=1):
        fp, tp = (
            sum(score >= threshold for score in scores)
            for scores in (indoor_scores, outdoor_scores)
        )
        expected_points.append(
            (rank, threshold, fp, tp, fp / len(indoor_scores), tp / len(outdoor_scores))
        )
    mann_whitney_u = sum(
        (positive > negative) + (positive == negative) / 2
        for positive, negative in product(outdoor_scores, indoor_scores)
    )

    steps_df = roc.compute_roc_steps(make_predictions(spark, pairs))
    assert_same_rows(roc.compute_roc_points(steps_df).drop("model"), expected_points)
    assert roc.compute_roc_auc(steps_df).first().auc == pytest.approx(
        mann_whitney_u / len(indoor_scores) / len(outdoor_scores), rel=1e-12
    )
    assert_same_rows(
        roc.compute_confusion_at_threshold(steps_df),
        metrics.confusion_counts(make_predictions(spark, pairs)),
    )


def test_roc_interpolation_is_linear_and_uses_max_tpr_at_vertical_steps(spark):
    steps_df = roc.compute_roc_steps(
        make_predictions(
            spark, [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.5), (0, 0.3), (1, 0.1)]
        )
    )
    tpr_by_fpr = {
        row.fpr_percent: row.tpr
        for row in roc.interpolate_roc_curve(steps_df).collect()
    }
    expected = {
        percent: 0.25 + percent / 200 if percent < 50 else 0.75
        for percent in range(100)
    } | {100: 1}
    assert tpr_by_fpr == pytest.approx(expected)


@pytest.mark.parametrize("y", [0, 1])
def test_roc_is_undefined_for_single_class(spark, y):
    steps_df = roc.compute_roc_steps(make_predictions(spark, [(y, 0.2), (y, 0.8)]))
    assert_same_rows(
        roc.compute_roc_auc(steps_df).select("auc", "auc_hard"), [(None, None)]
    )
    assert_same_rows(
        roc.interpolate_roc_curve(steps_df),
        [("m", percent, None) for percent in range(101)],
    )


def test_numeric_drift_is_kolmogorov_smirnov_statistic(spark):
    schema = "shifted double, absent double"
    train_df = create_small_dataframe(
        spark, [(1, 1), (2, 1), (2, 1), (5, 1), (None, 1)], schema
    )
    scoring_df = create_small_dataframe(
        spark, [(2, None), (6, math.nan), (7, None)], schema
    )
    expected = [("shifted", 4, 3, 1, 0, 2 / 3), ("absent", 5, 0, 0, 3, None)]
    assert_same_rows(
        compute_numeric_drift(train_df, scoring_df, train_df.columns), expected
    )
