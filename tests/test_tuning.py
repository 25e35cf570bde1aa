"""Tests for grid search, whose scores must match those of individually fitted models."""

from itertools import product

import pytest
from pyspark.ml.linalg import SparseVector

from doorstep.columns import MEASUREMENT_KEY_COLUMNS, VOCABULARIES
from doorstep.functions.draws import assign_fold
from doorstep.ml import tuning
from doorstep.ml.classifiers import (
    DEFAULT_SETTINGS,
    GBT,
    RANDOM_FOREST,
    create_classifier,
    score,
    build_training_matrix,
)
from doorstep.ml.encoder import (
    ENCODED_INPUTS,
    InputEncoder,
    InputEncoderModel,
    slot_names,
)
from doorstep.operators.labelled import rebalance
from doorstep.plans import training
from doorstep.plans.common import load_labelled_features, load_labelled_rows
from tests.quality import balanced_accuracy, wifi_baseline_score


@pytest.fixture(scope="module")
def halves(spark, medium_dir):
    df = load_labelled_features(spark, medium_dir).withColumn("fold", assign_fold(2))
    encoder = InputEncoder().fit(df)
    matrix = build_training_matrix(encoder, encoder.encode(df, ["y", "fold"]), ["fold"])
    return matrix.filter("fold = 0"), matrix.filter("fold = 1")


def test_gbt_shared_fit_matches_separate_fits(halves):
    fold = tuning.Fold(*halves)
    base_params = DEFAULT_SETTINGS[GBT] | {"iterations": 3, "max_depth": 2}
    grid_points = [
        base_params | {"min_leaf_rows": min_rows} for min_rows in (900, 1, 2)
    ]
    expected = [fold.validate(fold.fit(GBT, point)) for point in grid_points]
    assert len(set(expected)) > 1
    assert tuning.boosted_scores(fold, grid_points) == expected


def test_gbt_scores_match_separate_fits_across_hyperparameters(halves):
    fold = tuning.Fold(halves[0].repartition(3), halves[1])
    param_values = [
        (6, 1, 0.2, 1),
        (6, 3, 0.2, 3),
        (6, 3, 0.05, 3),
        (4, 5, 0.5, 20),
        (2, 0, 0.1, 1),
    ]
    grid_points = [
        dict(zip(DEFAULT_SETTINGS[GBT], values, strict=True)) for values in param_values
    ]
    assert tuning.boosted_scores(fold, grid_points) == [
        fold.validate(fold.fit(GBT, point)) for point in grid_points
    ]


def test_additional_gbt_grid_points_add_no_spark_jobs(spark, halves):
    def count_jobs(min_leaf_values: list[int]) -> int:
        sc = spark.sparkContext
        job_group = f"boosting {min_leaf_values}"
        base_params = DEFAULT_SETTINGS[GBT] | {"iterations": 2, "max_depth": 2}
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            tuning.boosted_scores(
                tuning.Fold(*halves),
                [
                    base_params | {"min_leaf_rows": min_rows}
                    for min_rows in min_leaf_values
                ],
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs([1, 300, 600, 900]) == count_jobs([1])


def test_random_forest_scores_match_separate_fits(spark, medium_dir):
    df = load_labelled_features(spark, medium_dir)
    encoder = InputEncoder().fit(df)
    encoded_df = encoder.encode(df, ["y", *MEASUREMENT_KEY_COLUMNS])
    result = tuning.search(
        RANDOM_FOREST,
        encoder,
        encoded_df,
        {"max_depth": [1, 3], "num_trees": [15, 25]},
        folds=2,
    )
    matrix = build_training_matrix(
        encoder, encoded_df.withColumn("fold", assign_fold(2)), ["fold"]
    )

    def fit_and_evaluate(point: dict, fold: int) -> float:
        classifier = create_classifier(RANDOM_FOREST, point)
        assert (
            classifier.getBootstrap()
            and classifier.getFeatureSubsetStrategy() == "auto"
        )
        scored_df = score(
            classifier.fit(matrix.filter(f"fold != {fold}")),
            matrix.filter(f"fold = {fold}"),
        )
        return balanced_accuracy(scored_df.select("y", "prediction").collect())

    assert len(set(result.scores)) == 4
    assert result.scores == pytest.approx(
        [
            (fit_and_evaluate(point, 0) + fit_and_evaluate(point, 1)) / 2
            for point in result.points
        ],
        abs=1e-12,
    )


def test_search_trains_on_all_rows_as_sparse_vectors(spark, monkeypatch):
    encoder = InputEncoderModel(
        categories={name: list(values) for name, values in VOCABULARIES.items()}
    )
    input_exprs = (f"double(id % 2) AS {name}" for name in ENCODED_INPUTS)
    encoded_df = spark.range(60).selectExpr(
        "int(id % 2) AS y", "id AS id_file", "id AS id_state", *input_exprs
    )
    fold_cls, train_dfs = tuning.Fold, []
    monkeypatch.setattr(
        tuning,
        "Fold",
        lambda train_df, *args: train_dfs.append(train_df) or fold_cls(train_df, *args),
    )
    assert tuning.search(
        RANDOM_FOREST, encoder, encoded_df, {"max_depth": [1]}, folds=2
    ).scores == [1.0]

    actual = [row.features for train_df in train_dfs for row in train_df.collect()]
    expected = [row.features for row in encoder.assemble(encoded_df).collect()]
    assert all(
        isinstance(vector, SparseVector) and vector.values.all() for vector in actual
    )
    assert sorted(tuple(vector.toArray()) for vector in actual) == sorted(
        map(tuple, expected)
    )
    assert slot_names(train_dfs[0]) == encoder.slot_names


def test_tie_break_picks_smallest_values_for_gbt_and_first_point_for_random_forest():
    points = [
        {"min_leaf_rows": min_rows, "max_depth": depth}
        for min_rows, depth in ((3, 5), (3, 1), (2, 1), (1, 5), (1, 1))
    ]
    scores = [0.9, 0.9, 0.9, 0.9, None]
    assert [
        tuning.select_best_grid_point(name, points, scores)
        for name in (GBT, RANDOM_FOREST)
    ] == [2, 0]


@pytest.mark.parametrize(
    "query, grid",
    [
        (
            training.training_job_gbt_tuned,
            {"max_depth": [1], "step_size": [0.05, 0.2], "min_leaf_rows": [1, 2]},
        ),
        (
            training.tune_random_forest,
            {"max_depth": [1, 5], "num_trees": [15, 20], "bootstrap": [True, False]},
        ),
    ],
    ids=[GBT, RANDOM_FOREST],
)
def test_first_best_grid_point_is_refitted_and_beats_wifi_baseline(
    spark, medium_dir, query, grid
):
    report = query(spark, medium_dir, grid, folds=3).collect()
    assert [row[: len(grid)] for row in report] == list(product(*grid.values()))
    best = max(report, key=lambda row: row.mean_auc_hard)
    assert (
        [row for row in report if row.best]
        == [row for row in report if row.holdout_auc_hard]
        == [best]
    )
    assert best.holdout_auc_hard > wifi_baseline_score(
        rebalance(load_labelled_rows(spark, medium_dir))
    )


def test_default_grid_sizes():
    assert {
        name: len(list(product(*grid.values())))
        for name, grid in tuning.DEFAULT_GRIDS.items()
    } == {
        GBT: 27,
        RANDOM_FOREST: 108,
    }
