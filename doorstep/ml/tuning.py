"""Cross-validated grid search, scored by balanced accuracy (the mean recall of the two classes).

Each grid point is scored by fitting a model on every fold. Unlike CrossValidator, which processes folds sequentially
and evaluates each model in a separate pass, this fits all folds concurrently and evaluates a whole family of grid
points in a single pass. The GBT models within a fold also share their training passes.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from doorstep.concurrency import DEFAULT_PARALLELISM, map_concurrently
from doorstep.functions.draws import SEED, assign_fold
from doorstep.ml.boosting import fit_together
from doorstep.ml.classifiers import (
    DEFAULT_SETTINGS,
    GBT,
    RANDOM_FOREST,
    repartition_if_oversized,
    create_classifier,
    validate_classifier_settings,
    score,
    build_training_matrix,
)
from doorstep.ml.encoder import FEATURES, InputEncoderModel
from doorstep.operators.metrics import auc_hard, confusion_counts
from doorstep.sources.workspace import materialize

Hyperparameters = dict[str, Any]
ParamGrid = Mapping[str, Sequence[Any]]

DEFAULT_NUM_FOLDS = 10

# Candidate values for each hyperparameter. The search tries every combination.
DEFAULT_GRIDS = {
    GBT: {
        "max_depth": (1, 3, 5),
        "step_size": (0.05, 0.1, 0.2),
        "min_leaf_rows": (1, 2, 3),
    },
    RANDOM_FOREST: {
        "max_depth": (1, 3, 5),
        "num_trees": (15, 20, 25),
        "min_leaf_rows": (1, 2, 3),
        "bootstrap": (True, False),
        "impurity": ("gini", "entropy"),
    },
}


@dataclass(frozen=True)
class GridSearchResult:
    """All grid points with their mean cross-validation scores, and the best model refitted on the full training set."""

    points: list[Hyperparameters]
    scores: list[float | None]
    best: int
    classifier: Model


@dataclass(frozen=True)
class Fold:
    """The training and validation sets of one cross-validation fold."""

    fitting: DataFrame
    validation: DataFrame
    seed: int = SEED

    def fit(self, name: str, settings: Hyperparameters) -> Model:
        """Fit a classifier on the training set."""
        return create_classifier(name, settings, self.seed).fit(self.fitting)

    def validate(self, model: Model) -> float | None:
        """Return the model's score on the validation set, or None if the set is missing a class."""
        return (
            confusion_counts(score(model, self.validation), by=())
            .select(auc_hard())
            .first()[0]
        )


def validate_grid_search(name: str, grid: ParamGrid, folds: int) -> None:
    """Raise an error if the parameter grid or the number of folds is invalid."""
    validate_classifier_settings(name, grid)
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")
    for param, values in grid.items():
        if not isinstance(values, list | tuple) or not values:
            raise ValueError(f"the grid needs a list of values for {param}")


def _mean_scores_by_grid_point(
    confusion_df: DataFrame, num_points: int
) -> list[float | None]:
    scores = dict(confusion_df.select("point", auc_hard()).collect())
    return [scores.get(idx) for idx in range(num_points)]


def boosted_scores(fold: Fold, family: Sequence[Hyperparameters]) -> list[float | None]:
    """Return validation scores for GBT models, fitting them in shared passes and evaluating them in a single pass."""
    models = fit_together(fold.fitting, family, fold.seed)
    return _mean_scores_by_grid_point(
        models.confusion_counts(fold.validation), len(family)
    )


def forest_scores(fold: Fold, family: Sequence[Hyperparameters]) -> list[float | None]:
    """Return validation scores for random forests that differ only in ``max_depth`` and ``num_trees``.

    Each forest is fitted separately, and all are evaluated in a single pass. The models stay in the JVM because
    creating a Python wrapper takes hundreds of Py4J calls, which is slower than a small fit.
    """
    classifier = create_classifier(RANDOM_FOREST, family[0], fold.seed)
    java_estimator = classifier._to_java().setRawPredictionCol("").setProbabilityCol("")
    jdf = fold.validation._jdf
    pred_cols = [f"prediction_{idx}" for idx in range(len(family))]
    for pred_col, params in zip(pred_cols, family, strict=True):
        java_estimator.setMaxDepth(params["max_depth"]).setNumTrees(
            params["num_trees"]
        ).setPredictionCol(pred_col)
        jdf = java_estimator.fit(fold.fitting._jdf).transform(jdf)
    scored_df = DataFrame(jdf, fold.validation.sparkSession)
    predictions_df = scored_df.selectExpr(
        "y", f"posexplode(array({', '.join(pred_cols)})) AS (point, prediction)"
    )
    return _mean_scores_by_grid_point(
        confusion_counts(predictions_df, ["point"]), len(family)
    )


# Classifier -> (hyperparameters that may vary within a family, function that scores a family on a fold).
_MODEL_FAMILIES = {
    GBT: (set(DEFAULT_SETTINGS[GBT]), boosted_scores),
    RANDOM_FOREST: ({"max_depth", "num_trees"}, forest_scores),
}

_GBT_TIE_BREAK_ORDER = ("max_depth", "step_size", "min_leaf_rows", "iterations")


def select_best_grid_point(
    name: str, points: Sequence[Hyperparameters], scores: Sequence[float | None]
) -> int:
    """Return the index of the grid point with the highest score.

    GBT ties are broken by smallest depth, then step size, leaf size and iterations. Forest ties go to the first point.
    """

    def sort_key(idx: int) -> tuple:
        tie_breakers = (
            [points[idx].get(param, 0) for param in _GBT_TIE_BREAK_ORDER]
            if name == GBT
            else []
        )
        return 1 if scores[idx] is None else -scores[idx], tie_breakers

    return min(range(len(points)), key=sort_key)


def _compressed(matrix_df: DataFrame) -> DataFrame:
    """Convert each feature vector to sparse format where that is smaller, preserving row order.

    Every fit deserializes and validates all stored slots three times, and most one-hot slots are 0.
    """
    assembled_df = VectorAssembler(
        inputCols=[FEATURES], outputCol="_compressed"
    ).transform(matrix_df)
    renamed_df = assembled_df.drop(FEATURES).withColumnRenamed("_compressed", FEATURES)
    return renamed_df.withMetadata(FEATURES, matrix_df.schema[FEATURES].metadata)


def search(
    name: str,
    encoder: InputEncoderModel,
    encoded_df: DataFrame,
    grid: ParamGrid | None = None,
    folds: int = DEFAULT_NUM_FOLDS,
    seed: int = SEED,
    parallelism: int = DEFAULT_PARALLELISM,
) -> GridSearchResult:
    """Run a grid search on the encoded training set, then refit the best model on the full set.

    All rows of a measurement are assigned to the same fold. Folds missing a class are excluded from the mean scores.
    """
    grid = DEFAULT_GRIDS[name] if grid is None else grid
    validate_grid_search(name, grid, folds)
    points = [
        dict(zip(grid, values, strict=True)) for values in product(*grid.values())
    ]
    varying_params, score_family = _MODEL_FAMILIES[name]
    families = defaultdict(list)
    for idx, point in enumerate(points):
        families[
            tuple(
                value for param, value in point.items() if param not in varying_params
            )
        ].append(idx)

    # Hundreds of fits read these rows, so build the vectors once and cache them.
    folds_df = encoded_df.withColumn("fold", assign_fold(folds, seed=seed))
    matrix_df = _compressed(
        repartition_if_oversized(
            materialize(build_training_matrix(encoder, folds_df, ["fold"]))
        )
    ).persist()
    splits = [
        Fold(matrix_df.filter(f"fold != {i}"), matrix_df.filter(f"fold = {i}"), seed)
        for i in range(folds)
    ]

    def evaluate_family(task: tuple[list[int], Fold]) -> dict[int, float | None]:
        point_indices, fold = task
        family = [DEFAULT_SETTINGS[name] | points[idx] for idx in point_indices]
        return dict(zip(point_indices, score_family(fold, family), strict=True))

    try:
        results = map_concurrently(
            matrix_df.sparkSession,
            evaluate_family,
            product(families.values(), splits),
            parallelism,
        )
        point_scores = [
            [result[idx] for result in results if result.get(idx) is not None]
            for idx in range(len(points))
        ]
        scores = [
            fmean(fold_scores) if fold_scores else None for fold_scores in point_scores
        ]
        best_idx = select_best_grid_point(name, points, scores)
        return GridSearchResult(
            points,
            scores,
            best_idx,
            create_classifier(name, points[best_idx], seed).fit(matrix_df),
        )
    finally:
        matrix_df.unpersist()
