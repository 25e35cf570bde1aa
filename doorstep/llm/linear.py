"""Linear models over hashed features. Spark computes the features, and each model is fitted within a single task."""

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doorstep.llm.arrays import to_binary_array, get_bytes_and_offsets

# Maps scores and targets to the per-example loss and its derivative with respect to the score.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_LBFGS_HISTORY_SIZE = 8


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def logistic_loss(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-entropy loss against target probabilities, and its derivative."""
    return np.logaddexp(0, scores) - targets * scores, sigmoid(scores) - targets


def squared_hinge_loss(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss for 0/1 targets, and its derivative."""
    signs = 2 * targets - 1
    slack = np.maximum(1 - signs * scores, 0)
    return slack**2, -2 * signs * slack


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    dimension: int,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a smooth convex ``objective``, which returns its value and gradient, with L-BFGS starting from zero."""
    point = np.zeros(dimension)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(direction), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        for _ in range(30):
            next_value, next_gradient = objective(point + direction)
            if next_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        if not value - next_value > tolerance * abs(value):
            break
        if direction @ (next_gradient - gradient) > 0:
            history.append((direction, next_gradient - gradient))
        point = point + direction
        value = next_value
        gradient = next_gradient
    return point


def build_hashed_features(
    feature_groups: Iterable[np.ndarray], offsets: np.ndarray, dimension: int
) -> np.ndarray:
    """Return one unit vector per row, holding the square roots of the relative frequencies of its feature indices.

    Each feature group gives one index, below ``dimension``, for every value in the rows. Empty rows get a zero vector.
    """
    num_rows = len(offsets) - 1
    row_starts = np.repeat(np.arange(num_rows) * dimension, np.diff(offsets))
    counts = np.zeros(num_rows * dimension, np.int32)
    for feature_indices in feature_groups:
        np.add.at(counts, row_starts + feature_indices, np.int32(1))
    counts = counts.reshape(num_rows, dimension)
    frequencies = np.divide(
        counts, np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )
    return np.sqrt(frequencies, out=frequencies)


def serialize_features(features: np.ndarray) -> pa.Array:
    """Serialize feature vectors to a binary column for ``fit_linear_models``."""
    return to_binary_array(
        features.astype(np.float16).ravel(),
        np.arange(len(features) + 1) * features.shape[1],
    )


def linear_scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the score of each feature vector. The last entry of ``weights`` is the bias."""
    # A matrix product would round a row differently depending on its position in the batch.
    return (
        np.einsum("rf,f->r", features, weights[:-1].astype(np.float32)).astype(
            np.float64
        )
        + weights[-1]
    )


def fit_linear_models(
    examples: DataFrame, loss: Loss, l2_penalty: float
) -> dict[int, np.ndarray]:
    """Return L2-regularized weights per ``problem`` id, fitted on its ``profile`` (features) and ``target`` columns.

    The caller must limit the number of examples per problem.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            group, [("profile", "ascending"), ("target", "ascending")]
        )
        targets = group["target"].take(order).to_numpy()
        feature_bytes = get_bytes_and_offsets(
            group["profile"].take(order).combine_chunks()
        )[0]
        features = (
            feature_bytes.view(np.float16).reshape(len(group), -1).astype(np.float32)
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            losses, derivatives = loss(linear_scores(features, weights), targets)
            gradient = np.append(
                derivatives.astype(np.float32) @ features, derivatives.sum()
            )
            return (
                losses.sum() + l2_penalty * (weights @ weights) / 2,
                gradient + l2_penalty * weights,
            )

        return pa.table(
            {
                "problem": group["problem"][:1],
                "weights": [minimize(objective, features.shape[1] + 1)],
            }
        )

    typed_examples = examples.selectExpr(
        "int(problem) AS problem", "profile", "double(target) AS target"
    )
    models = typed_examples.groupBy("problem").applyInArrow(
        fit_group, "problem int, weights array<double>"
    )
    return {problem: np.array(weights) for problem, weights in models.collect()}
