"""Baseline scores that a trained model must outperform."""

from collections.abc import Iterable
from statistics import fmean

from pyspark.sql import DataFrame

from doorstep.operators.sampling import add_train_test_split, get_holdout_split


def balanced_accuracy(label_prediction_pairs: Iterable[tuple[int, int]]) -> float:
    """Return the mean per-class recall of binary (label, prediction) pairs."""
    pairs = list(label_prediction_pairs)
    return fmean(
        fmean(predicted == y for y, predicted in pairs if y == label)
        for label in (0, 1)
    )


def wifi_baseline_score(labelled_df: DataFrame) -> float:
    """Return the holdout balanced accuracy of a baseline that predicts outdoor unless Wi-Fi is connected."""
    return balanced_accuracy(
        (row.y, int(row.wifi_connected_int != 1))
        for row in get_holdout_split(add_train_test_split(labelled_df)).collect()
    )
