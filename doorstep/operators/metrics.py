"""Classification metrics for hard predictions, derived from a confusion matrix computed in one aggregation.

Outdoor is the positive class. Scored rows have the true class in ``y`` and the predicted class in ``prediction``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    zeroifnull,
)

from doorstep.columns import INDOOR, OUTDOOR
from doorstep.functions.categories import clean_category

DECISION_THRESHOLD = 0.5

CONFUSION_CELLS = {
    "tn": (INDOOR, INDOOR),
    "fp": (INDOOR, OUTDOOR),
    "fn": (OUTDOOR, INDOOR),
    "tp": (OUTDOOR, OUTDOOR),
}
METRICS = ("acc", "f1", "weighted_precision", "weighted_recall", "auc_hard")

# Weighted recall always equals accuracy, so it is redundant for model selection.
SELECTION_METRICS = ("auc_hard", "acc", "f1", "weighted_precision")

SLICE_CATEGORIES = ("time_day", "type", "source", "activity_state")


class _ReportRow(NamedTuple):
    precision_score: Column
    recall_score: Column
    f1_score: Column
    support: Column


def predicted_class(probability: Column) -> Column:
    """Predict outdoor if the probability is strictly above the decision threshold. A tie is classified as indoor."""
    return (probability > DECISION_THRESHOLD).cast("int")


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group, for a batch or streaming DataFrame."""
    count_exprs = (
        count_if((col("y") == actual) & (col("prediction") == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return scored_df.groupBy(*by).agg(*count_exprs)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def _build_class_report_row(tp: Column, fp: Column, fn: Column) -> _ReportRow:
    return _ReportRow(
        precision_score=_safe_divide(tp, tp + fp),
        recall_score=_safe_divide(tp, tp + fn),
        f1_score=_safe_divide(2 * tp, 2 * tp + fp + fn),
        support=tp + fn,
    )


def _build_report_rows() -> dict[str, _ReportRow]:
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    indoor = _build_class_report_row(tn, fn, fp)
    outdoor = _build_class_report_row(tp, fp, fn)
    total = indoor.support + outdoor.support
    scores = list(zip(indoor[:-1], outdoor[:-1], strict=True))
    return {
        "indoor": indoor,
        "outdoor": outdoor,
        "macro": _ReportRow(
            *(
                (indoor_score + outdoor_score) / 2
                for indoor_score, outdoor_score in scores
            ),
            total,
        ),
        "weighted": _ReportRow(
            *(
                _safe_divide(
                    indoor_score * indoor.support + outdoor_score * outdoor.support,
                    total,
                )
                for indoor_score, outdoor_score in scores
            ),
            total,
        ),
    }


def accuracy() -> Column:
    """Compute the fraction of correct predictions from the confusion counts."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return _safe_divide(tn + tp, tn + fp + fn + tp)


def auc_hard() -> Column:
    """Compute the ROC AUC of the 0/1 predictions, which is the mean per-class recall. Null if a class is absent."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2


def add_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add a column for each of the METRICS to the confusion counts."""
    weighted = _build_report_rows()["weighted"]
    metric_exprs = (
        accuracy(),
        weighted.f1_score,
        weighted.precision_score,
        accuracy(),
        auc_hard(),
    )
    return confusion_df.withColumns(dict(zip(METRICS, metric_exprs, strict=True)))


def build_classification_report(
    confusion_df: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Return precision, recall, F1 and support for 'indoor' and 'outdoor', and their 'macro' and 'weighted' averages."""
    row_structs = (
        struct(
            lit(name).alias("line"),
            *(value.alias(field) for field, value in report_row._asdict().items()),
        )
        for name, report_row in _build_report_rows().items()
    )
    return confusion_df.select(*by, inline(array(*row_structs)))


def compute_confusion_by_slice(
    scored_df: DataFrame, categories: Sequence[str] = SLICE_CATEGORIES
) -> DataFrame:
    """Compute confusion counts and accuracy per model, for each origin and each cleaned category value."""
    dimensions = ["origin", *categories]
    cleaned_df = scored_df.withColumns(
        {name: clean_category(name) for name in categories}
    )
    # Pre-aggregate by all dimensions so that only a few thousand rows are unpivoted instead of the full table.
    confusion_df = confusion_counts(cleaned_df, ["model", *dimensions])
    return (
        confusion_df.unpivot(
            ["model", *CONFUSION_CELLS], dimensions, "dimension", "slice"
        )
        .groupBy("model", "dimension", "slice")
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
        .withColumn("acc", accuracy())
    )


def validate_selection_metric(metric: str) -> None:
    """Raise ``ValueError`` if the metric is not supported for model selection."""
    if metric not in SELECTION_METRICS:
        raise ValueError(
            f"unknown selection metric {metric!r}; choose from {', '.join(SELECTION_METRICS)}"
        )


def rank_models(confusion_df: DataFrame) -> DataFrame:
    """Return each model's ``score`` and rank (``place``) for every selection ``metric``, breaking ties by model name."""
    rank_window = Window.partitionBy("metric").orderBy(
        desc_nulls_last("score"), "model"
    )
    scores_df = add_metrics(confusion_df).unpivot(
        "model", list(SELECTION_METRICS), "metric", "score"
    )
    return scores_df.select(
        "metric", "model", "score", row_number().over(rank_window).alias("place")
    )


def count_classes(
    scored_df: DataFrame, prediction_columns: Sequence[str] = ("prediction",)
) -> DataFrame:
    """Return ``n_rows`` and ``total_rows`` for every combination of the 0/1 columns, including those with no rows."""
    combinations = [()]
    for _ in prediction_columns:
        combinations = [
            (*classes, predicted)
            for classes in combinations
            for predicted in (INDOOR, OUTDOOR)
        ]
    count_structs = []
    for classes in combinations:
        class_literals = [
            lit(predicted).alias(name)
            for name, predicted in zip(prediction_columns, classes, strict=True)
        ]
        count_structs.append(
            struct(
                *class_literals,
                count_if(struct(*prediction_columns) == struct(*class_literals)).alias(
                    "n_rows"
                ),
            )
        )
    totals_df = scored_df.agg(
        array(*count_structs).alias("lines"), count("*").alias("total_rows")
    )
    return totals_df.select(inline("lines"), "total_rows")
