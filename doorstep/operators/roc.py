"""Exact ROC curves and AUC for scores of any cardinality.

Rows are first counted per score, so ties add no cost, and the counts are then accumulated over range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from doorstep.columns import INDOOR, OUTDOOR
from doorstep.operators.cleaning import unpivot_numeric_columns
from doorstep.operators.metrics import CONFUSION_CELLS, auc_hard, predicted_class
from doorstep.operators.ordering import add_running_totals
from doorstep.sources.tables import create_small_dataframe


def compute_roc_steps(
    scored_df: DataFrame, by: Sequence[str] = ("model",), score_col: str = "probability"
) -> DataFrame:
    """Count ``indoor`` and ``outdoor`` rows per group and ``threshold``, with running totals by descending threshold."""
    counts_df = scored_df.groupBy(*by, col(score_col).alias("threshold")).agg(
        count_if(col("y") == INDOOR).alias("indoor"),
        count_if(col("y") == OUTDOOR).alias("outdoor"),
        lit(1).alias("steps"),
    )
    return add_running_totals(
        counts_df, by, desc("threshold"), ["indoor", "outdoor", "steps"]
    )


def compute_roc_points(
    steps_df: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Return every point of each ROC curve, indexed by ``place``. Index 0 is the origin and has a null threshold."""
    step_index = col("steps_so_far")
    is_after_origin = col("place") > 0
    fp = when(is_after_origin, col("indoor_so_far")).otherwise(0)
    tp = when(is_after_origin, col("outdoor_so_far")).otherwise(0)
    return steps_df.withColumn(
        "place",
        explode(sequence(when(step_index == 1, 0).otherwise(step_index), step_index)),
    ).select(
        *by,
        "place",
        when(is_after_origin, col("threshold")).alias("threshold"),
        fp.alias("fp"),
        tp.alias("tp"),
        try_divide(fp, "indoor_total").alias("fpr"),
        try_divide(tp, "outdoor_total").alias("tpr"),
    )


def _confusion_aggregates() -> list[Column]:
    prediction = predicted_class(col("threshold"))
    return [
        F.sum(
            when(
                prediction == predicted,
                col("outdoor" if actual == OUTDOOR else "indoor"),
            ).otherwise(0)
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def compute_confusion_at_threshold(
    steps_df: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute the confusion matrix of the hard predictions without rescoring the rows."""
    return steps_df.groupBy(*by).agg(*_confusion_aggregates())


def compute_roc_auc(steps_df: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute the class counts, the ``auc`` of each curve, and ``auc_hard`` for the hard predictions."""
    # Count pairs as doubles: the count overflows a bigint at about six billion rows.
    concordant_pairs = F.sum(
        col("indoor") * (col("outdoor_so_far") - col("outdoor") / 2)
    )
    total_pairs = F.sum("indoor").cast("double") * F.sum("outdoor")
    auc_df = steps_df.groupBy(*by).agg(
        F.sum("indoor").alias("n_indoor"),
        F.sum("outdoor").alias("n_outdoor"),
        try_divide(concordant_pairs, total_pairs).alias("auc"),
        *_confusion_aggregates(),
    )
    return auc_df.withColumn("auc_hard", auc_hard()).drop(*CONFUSION_CELLS)


def interpolate_roc_curve(
    steps_df: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Interpolate each curve's ``tpr`` at every integer ``fpr_percent``: 101 points, null if a class is absent.

    Each step emits only the grid points that its segment spans, so no other rows reach the final aggregation.
    """
    indoor_count = col("indoor")
    cumulative_indoor = col("indoor_so_far")
    total_indoor = col("indoor_total")
    first_percent = zeroifnull(
        ceil(try_divide(100 * (cumulative_indoor - indoor_count), total_indoor))
    ).cast("int")
    # Without indoor rows the FPR is undefined, so the first step emits all grid points.
    last_percent = coalesce(
        floor(try_divide(100 * cumulative_indoor, total_indoor)),
        when(col("steps_so_far") == 1, 100),
    ).cast("int")
    remaining_fraction = zeroifnull(
        try_divide(
            100 * cumulative_indoor - col("fpr_percent") * total_indoor,
            100 * indoor_count,
        )
    )
    tpr = try_divide(
        col("outdoor_so_far") - col("outdoor") * remaining_fraction, "outdoor_total"
    )
    return (
        steps_df.withColumn(
            "fpr_percent",
            explode(
                when(
                    first_percent <= last_percent, sequence(first_percent, last_percent)
                )
            ),
        )
        .groupBy(*by, "fpr_percent")
        .agg(F.max(when(total_indoor > 0, tpr)).alias("tpr"))
    )


def compute_feature_auc(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the univariate AUC of each numeric column, ignoring missing values."""
    by = ["column_name"]
    values_df = unpivot_numeric_columns(labelled_df, columns, keep=["y"]).filter(
        col("value").isNotNull()
    )
    auc_df = compute_roc_auc(compute_roc_steps(values_df, by, "value"), by).drop(
        "auc_hard"
    )
    column_names_df = create_small_dataframe(
        labelled_df.sparkSession, zip(columns), "column_name string"
    )
    return column_names_df.join(auc_df, by, "left").fillna(0, ["n_indoor", "n_outdoor"])
