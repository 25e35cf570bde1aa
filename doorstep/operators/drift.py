"""Measure drift between a model's training data and its scoring data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    zeroifnull,
)

from doorstep.columns import READING_COLUMNS
from doorstep.operators.cleaning import index_categories, unpivot_numeric_columns
from doorstep.operators.ordering import add_running_totals
from doorstep.sources.tables import create_small_dataframe
from doorstep.sources.workspace import materialize

_DATASETS = ("train", "score")
_BUCKETS_PER_OCTAVE = 64

_COUNT_CONDITIONS = {
    "n_train": "in_train AND value IS NOT NULL",
    "n_score": "NOT in_train AND value IS NOT NULL",
    "missing_train": "in_train AND value IS NULL",
    "missing_score": "NOT in_train AND value IS NULL",
}


def _bucket(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing log-scale bucket id. Fewer than 300,000 buckets cover all doubles."""
    magnitude = (
        floor(least(log2(F.abs(value)), lit(1024.0)) * _BUCKETS_PER_OCTAVE)
        + 1100 * _BUCKETS_PER_OCTAVE
    )
    return signum(value).cast("long") * magnitude


def _cdf_distance(train_cumulative: str, score_cumulative: str) -> Column:
    return expr(
        f"abs(try_divide({train_cumulative}, train_total) - try_divide({score_cumulative}, score_total))"
    )


def compute_numeric_drift(
    train_df: DataFrame, score_df: DataFrame, columns: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Return each column's value and missing counts per dataset and its exact two-sample Kolmogorov-Smirnov distance ``ks``.

    Values are first counted in coarse buckets, which gives the CDF distance at each bucket boundary and an upper bound
    within each bucket. Only the few buckets whose bound exceeds the largest boundary distance are then sorted.
    """
    tagged_train_df, tagged_score_df = (
        df.selectExpr(*columns, f"{dataset == 'train'} AS in_train")
        for dataset, df in zip(_DATASETS, (train_df, score_df))
    )
    values_df = unpivot_numeric_columns(
        materialize(tagged_train_df.unionByName(tagged_score_df)),
        columns,
        keep=["in_train"],
    )
    values_df = values_df.withColumn("bucket", _bucket(col("value")))
    count_exprs = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    ]
    buckets_df = materialize(
        values_df.groupBy("column_name", "bucket")
        .agg(*count_exprs, expr("min(value) < max(value) AS mixed"))
        .selectExpr(
            "*",
            *(
                f"sum(n_{dataset}) OVER (PARTITION BY column_name ORDER BY bucket) AS {dataset}_end"
                for dataset in _DATASETS
            ),
            *(
                f"sum(n_{dataset}) OVER (PARTITION BY column_name) AS {dataset}_total"
                for dataset in _DATASETS
            ),
        )
        .withColumn(
            "ks",
            F.max(_cdf_distance("train_end", "score_end")).over(
                Window.partitionBy("column_name")
            ),
        )
    )

    upper_bound = greatest(
        _cdf_distance("train_end", "score_end - n_score"),
        _cdf_distance("train_end - n_train", "score_end"),
    )
    bucket_columns = [
        "column_name",
        "bucket",
        "train_end",
        "score_end",
        "train_total",
        "score_total",
    ]
    candidates_df = buckets_df.filter(col("mixed") & (upper_bound > col("ks"))).select(
        *bucket_columns
    )
    counts_df = (
        values_df.join(broadcast(candidates_df), bucket_columns[:2])
        .groupBy(*bucket_columns, "value")
        .agg(*count_exprs[:2])
    )
    in_bucket_distance = _cdf_distance(
        *(
            f"{dataset}_end - n_{dataset}_total + n_{dataset}_so_far"
            for dataset in _DATASETS
        )
    )
    cumulative_df = add_running_totals(
        counts_df, bucket_columns[:2], "value", ["n_train", "n_score"]
    )
    refined_df = cumulative_df.select("column_name", in_bucket_distance.alias("ks"))

    column_names_df = create_small_dataframe(
        train_df.sparkSession, zip(columns), "column_name string"
    )
    combined_df = buckets_df.unionByName(
        refined_df, allowMissingColumns=True
    ).unionByName(column_names_df, allowMissingColumns=True)
    total_exprs = (zeroifnull(F.sum(name)).alias(name) for name in _COUNT_CONDITIONS)
    return combined_df.groupBy("column_name").agg(*total_exprs, F.max("ks").alias("ks"))


def compute_category_index_drift(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Return the frequency and index of each cleaned category value in both datasets.

    Where ``same_index`` is false, refitting the encoder on the scoring data would change the meaning of a feature index.
    """
    train_index_df, score_index_df = (
        index_categories(df).withColumnsRenamed(
            {"n_rows": f"n_{dataset}", "idx": f"idx_{dataset}"}
        )
        for dataset, df in zip(_DATASETS, (train_df, score_df))
    )
    same_index = col("idx_train").eqNullSafe(col("idx_score")).alias("same_index")
    return (
        train_index_df.join(score_index_df, ["column_name", "category"], "full")
        .fillna(0, ["n_train", "n_score"])
        .select(
            "column_name",
            "category",
            "n_train",
            "n_score",
            "idx_train",
            "idx_score",
            same_index,
        )
    )
