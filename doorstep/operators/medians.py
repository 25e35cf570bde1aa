"""Compute medians of many columns at once. Medians are never interpolated, and null and NaN are ignored."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    floor,
    spark_partition_id,
    when,
)

from doorstep.functions.readings import nan_to_null
from doorstep.operators.cleaning import unpivot_numeric_columns
from doorstep.operators.ordering import add_running_totals
from doorstep.sources.tables import create_small_dataframe

RANK_ERROR = 0.001

# Number of partitions whose sketches one task merges. A sketch takes about 100 kB per partition and column.
SKETCHES_PER_MERGE = 512

_SUMMARY_LAYOUT = (
    "column_name string, n_values bigint, n_missing bigint, spaced array<double>"
)
_CONDITION_PREFIX = "condition "


def _compute_quantile_sketches(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: list[float],
    rank_error: float,
    conditions: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column with its counts and approximate ``quantiles``, in one pass at the scan's parallelism.

    Sketches are merged in groups, and each group is reduced to evenly spaced quantiles. These are weighted by the number
    of values they represent and combined across groups. Half of the rank error budget goes to the spacing and a quarter
    to the sketches, which leaves headroom for the error added by merging.

    Each of the ``conditions`` also gets a row, named by its index, with the number of matching rows in ``n_values``.
    """
    num_steps = 2 * math.ceil(1 / rank_error)
    quantile_grid = f"CAST(split('{' '.join(str(step / num_steps) for step in range(1, num_steps + 1))}', ' ') AS ARRAY<DOUBLE>)"
    summary_exprs = (
        [
            f"""struct('{name}' AS column_name, count(`{name}`) AS n_values, count(*) - count(`{name}`) AS n_missing,
            percentile_approx(`{name}`, {quantile_grid}, {2 * num_steps}) AS spaced)"""
            for name in columns
        ]
        + [
            f"""struct('{_CONDITION_PREFIX}{index}' AS column_name, count_if({condition}) AS n_values, 0L AS n_missing,
            CAST(NULL AS ARRAY<DOUBLE>) AS spaced)"""
            for index, condition in enumerate(conditions)
        ]
    )
    merge_group = floor(spark_partition_id() / SKETCHES_PER_MERGE)
    points_df = (
        df.withColumns(
            {
                "_group": merge_group,
                **{name: nan_to_null(col(name)) for name in columns},
            }
        )
        .groupBy("_group")
        .agg(expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .selectExpr("inline(summaries)")
        .union(
            create_small_dataframe(
                df.sparkSession,
                ((name, 0, 0, None) for name in columns),
                _SUMMARY_LAYOUT,
            )
        )
        .selectExpr("* EXCEPT (spaced)", "posexplode_outer(spaced) AS (step, value)")
        .selectExpr(
            "*",
            "sum(n_values) OVER (PARTITION BY column_name ORDER BY value) AS weight_so_far",
            "sum(n_values) OVER (PARTITION BY column_name) AS weight",
        )
    )
    quantile_exprs = (
        F.min(when(col("weight_so_far") >= p * col("weight"), col("value")))
        for p in probabilities
    )
    count_exprs = (
        expr(f"sum(if(step > 0, 0, {name})) AS {name}")
        for name in ("n_values", "n_missing")
    )
    return points_df.groupBy("column_name").agg(
        *count_exprs, array(*quantile_exprs).alias("quantiles")
    )


def estimate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return each column's ``n_values``, ``n_missing`` and approximate ``median``, accurate to within ``rank_error``."""
    return (
        _compute_quantile_sketches(df, columns, [0.5], rank_error)
        .withColumn("median", col("quantiles")[0])
        .drop("quantiles")
    )


def _find_values_at_ranks(
    df: DataFrame, brackets: Mapping[str, tuple[int, float, float]]
) -> dict[str, float]:
    """Given ``(rank, low, high)`` per column, return the value at that ascending rank if it lies within [low, high]."""
    if not brackets:
        return {}
    schema = "column_name string, place bigint, low double, high double"
    brackets_df = create_small_dataframe(
        df.sparkSession,
        ((name, *bracket) for name, bracket in brackets.items()),
        schema,
    )
    counts_df = (
        unpivot_numeric_columns(df, list(brackets))
        .join(broadcast(brackets_df), "column_name")
        .filter("value <= high")
        .groupBy("column_name", "place", expr("if(value < low, NULL, value) AS value"))
        .count()
    )
    cumulative_df = add_running_totals(counts_df, ["column_name"], "value", ["count"])
    matched_df = cumulative_df.filter(
        "value IS NOT NULL AND place BETWEEN count_so_far - count + 1 AND count_so_far"
    )
    return dict(matched_df.select("column_name", "value").collect())


def _resolve_exact_medians(df: DataFrame, sketches: Sequence[Row]) -> dict[str, float]:
    """Return the exact median of each sketched column, using its two ``quantiles`` as the initial search bounds."""
    brackets = {
        sketch.column_name: ((sketch.n_values + 1) // 2, *sketch.quantiles)
        for sketch in sketches
    }
    medians = _find_values_at_ranks(df, brackets)
    fallback_brackets = {
        name: (rank, -math.inf, math.inf)
        for name, (rank, _, _) in brackets.items()
        if name not in medians
    }
    return medians | _find_values_at_ranks(df, fallback_brackets)


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str], margin: float = RANK_ERROR
) -> dict[str, float | None]:
    """Return each column's value at rank ceil(n/2), or None if the column has no values.

    Spark's exact percentile collects all distinct values in one task. To avoid that, a sketch first brackets the
    median between the quantiles at 0.5 - ``margin`` and 0.5 + ``margin``. A second pass counts the values below the
    bracket and sorts only those inside it. If the median falls outside the bracket, the whole column is sorted.
    """
    sketches = (
        _compute_quantile_sketches(
            df, columns, [0.5 - margin, 0.5 + margin], RANK_ERROR
        )
        .filter("n_values > 0")
        .collect()
    )
    return dict.fromkeys(columns) | _resolve_exact_medians(df, sketches)


def compute_medians_and_counts(
    df: DataFrame,
    columns: Sequence[str],
    conditions: Sequence[str],
    rank_error: float = RANK_ERROR,
) -> tuple[dict[str, float], list[int]]:
    """Return the median of each non-empty column and the row count for each SQL condition, counted in the same pass.

    The medians match ``estimate_medians``, or ``compute_exact_medians`` if ``rank_error`` is 0.
    """
    probabilities = [0.5] if rank_error else [0.5 - RANK_ERROR, 0.5 + RANK_ERROR]
    sketches = (
        _compute_quantile_sketches(
            df, columns, probabilities, rank_error or RANK_ERROR, conditions
        )
        .filter("n_values > 0")
        .collect()
    )
    counts = {sketch.column_name: sketch.n_values for sketch in sketches}
    column_sketches = [sketch for sketch in sketches if sketch.column_name in columns]
    medians = (
        {sketch.column_name: sketch.quantiles[0] for sketch in column_sketches}
        if rank_error
        else _resolve_exact_medians(df, column_sketches)
    )
    return medians, [
        counts.get(f"{_CONDITION_PREFIX}{index}", 0) for index in range(len(conditions))
    ]
