"""Sessionize each file's classified measurements into contiguous indoor and outdoor stays.

No window spans all rows of a file. Stays are first found within the partitions used to compute adjacent rows.
One summary row per partition then determines which stays continue across a boundary, and how many stays precede it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, struct, try_divide

from doorstep.operators.ordering import TRACE_POSITION
from doorstep.rules import DEFAULT_RULES
from doorstep.sources.workspace import materialize

_PARTITION_KEY = ["id_file", "part"]


def _continues_stay(previous_row: Column, current_row: Column, max_gap: int) -> Column:
    """Return 1 if ``current_row`` belongs to the same stay as ``previous_row`` (which may be null), otherwise 0."""
    same_class = previous_row["prediction"] == current_row["prediction"]
    return (
        (
            same_class
            & (current_row["stime_sec"] - previous_row["stime_sec"]).between(0, max_gap)
        )
        .eqNullSafe(True)
        .cast("long")
    )


def _find_stays_per_partition(scored_df: DataFrame, max_gap: int) -> DataFrame:
    row_struct = struct(
        f"{TRACE_POSITION}.part",
        f"{TRACE_POSITION}.row_no",
        "id_state",
        "stime_sec",
        "prediction",
    )
    timestamped_df = scored_df.filter("stime_sec IS NOT NULL").select(
        "id_file", f"{TRACE_POSITION}.*", "level", row_struct.alias("row")
    )
    partition_window = Window.partitionBy(*_PARTITION_KEY).orderBy("row_no")
    is_stay_start = 1 - _continues_stay(
        lag("row").over(partition_window), col("row"), max_gap
    )
    numbered_df = timestamped_df.withColumn("begins", is_stay_start).withColumn(
        "local_no", F.sum("begins").over(partition_window)
    )
    return numbered_df.groupBy(*_PARTITION_KEY, "local_no").agg(
        F.min("row").alias("first"),
        F.max("row").alias("last"),
        count("*").alias("n_rows"),
        count("level").alias("n_levels"),
        F.sum("level").alias("level_sum"),
    )


def find_stays(
    scored_df: DataFrame, max_gap: int = DEFAULT_RULES.max_stay_gap
) -> DataFrame:
    """One row per stay, numbered from 1 in each file, for scored rows from ``Traces.numbered``.

    A stay ends where the prediction changes, the clock goes back, or more than ``max_gap`` seconds pass between two
    rows. Rows without a time are left out.
    """
    partial_stays_df = materialize(_find_stays_per_partition(scored_df, max_gap))
    boundary_aggs = (F.min("first").alias("first"), F.max("last").alias("last"))
    summary_window = Window.partitionBy("id_file").orderBy("part")
    offsets_df = (
        partial_stays_df.groupBy(*_PARTITION_KEY)
        .agg(*boundary_aggs, count("*").alias("n_pieces"))
        .withColumn(
            "continued",
            _continues_stay(lag("last").over(summary_window), col("first"), max_gap),
        )
        .select(
            *_PARTITION_KEY,
            (
                expr("sum(n_pieces - continued)").over(summary_window) - col("n_pieces")
            ).alias("stays_before"),
        )
    )
    return (
        partial_stays_df.join(offsets_df, _PARTITION_KEY)
        .groupBy("id_file", (col("stays_before") + col("local_no")).alias("stay_no"))
        .agg(
            *boundary_aggs,
            F.sum("n_rows").alias("n_rows"),
            try_divide(F.sum("level_sum"), F.sum("n_levels")).alias("level"),
        )
        .selectExpr(
            "id_file",
            "stay_no",
            "first.prediction",
            "first.id_state AS first_state",
            "last.id_state AS last_state",
            "first.stime_sec AS start_sec",
            "last.stime_sec AS end_sec",
            "last.stime_sec - first.stime_sec AS duration_sec",
            "n_rows",
            "level AS mean_level",
        )
    )
