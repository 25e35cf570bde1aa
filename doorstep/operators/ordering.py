"""Window computations over ordered groups of any size.

A plain window processes a whole group in one task. Here a large group is range-partitioned, the window
runs within each range, and one summary row per range propagates values across range boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from doorstep.sources.workspace import materialize

PREVIOUS, NEXT = "previous", "next"

# A struct of ``part`` and ``row_no``. Sorting by it reproduces the row order used to compute the adjacent rows.
TRACE_POSITION = "trace_place"

# A struct of the group columns and the range number, so that joins on it also match null group keys.
_RANGE_ID = "_range"
_ROW_NUMBER = "_number"


def _assign_range_ids(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a range ID to each row. Range bounds are sampled, so the result is materialized to keep the IDs stable."""
    ranged_df = df.repartitionByRange(*group_cols, *order_by)
    return materialize(
        ranged_df.withColumn(
            _RANGE_ID, struct(*group_cols, spark_partition_id().alias(_ROW_NUMBER))
        )
    )


def _range_summary_window(group_cols: Sequence[str]):
    """Return a window over range summary rows. A group has at most one such row per shuffle partition."""
    return Window.partitionBy(*(col(_RANGE_ID)[name] for name in group_cols)).orderBy(
        col(_RANGE_ID)[_ROW_NUMBER]
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column | str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and the group total ``<column>_total`` for each value column.

    ``order_by`` must be unique within a group, so aggregate by it first.
    """
    ranged_df = _assign_range_ids(df, group_cols, [order_by])
    summary_window = _range_summary_window(group_cols)
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        ranged_df.groupBy(_RANGE_ID)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            _RANGE_ID,
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
                for name in value_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    range_window = (
        Window.partitionBy(_RANGE_ID)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(range_window)
        for name in value_cols
    }
    return (
        ranged_df.join(offsets_df, _RANGE_ID)
        .withColumns(running_totals)
        .drop(_RANGE_ID)
    )


def build_adjacent_columns(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    partition_index: Column | None = None,
) -> dict[str, Column]:
    """Build the PREVIOUS and NEXT structs with the adjacent rows' ``value_cols``, null where there is no such row.

    If ``partition_index`` (the index of the partition within its group) is given, TRACE_POSITION is included too.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    payload = struct(*value_cols)
    columns = {PREVIOUS: lag(payload).over(window), NEXT: lead(payload).over(window)}
    if partition_index is not None:
        columns[TRACE_POSITION] = struct(
            partition_index.alias("part"), row_number().over(window).alias("row_no")
        )
    return columns


def with_adjacent_rows(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    with_positions: bool = False,
) -> DataFrame:
    """Add the columns from ``build_adjacent_columns`` per group, even for a group made up entirely of duplicates."""
    # A unique ID lets a range boundary fall between duplicate rows. Sorting first keeps the IDs stable on task retry.
    indexed_df = df.sortWithinPartitions(group_col, *order_by).withColumn(
        "_position", monotonically_increasing_id()
    )
    ranged_df = _assign_range_ids(
        indexed_df, [group_col], [*order_by, "_position"]
    ).drop("_position")

    payload = struct(*value_cols)
    sort_key = struct(*order_by)
    summary_window = _range_summary_window([group_col])
    boundaries_df = (
        ranged_df.groupBy(_RANGE_ID)
        .agg(
            min_by(payload, sort_key).alias("first"),
            max_by(payload, sort_key).alias("last"),
        )
        .select(
            _RANGE_ID,
            lag("last").over(summary_window).alias("_before"),
            lead("first").over(summary_window).alias("_after"),
        )
    )
    return (
        ranged_df.withColumns(
            build_adjacent_columns(
                [_RANGE_ID],
                order_by,
                value_cols,
                col(_RANGE_ID)[_ROW_NUMBER] if with_positions else None,
            )
        )
        .join(boundaries_df, _RANGE_ID)
        .withColumns(
            {PREVIOUS: coalesce(PREVIOUS, "_before"), NEXT: coalesce(NEXT, "_after")}
        )
        .drop(_RANGE_ID, "_before", "_after")
    )
