"""Pre-filter large tables to the files or measurements that a job needs, before any shuffle."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, lit, shiftright

from doorstep.columns import MEASUREMENT_KEY_COLUMNS

# A broadcast hash table of one million keys takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

# Approximate limit on the number of file id ranges pushed down to scans, which let Parquet skip whole row groups.
_MAX_PUSHDOWN_RANGES = 16

# Candidate numbers of low bits to drop from a file id. The largest shift leaves at most two buckets.
_BUCKET_SHIFTS = (0, 3, 6, 9, 12, 16, 20, 24, 32, 44, 63)

RowFilter = Callable[[DataFrame], DataFrame]


def file_id_bucket(shift: int = 10) -> Column:
    """Map every ``2**shift`` consecutive file ids to one bucket. Files uploaded together usually share a bucket."""
    return shiftright("id_file", shift)


def build_file_filter(
    files_df: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> RowFilter:
    """Build a filter that keeps all rows of the files in ``files_df``, possibly with false positives.

    ``files_df`` is read several times. At most about ``max_broadcast`` values are broadcast: the full ids, or the
    longest bit prefixes that fit within that limit.
    """
    bucket_counts = files_df.agg(
        *(approx_count_distinct(file_id_bucket(shift)) for shift in _BUCKET_SHIFTS)
    ).first()

    def get_finest_bucket(limit: int) -> Column:
        return file_id_bucket(
            next(
                (
                    shift
                    for shift, count in zip(_BUCKET_SHIFTS, bucket_counts)
                    if count <= limit
                ),
                _BUCKET_SHIFTS[-1],
            )
        )

    id_ranges = (
        files_df.groupBy(get_finest_bucket(_MAX_PUSHDOWN_RANGES))
        .agg(F.min("id_file"), F.max("id_file"))
        .collect()
    )
    range_predicate = reduce(
        or_,
        (col("id_file").between(low, high) for _, low, high in id_ranges),
        lit(False),
    )
    prefix = get_finest_bucket(max_broadcast)
    prefixes_df = broadcast(files_df.select(prefix.alias("_prefix")).distinct())
    return lambda df: df.filter(range_predicate).join(
        prefixes_df, prefix == col("_prefix"), "left_semi"
    )


def build_measurement_filter(
    measurements_df: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> RowFilter:
    """Build a filter that keeps all rows of the measurements in ``measurements_df``, possibly with false positives.

    Falls back to filtering by file if ``measurements_df`` has more than ``max_broadcast`` rows.
    """
    file_filter = build_file_filter(measurements_df, max_broadcast)
    if measurements_df.count() > max_broadcast:
        return file_filter
    keys_df = broadcast(measurements_df.select(*MEASUREMENT_KEY_COLUMNS))
    return lambda df: file_filter(df).join(
        keys_df, list(MEASUREMENT_KEY_COLUMNS), "left_semi"
    )
