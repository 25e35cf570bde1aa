"""Candidate generation for a set-similarity join: group sets by the blocking keys that similar sets must share.

Each set is identified by a 64-bit ``member`` fingerprint, so exact duplicates count once. Sets that share a key and
pass the join's filter form a candidate group, identified by its smallest member, the ``leader``. Near-duplicates share
many keys but have few leaders, so the result has a few rows per candidate set, and pairs are never enumerated.

There are several keys per input word, so records are shuffled in packed form: one binary value per batch and bucket.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from doorstep.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    splitmix64,
    concat_ranges,
    get_bytes_and_offsets,
    row_sums,
    find_runs,
)
from doorstep.llm.frames import Columns, join_skewed_aggregate
from doorstep.operators.skew import get_shuffle_partitions
from doorstep.sources.workspace import materialize

PACKED_BUCKET_SCHEMA = "form int, bucket int, records binary"
MAX_RECORDS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class Sets:
    """Sets of 64-bit hashes, stored as a ragged array. Set i is ``elements[bounds[i]:bounds[i + 1]]``."""

    elements: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.bounds)

    def members(self) -> np.ndarray:
        """Return an order-independent fingerprint of each set."""
        return row_sums(self.elements, self.bounds).view(np.int64)

    def checksums(self) -> np.ndarray:
        """Return a second 64-bit fingerprint of each set. Sets are considered equal if both fingerprints match."""
        return row_sums(splitmix64(self.elements), self.bounds).view(np.int64)

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return Sets(
            self.elements[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def distinct(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct non-empty set."""
        first_indices = np.unique(self.members(), return_index=True)[1]
        return np.sort(first_indices[self.sizes[first_indices] > 0])


def compute_num_buckets(spark: SparkSession, num_records: float) -> int:
    """Return a bucket count that is a multiple of the shuffle partition count and keeps each bucket small."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * max(
        1, math.ceil(num_records / MAX_RECORDS_PER_BUCKET / num_partitions)
    )


def pack_into_buckets(
    records: np.ndarray, keys: np.ndarray, buckets: int, crowd: int, format_id: int = 0
) -> Columns:
    """Hash-partition ``records`` into buckets by their 64-bit ``keys``, setting their ``key`` and ``crowded`` fields.

    A key with more than ``crowd`` records in this batch is a hot key and is flagged as ``crowded``. One of its records
    carries the flag to the key's unsalted bucket, and the rest are salted across all buckets. No bucket therefore gets
    more than ``crowd`` records per key and batch.
    """
    key_order = np.argsort(keys)
    keys = keys[key_order]
    starts, sizes = find_runs(keys)
    is_hot_key = np.repeat(sizes > crowd, sizes)
    is_salted = is_hot_key.copy()
    is_salted[starts] = False
    bucket_ids = splitmix64(
        keys + records["member"][key_order].astype(np.uint64) * is_salted
    ) % np.uint64(buckets)
    bucket_order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
    )
    sorted_records = records.take(key_order[bucket_order])
    sorted_records["key"], sorted_records["crowded"] = (
        keys[bucket_order],
        is_hot_key[bucket_order],
    )
    starts, sizes = find_runs(bucket_ids[bucket_order])
    return (
        np.full(len(starts), format_id),
        bucket_ids[bucket_order[starts]],
        to_binary_array(sorted_records, sizes_to_offsets(sizes)),
    )


def _merge_overlapping_groups(groups_df: DataFrame) -> DataFrame:
    """Merge each group into another that contains most of its members, so near-duplicates are compared only once."""
    min_leaders_df = groups_df.groupBy("member").agg(F.min("leader").alias("home"))
    overlap_counts_df = (
        groups_df.join(min_leaders_df, "member").groupBy("leader", "home").count()
    )
    target_col = expr(
        "if(2 * max(count) > sum(count), max_by(home, count), leader) AS target"
    )
    targets_df = overlap_counts_df.groupBy("leader").agg(target_col)
    return (
        join_skewed_aggregate(groups_df, targets_df, "leader")
        .select(col("target").alias("leader"), "member")
        .distinct()
    )


def build_candidate_groups(
    packed_df: DataFrame,
    get_record_dtype: Callable[[int], np.dtype],
    filter_candidates: Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return the distinct ``leader`` and ``member`` rows for the packed records in ``packed_df``.

    ``get_record_dtype(format_id)`` gives the dtype used to unpack the records. ``filter_candidates(records, format_id)``
    returns the leaders and members for a bucket's unsalted keys, whose records are all in that bucket. Sets that share
    a hot key skip the filter and are all placed in one group.
    """

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        format_id = bucket["form"][0].as_py()
        records = get_bytes_and_offsets(bucket["records"].combine_chunks())[0].view(
            get_record_dtype(format_id)
        )
        is_hot_key = np.isin(
            records["key"], np.unique(records["key"][records["crowded"]])
        )
        leaders, members = filter_candidates(records.compress(~is_hot_key), format_id)
        hot_key_records = records.compress(is_hot_key)
        return pa.table(
            {
                "crowded": np.repeat(
                    [False, True], [len(members), len(hot_key_records)]
                ),
                "name": np.concatenate(
                    [leaders, hot_key_records["key"].astype(np.int64)]
                ),
                "member": np.concatenate([members, hot_key_records["member"]]),
            }
        )

    partitioned_df = packed_df.repartitionById(
        get_shuffle_partitions(packed_df.sparkSession), "bucket"
    )
    filtered_df = partitioned_df.groupBy("form", "bucket").applyInArrow(
        filter_bucket, "crowded boolean, name long, member long"
    )
    candidates_df = materialize(filtered_df.distinct())
    hot_keys_df = candidates_df.filter("crowded")
    hot_key_leaders_df = hot_keys_df.groupBy("name").agg(
        F.min("member").alias("leader")
    )
    regular_groups_df = candidates_df.filter("NOT crowded").select(
        col("name").alias("leader"), "member"
    )
    groups_df = regular_groups_df.union(
        join_skewed_aggregate(hot_keys_df, hot_key_leaders_df, "name").select(
            "leader", "member"
        )
    ).distinct()
    return _merge_overlapping_groups(materialize(groups_df))
