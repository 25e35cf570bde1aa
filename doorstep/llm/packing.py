"""Pack document pieces into as few training sequences as possible, using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly full
bins are final. Underfull bins become the items of the next level, which needs far fewer groups, and this repeats until
the remaining items fit in one group. Packing uses only the lengths; the pieces' content is joined back at the end.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.llm.tokenizing import MAX_TOKENS
from doorstep.sources.workspace import materialize

GROUP_ITEMS = 50_000
MIN_FILL_RATIO = 0.995

# Stop once a level reduces the item count by less than this fraction: few of the remaining items can be combined.
_MIN_GAIN = 0.001


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Put each item in turn into the fullest bin it fits. Return its bin id (the bin's first item) and its offset."""
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    bin_ids, offsets = [], []
    for item, length in enumerate(lengths):
        # Bit r of ``free_space_mask`` is set if some bin has a remaining capacity of exactly r.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bin_ids, offsets


def _pack_level(
    items: DataFrame, num_groups: int, level: int, capacity: int
) -> DataFrame:
    """Return each ``item`` with its ``bin`` (the id of the bin's first item), its ``offset`` and the bin's ``fill``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        bin_ids, offsets = best_fit(lengths.tolist(), capacity)
        fills = np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids]
        return pa.table(
            {
                "item": group["item"],
                "bin": group["item"].take(bin_ids),
                "offset": offsets,
                "fill": fills,
            }
        )

    grouped = items.withColumn(
        "group", pmod(xxhash64("item", lit(level)), lit(num_groups))
    ).groupBy("group")
    return materialize(
        grouped.applyInArrow(pack_group, "item long, bin long, offset long, fill long")
    )


def _assign_bins(
    items: DataFrame,
    num_items: int,
    capacity: int,
    min_fill: float,
    group_items: int,
    level: int = 0,
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each item, repacking underfull bins recursively."""
    num_groups = max(1, math.ceil(num_items / group_items))
    packed = _pack_level(items, num_groups, level, capacity)
    assignments = packed.select("item", "bin", "offset")
    if num_groups == 1:
        return assignments
    bins = packed.filter("item = bin").select("item", col("fill").alias("length"))
    num_bins, num_underfull = bins.agg(
        count("*"), count_if(col("length") < min_fill)
    ).first()
    if num_underfull < 2 or (
        level > 0 and num_items - num_bins < _MIN_GAIN * num_items
    ):
        return assignments
    outer_assignments = _assign_bins(
        bins.filter(col("length") < min_fill),
        num_underfull,
        capacity,
        min_fill,
        group_items,
        level + 1,
    )
    return assignments.join(
        outer_assignments.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
    ).select(
        "item",
        coalesce("outer_bin", "bin").alias("bin"),
        (col("offset") + zeroifnull("outer_offset")).alias("offset"),
    )


def pack_sequences(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    group_items: int = GROUP_ITEMS,
    min_fill_ratio: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within the sequence, contiguous from 0.

    No sequence exceeds ``max_tokens``; a longer piece raises ``ValueError``. A task packs about ``group_items`` items at
    once, and a bin is final once it reaches ``min_fill_ratio``. Sequence ids are unique but otherwise arbitrary.

    Every row is packed, including duplicates. Rows with a null or non-positive length take no space and get nulls. Other
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives
    empty output.
    """
    length = col("length").cast("long")
    rows = pieces.drop("sequence_id", "offset").select(length, struct("*").alias("row"))
    # Materialize so that the generated ids stay stable across task retries.
    items = materialize(rows.withColumn("item", monotonically_increasing_id()))
    is_short = length.between(1, max_tokens - 1)
    num_short, max_length = items.agg(count_if(is_short), F.max(length)).first()
    if (max_length or 0) > max_tokens:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit into a sequence of {max_tokens}"
        )

    short_items = items.filter(is_short)
    assignments = _assign_bins(
        short_items.select("item", "length"),
        num_short,
        max_tokens,
        min_fill_ratio * max_tokens,
        group_items,
    )
    packed = short_items.join(assignments, "item").select(
        "row.*", col("bin").alias("sequence_id"), "offset"
    )
    is_full = length == max_tokens
    return packed.union(
        items.filter(~is_short.eqNullSafe(True)).select(
            "row.*", when(is_full, col("item")), when(is_full, 0)
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output to one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
