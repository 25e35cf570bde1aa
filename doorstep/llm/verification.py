"""Verification phase of a set-similarity join: compute exact Jaccard similarity within candidate groups.

Each task compares one bounded-size cell at a time and emits at most one match per set. Most groups fit in a single
cell. Large groups are first split into overlapping cells, which resolves almost all of a near-duplicate cluster in
linear time. Only the unresolved sets are then compared with every partition of their group, so no match is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from doorstep.llm.arrays import chunk_by_size, concat_ranges, find_runs
from doorstep.llm.frames import Columns, join_skewed_aggregate, map_batches

# Approximate number of sets per cell. A large set occupies one slot per ELEMENTS_PER_SLOT elements.
MAX_SETS_PER_CELL = 1024
ELEMENTS_PER_SLOT = 512

_WORK_BLOCK_SIZE = 1 << 20
_OUTPUT_BATCH_ROWS = 10_000


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to its exact decimal fraction so that comparisons can use integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes.

    Frequent elements are counted by matrix multiplication, and rare ones by enumerating pairs.
    """
    num_sets = len(sets)
    sizes = [len(values) for values in sets]
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(num_sets), sizes)[order]
    starts, frequencies = find_runs(elements[order])
    is_frequent = frequencies > max(1, num_sets // 32)
    intersections = np.zeros((num_sets, num_sets), np.int32)

    frequent_indices = np.flatnonzero(is_frequent)
    block_width = max(1, _WORK_BLOCK_SIZE // num_sets)
    for block_start in range(0, len(frequent_indices), block_width):
        block = frequent_indices[block_start : block_start + block_width]
        incidence = np.zeros((num_sets, len(block)), np.float32)
        incidence[
            set_indices[concat_ranges(starts[block], frequencies[block])],
            np.repeat(np.arange(len(block)), frequencies[block]),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)

    rare_indices = np.flatnonzero(~is_frequent & (frequencies > 1))
    for chunk in chunk_by_size(frequencies[rare_indices] ** 2, _WORK_BLOCK_SIZE):
        run_starts = starts[rare_indices[chunk]]
        run_lengths = frequencies[rare_indices[chunk]]
        repeats = np.repeat(run_lengths, run_lengths)
        left = np.repeat(concat_ranges(run_starts, run_lengths), repeats)
        right = concat_ranges(np.repeat(run_starts, run_lengths), repeats)
        np.add.at(
            intersections.reshape(-1),
            set_indices[left] * num_sets + set_indices[right],
            np.int32(1),
        )

    np.fill_diagonal(intersections, sizes)
    return intersections


def jaccard_match_matrix(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity is at least ``threshold``."""
    intersections = pairwise_intersection_sizes(sets)
    scaled_sizes = intersections.diagonal().astype(np.int64) * threshold.numerator
    margin = intersections * np.int64(threshold.numerator + threshold.denominator)
    margin -= scaled_sizes
    return margin >= scaled_sizes[:, None]


def _compute_partition_counts(
    members: DataFrame, name: str, sets_per_cell: int
) -> DataFrame:
    num_slots = F.sum(greatest("size", lit(ELEMENTS_PER_SLOT))) / ELEMENTS_PER_SLOT
    return members.groupBy("leader").agg(ceil(num_slots / sets_per_cell).alias(name))


def _salted_partition_id(count_column: str, salt: int) -> Column:
    return pmod(xxhash64("leader", "member", lit(salt)), col(count_column))


def add_partition_counts(members: DataFrame, sets_per_cell: int) -> DataFrame:
    """Add ``parts``, the number of partitions each group needs, to rows of ``leader``, ``member`` and ``size``."""
    return join_skewed_aggregate(
        members, _compute_partition_counts(members, "parts", sets_per_cell), "leader"
    )


def assign_overlapping_cells(members: DataFrame) -> DataFrame:
    """Assign each member to a ``cell``, or to up to two if its group is split, so that overlaps connect the cells."""
    partitioned_df = members.withColumn(
        "part",
        explode(
            array_distinct(
                array(
                    _salted_partition_id("parts", 0), _salted_partition_id("parts", 1)
                )
            )
        ),
    )
    return partitioned_df.withColumn("cell", xxhash64("leader", "part"))


def assign_exhaustive_cells(
    members: DataFrame, unresolved: DataFrame, sets_per_cell: int
) -> DataFrame:
    """Assign cells so that each ``unresolved`` member shares a cell with every member of its group."""
    block_counts = _compute_partition_counts(unresolved, "blocks", sets_per_cell)
    replicated_members = join_skewed_aggregate(members, block_counts, "leader").select(
        *members.columns,
        _salted_partition_id("parts", 0).alias("part"),
        expr("explode(sequence(0L, blocks - 1)) AS block"),
    )
    replicated_unresolved = join_skewed_aggregate(
        unresolved, block_counts, "leader"
    ).select(
        *members.columns,
        expr("explode(sequence(0L, parts - 1)) AS part"),
        _salted_partition_id("blocks", 2).alias("block"),
    )
    return replicated_members.union(replicated_unresolved).withColumn(
        "cell", xxhash64("leader", "part", "block")
    )


def find_similar_sets(
    cells: DataFrame,
    sets: DataFrame,
    id_columns: Sequence[str],
    threshold: Fraction,
    select_matches: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Compare the sets in each cell and return ``id_columns`` and ``partner`` for those matched to another set.

    ``sets`` has the ``elements`` for each id and member. ``select_matches`` receives a cell's match matrix, ordered by
    id, and returns one row index per row. The partner is the first id column of the selected row.
    """
    join_keys = [*id_columns, "member"]

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        matches = []
        for _, cell_rows in groupby(rows, lambda row: row[0]):
            elements_by_key = {
                row[1:-1]: np.frombuffer(row[-1], np.uint64) for row in cell_rows
            }
            keys = sorted(elements_by_key)
            match_indices = select_matches(
                jaccard_match_matrix([elements_by_key[key] for key in keys], threshold)
            ).tolist()
            matches += [
                (*keys[index][:-1], keys[match_index][0])
                for index, match_index in enumerate(match_indices)
                if match_index != index
            ]
            if len(matches) >= _OUTPUT_BATCH_ROWS:
                yield list(zip(*matches, strict=True))
                matches = []
        if matches:
            yield list(zip(*matches, strict=True))

    joined_df = (
        cells.select("cell", *join_keys)
        .join(sets.dropDuplicates(join_keys), join_keys)
        .select("cell", *join_keys, "elements")
    )
    schema = ", ".join(f"{name} long" for name in [*id_columns, "partner"])
    return map_batches(
        joined_df.repartition("cell").sortWithinPartitions("cell"),
        compare_cells,
        schema,
    )


def count_similar_sets(
    members: DataFrame, id_columns: Sequence[str], threshold: Fraction
) -> DataFrame:
    """For each id, sum the ``copies`` of all similar sets with the same ``leader``, including itself, as ``partners``.

    ``members`` has ``elements`` and ``parts``. Each pair of partitions is compared in exactly one cell, so no pair is
    double-counted, and cells emit only partial sums.
    """

    def count_in_cell(cell: pa.Table) -> pa.Table:
        is_match = jaccard_match_matrix(
            [
                np.frombuffer(buffer, np.uint64)
                for buffer in cell["elements"].to_pylist()
            ],
            threshold,
        )
        is_match &= cell["other"].to_numpy()[:, None] == cell["part"].to_numpy()
        return cell.select(id_columns).append_column(
            "partners", pa.array(is_match @ cell["copies"].to_numpy())
        )

    replicated_members = members.select(
        "*",
        _salted_partition_id("parts", 0).alias("part"),
        expr("explode(sequence(0L, parts - 1)) AS other"),
    )
    cells = replicated_members.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    schema = ", ".join(f"{name} long" for name in [*id_columns, "partners"])
    partial_counts = cells.groupBy("leader", "low", "high").applyInArrow(
        count_in_cell, schema
    )
    return partial_counts.groupBy(*id_columns).agg(F.sum("partners").alias("partners"))
