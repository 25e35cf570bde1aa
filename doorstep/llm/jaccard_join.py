"""Group near-duplicate documents with an exact Jaccard join using PartEnum (Arasu, Ganti and Kaushik, 2006).

Set sizes are divided into bands narrow enough that similar sets fall in the same or adjacent bands and differ in at
most k shingles, where k is derived from the lower band. For each band, the shingle domain is hashed into slightly more
than k / 2 groups of three partitions. Some group then contains at most one difference, so the two sets agree on two of
its three partitions. Each such subset of partitions, together with the set's shingles in it, forms a signature.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from doorstep.llm import verification
from doorstep.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    splitmix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_runs,
    union_components,
)
from doorstep.llm.candidates import (
    PACKED_BUCKET_SCHEMA,
    Sets,
    compute_num_buckets,
    build_candidate_groups,
    pack_into_buckets,
)
from doorstep.llm.components import connected_components
from doorstep.llm.frames import (
    Columns,
    select_docs_with_id,
    join_skewed_aggregate,
    map_text_batches,
    prefilter_by_ids,
    materialize_if_shuffled,
)
from doorstep.llm.words import hash_strings, split_words
from doorstep.sources.workspace import materialize, materialize_result

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_PARTITIONS_PER_GROUP = 3
_GROUPS_PER_DIFFERENCE = 0.55
_HOT_KEY_THRESHOLD = 4
_RECORD_DTYPE = np.dtype([("key", "u8"), ("member", "i8"), ("crowded", "?")])

# Sets that match on these columns are treated as identical.
_SET_KEY_COLUMNS = ("member", "checksum", "size")
_OUTPUT_COLUMNS = ("doc_id", "size AS n_shingles", "component_id")


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Sets:
    """Return each text's distinct word shingles as sorted hashes. A text below ``shingle_words`` is one shingle."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    padded_offsets = sizes_to_offsets(word_counts + shingle_words - 1)
    word_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_strings(
        words.vocabulary
    )[words.codes]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift, multiplier in enumerate(
        splitmix64(np.arange(shingle_words)) | np.uint64(1)
    ):
        window_hashes += word_hashes[shift : shift + len(window_hashes)] * multiplier

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingles = splitmix64(
        window_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    )
    offsets = sizes_to_offsets(shingle_counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return Sets(shingles[is_first], sizes_to_offsets(row_sums(is_first, offsets)))


def _band_upper_bounds(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return the maximum set size of each band. Band 0 contains only the empty set."""
    upper_bounds = [0]
    while upper_bounds[-1] < max_size:
        upper_bounds.append(int((upper_bounds[-1] + 1) / threshold))
    return np.array(upper_bounds)


def _band_signatures(
    sets: Sets, upper_bounds: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's signatures for the band ending at its ``upper_bounds`` entry, and their set indices."""
    max_differences = (
        upper_bounds
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )
    num_groups = np.ceil(_GROUPS_PER_DIFFERENCE * max_differences).astype(np.int64) + 1
    num_partitions = _PARTITIONS_PER_GROUP * num_groups
    partition_offsets = sizes_to_offsets(num_partitions)

    # Partitions are hash ranges, so sorted elements are already ordered by partition.
    high_bits = (sets.elements >> np.uint64(33)).view(np.int64)
    partition_ids = np.repeat(partition_offsets[:-1], sets.sizes) + (
        high_bits * np.repeat(num_partitions, sets.sizes) >> 31
    )
    partition_sizes = np.bincount(partition_ids, minlength=partition_offsets[-1])

    def leave_one_out_sums(values: np.ndarray) -> np.ndarray:
        by_group = values.reshape(-1, _PARTITIONS_PER_GROUP)
        return (by_group.sum(axis=1, keepdims=True) - by_group).ravel()

    set_indices = offsets_to_row_indices(partition_offsets)
    subset_salts = splitmix64(
        upper_bounds[set_indices] << 32 | concat_ranges(0, num_partitions)
    )
    signatures = (
        leave_one_out_sums(row_sums(sets.elements, sizes_to_offsets(partition_sizes)))
        + subset_salts
    )

    # With surplus groups, similar sets share several signatures but only need one. Each set prunes those with the
    # fewest shingles, which unrelated sets tend to share. Equal signatures sort in the same order in every set, so the
    # last shared one is always retained.
    min_shared = np.maximum(
        2 * num_groups - max_differences, num_partitions - 2 * max_differences
    )
    shingle_counts = np.minimum(leave_one_out_sums(partition_sizes), 255)
    order = (
        np.sort(set_indices << 40 | shingle_counts << 32 | np.arange(len(set_indices)))
        & 0xFFFFFFFF
    )
    retained = order[
        concat_ranges(
            partition_offsets[:-1] + min_shared - 1, num_partitions - min_shared + 1
        )
    ]
    return signatures[retained], set_indices[retained]


def compute_signatures(
    sets: Sets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return signatures and their set indices. Any two similar sets share a signature. Sets must be non-empty."""
    upper_bounds = _band_upper_bounds(sets.sizes.max(initial=0), threshold)
    bands = upper_bounds.searchsorted(sets.sizes)
    signatures, set_indices = _band_signatures(sets, upper_bounds[bands], threshold)
    near_lower_band = np.flatnonzero(
        sets.sizes * threshold.numerator
        <= upper_bounds[bands - 1] * threshold.denominator
    )
    lower_signatures, lower_indices = _band_signatures(
        sets.take(near_lower_band), upper_bounds[bands[near_lower_band] - 1], threshold
    )
    return np.concatenate([signatures, lower_signatures]), np.concatenate(
        [set_indices, near_lower_band[lower_indices]]
    )


def _group_by_signature(
    records: np.ndarray, _form: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(records["key"])
    members = records["member"][order]
    starts, sizes = find_runs(records["key"][order])
    leaders = np.minimum.reduceat(members, starts)
    is_shared = leaders != np.maximum.reduceat(members, starts)
    return (
        np.repeat(leaders[is_shared], sizes[is_shared]),
        members[np.repeat(is_shared, sizes)],
    )


def _component_labels(links: np.ndarray) -> np.ndarray:
    nodes = np.arange(len(links))
    labels = union_components(nodes, nodes, links.argmax(axis=1))
    return union_components(labels, *np.nonzero(links & (labels[:, None] < labels)))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = build_shingle_sets(batch["text"], shingle_words)
            yield batch["doc_id"], sets.sizes, sets.members(), sets.checksums()

    return map_text_batches(
        docs, fingerprint_batches, "doc_id long, size long, member long, checksum long"
    )


def _find_candidate_groups(
    docs: DataFrame, shingle_words: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    signatures_per_shingle = 2 * (1 + _GROUPS_PER_DIFFERENCE) * (1 / threshold - 1)
    num_buckets = compute_num_buckets(
        docs.sparkSession, total_shingles * signatures_per_shingle
    )

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = build_shingle_sets(batch["text"], shingle_words)
            sets = sets.take(sets.distinct())
            signatures, set_indices = compute_signatures(sets, threshold)
            records = np.zeros(len(signatures), _RECORD_DTYPE)
            records["member"] = sets.members()[set_indices]
            yield pack_into_buckets(
                records, signatures, num_buckets, _HOT_KEY_THRESHOLD
            )

    packed_buckets = map_text_batches(
        docs.select("text"), emit_signatures, PACKED_BUCKET_SCHEMA
    )
    return build_candidate_groups(
        packed_buckets, lambda _form: _RECORD_DTYPE, _group_by_signature
    )


def _compute_shingles_for_ids(
    docs: DataFrame, ids_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the shingle ``elements`` of the documents in ``ids_df``, plus the prefilter's false positives."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = build_shingle_sets(batch["text"], shingle_words)
            yield batch["doc_id"], sets.members(), to_binary_array(
                sets.elements, sets.bounds
            )

    return map_text_batches(
        prefilter_by_ids(docs, ids_df),
        shingle_batches,
        "doc_id long, member long, elements binary",
    )


def _find_spanning_edges(
    docs: DataFrame,
    cells: DataFrame,
    members: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the edges of a spanning forest of the similar pairs in each cell."""
    sets = _compute_shingles_for_ids(docs, members, shingle_words)
    return verification.find_similar_sets(
        cells, sets, ["doc_id"], threshold, _component_labels
    )


def _add_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, col("doc_id") == col("node"), "left")
    return joined.select(*df.columns, coalesce("root", "doc_id").alias("component_id"))


def _members_outside_largest_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members outside the largest component of their candidate group.

    Every edge not already implied by ``components`` has at least one such endpoint.
    """
    labelled = _add_component_id(members, components)
    component_sizes = labelled.groupBy("leader", "component_id").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("largest")
    )
    return (
        join_skewed_aggregate(labelled, largest, "leader")
        .filter("component_id != largest")
        .select(*members.columns)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: Fraction, cell_sets: int
) -> DataFrame:
    """Return the fingerprint and ``component_id`` of every row."""
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    non_empty = fingerprints.filter("size > 0")
    canonical_docs = non_empty.groupBy(*_SET_KEY_COLUMNS).agg(
        F.min("doc_id").alias("original")
    )
    duplicate_edges = join_skewed_aggregate(
        non_empty, canonical_docs, *_SET_KEY_COLUMNS
    ).select("doc_id", "original")

    candidates = _find_candidate_groups(
        docs, shingle_words, threshold, fingerprints.agg(F.sum("size")).first()[0] or 0
    )
    members = candidates.join(canonical_docs, "member").select(
        "leader", "member", "size", col("original").alias("doc_id")
    )
    members = materialize(verification.add_partition_counts(members, cell_sets))
    edges = _find_spanning_edges(
        docs,
        verification.assign_overlapping_cells(members),
        members,
        shingle_words,
        threshold,
    )
    components = connected_components(edges.union(duplicate_edges))

    split_groups = members.filter("parts > 1")
    if not split_groups.isEmpty():
        cells = materialize(
            verification.assign_exhaustive_cells(
                split_groups,
                _members_outside_largest_component(split_groups, components),
                cell_sets,
            )
        )
        components = connected_components(
            components.union(
                _find_spanning_edges(docs, cells, cells, shingle_words, threshold)
            )
        )
    return _add_component_id(fingerprints, components)


def _add_link_counts(
    docs: DataFrame,
    groups: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    cell_sets: int,
) -> DataFrame:
    """Add ``n_links`` to the output of ``_assign_components``.

    Links never cross components. Within a component, identical sets are deduplicated and weighted by their count.
    """
    by_set = groups.filter("size > 0").groupBy(
        col("component_id").alias("leader"), *_SET_KEY_COLUMNS
    )
    distinct_sets = materialize(
        by_set.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    sets_to_compare = join_skewed_aggregate(
        distinct_sets,
        distinct_sets.groupBy("leader").count().filter("count > 1").drop("count"),
        "leader",
    )
    members = materialize(verification.add_partition_counts(sets_to_compare, cell_sets))
    join_keys = ["doc_id", "member"]
    with_shingles = members.join(
        _compute_shingles_for_ids(docs, members, shingle_words).dropDuplicates(
            join_keys
        ),
        join_keys,
    )
    with_counts = distinct_sets.join(
        verification.count_similar_sets(with_shingles, _SET_KEY_COLUMNS, threshold),
        list(_SET_KEY_COLUMNS),
        "left",
    )
    link_counts = with_counts.select(
        *_SET_KEY_COLUMNS, (coalesce("partners", "copies") - 1).alias("n_links")
    )
    return join_skewed_aggregate(
        groups, link_counts, *_SET_KEY_COLUMNS, how="left"
    ).fillna(0, ["n_links"])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    cell_sets: int = verification.MAX_SETS_PER_CELL,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    Words are split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``threshold``; shingles are compared by 64-bit hash. ``cell_sets`` limits how many
    documents a task compares at once and does not affect the result.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. Identical sets are compared once,
    but the runtime is quadratic in the number of distinct sets in a component, a cost that grouping alone avoids.

    A text with fewer than ``shingle_words`` words is one shingle. A null or blank text has none and is never linked.
    Long texts are not truncated. Rows that share an id each get an output row and belong to the same component. Rows
    with a null id are dropped, other columns are ignored, and an empty input gives an empty result.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    params = shingle_words, verification.to_exact_fraction(threshold), cell_sets

    def compute_groups() -> DataFrame:
        valid_docs = materialize_if_shuffled(select_docs_with_id(docs))
        groups = _assign_components(valid_docs, *params)
        if not count_links:
            return groups.selectExpr(*_OUTPUT_COLUMNS)
        return _add_link_counts(valid_docs, materialize(groups), *params).selectExpr(
            *_OUTPUT_COLUMNS, "n_links"
        )

    return materialize_result(docs.sparkSession, compute_groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows with the smallest id in each group from ``find_near_duplicate_groups``, and rows with a null id."""
    duplicates = find_near_duplicate_groups(docs, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    duplicates = duplicates.select(col("doc_id").alias("later_id"))
    return docs.join(duplicates, col("doc_id") == duplicates["later_id"], "left_anti")
