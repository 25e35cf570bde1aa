"""Candidate filters for an exact set-similarity join (Xiao et al., 2008), on sets with elements sorted rarest first.

Prefix filter: similar sets share an element in their prefixes. Length filter: their sizes are close. Positional filter:
enough elements must remain from the first shared element on. Bitmap filter: each record carries a parity bitmap of its
set, and two bitmaps cannot differ in more bits than the sets do in elements. None of the four produces false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from doorstep.llm.arrays import (
    offsets_to_row_indices,
    chunk_by_size,
    concat_ranges,
    union_components,
)
from doorstep.llm.candidates import Sets, pack_into_buckets
from doorstep.llm.frames import Columns

# ``form`` is the size class: sets of up to 64 * 2**form elements get a bitmap of that many bits. The last size class
# also covers all larger sets.
_SIZE_CLASS_LIMITS = 64 << np.arange(6)
_HOT_KEY_THRESHOLD = 32
_PAIR_BATCH_SIZE = 1 << 18


def record_type(form: int) -> np.dtype:
    """Return the dtype of the record that is shuffled for each prefix element in size class ``form``."""
    count_dtype = (
        np.min_scalar_type(64 << form + 1)
        if form < len(_SIZE_CLASS_LIMITS)
        else np.uint32
    )
    fields = [
        ("key", "u4"),
        ("member", "i8"),
        ("bitmap", "u8", (1 << form,)),
        ("crowded", "?"),
    ]
    return np.dtype([*fields, ("position", count_dtype), ("size", count_dtype)])


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Return ``sizes * fraction``, rounded up."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def _build_bitmaps(sets: Sets, form: int) -> np.ndarray:
    num_bits = 64 << form
    bit_indices = offsets_to_row_indices(sets.bounds) * num_bits + (
        sets.elements & np.uint64(num_bits - 1)
    ).view(np.int64)
    parities = (
        np.bincount(bit_indices, minlength=len(sets.sizes) * num_bits).astype(np.uint8)
        & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(-1, 1 << form)


def pack_prefix_buckets(
    sets: Sets, threshold: Fraction, buckets: int
) -> Iterator[Columns]:
    """Yield packed buckets of the distinct sets' prefix records. A pair is compared in the smaller set's size class."""
    distinct_indices = sets.distinct()
    sizes = sets.sizes[distinct_indices]
    min_size_classes = _SIZE_CLASS_LIMITS.searchsorted(_ceil_fraction(sizes, threshold))
    size_classes = _SIZE_CLASS_LIMITS.searchsorted(sizes)
    for form in np.union1d(min_size_classes, size_classes).tolist():
        class_sets = sets.take(
            distinct_indices[(min_size_classes == form) | (size_classes == form)]
        )
        prefix_lengths = (
            class_sets.sizes - _ceil_fraction(class_sets.sizes, threshold) + 1
        )
        records = np.zeros(len(prefix_lengths), record_type(form))
        records["member"], records["size"], records["bitmap"] = (
            class_sets.members(),
            class_sets.sizes,
            _build_bitmaps(class_sets, form),
        )
        records = records.repeat(prefix_lengths)
        records["position"] = concat_ranges(0, prefix_lengths)
        yield pack_into_buckets(
            records,
            class_sets.elements[concat_ranges(class_sets.bounds[:-1], prefix_lengths)],
            buckets,
            _HOT_KEY_THRESHOLD,
            form,
        )


def _sort_distinct_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the records and sort them by key and size. Return them with their composite sort keys."""
    record_ids = records["member"] + records["position"]
    records = records.take(np.unique(record_ids, return_index=True)[1])
    sort_keys = records["key"].astype(np.int64) << 31 | records["size"]
    order = np.argsort(sort_keys)
    return records.take(order), sort_keys[order]


def screen(
    records: np.ndarray, form: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaders (minimum ids) and members of the connected components formed by pairs that pass all filters."""
    records, sort_keys = _sort_distinct_records(records)
    sizes = records["size"].astype(np.int64)
    bitmaps = np.ascontiguousarray(records["bitmap"])
    remaining = sizes - records["position"]
    min_overlap_ratio = threshold / (1 + threshold)

    # The smaller set of a pair must have the shared element in an even shorter prefix (the indexing prefix).
    indexed = np.flatnonzero(remaining >= _ceil_fraction(2 * sizes, min_overlap_ratio))
    # The length filter gives the minimum size of a matching set, and the positional filter gives the maximum.
    max_sizes = np.minimum(
        sizes,
        remaining * min_overlap_ratio.denominator // min_overlap_ratio.numerator
        - sizes,
    )
    starts = sort_keys[indexed].searchsorted(
        sort_keys - sizes + _ceil_fraction(sizes, threshold)
    )
    ends = sort_keys[indexed].searchsorted(sort_keys - sizes + max_sizes, "right")
    labels = np.arange(len(records))
    pair_counts = np.maximum(np.minimum(ends, indexed.searchsorted(labels)) - starts, 0)

    for chunk in chunk_by_size(pair_counts, _PAIR_BATCH_SIZE >> form):
        larger = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
        smaller = indexed[concat_ranges(starts[chunk], pair_counts[chunk])]
        size_sums = sizes[larger] + sizes[smaller]
        hamming_distances = np.bitwise_count(
            bitmaps.take(larger, 0) ^ bitmaps.take(smaller, 0)
        ).sum(axis=1, dtype=np.int64)
        max_overlaps = np.minimum(
            (size_sums - hamming_distances) >> 1, remaining[smaller]
        )
        is_candidate = (
            max_overlaps * min_overlap_ratio.denominator
            >= size_sums * min_overlap_ratio.numerator
        )
        labels = union_components(labels, larger[is_candidate], smaller[is_candidate])

    connected = np.flatnonzero(np.bincount(labels)[labels] > 1)
    members = records["member"][connected]
    leaders = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(leaders, labels[connected], members)
    return leaders[labels[connected]], members
