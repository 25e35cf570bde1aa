"""Remove lines that are exact or near duplicates of an earlier line in the corpus, using an exact set-similarity join.

The first pass counts tokens and fingerprints lines. The second sorts each line's tokens rarest first and runs its prefix
through the filters in ``prefix_filter``. Only the resulting candidate lines are read again to verify their similarity.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from doorstep.llm import verification
from doorstep.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
)
from doorstep.llm.candidates import (
    PACKED_BUCKET_SCHEMA,
    Sets,
    compute_num_buckets,
    build_candidate_groups,
)
from doorstep.llm.frames import (
    Columns,
    quoted_col,
    select_docs_with_id,
    join_skewed_aggregate,
    map_batches,
    map_text_batches,
    prefilter_by_ids,
    materialize_if_shuffled,
    unique_column_name,
)
from doorstep.llm.prefix_filter import pack_prefix_buckets, record_type, screen
from doorstep.llm.words import hash_strings, split_words
from doorstep.sources.workspace import materialize, materialize_result

THRESHOLD = 0.8

# Number of hash slots for token counts, which bounds the data collected and broadcast. The join is exact under any
# consistent token order; more slots only distinguish rare tokens better.
COUNTER_SLOTS = 1 << 20
_COUNTER_PAGE_SIZE = 1 << 12

# Composite key of a line. The text hash distinguishes rows with the same id.
_LINE_KEY_COLUMNS = ("doc_id", "text_hash", "line_no")
_LINE_KEY_SCHEMA = "doc_id long, text_hash long, line_no long"


def build_token_sets(
    texts: pa.Array, counts: np.ndarray | None = None
) -> tuple[Sets, np.ndarray]:
    """Return each line's distinct tokens (rarest first if ``counts`` is given) and each text's line count."""
    words = split_words(texts)
    tokens = hash_strings(words.vocabulary)
    codes = words.codes
    if counts is not None:
        hash_order = np.argsort(tokens)
        order = hash_order[
            np.argsort(
                counts[tokens[hash_order] % np.uint64(len(counts))], kind="stable"
            )
        ]
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        tokens, codes = tokens[order], ranks[codes]
    newlines = np.flatnonzero(words.data == ord("\n"))
    pairs = np.sort(
        offsets_to_row_indices(np.append(0, words.starts.searchsorted(newlines))) << 32
        | codes
    )
    pairs = pairs[find_runs(pairs)[0]]
    offsets = pairs.searchsorted(np.arange(len(newlines) + 1) << 32)
    return Sets(tokens[pairs & 0xFFFFFFFF], offsets), np.diff(
        newlines.searchsorted(words.text_starts)
    )


def _get_line_keys_and_sets(rows: pa.RecordBatch) -> tuple[list[np.ndarray], Sets]:
    """Return the key columns and token sets of the non-blank lines."""
    sets, line_counts = build_token_sets(rows["text"])
    non_blank = sets.sizes > 0
    line_keys = [
        rows["doc_id"].to_numpy().repeat(line_counts),
        rows["text_hash"].to_numpy().repeat(line_counts),
        concat_ranges(0, line_counts),
    ]
    return [column[non_blank] for column in line_keys], Sets(
        sets.elements, sizes_to_offsets(sets.sizes[non_blank])
    )


def _compute_line_stats(docs: DataFrame, num_slots: int) -> DataFrame:
    """Return one fingerprint row per line, plus one row per ``page`` of each task's partial token counts."""

    def compute_partition_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_slots, np.uint32)
        for rows in batches:
            line_keys, sets = _get_line_keys_and_sets(rows)
            np.add.at(
                counts,
                (sets.elements % np.uint64(num_slots)).view(np.int64),
                np.uint32(1),
            )
            yield *line_keys, sets.sizes, sets.members(), sets.checksums(), *[
                pa.nulls(len(sets.sizes))
            ] * 2
        if counts.any():
            page_starts = np.arange(0, num_slots, _COUNTER_PAGE_SIZE)
            yield *[pa.nulls(len(page_starts))] * 6, page_starts, to_binary_array(
                counts, np.append(page_starts, num_slots)
            )

    schema = f"{_LINE_KEY_SCHEMA}, size long, member long, checksum long, page long, counts binary"
    return materialize(map_text_batches(docs, compute_partition_stats, schema))


def _aggregate_token_counts(pages: DataFrame, num_slots: int) -> np.ndarray:
    """Return, for each hash slot, the number of lines in the corpus that its tokens occur in."""

    def sum_page_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(np.int64)
        for batch in batches:
            for page, counts in zip(*batch.to_pydict().values(), strict=True):
                totals[page] += np.frombuffer(counts, np.uint32)
        yield list(totals), [total.tobytes() for total in totals.values()]

    counts = np.zeros(num_slots, np.int64)
    for page, total in map_batches(
        pages.repartition("page"), sum_page_counts, "page long, counts binary"
    ).collect():
        counts[page : page + _COUNTER_PAGE_SIZE] = np.frombuffer(total, np.int64)
    return counts


def _find_candidate_groups(
    docs: DataFrame, counts: np.ndarray, threshold: Fraction
) -> DataFrame:
    num_buckets = compute_num_buckets(
        docs.sparkSession, int(counts.sum()) * 2 * (1 - threshold)
    )
    # Log-quantized counts (four steps per doubling) are enough to order the tokens and fit in one byte each.
    quantized_counts = (4 * np.log2(counts + 1)).astype(np.uint8)

    def emit_prefix_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in batches:
            yield from pack_prefix_buckets(
                build_token_sets(rows["text"], quantized_counts)[0],
                threshold,
                num_buckets,
            )

    packed_buckets = map_text_batches(
        docs.select("text"), emit_prefix_buckets, PACKED_BUCKET_SCHEMA
    )
    return build_candidate_groups(
        packed_buckets, record_type, partial(screen, threshold=threshold)
    )


def _find_near_duplicate_lines(
    docs: DataFrame, members: DataFrame, threshold: Fraction, max_sets_per_cell: int
) -> DataFrame:
    """Return the line keys of the candidate group members that are similar to an earlier member."""

    def load_token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for line_keys, sets in map(_get_line_keys_and_sets, batches):
            yield *line_keys, sets.members(), to_binary_array(
                sets.elements, sets.bounds
            )

    def find_matches(cells: DataFrame, sets: DataFrame) -> DataFrame:
        return verification.find_similar_sets(
            cells, sets, _LINE_KEY_COLUMNS, threshold, partial(np.argmax, axis=1)
        ).select(*_LINE_KEY_COLUMNS)

    lines = map_text_batches(
        prefilter_by_ids(docs, members),
        load_token_sets,
        f"{_LINE_KEY_SCHEMA}, member long, elements binary",
    )
    candidates = materialize(prefilter_by_ids(lines, members, "member"))
    matched = find_matches(verification.assign_overlapping_cells(members), candidates)
    split_members = members.filter("parts > 1")
    if split_members.isEmpty():
        return matched
    matched = materialize(matched)
    unmatched = materialize(
        split_members.join(matched, list(_LINE_KEY_COLUMNS), "left_anti")
    )
    exhaustive_cells = verification.assign_exhaustive_cells(
        split_members, unmatched, max_sets_per_cell
    )
    return matched.union(
        find_matches(
            exhaustive_cells, prefilter_by_ids(candidates, split_members, "member")
        )
    )


def _find_repeated_lines(
    docs: DataFrame, threshold: Fraction, counter_slots: int, max_sets_per_cell: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the sorted ``removed_lines`` for each document with lines to remove."""
    docs = materialize_if_shuffled(select_docs_with_id(docs)).withColumn(
        "text_hash", xxhash64("text")
    )
    line_stats = _compute_line_stats(docs, counter_slots)
    lines = line_stats.filter("page IS NULL").drop("page", "counts")
    counts = _aggregate_token_counts(
        line_stats.filter("page IS NOT NULL").select("page", "counts"), counter_slots
    )
    candidate_groups = materialize(_find_candidate_groups(docs, counts, threshold))

    member_counts = (
        lines.select("member")
        .union(candidate_groups.select("member"))
        .groupBy("member")
        .count()
    )
    candidate_lines = materialize(
        join_skewed_aggregate(
            lines, member_counts.filter("count > 1").drop("count"), "member"
        )
    )
    first_occurrences = materialize(
        candidate_lines.groupBy("member", "checksum", "size").agg(
            F.min(struct(*_LINE_KEY_COLUMNS)).alias("first")
        )
    )
    exact_duplicates = join_skewed_aggregate(
        candidate_lines, first_occurrences, "member", "checksum", "size"
    ).filter(struct(*_LINE_KEY_COLUMNS) != col("first"))

    members = candidate_groups.join(first_occurrences, "member").select(
        "leader", "member", "size", "first.*"
    )
    members = materialize(verification.add_partition_counts(members, max_sets_per_cell))
    duplicates = exact_duplicates.select(*_LINE_KEY_COLUMNS).union(
        _find_near_duplicate_lines(docs, members, threshold, max_sets_per_cell)
    )
    line_numbers = sort_array(collect_set(col("line_no").cast("int")))
    return duplicates.groupBy("doc_id", "text_hash").agg(
        line_numbers.alias("removed_lines")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from the text. Binding the lines to a lambda variable ensures it is split only once."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def dedup_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    counter_slots: int = COUNTER_SLOTS,
    max_sets_per_cell: int = verification.MAX_SETS_PER_CELL,
    numbers_column: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and list their zero-based line numbers in ``numbers_column``.

    Lines are split on line feeds. Tokens are split on ASCII whitespace, lowercased (A to Z only) and compared by 64-bit
    hash. A line is removed if its token set has a Jaccard similarity of at least ``threshold`` (minimum 0.5) with that
    of any earlier line, removed or not, ordered by ``doc_id`` and line number. ``counter_slots`` and
    ``max_sets_per_cell`` bound memory usage and do not affect the result.

    Blank lines are kept, a null text stays null, and a text with all lines removed becomes empty. Long texts and lines
    are not truncated. Rows with the same id and text are treated as one document and get the same result; other rows
    that share an id are ordered by text hash. Rows with a null id are excluded from matching and returned unchanged.
    Other columns are preserved, except that an existing ``numbers_column`` is replaced. Empty input gives empty output.
    """
    if threshold < 0.5:
        raise ValueError(
            f"lines that share less than half of their tokens are no duplicates; got {threshold}"
        )
    exact_threshold = verification.to_exact_fraction(threshold)
    duplicates = materialize_result(
        docs.sparkSession,
        lambda: _find_repeated_lines(
            docs, exact_threshold, counter_slots, max_sets_per_cell
        ),
    )
    text = col("text").cast("string")
    docs = docs.drop(numbers_column)
    keyed_docs = docs.select(
        "doc_id", xxhash64(text).alias("text_hash"), struct("*").alias("row")
    )
    joined = keyed_docs.join(duplicates, ["doc_id", "text_hash"], "left")
    original_text = col("row.text")
    line_numbers = col("removed_lines")
    deduped_text = when(
        line_numbers.isNotNull(), _remove_lines(original_text, line_numbers)
    ).otherwise(original_text)
    # The generator (explode) stops the optimizer from re-evaluating the text expression in a downstream filter.
    rewritten = joined.select(
        "row", line_numbers, explode(array(deduped_text)).alias("text")
    )
    rewritten = rewritten.withColumn("row", col("row").withField("text", col("text")))
    return rewritten.select(
        "row.*", coalesce(line_numbers, array()).alias(numbers_column)
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = THRESHOLD, length_column: str = "n_chars"
) -> DataFrame:
    """Apply ``dedup_lines`` and drop the rows it leaves without words. The output has the same columns as ``docs``.

    If ``length_column`` exists, it is updated for every changed text. Texts that were already null or blank are kept.
    """
    numbers_column = unique_column_name(docs, "removed_lines")
    is_changed = size(numbers_column) > 0
    deduped = dedup_lines(docs, threshold, numbers_column=numbers_column).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    if length_column in docs.columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        deduped = deduped.withColumn(
            length_column, when(is_changed, length).otherwise(quoted_col(length_column))
        )
    return deduped.drop(numbers_column)
