"""Find benchmark n-grams in training documents, then remove the matching spans or drop the documents.

Each task indexes its documents one shard at a time and looks up all benchmark n-grams in that index, so no document is
shuffled. The benchmark is sent to the tasks in blocks of bounded size; each additional block costs another pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    length,
    lit,
    struct,
    when,
    zip_with,
)

from doorstep.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from doorstep.llm.fm_index import FMIndex
from doorstep.llm.frames import Columns, annotate_documents
from doorstep.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from doorstep.sources.workspace import materialize

WINDOW_WORDS = 10
BLOCK_CHARS = 8 << 20

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_TYPE}, items array<string>"
)

# Separator symbol between the documents of a shard. Word symbols start at the next value.
_BOUNDARY_MARKER = 1


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """Encoded n-grams: n-gram i is ``codes[starts[i]:starts[i] + lengths[i]]``, from item ``item_ids[items[i]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def _build_benchmark_ngrams(
    items: list[tuple[str | None, str]], window_words: int
) -> _BenchmarkNgrams:
    words = split_words(
        pa.array([text for _, text in items], pa.string()), ALPHANUMERIC
    )
    word_counts = np.diff(words.bounds)
    ngram_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
    )
    item_indices = offsets_to_row_indices(sizes_to_offsets(ngram_counts))
    starts = concat_ranges(words.bounds[:-1], ngram_counts)
    lengths = np.minimum(word_counts, window_words)[item_indices]
    return _BenchmarkNgrams(
        words.vocabulary,
        words.codes,
        starts,
        lengths,
        item_indices,
        [item_id for item_id, _ in items],
    )


def _blocks(
    benchmark: DataFrame, window_words: int, block_chars: int
) -> Iterator[_BenchmarkNgrams]:
    """Yield the benchmark n-grams in blocks that each cover at most ``block_chars`` characters of item text.

    A longer item gets its own block. At least one block is yielded, even for an empty benchmark.
    """
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).filter("text != ''")
    block, num_chars = [], 0
    for item_id, text in items.toLocalIterator():
        if block and num_chars + len(text) > block_chars:
            yield _build_benchmark_ngrams(block, window_words)
            block, num_chars = [], 0
        block.append((item_id, text))
        num_chars += len(text)
    yield _build_benchmark_ngrams(block, window_words)


def _find_occurrences(
    words: TokenizedTexts, phrases: _BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray, list[set]]:
    """Return the start and end word indices of all matches in a shard, and the matched item ids per document."""
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    symbols = np.full(doc_offsets[-1], _BOUNDARY_MARKER)
    symbols[concat_ranges(doc_offsets[:-1], np.diff(words.bounds))] = (
        words.codes + _BOUNDARY_MARKER + 1
    )
    index = FMIndex(symbols)

    codes = (
        pc.index_in(phrases.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.codes]
    )
    oov_cumsum = sizes_to_offsets(codes < 0)
    in_vocab = np.flatnonzero(
        oov_cumsum[phrases.starts + phrases.lengths] == oov_cumsum[phrases.starts]
    )
    rows, counts = index.search(
        codes + _BOUNDARY_MARKER + 1,
        phrases.starts[in_vocab],
        phrases.lengths[in_vocab],
    )

    # Deduplicate n-grams shared by several items so that each is located only once.
    matches = np.stack([rows, counts, phrases.lengths[in_vocab]])[:, counts > 0]
    matched_items = phrases.items[in_vocab[counts > 0]]
    (rows, counts, lengths), inverse = np.unique(matches, axis=1, return_inverse=True)
    item_ids_by_ngram = [set() for _ in rows]
    for ngram_index, item_index in zip(
        inverse.ravel().tolist(), matched_items.tolist(), strict=True
    ):
        item_ids_by_ngram[ngram_index].add(phrases.item_ids[item_index])

    positions = index.locate(concat_ranges(rows, counts))
    ngram_indices = offsets_to_row_indices(sizes_to_offsets(counts))
    doc_indices = doc_offsets.searchsorted(positions, "right") - 1
    item_ids_by_doc = [set() for _ in doc_offsets[:-1]]
    for packed_pair in np.unique(doc_indices << 32 | ngram_indices).tolist():
        item_ids_by_doc[packed_pair >> 32] |= item_ids_by_ngram[
            packed_pair & 0xFFFFFFFF
        ]
    return (
        positions - doc_indices,
        positions - doc_indices + lengths[ngram_indices],
        item_ids_by_doc,
    )


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Merge overlapping or adjacent matches and return each document's covered word count and spans."""
    num_positions = len(words.codes) + 1
    is_covered = (
        np.cumsum(
            np.bincount(starts, minlength=num_positions)
            - np.bincount(ends, minlength=num_positions)
        )
        > 0
    )
    starts, last_words, span_offsets = words.stretches(is_covered[:-1])
    doc_indices = offsets_to_row_indices(span_offsets)
    spans = to_struct_array(
        first_word=starts - words.bounds[doc_indices],
        end_word=last_words + 1 - words.bounds[doc_indices],
        start=words.characters(words.starts[starts], doc_indices),
        end=words.characters(words.ends[last_words], doc_indices),
    )
    return np.diff(
        sizes_to_offsets(last_words + 1 - starts)[span_offsets]
    ), to_list_array(spans, span_offsets)


def _search_shard(
    phrases: _BenchmarkNgrams,
    texts: pa.Array,
    known_spans: pa.Array,
    known_items: pa.Array,
) -> Columns:
    words = split_words(texts, ALPHANUMERIC)
    starts, ends, item_ids = _find_occurrences(words, phrases)
    flat_spans = known_spans.flatten()
    doc_offsets = words.bounds[:-1].repeat(known_spans.value_lengths().to_numpy())
    starts = np.concatenate(
        [starts, doc_offsets + flat_spans.field("first_word").to_numpy()]
    )
    ends = np.concatenate([ends, doc_offsets + flat_spans.field("end_word").to_numpy()])
    item_ids = [
        sorted(new.union(old) - {None})
        for new, old in zip(item_ids, known_items.to_pylist(), strict=True)
    ]
    return np.diff(words.bounds), *_merge_spans(words, starts, ends), item_ids


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and characters of any other script, with A to Z lowercased. An n-gram is any
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The new columns replace any of
    the same name: ``n_words``, ``n_hit`` (words covered by a match), ``spans`` (the merged matches as word and code
    point offsets, end-exclusive) and ``items`` (the sorted ids of the matched items, as strings).

    Null and empty texts have no words, in either input. Long texts are searched in full, and duplicate rows get the
    same result. An item with a null id produces matches but is not listed. An empty benchmark matches nothing.
    """
    if window_words < 1:
        raise ValueError(f"a phrase needs at least one word, not {window_words}")
    previous_matches = [array().cast(_SPANS_TYPE), array().cast("array<string>")]
    for block_index, phrases in enumerate(
        _blocks(benchmark, window_words, block_chars)
    ):
        docs = annotate_documents(
            materialize(docs) if block_index else docs,
            partial(_search_shard, phrases),
            _CONTAMINATION_SCHEMA,
            *previous_matches,
        )
        previous_matches = [col("spans"), col("items")]
    return docs


def remove_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` with ``spans`` removed. The spans must be sorted."""
    starts = array_prepend(spans["end"], lit(0))
    ends = array_append(spans["start"], length(text).cast("long"))
    return array_join(
        zip_with(starts, ends, lambda start, end: text.substr(start + 1, end - start)),
        "",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_hit_share: float = 0.0,
) -> DataFrame:
    """Drop rows whose fraction of matched words exceeds ``max_hit_share``, and remove matched spans from the rest.

    By default any match drops the row. Clean rows (including null texts) and all other columns are left unchanged.
    """
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window_words
    )
    clean_text = when(
        col("n_hit") > 0, remove_spans(col("row.text"), col("spans"))
    ).otherwise(col("row.text"))
    retained = annotated.filter(col("n_hit") <= col("n_words") * max_hit_share)
    return retained.select(
        col("row").withField("text", clean_text).alias("row")
    ).select("row.*")
