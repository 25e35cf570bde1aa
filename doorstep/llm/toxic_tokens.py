"""Derive token-level toxicity labels from document-level labels.

A cue is a word or word prefix that is significantly overrepresented in toxic documents and rare elsewhere. Words in a
toxic document that match a cue are labelled toxic; all other words are labelled non-toxic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    log,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    splitmix64,
    offsets_to_row_indices,
    concat_ranges,
    row_maxima,
    find_runs,
)
from doorstep.llm.frames import (
    Columns,
    annotate_documents,
    stratified_hash_sample,
    select_docs_with_id,
    map_text_batches,
)
from doorstep.llm.words import ALPHANUMERIC, hash_strings, split_words
from doorstep.sources.workspace import materialize

DOCS_PER_CLASS = 4000
SEQUENCE_WORDS = 24

# A cue's minimum log-likelihood ratio against chance, and its minimum lift over its rate in non-toxic documents.
MIN_EVIDENCE = 7.0
MIN_LIFT = 15.0

_STEM_LENGTHS = (4, 6, 8)
_MIN_INDEPENDENT_COOCCURRENCES = 3


def _hash_word_cues(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word with the hashes of the word and its stems."""
    lowercased = pc.utf8_lower(vocabulary)
    stem_hashes = [
        splitmix64(
            hash_strings(pc.utf8_slice_codeunits(lowercased, 0, size)) + np.uint64(size)
        )
        for size in _STEM_LENGTHS
    ]
    return np.stack([hash_strings(lowercased), *stem_hashes], axis=1).view(np.int64)


def _extract_cues_and_minhash(texts: pa.Array) -> Columns:
    """Return each text's candidate cues and a MinHash of its word bigrams, which near-duplicates likely share."""
    words = split_words(texts, ALPHANUMERIC)
    cues, cue_indices = np.unique(
        _hash_word_cues(words.vocabulary), return_inverse=True
    )
    doc_cue_keys = np.sort(
        (
            offsets_to_row_indices(words.bounds)[:, None] << 32
            | cue_indices[words.codes]
        ).ravel()
    )
    doc_cue_keys = doc_cue_keys[find_runs(doc_cue_keys)[0]]
    hashes = hash_strings(words.vocabulary)[words.codes]
    next_hashes = np.append(hashes, np.uint64(0))
    next_hashes[words.bounds] = 0
    minhashes = row_maxima(
        splitmix64(splitmix64(hashes) + next_hashes[1:]), words.bounds
    ).view(np.int64)
    return (
        to_list_array(
            pa.array(cues[doc_cue_keys & 0xFFFFFFFF]),
            doc_cue_keys.searchsorted(np.arange(len(texts) + 1) << 32),
        ),
        minhashes,
    )


def _select_discriminative_cues(sample: DataFrame) -> np.ndarray:
    annotated_df = annotate_documents(
        sample, _extract_cues_and_minhash, "cues array<long>, family long"
    ).withColumn("doc", xxhash64("text"))
    deduplicated_df = annotated_df.groupBy("toxic", "family").agg(
        min_by(struct("doc", "cues"), "doc").alias("one")
    )
    deduplicated_df = materialize(deduplicated_df.select("toxic", "one.*"))
    class_totals = dict(
        deduplicated_df.groupBy("toxic").agg(F.sum(F.size("cues"))).collect()
    )
    if not class_totals.get(True) or not class_totals.get(False):
        return np.array([], np.int64)

    doc_cues = deduplicated_df.select("toxic", "doc", explode("cues").alias("cue"))
    toxic_prior = class_totals[True] / (class_totals[True] + class_totals[False])
    toxic_count = count_if("toxic")
    non_toxic_count = count_if(~col("toxic"))
    log_likelihood_ratio = sum(
        zeroifnull(count * log(count / F.count("*") / prior))
        for count, prior in (
            (toxic_count, toxic_prior),
            (non_toxic_count, 1 - toxic_prior),
        )
    )
    has_min_lift = toxic_count / toxic_prior >= MIN_LIFT * non_toxic_count / (
        1 - toxic_prior
    )
    cue_scores = doc_cues.groupBy("cue").agg(
        when(has_min_lift, log_likelihood_ratio).alias("evidence")
    )
    significant_cues = materialize(
        doc_cues.filter("toxic").join(
            cue_scores.filter(col("evidence") >= MIN_EVIDENCE), "cue"
        )
    )

    # A cue that only co-occurs with one stronger cue (e.g. in a passage shared by toxic documents) adds no signal.
    strongest_cues = significant_cues.groupBy("doc").agg(
        F.max(struct("evidence", "cue"))["cue"].alias("strongest")
    )
    is_informative = expr("bool_or(cue = strongest)") | (
        count_distinct("strongest") >= _MIN_INDEPENDENT_COOCCURRENCES
    )
    selected_cues = (
        significant_cues.join(strongest_cues, "doc")
        .groupBy("cue")
        .agg(is_informative.alias("explains"))
        .filter("explains")
    )
    return np.array([row.cue for row in selected_cues.collect()], np.int64)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS
) -> DataFrame:
    """Sample up to ``docs_per_class`` labelled ids per class and return their distinct ``text`` and boolean ``toxic``.

    ``labels`` has ``doc_id`` and a 0/1 or boolean ``toxic``. Rows with a null id, text or label are skipped.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    sampled_labels = broadcast(
        stratified_hash_sample(valid_labels, docs_per_class, col("toxic"))
    )
    return materialize(
        select_docs_with_id(docs)
        .dropna()
        .join(sampled_labels, "doc_id")
        .select("text", "toxic")
        .distinct()
    )


def label_tokens(sample: DataFrame) -> DataFrame:
    """Split all ``sample_labelled_texts`` output into sequences of up to SEQUENCE_WORDS ``words`` and ``toxic`` flags.

    If either class is missing, no word is flagged.
    """
    cues = _select_discriminative_cues(sample)

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = split_words(batch["text"], ALPHANUMERIC)
            word_counts = np.diff(words.bounds)
            has_cue = np.isin(_hash_word_cues(words.vocabulary), cues).any(axis=1)[
                words.codes
            ]
            is_toxic = has_cue & np.asarray(batch["toxic"]).repeat(word_counts)
            sequence_counts = -(-word_counts // SEQUENCE_WORDS)
            lengths = np.minimum(
                word_counts.repeat(sequence_counts)
                - concat_ranges(0, sequence_counts) * SEQUENCE_WORDS,
                SEQUENCE_WORDS,
            )
            tokens = words.vocabulary.cast(pa.string()).take(words.codes)
            yield to_list_array(tokens, sizes_to_offsets(lengths)), to_list_array(
                pa.array(is_toxic), sizes_to_offsets(lengths)
            )

    return map_text_batches(
        sample, build_sequences, "words array<string>, toxic array<boolean>"
    )
