"""Tag toxic spans with a linear-chain conditional random field (CRF), and score documents from its marginals.

The CRF is trained on sequences of labelled tokens. When only document-level labels exist, ``toxic_tokens`` derives
these sequences first. Token features are the word, its prefixes and its suffix, so the model generalises to unseen
inflections of a known insult.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, array_join, col, lit, xxhash64

from doorstep.llm import crf, linear
from doorstep.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    splitmix64,
    offsets_to_row_indices,
    row_maxima,
)
from doorstep.llm.frames import Columns, annotate_documents, stratified_hash_sample
from doorstep.llm.toxic_tokens import (
    DOCS_PER_CLASS,
    label_tokens,
    sample_labelled_texts,
)
from doorstep.llm.words import ALPHANUMERIC, TokenizedTexts, hash_strings, split_words
from doorstep.sources.workspace import materialize

NUM_FEATURES = 1 << 22
MAX_TRAINING_SEQUENCES = 15_000
MIN_PROBABILITY = 0.5

# Word slices used as features, as (start, stop) in code points.
_WORD_SLICES = ((0, None), (0, 4), (0, 6), (0, 8), (-4, None))
_L2_PENALTY = 0.05
_UNTRAINED_BIAS = -10.0
_UNCERTAINTY_THRESHOLD = 0.01
_NUM_TOP_MARGINALS = 3


def extract_word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of hashed feature indices in [0, NUM_FEATURES) per word."""
    lowercased = pc.utf8_lower(vocabulary)
    substrings = (
        (
            lowercased
            if word_slice == (0, None)
            else pc.utf8_slice_codeunits(lowercased, *word_slice)
        )
        for word_slice in _WORD_SLICES
    )
    hashes = [
        splitmix64(hash_strings(strings) + np.uint64(slice_index))
        for slice_index, strings in enumerate(substrings)
    ]
    return (np.stack(hashes, axis=1) % np.uint64(NUM_FEATURES)).view(np.int64)


def _summarise_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-text features: the top marginals, plus the maximum as a surprisal and scaled by log text length."""
    sizes, top_marginals = np.diff(offsets), []
    for _ in range(_NUM_TOP_MARGINALS):
        top_marginals.append(row_maxima(marginals, offsets))
        max_indices = np.flatnonzero(marginals == top_marginals[-1].repeat(sizes))
        marginals = marginals.copy()
        marginals[max_indices[max_indices.searchsorted(offsets[:-1][sizes > 0])]] = 0
    return np.column_stack(
        [
            *top_marginals,
            -np.log10(1.0001 - top_marginals[0]),
            top_marginals[0] * np.log10(1 + sizes),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters: ``weights`` for the ``features`` seen in training, a shared token ``bias``, and ``transitions``.

    ``document_weights`` map a text's top marginals to its score. If unset, the score is the maximum marginal.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    document_weights: np.ndarray | None = None

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the probability that each word is toxic."""
        dense_weights = np.zeros(NUM_FEATURES, np.float32)
        dense_weights[self.features] = self.weights
        scores = (
            dense_weights[extract_word_features(words.vocabulary)].sum(
                axis=1, dtype=np.float64
            )
            + self.bias
        )
        return crf.forward_backward(
            scores[words.codes], words.bounds, self.transitions
        ).marginals()

    def predict(
        self, texts: pa.Array, min_probability: float = MIN_PROBABILITY
    ) -> Columns:
        """Return each text's score and the spans of words whose marginals are at least ``min_probability``."""
        words = split_words(texts, ALPHANUMERIC)
        marginals = self.marginals(words)
        summaries = _summarise_marginals(marginals, words.bounds)
        scores = summaries[:, 0].copy()
        if self.document_weights is not None:
            scores = (scores > 0) * linear.sigmoid(
                linear.linear_scores(summaries, self.document_weights)
            )

        first_words, last_words, span_offsets = words.stretches(
            marginals >= min_probability
        )
        doc_indices = offsets_to_row_indices(span_offsets)
        spans = to_struct_array(
            start=words.characters(words.starts[first_words], doc_indices),
            end=words.characters(words.ends[last_words], doc_indices),
            probability=np.maximum.reduceat(marginals, first_words),
        )
        return scores, to_list_array(spans, span_offsets)


def _fit_sequences(sequences: pa.Table) -> pa.Table:
    sequences = sequences.sort_by("draw").combine_chunks()
    words = (
        pc.list_flatten(sequences["words"])
        .combine_chunks()
        .fill_null("")
        .dictionary_encode()
    )
    tags = np.asarray(pc.list_flatten(sequences["toxic"]).fill_null(False), np.int64)
    features, feature_indices = np.unique(
        extract_word_features(words.dictionary), return_inverse=True
    )
    offsets = sizes_to_offsets(pc.list_value_length(sequences["words"]).to_numpy())
    weights, bias, transitions = crf.fit_crf(
        feature_indices[words.indices.to_numpy()], tags, offsets, _L2_PENALTY
    )
    params = {
        "features": features,
        "weights": weights,
        "bias": bias,
        "transitions": transitions.ravel(),
    }
    return pa.Table.from_pylist([params])


def _train_token_model(sample: DataFrame) -> ToxicityModel:
    schema = "features array<long>, weights array<double>, bias double, transitions array<double>"
    hashed_df = sample.select(
        "words", "toxic", xxhash64("words", "toxic").alias("draw")
    )
    param_rows = (
        hashed_df.groupBy(lit("sample")).applyInArrow(_fit_sequences, schema).collect()
    )
    features, weights, bias, transitions = (
        param_rows[0] if param_rows else ([], [], _UNTRAINED_BIAS, [0.0] * 4)
    )
    return ToxicityModel(
        np.array(features, np.int64),
        np.array(weights),
        bias,
        np.reshape(transitions, (2, 2)),
    )


def fit_toxicity_model(
    tokens: DataFrame, training_sequences: int = MAX_TRAINING_SEQUENCES
) -> ToxicityModel:
    """Train on roughly sentence-length rows with parallel ``words`` and ``toxic`` arrays.

    A single task fits at most ``training_sequences`` rows: one third with a toxic word, one third without, and one
    third hard negatives (non-toxic rows an initial model is unsure about because their words resemble insults). Rows
    whose arrays are null, empty or of different lengths are skipped, and a null flag means non-toxic. If no rows
    remain, the model flags nothing as toxic.
    """
    valid_df = materialize(
        tokens.select("words", "toxic").filter(
            "size(words) > 0 AND size(words) = size(toxic)"
        )
    )
    has_toxic = array_contains("toxic", True).eqNullSafe(True)
    rows_per_stratum = training_sequences // 3
    sample = stratified_hash_sample(valid_df, rows_per_stratum, has_toxic)
    negatives = valid_df.filter(~has_toxic).withColumn("text", array_join("words", " "))
    hard_negatives = (
        score_toxicity(negatives, _train_token_model(sample))
        .filter(col("score") >= _UNCERTAINTY_THRESHOLD)
        .select(*valid_df.columns)
    )
    return _train_token_model(
        sample.union(
            stratified_hash_sample(materialize(hard_negatives), rows_per_stratum)
        )
    )


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS
) -> ToxicityModel:
    """Train the CRF on ``sample_labelled_texts``, then fit a document-level classifier on its marginals.

    One borderline word in a long text can occur by chance, whereas two high-confidence words are a reliable signal.
    """
    sample = sample_labelled_texts(docs, labels, docs_per_class)
    model = fit_toxicity_model(label_tokens(sample))

    def extract_document_features(texts: pa.Array) -> Columns:
        words = split_words(texts, ALPHANUMERIC)
        return [
            linear.serialize_features(
                _summarise_marginals(model.marginals(words), words.bounds)
            )
        ]

    examples = annotate_documents(
        sample, extract_document_features, "profile binary"
    ).selectExpr("0 AS problem", "profile", "toxic AS target")
    return replace(
        model,
        document_weights=linear.fit_linear_models(
            examples, linear.logistic_loss, _L2_PENALTY
        ).get(0),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add ``score`` and ``toxic_spans`` columns, computed only from each row's full ``text``.

    The score ranges from 0 to 1. A span is a run of words whose toxicity probability is at least ``min_probability``.
    It has a ``start`` and an exclusive ``end`` in code points, and its maximum ``probability``.

    A text that is null or has no words scores 0 and has no spans. Duplicate rows get the same result. Other columns
    are preserved, but existing ``score`` and ``toxic_spans`` columns are replaced.
    """
    schema = "score double, toxic_spans array<struct<start: long, end: long, probability: double>>"
    return annotate_documents(
        docs, lambda texts: model.predict(texts, min_probability), schema
    )
