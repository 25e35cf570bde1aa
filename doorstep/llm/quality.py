"""Classify documents as usable prose or junk using weak supervision, with no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's reliability from their
agreement (Dawid and Skene, 1979), which turns a document's votes into a posterior probability of being good. A linear
model over hashed features is trained on those posteriors, so it also scores documents where labellers abstain or disagree.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from doorstep.llm import linear
from doorstep.llm.frames import Columns, annotate_documents, stratified_hash_sample
from doorstep.llm.quality_signals import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    Labeller,
    TextSignals,
)

MAX_TRAINING_DOCS = 8000
NUM_FEATURES = 2048
MIN_SCORE = 0.5

# Counts of all vote patterns are collected to the driver, and n labellers can produce up to 3**n patterns.
MAX_LABELLERS = 12

_NUM_VOTE_VALUES = 3
_EM_STEPS = 200
_L2_PENALTY = 0.02

# Priors, as pseudo-counts of documents, for how often a labeller votes BAD, GOOD and ABSTAIN on good documents and on
# junk.
_GOOD_VOTE_PRIOR = (0.02, 1.5, 0.5)
_JUNK_VOTE_PRIOR = (1.0, 0.5, 0.5)

# A single BAD vote is indistinguishable from labeller error, so a document needs this many to be considered junk.
_MIN_BAD_VOTES = 2


@dataclass(frozen=True)
class LabelModel:
    """Label model with class priors ``class_shares[c]`` and ``rates[j, c, v]`` = P(labeller j votes v | class c).

    Class 0 is good. Different labellers detect different kinds of junk, and a single junk class would model only the
    most common kind, so class j + 1 is the junk on which labeller j votes BAD.
    """

    class_shares: np.ndarray
    rates: np.ndarray

    def memberships(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each class for each row of votes."""
        joint = self.class_shares * _possible_classes(votes)
        for rates, vote in zip(self.rates, votes.T, strict=True):
            joint *= rates.T[vote]
        return joint / joint.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        return self.memberships(votes)[:, 0]

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.rates * self.class_shares[:, None]
        return (joint[:, 0, GOOD] + joint[:, 1:, BAD].sum(axis=1)) / (
            1 - joint[:, :, ABSTAIN].sum(axis=1)
        )


def _possible_classes(votes: np.ndarray) -> np.ndarray:
    is_bad = votes == BAD
    return np.insert(
        is_bad & (is_bad.sum(axis=1, keepdims=True) >= _MIN_BAD_VOTES), 0, True, axis=1
    )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on distinct rows of ``votes``, weighted by their ``counts``."""
    prior = np.array([_GOOD_VOTE_PRIOR, *[_JUNK_VOTE_PRIOR] * votes.shape[1]])
    class_mask = _possible_classes(votes)
    memberships = class_mask / class_mask.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        weights = memberships.T * counts
        vote_counts = (
            np.stack([weights @ np.eye(_NUM_VOTE_VALUES)[vote] for vote in votes.T])
            + prior
        )
        class_counts = weights.sum(axis=1) + 1
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        memberships, prev_memberships = model.memberships(votes), memberships
        if np.allclose(memberships, prev_memberships, atol=1e-6):
            break
    return model


@dataclass(frozen=True)
class QualityModel:
    """The linear model's ``weights`` and the estimated ``accuracies`` of the labellers used to train it."""

    weights: np.ndarray
    accuracies: Mapping[str, float]

    def predict(self, texts: pa.Array) -> Columns:
        """Return the probability that each text is good."""
        signals = TextSignals(texts)
        scores = linear.sigmoid(
            linear.linear_scores(signals.profiles(len(self.weights) - 1), self.weights)
        )
        return [np.where(signals.n_words > 0, scores, 0)]


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    training_docs: int = MAX_TRAINING_DOCS,
    num_features: int = NUM_FEATURES,
) -> QualityModel:
    """Estimate the labellers' accuracies from all ``docs``, and train the model on at most ``training_docs`` of them.

    Texts without words are excluded from training. If none remain, the model scores every text that has words as 0.5.
    """
    if not _MIN_BAD_VOTES <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(
            f"give {_MIN_BAD_VOTES} to {MAX_LABELLERS} labellers, not {len(labellers)}"
        )
    place_values = _NUM_VOTE_VALUES ** np.arange(len(labellers))

    def compute_votes(signals: TextSignals) -> np.ndarray:
        return np.stack(
            [labeller.votes(signals) for labeller in labellers.values()], axis=1
        )

    encoded_votes = annotate_documents(
        docs.select("text"),
        lambda texts: [compute_votes(TextSignals(texts)) @ place_values],
        "pattern long",
    )
    patterns, counts = (
        np.array(sorted(encoded_votes.groupBy("pattern").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    label_model = fit_label_model(
        patterns[:, None] // place_values % _NUM_VOTE_VALUES, counts
    )

    def build_examples(texts: pa.Array) -> Columns:
        signals = TextSignals(texts)
        return (
            linear.serialize_features(signals.profiles(num_features)),
            label_model.posterior(compute_votes(signals)),
            signals.n_words,
        )

    sample = stratified_hash_sample(docs.select("text"), training_docs).withColumn(
        "problem", lit(0)
    )
    examples = annotate_documents(
        sample, build_examples, "profile binary, target double, n_words long"
    ).filter("n_words > 0")
    weights = linear.fit_linear_models(examples, linear.logistic_loss, _L2_PENALTY).get(
        0, np.zeros(num_features + 1)
    )
    return QualityModel(
        weights, dict(zip(labellers, label_model.accuracies().tolist(), strict=True))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality_score`` column with the probability that the row's full ``text`` is usable prose.

    A null or blank text scores 0, and duplicate rows get the same score. Other columns are preserved, except that an
    existing ``quality_score`` is replaced.
    """
    return annotate_documents(docs, model.predict, "quality_score double")


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score`` in ``score_quality``, with their columns unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("quality_score") >= min_score).select("row.*")
