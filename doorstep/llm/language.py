"""Identify the language of documents in two stages: first the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM for two related
languages learns only what distinguishes them, and the second stage runs only the SVMs of the predicted family.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from doorstep.llm import linear
from doorstep.llm.arrays import get_bytes_and_offsets
from doorstep.llm.frames import Columns, annotate_documents, stratified_hash_sample
from doorstep.sources.tables import create_small_dataframe

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 1000
FEATURE_BITS = 12

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_MAX_NGRAM_LENGTH = 4
_L2_PENALTY = 0.1
_LETTER = r"\p{L}"
# Lowercases A to Z and replaces every non-letter ASCII character with a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalpha() else " ")
    for byte in range(256)
)


def extract_ngram_features(texts: pa.Array, feature_bits: int) -> np.ndarray:
    """Return hashed byte n-gram features (n = 1 to 4) for each text, without truncating it."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(padding, texts.fill_null(""), " ", "")
    )
    normalized = np.frombuffer(
        (data.tobytes() + padding.encode()).translate(_BYTE_NORMALIZATION_TABLE),
        np.uint8,
    )

    def iter_ngram_hashes() -> Iterator[np.ndarray]:
        hashes = np.ones(len(data), np.uint32)
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes += normalized[shift : shift + len(data)]
            hashes *= np.uint32(0x9E3779B1)
            yield hashes >> np.uint32(32 - feature_bits)

    return linear.build_hashed_features(iter_ngram_hashes(), offsets, 1 << feature_bits)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``classes``, in ``combinations`` order. Positive scores favour the first class."""

    classes: Sequence[str]
    machines: Sequence[np.ndarray]

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes, and a confidence derived from its minimum margin.

        The confidence also breaks ties.
        """
        votes = np.zeros((len(self.classes), len(features)))
        min_margins = np.full_like(votes, np.inf)
        for (first, second), weights in zip(
            combinations(range(len(self.classes)), 2), self.machines, strict=True
        ):
            scores = linear.linear_scores(features, weights)
            for class_index, margins in ((first, scores), (second, -scores)):
                votes[class_index] += margins > 0
                np.minimum(
                    min_margins[class_index], margins, out=min_margins[class_index]
                )
        confidences = linear.sigmoid(4 * min_margins)
        predictions = (votes + confidences / 2).argmax(axis=0)
        return predictions, confidences[predictions, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical classifier: one classifier over the families, and one per family over its languages."""

    families: OneVsOneClassifier
    languages: Sequence[OneVsOneClassifier]
    feature_bits: int

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language and its confidence for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            rows_with_letters = np.flatnonzero(
                pc.match_substring_regex(texts, _LETTER).fill_null(False)
            )
            features = extract_ngram_features(
                texts.take(rows_with_letters), self.feature_bits
            )
            predicted_families, family_scores = self.families.decide(features)
            for family_index, classifier in enumerate(self.languages):
                rows = np.flatnonzero(predicted_families == family_index)
                predictions, confidences = classifier.decide(features[rows])
                labels[rows_with_letters[rows]] = np.array(classifier.classes, object)[
                    predictions
                ]
                scores[rows_with_letters[rows]] = family_scores[rows] * confidences
        return labels, scores


def fit_language_model(
    labelled_docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    feature_bits: int = FEATURE_BITS,
) -> LanguageModel:
    """Train on rows of ``text`` and ``lang``, using up to about ``docs_per_language`` examples per class in each SVM.

    Rows with a null ``lang`` or no letters are skipped, and duplicate texts count once. If no rows remain, the
    model has no languages.
    """
    valid_docs = labelled_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).filter("lang IS NOT NULL")
    sample = stratified_hash_sample(
        valid_docs.filter(col("text").rlike(_LETTER)), docs_per_language, col("lang")
    )
    family_by_lang = {
        lang: family for family, codes in families.items() for lang in codes
    }
    langs_by_family = defaultdict(list)
    for (lang,) in sorted(sample.select("lang").distinct().collect()):
        langs_by_family[family_by_lang.get(lang, lang)].append(lang)

    class_maps = [
        langs_by_family,
        *({lang: [lang] for lang in codes} for codes in langs_by_family.values()),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    assignments = [
        (lang, problem_id, target, -(-docs_per_language // len(class_langs)))
        for problem_id, pair in enumerate(class_pairs)
        for target, class_langs in zip((1, 0), pair, strict=True)
        for lang in class_langs
    ]
    assignments = create_small_dataframe(
        labelled_docs.sparkSession,
        assignments,
        "lang string, problem int, target int, quota int",
    )
    featurized = annotate_documents(
        sample,
        lambda texts: [
            linear.serialize_features(extract_ngram_features(texts, feature_bits))
        ],
        "profile binary",
    )
    examples = featurized.join(broadcast(assignments), "lang").filter("place <= quota")
    weights_by_problem = linear.fit_linear_models(
        examples, linear.squared_hinge_loss, _L2_PENALTY
    )
    weights_iter = (
        weights_by_problem[problem_id] for problem_id in range(len(class_pairs))
    )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(
            list(class_map), [next(weights_iter) for _ in combinations(class_map, 2)]
        )
        for class_map in class_maps
    )
    return LanguageModel(family_classifier, language_classifiers, feature_bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to each row, based only on its full ``text``.

    A null text or one with no letters is UNDETERMINED with score 0, as is every text if the model has no languages.
    Exact ties go to the code that sorts first. Duplicate rows get the same result. Existing columns with the same
    names as the new ones are replaced, and all others are preserved.
    """
    return annotate_documents(docs, model.predict, "lang_pred string, score double")
