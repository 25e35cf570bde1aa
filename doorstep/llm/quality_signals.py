"""Inputs to the quality classifier: heuristic labeller votes and hashed word features."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.arrays import (
    splitmix64,
    offsets_to_row_indices,
    row_maxima,
    row_sums,
    find_runs,
)
from doorstep.llm.linear import build_hashed_features
from doorstep.llm.words import hash_strings, split_words

BAD, GOOD, ABSTAIN = 0, 1, 2

# Word shape patterns. A word can match more than one.
_WORD_PATTERNS = {
    "plain": r"""^[("'“„«¿¡]?(\pL\pM*)[\p{Ll}\p{Lo}\pM'’-]*[)"'”»]?[.,;:!?]?$""",
    "capitals": r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$",
    "symbols": r"[#$%&*|<>{}~^\\]|[!?]{2}",
    "letterless": r"^\PL+$",
    "particle": r"^[\p{Ll}\p{Lo}]{1,3}$",
    "pause": r"""[\pL\pN)"'”»][.,;:!?。，]$""",
}


class TextSignals:
    """Quality metrics for a batch of full texts. Words are split on ASCII whitespace and keep their case."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts, lower=False)
        self.n_words = np.diff(self._words.bounds)

    @cached_property
    def _traits(self) -> np.ndarray:
        matches = [
            np.asarray(pc.match_substring_regex(self._words.vocabulary, pattern))
            for pattern in _WORD_PATTERNS.values()
        ]
        return np.packbits(matches, axis=0, bitorder="little")[0][self._words.codes]

    @cached_property
    def _lengths(self) -> np.ndarray:
        return pc.utf8_length(self._words.vocabulary).to_numpy()[self._words.codes]

    @cached_property
    def _repeats(self) -> np.ndarray:
        return self._previous(self._words.codes + 1) == self._words.codes + 1

    @cached_property
    def _tallies(self) -> tuple[np.ndarray, np.ndarray]:
        """The count of each distinct word in each text, and the offsets of the texts in that array."""
        starts, counts = find_runs(
            np.sort(
                offsets_to_row_indices(self._words.bounds) << 32 | self._words.codes
            )
        )
        return counts, starts.searchsorted(self._words.bounds)

    def _previous(self, values: np.ndarray) -> np.ndarray:
        shifted = np.append(0, values)
        shifted[self._words.bounds] = 0
        return shifted[:-1]

    def _per_word(self, values: np.ndarray) -> np.ndarray:
        return row_sums(values, self._words.bounds) / np.maximum(self.n_words, 1)

    def share(self, pattern_name: str) -> np.ndarray:
        """Return the fraction of words that match the named pattern."""
        return self._per_word(
            self._traits >> list(_WORD_PATTERNS).index(pattern_name) & 1
        )

    def mean_length(self) -> np.ndarray:
        """Return the mean word length in characters."""
        return self._per_word(self._lengths)

    def repeat_share(self) -> np.ndarray:
        """Return the fraction of words that repeat the previous word."""
        return self._per_word(self._repeats)

    def top_word_share(self) -> np.ndarray:
        """Return the relative frequency of the most common word."""
        return row_maxima(*self._tallies) / np.maximum(self.n_words, 1)

    def variety(self) -> np.ndarray:
        """Return the log type-token ratio (log distinct words / log total words), nearly length-independent for prose."""
        return np.log1p(np.diff(self._tallies[1])) / np.log1p(
            np.maximum(self.n_words, 1)
        )

    def profiles(self, dimension: int) -> np.ndarray:
        """Return hashed feature vectors of the words, their shapes and lengths, and the shapes of adjacent words."""
        shapes = self._traits.astype(np.int64)
        feature_indices = (splitmix64(np.arange(1 << 17)) % np.uint64(dimension)).view(
            np.int64
        )
        word_indices = (
            hash_strings(self._words.vocabulary) % np.uint64(dimension)
        ).view(np.int64)
        size_class = np.minimum(np.log2(self.n_words + 1).astype(np.int64), 6)
        feature_groups = (
            word_indices[self._words.codes],
            feature_indices[shapes << 4 | np.minimum(self._lengths, 15)],
            feature_indices[
                1 << 15 | self._previous(shapes) << 7 | shapes << 1 | self._repeats
            ],
            feature_indices[1 << 16 | size_class].repeat(self.n_words),
        )
        return build_hashed_features(feature_groups, self._words.bounds, dimension)


@dataclass(frozen=True)
class Labeller:
    """Labelling function that votes BAD if ``measure`` is at or beyond ``bad``, and GOOD if at or beyond ``good``.

    Either threshold can be the higher one. It abstains between them, and on texts with fewer than ``min_words`` words.
    """

    measure: Callable[[TextSignals], np.ndarray]
    bad: float
    good: float
    min_words: int = 1

    def votes(self, signals: TextSignals) -> np.ndarray:
        """Return one vote per text."""
        normalized = (self.measure(signals) - self.bad) / (self.good - self.bad)
        too_short = signals.n_words < self.min_words
        return np.select(
            [too_short, normalized <= 0, normalized >= 1], [ABSTAIN, BAD, GOOD], ABSTAIN
        )


# Heuristics for prose in scripts that separate words with spaces. They overlap on purpose, because the label model
# learns only from their agreement.
LABELLERS: Mapping[str, Labeller] = {
    "plain_words": Labeller(
        lambda signals: signals.share("plain"), bad=0.55, good=0.8, min_words=3
    ),
    "capitals": Labeller(
        lambda signals: signals.share("capitals"), bad=0.4, good=0.1, min_words=3
    ),
    "symbols": Labeller(
        lambda signals: signals.share("symbols"), bad=0.2, good=0.05, min_words=3
    ),
    "letterless": Labeller(
        lambda signals: signals.share("letterless"), bad=0.3, good=0.1, min_words=3
    ),
    "particles": Labeller(
        lambda signals: signals.share("particle"), bad=0.08, good=0.18, min_words=20
    ),
    "punctuation": Labeller(
        lambda signals: signals.share("pause"), bad=0.02, good=0.07, min_words=40
    ),
    "word_length": Labeller(TextSignals.mean_length, bad=12, good=8, min_words=10),
    "repeats": Labeller(TextSignals.repeat_share, bad=0.25, good=0.1, min_words=5),
    "top_word": Labeller(TextSignals.top_word_share, bad=0.25, good=0.15, min_words=15),
    "variety": Labeller(TextSignals.variety, bad=0.7, good=0.85, min_words=5),
}
