"""Split batches of texts into words, using flat arrays to avoid creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.arrays import (
    splitmix64,
    concat_ranges,
    get_bytes_and_offsets,
    row_sums,
)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of word bytes. Every non-ASCII character counts as part of a word.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xff]")

# Hashes of (position, byte) pairs are precomputed for this many positions, which covers nearly all words.
_LOOKUP_TABLE_POSITIONS = 64


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts.

    Word i is ``vocabulary[codes[i]]``, located at ``data[starts[i]:ends[i]]``. ``data`` holds the UTF-8 bytes of all
    texts, each followed by a newline. Text t starts at byte ``text_starts[t]`` and contains the words from
    ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def characters(self, positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte ``positions`` in ``data`` to code point offsets within the texts at ``text_indices``."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        base_offsets = self.text_starts[text_indices]
        return (
            positions
            - base_offsets
            - (
                continuation_bytes.searchsorted(positions)
                - continuation_bytes.searchsorted(base_offsets)
            )
        )

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first and last word index of each ``mask`` run within a text, and the per-text run offsets."""
        continues_run = np.append(mask & np.roll(mask, 1), False)
        continues_run[self.bounds] = False
        first_words = np.flatnonzero(mask & ~continues_run[:-1])
        last_words = np.flatnonzero(mask & ~continues_run[1:])
        return first_words, last_words, first_words.searchsorted(self.bounds)


def split_words(
    texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Split texts into maximal runs of ``word_bytes``, lowercasing ASCII if ``lower``. A null text has no words."""
    data, text_starts = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )
    content = data.tobytes().lower() if lower else data.tobytes()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(content.translate(word_bytes), bool), prepend=False)
    )
    offsets = np.append(boundaries, len(content))
    words_and_separators = pa.LargeStringArray.from_buffers(
        len(boundaries), pa.py_buffer(offsets), pa.py_buffer(content)
    )
    encoded = words_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    starts = boundaries[::2].copy()
    return TokenizedTexts(
        data=data,
        text_starts=text_starts,
        starts=starts,
        ends=boundaries[1::2],
        bounds=starts.searchsorted(text_starts),
        codes=encoded.indices.to_numpy().astype(np.int64),
        vocabulary=encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    data, offsets = get_bytes_and_offsets(strings)
    keys = concat_ranges(0, np.diff(offsets)) << 8 | data
    lookup_table = splitmix64(np.arange(_LOOKUP_TABLE_POSITIONS << 8))
    byte_hashes = lookup_table.take(keys, mode="clip")
    out_of_range = np.flatnonzero(keys >= len(lookup_table))
    byte_hashes[out_of_range] = splitmix64(keys[out_of_range])
    return splitmix64(row_sums(byte_hashes, offsets))
