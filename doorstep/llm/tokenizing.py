"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from doorstep.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    get_bytes_and_offsets,
)
from doorstep.llm.frames import Columns, map_text_batches
from doorstep.sources import files

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 1024
END_ID = 2

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 256

# Possible leading bytes of a UTF-8 encoded whitespace character.
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def _supports_per_word_encoding(spec: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose tokens never cross ``_find_safe_split_points`` offsets."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    return (
        spec.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[name]
            for token in spec["added_tokens"]
            for name in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            set(" .,") & set(token["content"]) for token in spec["added_tokens"]
        )
    )


def _find_safe_split_points(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets that are guaranteed token boundaries.

    These fall at text boundaries, before the space preceding a word, and between a letter and a period or comma.
    """
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[spaces[~_MAY_BEGIN_SPACE[data[spaces + 1]]]] = True
    is_split_point[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    is_split_point[text_starts] = True
    return np.flatnonzero(is_split_point)


class Encoder:
    """Tokenizer wrapper that produces identical ids, caching them per distinct word when the tokenizer allows it."""

    def __init__(self, spec: str, by_word: bool, plain_specials: bool):
        self._tokenizer = Tokenizer.from_str(spec)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._remembered: dict[str, bytes] = {}
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. A null text has no tokens."""
        if not self._by_word:
            return self._whole(texts.fill_null("").to_pylist())
        data, text_starts = get_bytes_and_offsets(texts)
        split_points = _find_safe_split_points(data, text_starts)
        words = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids, offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[split_points.searchsorted(text_starts)] // ID_TYPE.itemsize,
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.to_numpy(zero_copy_only=False)
        word_token_ids = np.fromiter(
            map(self._remembered.get, words), object, len(words)
        )
        cache_misses = np.flatnonzero(np.equal(word_token_ids, None))
        word_token_ids[cache_misses] = self._each(
            vocabulary.take(cache_misses)
        ).to_numpy(zero_copy_only=False)
        if len(self._remembered) < _WORD_CACHE_SIZE:
            self._remembered.update(
                zip(words[cache_misses], word_token_ids[cache_misses], strict=True)
            )
        return pa.array(word_token_ids, pa.large_binary())

    def _each(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words with a single leading space are concatenated to save tokenizer calls."""
        data, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        can_concat = (np.diff(offsets) > 1) & (data[starts] == ord(" "))
        can_concat &= ~_MAY_BEGIN_SPACE[data.take(starts + 1, mode="clip")]
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._whole(
            [
                chunk.tobytes().decode()
                for chunk in np.split(data, starts[~can_concat][1:])
            ]
        )
        return to_binary_array(
            ids, sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    plain_specials: bool = False,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than ``max_tokens`` are split
    into full-length pieces, with the remainder in the first piece. ``tokenizer_path`` is a ``tokenizers`` library file
    and defaults to TOKENIZER_FILE in the TOKENIZER_DIR directory. With ``plain_specials``, special token strings in
    the input are encoded as ordinary text.

    A null or empty text yields only ``end_id``. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored, and an empty input gives an empty result.
    """
    if max_tokens < 1:
        raise ValueError(f"a piece needs room for a token, not {max_tokens}")
    spec = files.read_text(
        docs.sparkSession, tokenizer_path or _default_tokenizer_path()
    )
    by_word = _supports_per_word_encoding(json.loads(spec))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(spec, by_word, plain_specials)
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            doc_indices = offsets_to_row_indices(sizes_to_offsets(piece_counts))
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
            )
            starts = np.maximum(ends - max_tokens, 0)
            packed_ids = to_binary_array(
                np.insert(ids, offsets[1:], end_id), sizes_to_offsets(ends - starts)
            )
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, starts, ends - starts, packed_ids

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_text_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give a tokenizer_path, or set TOKENIZER_DIR to the folder that holds "
            + TOKENIZER_FILE
        )
    return "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
