"""Test tokenization against the reference tokenizer, and sequence packing through invariants and a round trip."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorstep.llm import queries
from doorstep.llm.packing import assemble_sequences, best_fit, pack_sequences
from doorstep.llm.tokenizing import (
    END_ID,
    ID_TYPE,
    TOKENIZER_FILE,
    Encoder,
    tokenize_into_pieces,
)
from doorstep.sources.tables import read_table, create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "a",
    "The",
]
FRAGMENTS += ["é", "12", "!?", "😀", ".", ",", "'l", "<|endoftext|>"]


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def check_and_get_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.fixture(
    scope="module", params=[False, True], ids=["special tokens", "plain specials"]
)
def both_encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = get_tokenizer_path().read_text()
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = request.param
    return (
        Encoder(tokenizer_json, by_word=True, plain_specials=request.param),
        reference_tokenizer,
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, reference_tokenizer = both_encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_best_fit_assigns_item_to_fullest_bin_with_capacity():
    assert best_fit([6, 8, 7, 3, 2, 4, 1], 10) == (
        [0, 1, 2, 2, 1, 0, 6],
        [0, 0, 0, 7, 8, 6, 0],
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 9)) for _ in range(40)),
        " a" * 63,
        " a" * 64,
        generate_prose(rng, 3000),
    ]
    packed_df = pack_sequences(
        tokenize_into_pieces(
            make_documents(spark, enumerate(texts)), str(get_tokenizer_path(name)), 64
        ),
        64,
        group_items=10,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for text in texts
    ]
    assert list(tokens_by_doc.values()) == expected


def test_merges_underfilled_bins_across_small_groups(spark):
    lengths = random.Random(2).choices(range(1, 30), k=600)
    pieces_df = create_small_dataframe(
        spark,
        [(length, "mine", -1) for length in lengths],
        "length int, item string, offset int",
    )
    packed_rows = pack_sequences(pieces_df, 500, group_items=8).collect()
    assert sorted((row.length, row.item) for row in packed_rows) == [
        (length, "mine") for length in sorted(lengths)
    ]
    assert (
        len(check_and_get_sequence_lengths(packed_rows, 500))
        < 1.35 * sum(lengths) / 500
        < 600 / 8
    )


def test_handles_unmergeable_pieces_and_invalid_lengths(spark):
    packed_df = pack_sequences(
        create_small_dataframe(spark, zip([6] * 50 + [10, 0, None]), "length int"),
        10,
        group_items=4,
    )
    assert sorted(check_and_get_sequence_lengths(packed_df.dropna().collect(), 10)) == [
        6
    ] * 50 + [10]
    assert_same_rows(
        packed_df.filter("sequence_id IS NULL"), [(0, None, None), (None, None, None)]
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_sequences(create_small_dataframe(spark, [(11,)], "length int"), 10)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    packed_df = queries.build_packing_manifest(
        make_documents(spark, [(1, "a"), (1, "a"), (None, None)])
    )
    assert check_and_get_sequence_lengths(packed_df.collect(), 1024) == [5]
    assert queries.build_packing_manifest(make_documents(spark, [])).isEmpty()


def test_packed_pieces_match_reference_with_high_utilization(spark, medium_dir):
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected = []
    for doc in read_table(spark, medium_dir, "documents").collect():
        token_ids = np.array(
            [
                *reference_tokenizer.encode(doc.text, add_special_tokens=False).ids,
                END_ID,
            ],
            ID_TYPE,
        )
        pieces = np.split(
            token_ids, range((len(token_ids) - 1) % 1024 + 1, len(token_ids), 1024)
        )
        expected += [
            (doc.doc_id, i, len(piece), zlib.crc32(piece))
            for i, piece in enumerate(pieces)
        ]
    packed_df = queries.packed_pieces(spark, medium_dir)
    assert_same_rows(
        packed_df.select("doc_id", "piece", "length", "ids_crc32"), expected
    )
    sequence_lengths = check_and_get_sequence_lengths(packed_df.collect(), 1024)
    assert sum(sequence_lengths) > 0.99 * 1024 * len(sequence_lengths)
