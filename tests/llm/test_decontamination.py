"""Test the FM-index and benchmark contamination search against brute-force reference implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries, queries_sql
from doorstep.llm.decontamination import BLOCK_CHARS, decontaminate, find_contamination
from doorstep.llm.fm_index import FMIndex
from doorstep.sources.tables import create_small_dataframe
from tests.builders import get_physical_plan
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    preserves_other_columns,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(word.encode().lower() for word in WORD_PATTERN.findall(text or ""))


def reference_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        width = min(ngram_size, len(item))
        ngrams = {item[pos : pos + width] for pos in range(len(item) - width + 1)}
        for pos in (
            pos for pos in range(len(words)) if words[pos : pos + width] in ngrams
        ):
            hit_positions.update(range(pos, pos + width))
            matched_ids.add(item_id)
    char_spans = [match.span() for match in WORD_PATTERN.finditer(text or "")]
    runs = zip(
        sorted(pos for pos in hit_positions if pos - 1 not in hit_positions),
        sorted(pos for pos in hit_positions if pos + 1 not in hit_positions),
    )
    spans = [
        (first, last + 1, char_spans[first][0], char_spans[last][1])
        for first, last in runs
    ]
    return (
        len(words),
        len(hit_positions),
        spans,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(max_examples=200)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200), st.integers(1, 20), st.data()
)
def test_fm_index_locates_all_occurrences(symbols, sample_step, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FMIndex(np.array(symbols), sample_step)
    (first_row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos
        for pos in range(len(symbols))
        if symbols[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize(
    "block_chars", [BLOCK_CHARS, 300], ids=["one block", "several blocks"]
)
def test_hits_spans_and_items_match_brute_force(spark, block_chars):
    rng = random.Random(1)
    passages = [
        generate_words(rng, length, vowels="aéü") for length in (2, 9, 10, 11, 30, 40)
    ]
    items = [*enumerate(map(" ".join, passages), 8), (3, " ".join(passages[4][5:20]))]
    items += [(4, None), (5, "?!"), (None, "X"), items[0], (6, "ho " * 12)]

    def generate_text() -> str:
        excerpts = (
            rng.choice(passages)[rng.choice([0, 0, 1, 5]) :][: rng.randint(8, 40)]
            for _ in range(3)
        )
        words = [
            word
            for excerpt in excerpts
            for word in [*excerpt, *generate_words(rng, rng.randint(0, 2))]
        ]
        return "".join(
            rng.choice([word, word.title()]) + rng.choice([" ", ", ", "\n", " - "])
            for word in words
        )

    passage_halves = [" ".join(passages[2][:5]), " ".join(passages[2][5:])]
    texts = [
        *(generate_text() for _ in range(60)),
        *EDGE_CASE_TEXTS,
        *passage_halves * 3,
        "ho " * 5000,
        "filler " * 400_000 + generate_text(),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result_df = find_contamination(
        make_documents(spark, rows),
        create_small_dataframe(spark, items, ITEM_SCHEMA),
        block_chars=block_chars,
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 10)) for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "spans", "items"), expected
    )


def test_drops_documents_or_removes_spans_without_shuffle(spark):
    benchmark_df = create_small_dataframe(spark, [(1, "the test phrase")], ITEM_SCHEMA)
    rows = [
        (1, "Süß, The test PHRASE. And four more words"),
        (2, "the test phrase"),
        (3, "the test"),
        (4, None),
    ]
    docs_df = make_documents(spark, rows)
    assert_same_rows(
        decontaminate(docs_df, benchmark_df).select("doc_id", "text"), rows[2:]
    )
    cleaned_df = decontaminate(docs_df, benchmark_df, max_hit_share=0.5)
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "Süß, . And four more words"), *rows[2:]],
    )
    assert preserves_other_columns(cleaned_df) and get_physical_plan(cleaned_df).count(
        "Exchange"
    ) == get_physical_plan(docs_df).count("Exchange")


def test_handles_empty_inputs(spark):
    empty_benchmark_df = create_small_dataframe(spark, [], ITEM_SCHEMA)
    assert find_contamination(
        make_documents(spark, []),
        create_small_dataframe(spark, [(1, "a")], ITEM_SCHEMA),
    ).isEmpty()
    assert_same_rows(
        find_contamination(
            make_documents(spark, [(1, "a b")]), empty_benchmark_df
        ).select("n_words", "n_hit"),
        [(2, 0)],
    )


def test_benchmark_overlap_matches_reference_sql(spark, small_dir):
    result_df = queries.benchmark_overlap(spark, small_dir).drop("spans")
    assert not result_df.filter("contaminated").isEmpty()
    assert_matches_sql(result_df, queries_sql.BENCHMARK_OVERLAP, small_dir)
