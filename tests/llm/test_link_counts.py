"""Test per-document near-duplicate link counts against brute force. All texts are synthetic."""

import random
import re

import pytest

from doorstep.llm.jaccard_join import find_near_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
)


def build_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


@pytest.mark.parametrize("cell_sets", [8, 1024])
def test_counts_each_link_once_regardless_of_cell_size(spark, cell_sets):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for num_variants in (1, 2, 5, 60):
        words = generate_words(rng, 120)
        texts += [
            " ".join(apply_random_edits(rng, words, rng.randint(0, 3)))
            for _ in range(num_variants)
        ]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (3, texts[-2])]
    shingle_sets = [build_shingles(text) for _, text in rows]
    link_counts = [
        (
            sum(
                5 * len(left & right) >= 4 * len(left | right) for right in shingle_sets
            )
            - 1
            if left
            else 0
        )
        for left in shingle_sets
    ]
    assert len(set(link_counts)) > 10

    result_df = find_near_duplicate_groups(
        make_documents(spark, [*rows, (None, texts[-1])]),
        cell_sets=cell_sets,
        count_links=True,
    )
    expected = zip(
        (doc_id for doc_id, _ in rows), map(len, shingle_sets), link_counts, strict=True
    )
    assert_same_rows(result_df.select("doc_id", "n_shingles", "n_links"), expected)


def test_empty_input_returns_empty_result_with_expected_columns(spark):
    result_df = find_near_duplicate_groups(make_documents(spark, []), count_links=True)
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
        and result_df.isEmpty()
    )
