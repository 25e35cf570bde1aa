"""Test the n-gram Jaccard join and line deduplication against brute-force all-pairs references."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from doorstep.llm import (
    jaccard_join,
    line_dedup,
    prefix_filter,
    queries,
    queries_sql,
    verification,
)
from doorstep.llm.arrays import sizes_to_offsets, splitmix64, get_bytes_and_offsets
from doorstep.llm.candidates import Sets, pack_into_buckets
from doorstep.llm.components import connected_components
from doorstep.llm.words import hash_strings
from doorstep.sources.tables import read_table, create_small_dataframe
from tests.builders import get_physical_plan
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
    preserves_other_columns,
)

THRESHOLDS = [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    return (
        bool(left)
        and len(left & right) * threshold.denominator
        >= len(left | right) * threshold.numerator
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(
    rows: list[tuple], ngram_size: int, threshold: Fraction
) -> list[tuple]:
    def build_shingles(words: list[bytes]) -> set[tuple]:
        return {
            tuple(words[start : start + ngram_size])
            for start in range(max(len(words) - ngram_size + 1, bool(words)))
        }

    shingle_sets = [
        (doc_id, build_shingles(tokenize_words(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(left, right, threshold)
    ]
    roots = reference_connected_components(dict(shingle_sets), edges)
    return [(doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in shingle_sets]


def reference_dedup(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    seen_token_sets, results = [], {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        lines, removed = text.split("\n"), []
        for line_index, tokens in enumerate(
            set(tokenize_words(line)) for line in lines
        ):
            if any(
                meets_jaccard_threshold(tokens, seen, threshold)
                for seen in seen_token_sets
            ):
                removed.append(line_index)
            seen_token_sets.append(tokens)
        results[doc_id, text] = (
            "\n".join(line for i, line in enumerate(lines) if i not in removed),
            removed,
        )
    return [(row[0], *results.get(row, (row[1], []))) for row in rows]


def generate_borderline_pairs(
    rng: random.Random, threshold: Fraction
) -> list[list[int]]:
    """Generate sets where each pair (2i, 2i + 1) has the largest symmetric difference the threshold allows."""
    sets = []
    for n_shared in [*range(1, 300), *rng.sample(range(300, 6000), 30)]:
        n_differing = int(n_shared / threshold) - n_shared
        for n_left_only in (0, rng.randint(0, n_differing)):
            elements = [rng.getrandbits(60) for _ in range(n_shared + n_differing)]
            sets += [elements[: n_left_only + n_shared], elements[n_left_only:]]
    return sets


def to_hashed_sets(raw_sets: list[list[int]]) -> Sets:
    return Sets(
        np.concatenate(
            [np.sort(splitmix64(np.array(elements))) for elements in raw_sets]
        ),
        sizes_to_offsets(list(map(len, raw_sets))),
    )


@pytest.mark.parametrize("threshold", THRESHOLDS, ids=str)
def test_sets_at_the_threshold_share_a_signature(threshold):
    raw_sets = generate_borderline_pairs(random.Random(1), threshold)
    signatures_by_set = [set() for _ in raw_sets]
    for signature, set_index in zip(
        *map(
            np.ndarray.tolist,
            jaccard_join.compute_signatures(to_hashed_sets(raw_sets), threshold),
        )
    ):
        signatures_by_set[set_index].add(signature)
    assert all(
        left & right
        for left, right in zip(signatures_by_set[::2], signatures_by_set[1::2])
    )


def test_unrelated_sets_rarely_share_a_signature():
    raw_sets = generate_borderline_pairs(random.Random(2), Fraction(4, 5))[::2]
    signatures, set_indices = jaccard_join.compute_signatures(
        to_hashed_sets(raw_sets), Fraction(4, 5)
    )
    _, inverse, counts = np.unique(signatures, return_inverse=True, return_counts=True)
    assert len(set(set_indices[counts[inverse] > 1])) < 0.02 * len(raw_sets)


@pytest.mark.parametrize("threshold", THRESHOLDS[:3], ids=str)
@pytest.mark.parametrize(
    "own_first", [False, True], ids=["any order", "unshared tokens rarest"]
)
def test_prefix_filter_keeps_all_borderline_pairs_with_few_false_positives(
    threshold, own_first
):
    set_pairs = batched(generate_borderline_pairs(random.Random(3), threshold), 2)
    raw_sets = [
        elements for pair in set_pairs for elements in pair if pair[0] != pair[1]
    ]
    frequencies = Counter(element for elements in raw_sets for element in elements)
    sorted_sets = [
        sorted(
            elements, key=lambda element: (own_first * frequencies[element], element)
        )
        for elements in raw_sets
    ]
    sets = Sets(
        splitmix64(np.concatenate(sorted_sets)),
        sizes_to_offsets(list(map(len, sorted_sets))),
    )
    candidate_pairs = set()
    for record_formats, _, payload in prefix_filter.pack_prefix_buckets(
        sets, threshold, buckets=1
    ):
        records = get_bytes_and_offsets(payload)[0].view(
            prefix_filter.record_type(int(record_formats[0]))
        )
        candidate_pairs |= set(
            zip(
                *map(
                    np.ndarray.tolist,
                    prefix_filter.screen(records, int(record_formats[0]), threshold),
                )
            )
        )
    leaders_by_member = defaultdict(set)
    for leader, member in candidate_pairs:
        leaders_by_member[member].add(leader)
    assert all(
        leaders_by_member[left] & leaders_by_member[right]
        for left, right in sets.members().reshape(-1, 2).tolist()
    )
    assert len(candidate_pairs) < 1.02 * len(raw_sets)


def test_hot_key_is_distributed_across_buckets():
    records = np.zeros(3000, [("key", "u8"), ("member", "i8"), ("crowded", "?")])
    records["member"] = np.arange(3000)
    keys = splitmix64(np.maximum(np.arange(3000), 1000))
    bucket_sizes = (
        np.diff(
            get_bytes_and_offsets(
                pack_into_buckets(records, keys, buckets=10, crowd=4)[2]
            )[1]
        )
        // records.itemsize
    )
    assert bucket_sizes.sum() == 3000 and bucket_sizes.max() < 400


def test_intersection_sizes_count_frequent_and_rare_elements():
    rng = random.Random(4)
    sets = [
        {int(rng.paretovariate(0.3)) % 10**9 for _ in range(rng.randint(1, 80))}
        for _ in range(150)
    ]
    actual = verification.pairwise_intersection_sizes(
        [np.array(list(elements), np.uint64) for elements in sets]
    )
    assert actual.tolist() == [[len(left & right) for right in sets] for left in sets]


def test_connected_components_on_long_paths_and_star_graph(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    nodes = random.Random(5).sample(range(-500, 500), 400)
    edges = [pair for i, pair in enumerate(zip(nodes[:300], nodes[1:300])) if i % 120]
    edges += [(nodes[300], node) for node in nodes[300:]]
    result_df = connected_components(
        create_small_dataframe(
            spark, [*edges, *edges[:9], (None, 3)], "a long, b long"
        ),
        20,
    )
    assert_same_rows(
        result_df,
        [
            pair
            for pair in reference_connected_components(nodes, edges).items()
            if pair[0] != pair[1]
        ],
    )


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Return near-duplicate clusters around the threshold, a transitive chain, a shared passage, and edge cases."""
    rng, texts = random.Random(6), []
    for length, n_copies in [
        (3, 3),
        (9, 6),
        (30, 12),
        (70, 60),
        (120, 10),
        (400, 5),
        (30_000, 2),
    ]:
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 2 + length // 40))
            for _ in range(n_copies)
        ]
    chain = generate_words(rng, 300)
    texts += [chain[start : start + 60] for start in range(0, 240, 4)]
    texts += [chain[:50] + generate_words(rng, rng.randint(1, 25)) for _ in range(40)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  Words",
        "two\nwords",
        "ho " * 9,
        "ho " * 90,
    ]
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    return [*rows, *rows[:30], (None, texts[30]), (rows[0][0], texts[25])]


@pytest.mark.parametrize(
    "width, threshold, cell_sets", [(4, "0.85", 1024), (5, "0.8", 4)]
)
def test_duplicate_groups_match_brute_force(
    spark, families, width, threshold, cell_sets
):
    expected = reference_duplicate_groups(families, width, Fraction(threshold))
    assert 20 < len({row[2] for row in expected}) < len(expected) / 2
    result_df = jaccard_join.find_near_duplicate_groups(
        make_documents(spark, families), width, float(threshold), cell_sets
    )
    assert_same_rows(result_df, expected)


def test_dedup_keeps_one_document_per_group_despite_task_retries(spark, families):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is lost on purpose")

    docs = create_small_dataframe(spark, families, "doc_id long, text string").coalesce(
        2
    )
    deduped_df = jaccard_join.drop_near_duplicates(
        docs.mapInArrow(fail_first_attempt, docs.schema)
    )
    duplicate_ids = {
        doc_id
        for doc_id, _, root in reference_duplicate_groups(families, 5, Fraction(4, 5))
        if root != doc_id
    }
    assert_same_rows(
        deduped_df, [row for row in families if row[0] not in duplicate_ids]
    )


@pytest.mark.parametrize(
    "threshold, slots, cell_sets",
    [("0.8", line_dedup.COUNTER_SLOTS, 1024), ("0.6", 5, 4)],
)
def test_line_dedup_matches_brute_force(spark, threshold, slots, cell_sets):
    rng = random.Random(7)
    bases = [
        generate_words(rng, length)
        for length in (1, 2, 4, 5, 9, 20, 20, 60, 75, 150, 400)
    ]
    lines = [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 1 + len(base) // 2)))
        for base in rng.choices(bases, k=400)
    ]
    lines += [" ".join([*bases[5], f"page{i}"]) for i in range(150)]
    lines += ["", "  ", "SAME\tline\r", "line same"] * 3
    long_line_words = [f"w{i}" for i in range(70_000)]
    lines += [" ".join(long_line_words), " ".join(long_line_words[5000:])]
    rng.shuffle(lines)
    texts = [
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    rows += [rows[0], rows[1], (None, texts[2])]
    result_df = line_dedup.dedup_lines(
        make_documents(spark, rows), float(threshold), slots, cell_sets
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines"),
        reference_dedup(rows, Fraction(threshold)),
    )
    assert preserves_other_columns(result_df)


def test_line_dedup_keeps_one_copy_across_rows_with_same_id(spark):
    result_df = line_dedup.dedup_lines(
        make_documents(spark, [(1, "common line\nown"), (1, "other\ncommon line")])
    )
    assert sorted(
        line for row in result_df.collect() for line in row.text.split("\n")
    ) == ["common line", "other", "own"]


def test_long_document_is_split_only_once_despite_filter(spark):
    lines = [f"a{i} b{i}" for i in range(100_000)]
    deduped_df = line_dedup.drop_repeated_lines(
        make_documents(spark, [(1, "\n".join(lines + lines[::2])), (2, lines[7])])
    )
    assert get_physical_plan(deduped_df).count("split(") == 1
    assert_same_rows(deduped_df.select("doc_id", "text"), [(1, "\n".join(lines))])


def test_hash_covers_every_byte_of_long_words():
    words = [
        b"",
        *(
            b"a" * length + bytes([last_byte])
            for length in (0, 62, 63, 64, 500)
            for last_byte in (0, 127)
        ),
    ]
    sums = [
        splitmix64(np.arange(len(word)) << 8 | np.frombuffer(word, np.uint8)).sum()
        for word in words
    ]
    assert (
        hash_strings(pa.array(words, pa.string())).tolist()
        == splitmix64(np.array(sums)).tolist()
    )


def test_tokens_are_sorted_by_ascending_frequency():
    texts = pa.array(["often seldom sometimes", "often sometimes\noften"])
    counts = np.bincount(
        (line_dedup.build_token_sets(texts)[0].elements % np.uint64(999)).astype(int),
        minlength=999,
    )
    sorted_tokens = line_dedup.build_token_sets(texts, counts)[0].elements
    assert counts[sorted_tokens % np.uint64(999)].tolist() == [1, 2, 3, 2, 3, 3]


def test_empty_input_returns_empty_result(spark):
    assert jaccard_join.find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
    assert line_dedup.dedup_lines(make_documents(spark, [])).isEmpty()


def test_similar_documents_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.similar_documents(spark, small_dir),
        queries_sql.DOCUMENT_GROUPS,
        small_dir,
    )


def test_deduplicated_lines_query_matches_brute_force(spark, small_dir):
    rows = list(
        map(
            tuple,
            read_table(spark, small_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    assert_same_rows(
        queries.deduplicated_lines(spark, small_dir),
        reference_dedup(rows, Fraction(4, 5)),
    )
