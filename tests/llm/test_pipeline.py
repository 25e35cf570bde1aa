"""End-to-end tests of the corpus pipeline with injected test cases. All texts are synthetic."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from doorstep.sources.tables import save_table, create_small_dataframe
from doorstep.sources.workspace import get_application_folder, materialize
from tests.llm.corpus import make_documents, preserves_other_columns, generate_prose


def rewrap_text(text: str, words_per_line: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: "\n".join(generate_prose(rng, 4) for _ in range(4))
        for doc_id in range(150)
    }
    footer = generate_prose(rng, 2)
    question = generate_prose(rng, 4)
    injected = {doc_id: "BUY!! NOW!! " * doc_id for doc_id in range(200, 220)} | {
        220: None,
        221: "",
    }
    injected |= {
        300: texts[0],
        301: rewrap_text(texts[1], 1000),
        302: f"{generate_prose(rng, 9)} {question} {generate_prose(rng, 9)}",
    }
    rows = (
        texts | injected | {doc_id: f"{texts[doc_id]}\n{footer}" for doc_id in (2, 3)}
    )
    docs = make_documents(spark, rows.items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    save_table(
        create_small_dataframe(spark, [(1, question)], "item_id long, text string"),
        str(tmp_path),
        "benchmark",
    )

    expected_dtypes = docs.dtypes
    remaining_ids = set(rows)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(200, 222), [300], [301], [302]]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        remaining_ids -= set(dropped_ids)
        assert docs.dtypes == expected_dtypes and sorted(
            row.doc_id for row in docs.collect()
        ) == sorted(remaining_ids)
    assert {row.doc_id: row.text for row in docs.collect()} == texts | {2: rows[2]}
    assert docs.filter("n_chars != length(text)").isEmpty() and preserves_other_columns(
        docs
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    } == remaining_ids


NULL, EMPTY, BLANK, LONG, REPEATED, TIED = range(100, 106)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "\n".join(generate_prose(rng, 4) for _ in range(4)))
        for doc_id in (*range(60), None, REPEATED)
    ]
    rows += [rows[-1], (TIED, rows[0][1]), (NULL, None), (EMPTY, ""), (BLANK, " \n\t")]
    rows += [(LONG, "\n".join(generate_prose(rng, 20) for _ in range(3000)))]
    colliding_columns = dict.fromkeys(
        ["removed_lines", "Removed_Lines_", "quality_score", "n_hit", "length"],
        lit("mine"),
    )
    null_columns = {"n_chars": lit(None).cast("int"), "lang": lit(None).cast("string")}
    return materialize(
        make_documents(spark, rows).withColumns(colliding_columns | null_columns)
    )


@pytest.mark.parametrize(
    ("stage", "leaving"),
    [
        (corpus_pipeline.filter_quality, {NULL, EMPTY, BLANK}),
        (corpus_pipeline.remove_repeated_lines, {TIED}),
        (corpus_pipeline.drop_near_duplicates, {TIED}),
        (corpus_pipeline.drop_contaminated, set()),
    ],
)
def test_filters_leave_retained_edge_case_rows_unchanged(
    spark, tmp_path, odd_docs, stage, leaving
):
    benchmark_df = create_small_dataframe(
        spark,
        [(1, None), (2, ""), (None, "what is asked")],
        "item_id long, text string",
    )
    save_table(benchmark_df, str(tmp_path), "benchmark")
    filtered_df = materialize(stage(spark, odd_docs, str(tmp_path)))
    expected = [row for row in odd_docs.collect() if row.doc_id not in leaving]
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in expected
    )
    assert filtered_df.dtypes == odd_docs.dtypes and set(filtered_df.collect()) == set(
        expected
    )


def test_sequence_packing_includes_all_edge_case_rows(spark, tmp_path, odd_docs):
    chunks = corpus_pipeline.pack_sequences(spark, odd_docs, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        row.doc_id for row in odd_docs.collect()
    )
    assert [row.length for row in chunks if row.doc_id in (NULL, EMPTY)] == [1, 1]
    assert {(row.doc_id, row.length) for row in chunks if row.piece > 0} == {
        (LONG, 1024)
    }


def test_line_dedup_works_without_n_chars_column(spark, tmp_path):
    docs = create_small_dataframe(
        spark, [(1, "one two\nthree"), (2, "four\nTwo one")], "doc_id long, text string"
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert sorted(deduped_df.collect()) == [(1, "one two\nthree"), (2, "four")]


def test_empty_corpus_returns_empty_result_and_cleans_up_intermediates(spark, tmp_path):
    save_table(
        create_small_dataframe(spark, [], "doc_id long, text string, n_chars long"),
        str(tmp_path),
        "documents",
    )
    save_table(
        create_small_dataframe(spark, [], "item_id long, text string"),
        str(tmp_path),
        "benchmark",
    )
    scratch_dir = Path(urlparse(get_application_folder(spark)).path)
    existing_paths = set(scratch_dir.glob("*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
