"""Test the language, quality and toxicity models on held-out texts. Languages, junk and insults are synthetic."""

import random
from collections import Counter
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from doorstep.llm import crf, language, linear, quality, queries
from doorstep.llm.frames import stratified_hash_sample
from doorstep.llm.quality_signals import ABSTAIN
from doorstep.llm.toxicity import fit_on_documents, fit_toxicity_model, score_toxicity
from doorstep.sources.tables import read_table, create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    preserves_other_columns,
    generate_prose,
)

ALPHABETS = {
    "da": {"letters": "bdfgkst", "vowels": "aeiøå"},
    "sv": {"letters": "bdfgkst", "vowels": "aeiöå"},
    "nl": {"letters": "bdfgkzt", "vowels": "aeij"},
    "es": {"letters": "clmnñrs", "vowels": "aeo"},
    "xx": {"letters": "бвгдж", "vowels": "аиу"},
}
TOXIC_WORDS = ["zurkwit", "yäxhole"]
TOKEN_SCHEMA = "words array<string>, toxic array<boolean>"


def generate_junk_text(rng: random.Random) -> str:
    words = generate_words(rng, rng.randint(30, 120))
    variants = [
        [words[0]] * 40,
        [word.upper() + "!!" for word in words],
        [word + "###" for word in words],
    ]
    return rng.choice([*map(" ".join, variants), " | ".join(words)])


def test_stratified_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(6000).selectExpr(
        "if(id < 5, 'rare', 'common') AS kind", "greatest(least(id, 4000), 0) AS value"
    )
    sample = stratified_hash_sample(df, 50, col("kind")).collect()
    assert Counter(row.kind for row in sample) == {"common": 50, "rare": 5}
    assert_same_rows(stratified_hash_sample(df.repartition(5), 50, col("kind")), sample)


def test_optimizer_minimizes_quadratic():
    matrix = np.random.default_rng(1).normal(size=(40, 10))
    expected = np.arange(10.0)

    def objective(point):
        residual = matrix @ (point - expected)
        return residual @ residual / 2, matrix.T @ residual

    assert linear.minimize(objective, 10) == pytest.approx(expected, abs=1e-6)


def test_distinguishes_languages_within_same_family(spark):
    rng = random.Random(2)
    training = [
        (lang, generate_prose(rng, 5, **ALPHABETS[lang]))
        for lang in [*ALPHABETS] * 20 + ["da"] * 200
    ]
    training += [(None, "unlabelled"), ("fr", None), ("fr", "123")]
    model = language.fit_language_model(
        create_small_dataframe(spark, training, "lang string, text string"),
        docs_per_language=30,
    )
    assert [classifier.classes for classifier in model.languages] == [
        ["da", "nl", "sv"],
        ["es"],
        ["xx"],
    ]

    cases = [
        (lang, generate_prose(rng, 3, **ALPHABETS[lang])) for lang in [*ALPHABETS] * 10
    ]
    cases += [
        (
            "es",
            generate_prose(rng, 30, **ALPHABETS["da"])
            + generate_prose(rng, 50_000, **ALPHABETS["es"]),
        )
    ]
    cases += [("und", text) for text in (None, "", " 12 ?! 😀")]
    result_df = language.identify_languages(
        make_documents(spark, [(i, text) for i, (_, text) in enumerate(cases)] * 2),
        model,
    )
    rows = (
        result_df.select("doc_id", "lang_pred", "score")
        .distinct()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.25 < row.score <= 1
        for row in rows
    )
    assert preserves_other_columns(result_df)


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0)), ([("en", "some words")], ("en", 1))]
)
def test_language_model_with_zero_or_one_language(spark, training, expected):
    model = language.fit_language_model(
        create_small_dataframe(spark, training, "lang string, text string")
    )
    result_df = language.identify_languages(
        make_documents(spark, [(None, "text")]), model
    )
    assert_same_rows(result_df.select("lang_pred", "score"), [expected])
    assert language.identify_languages(make_documents(spark, []), model).isEmpty()


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    result_df = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        fmean(
            row.lang == row.lang_pred for row in result_df.filter("held_out").collect()
        )
        > 0.97
    )


def test_label_model_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.97, 0.95, 0.9, 0.9, 0.85, 0.75, 0.55])
    true_labels = rng.random((30_000, 1)) < 0.7
    votes = np.where(
        rng.random((30_000, 7)) < 0.15,
        ABSTAIN,
        true_labels == (rng.random((30_000, 7)) < accuracies),
    )
    model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert ((model.posterior(votes) > 0.5) == true_labels.ravel()).mean() > 0.98


def test_quality_filter_drops_junk_and_keeps_prose(spark):
    rng = random.Random(4)
    corpus = [
        *(generate_prose(rng, rng.randint(1, 30)) for _ in range(400)),
        *(generate_junk_text(rng) for _ in range(80)),
        *EDGE_CASE_TEXTS,
    ]
    model = quality.fit_quality_model(
        make_documents(spark, enumerate(corpus)), training_docs=400
    )
    prose_rows = [
        *enumerate(
            generate_prose(rng, num_sentences)
            for num_sentences in [*range(1, 40), 40_000]
        ),
        (None, generate_prose(rng, 5)),
    ]
    prose_rows.append(prose_rows[0])
    junk_rows = list(
        enumerate([*(generate_junk_text(rng) for _ in range(40)), None, "", " \n"], 100)
    )
    filtered_df = quality.filter_by_quality_score(
        make_documents(spark, prose_rows + junk_rows), model
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), prose_rows)
    assert preserves_other_columns(filtered_df)


@pytest.mark.parametrize("count", [0, 200], ids=["empty", "clean"])
def test_quality_filter_keeps_all_rows_of_clean_corpus(spark, count):
    rng = random.Random(5)
    docs_df = make_documents(
        spark, enumerate(generate_prose(rng, rng.randint(1, 30)) for _ in range(count))
    )
    assert (
        quality.filter_by_quality_score(
            docs_df, quality.fit_quality_model(docs_df)
        ).count()
        == count
    )


def test_quality_predictions_match_unseen_labels(spark, medium_dir):
    rows = (
        queries.document_quality(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        fmean(row.keep == label for row in rows if row.quality == label) > 0.95
        for label in (0, 1)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(6)
    offsets = np.append(0, np.cumsum(rng.integers(0, 8, 60)))
    scores = rng.normal(0, 3, offsets[-1])
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for sequence in filter(len, np.split(scores, offsets[1:-1])):
        tag_sequences = np.array(list(product((0, 1), repeat=len(sequence))))
        weights = np.exp(
            tag_sequences @ sequence
            + transitions[tag_sequences[:, :-1], tag_sequences[:, 1:]].sum(axis=1)
        )
        marginals.extend(weights @ tag_sequences / weights.sum())
        np.add.at(
            transition_counts,
            (tag_sequences[:, :-1], tag_sequences[:, 1:]),
            (weights / weights.sum())[:, None],
        )
        log_partition += np.log(weights.sum())
    posterior = crf.forward_backward(scores, offsets, transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_moves() == pytest.approx(transition_counts)
    assert posterior.log_partition() == pytest.approx(log_partition)


def test_learns_toxic_spans_from_document_labels(spark):
    rng = random.Random(7)
    insults = [
        TOXIC_WORDS[i % 2] + suffix * (i > 20)
        for i, suffix in enumerate(generate_words(rng, 60))
    ]
    # Many toxic documents also share a harmless word, which the model must not learn as toxic.
    texts = [
        f"{generate_prose(rng, 4)} {word} {'hovy ' * (i % 4 == 0)}{generate_prose(rng, 2)}"
        for i, word in enumerate(insults)
    ]
    texts += [*(generate_prose(rng, 6) for _ in range(300)), *EDGE_CASE_TEXTS]
    labels = [
        *((i, int(i < 60)) for i in range(len(texts))),
        (None, 1),
        (70, None),
        (0, 1),
    ]
    model = fit_on_documents(
        make_documents(spark, enumerate(texts)),
        create_small_dataframe(spark, labels, "doc_id long, toxic int"),
    )
    cases = {
        f"É😀 {generate_prose(rng, 2)} Zurkwit, YÄXHOLE! {generate_prose(rng, 1)} zurkwitish": [
            "Zurkwit, YÄXHOLE",
            "zurkwitish",
        ],
        generate_prose(rng, 50_000) + " zurkwit": ["zurkwit"],
        **dict.fromkeys([generate_prose(rng, 5000), "hovy", *EDGE_CASE_TEXTS], []),
    }
    scored_df = score_toxicity(
        make_documents(spark, [(None, text) for text in cases] * 2), model
    )
    rows = scored_df.collect()
    assert len(rows) == 2 * len(cases) and preserves_other_columns(scored_df)
    for row in rows:
        assert [row.text[span.start : span.end] for span in row.toxic_spans] == cases[
            row.text
        ]
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == bool(cases[row.text])


def test_predicts_non_toxic_without_valid_labels(spark):
    invalid_df = create_small_dataframe(
        spark, [(None, None), ([], []), (["a"], [True, True])], TOKEN_SCHEMA
    )
    empty_labels_df = create_small_dataframe(spark, [], "doc_id long, toxic int")
    for model in (
        fit_toxicity_model(invalid_df),
        fit_on_documents(make_documents(spark, []), empty_labels_df),
    ):
        assert (
            score_toxicity(make_documents(spark, [(1, "a")]), model).first().score
            < 0.01
        )
        assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    scored_df = queries.document_toxicity(spark, large_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, large_dir, "labels"), "doc_id").collect()
    assert fmean(row.predicted for row in rows if row.toxic) > 0.9
    assert fmean(row.predicted for row in rows if not row.toxic) < 0.01
