"""Tests for training on one saved table of feature vectors and scoring another."""

import math
from collections import Counter
from dataclasses import replace
from statistics import fmean

import pytest

from doorstep.jobs import vectors
from doorstep.jobs.extraction import extract_validated_traces
from doorstep.jobs.features import SCORING_FEATURES, save_scoring_features
from doorstep.jobs.staged import StagedRun
from doorstep.ml.classifiers import GBT
from doorstep.ml.encoder import InputEncoderModel
from doorstep.plans import encoding_sql, forests, scoring
from doorstep.sources.tables import read_table
from tests.builders import make_job_config
from tests.compare import assert_matches_sql, assert_same_rows

SCORE_COLUMNS = ["raw_score", "probability", "prediction"]


def test_vector_scoring_preserves_inputs_and_mostly_agrees_with_legacy_forest(
    spark, medium_dir
):
    scored_df = scoring.encoded_scoring_job(spark, medium_dir)
    assert scored_df.dtypes[-3:] == list(
        zip(SCORE_COLUMNS, ["double", "double", "int"])
    )
    assert_matches_sql(
        scored_df.drop(*SCORE_COLUMNS), encoding_sql.SCORING_INPUTS, medium_dir
    )
    rows = scored_df.select("id_file", "id_state", *SCORE_COLUMNS).collect()
    assert all(
        math.isclose(row.probability, 1 / (1 + math.exp(-2 * row.raw_score)))
        for row in rows
    )
    assert all(row.prediction == (row.raw_score > 0) for row in rows)
    legacy_predictions = {
        row[:2]: row.prediction
        for row in forests.legacy_scoring_job(spark, medium_dir).collect()
    }
    key_counts = Counter(row[:2] for row in rows)
    assert (
        fmean(
            row.prediction == legacy_predictions[row[:2]]
            for row in rows
            if key_counts[row[:2]] == 1
        )
        >= 0.7
    )


def test_custom_column_names_standalone_scoring_and_slot_mismatch(
    spark, awkward_dir, tmp_path
):
    column_names = {"label_column": "outdoor", "vector_column": "inputs"}
    config = make_job_config(
        spark,
        awkward_dir,
        tmp_path,
        job="vector_scoring",
        settings={GBT: {"iterations": 2}},
        **column_names
    )
    StagedRun(spark, config).start()
    initial_scores = (
        read_table(spark, config.output_dir, vectors.VECTOR_PREDICTIONS)
        .select("id_state", *SCORE_COLUMNS)
        .collect()
    )
    rescored_df = vectors.score_vectors(
        spark.newSession(), replace(config, input_dir=str(tmp_path / "absent"))
    )
    assert rescored_df.columns == [
        *read_table(spark, config.output_dir, SCORING_FEATURES).columns,
        *SCORE_COLUMNS,
    ]
    assert "inputs" in rescored_df.columns
    assert_same_rows(rescored_df.select("id_state", *SCORE_COLUMNS), initial_scores)

    save_scoring_features(
        spark, config, extract_validated_traces(spark, config), InputEncoderModel()
    )
    with pytest.raises(ValueError, match="slots"):
        vectors.score_vectors(spark, config)
