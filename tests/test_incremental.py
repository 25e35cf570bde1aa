"""Tests for incrementally merging measurement deliveries into the predictions table."""

from dataclasses import replace

import pytest

from doorstep.jobs.incremental import merge_delivery, get_predictions_table
from doorstep.ml.forests import StoredForests
from doorstep.session import CO_PARTITION_SETTING
from doorstep.sources import layouts
from tests.builders import (
    make_measurement,
    make_decision_stump,
    make_table,
    make_telemetry,
)
from tests.compare import assert_same_rows

FIRST = [(1, 2), (2, 1), (2, 2)]
SECOND = [(1, 1), (3, 1)]
EXPECTED_MERGED_ROWS = [
    (1, 1, 0, 2),
    (1, 2, 1, 2),
    (2, 1, 0, 1),
    (2, 2, 1, 1),
    (3, 1, 0, 2),
]


@pytest.fixture
def merge(spark, tmp_path):
    """Return a function that merges a delivery, predicting outdoor if and only if a row has a predecessor."""
    gps_fixes = [
        make_measurement(file_id, state_id, second=0)
        for file_id, state_id in FIRST + SECOND
    ]
    raw_telemetry = make_telemetry(
        spark,
        upload_files=[{"id_file": file_id} for file_id in (1, 2, 3)],
        state_gps=gps_fixes,
    )

    def run_merge(keys: list[tuple[int, int]], delivery_id: int) -> list:
        rows = (
            make_measurement(file_id, state_id, second=0, id=state_id)
            for file_id, state_id in keys
        )
        states_df = make_table(spark, layouts.TELEMETRY["states"], rows)
        merge_delivery(
            replace(raw_telemetry, states=states_df),
            delivery_id,
            make_decision_stump(spark, "lag_speed", 0),
            str(tmp_path),
        )
        return (
            get_predictions_table(spark, str(tmp_path))
            .read()
            .drop("probability")
            .collect()
        )

    return run_merge


def test_merge_rescores_only_affected_files_and_is_idempotent(spark, merge, tmp_path):
    assert_same_rows(merge(FIRST, 1), [(1, 2, 0, 1), (2, 1, 0, 1), (2, 2, 1, 1)])
    assert_same_rows(merge(SECOND, 2), EXPECTED_MERGED_ROWS)
    assert_same_rows(merge(SECOND, 2), EXPECTED_MERGED_ROWS)
    assert (
        get_predictions_table(spark, str(tmp_path))
        .history()
        .filter("id_file = 2")
        .count()
        == 2
    )
    with pytest.raises(ValueError, match="higher number"):
        merge(SECOND, 0)


def test_interrupted_merge_can_be_retried(merge, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    merge(FIRST, 1)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredForests, "score", raise_interrupted)
        merge(SECOND, 2)
    with pytest.raises(ValueError, match="delivery 2 was stopped"):
        merge([], 3)
    assert_same_rows(merge(SECOND, 2), EXPECTED_MERGED_ROWS)


def test_merge_adds_no_extra_shuffle_in_unconfigured_session(
    spark, tmp_path, monkeypatch
):
    original_score = StoredForests.score
    shuffle_counts = []

    def score_spy(forest, features_df):
        shuffle_counts.append(
            features_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
        )
        return original_score(forest, features_df)

    monkeypatch.setattr(StoredForests, "score", score_spy)
    unconfigured_session = spark.newSession()
    for name, session in (("prepared", spark), ("plain", unconfigured_session)):
        raw_telemetry = make_telemetry(
            session, states=[{"id": 1}], state_gps=[{"lat": 1, "lon": 2}]
        )
        merge_delivery(
            raw_telemetry,
            1,
            make_decision_stump(session, "lag_speed", 0),
            str(tmp_path / name),
        )
    assert shuffle_counts[0] == shuffle_counts[1]
    assert unconfigured_session.conf.get(CO_PARTITION_SETTING, None) is None
