"""Tests that streaming output matches batch output despite out-of-order data, restarts and replayed micro-batches."""

import random
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from doorstep.jobs.scoring import PREDICTIONS, PREDICTION_COLUMNS
from doorstep.ml.classifiers import RANDOM_FOREST, fit_models, score
from doorstep.operators.extraction import extract_measurements
from doorstep.operators.neighbours import add_neighbour_features
from doorstep.plans.common import load_labelled_features
from doorstep.session import STREAM_DEFAULTS
from doorstep.sources import files, layouts
from doorstep.sources.revisions import UpsertTable
from doorstep.sources.tables import read_table
from doorstep.sources.workspace import get_application_folder
from doorstep.streaming import monitors
from doorstep.streaming.arrivals import (
    BLOCK_BITS,
    DISTURBED,
    MeasurementStore,
    flag_affected_measurements,
)
from doorstep.streaming.io import Sink, read_stream
from doorstep.streaming.telemetry import (
    get_lag_table,
    get_measurement_table,
    stream_lags,
    stream_measurements,
    stream_predictions,
)
from tests.builders import (
    make_measurement,
    make_decision_stump,
    make_table,
    make_telemetry,
)
from tests.compare import assert_same_rows


class FileStreamSource:
    """An input folder that tests append rows to, and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, layout: str):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._layout = layout
        self.stream = read_stream(spark, self._folder, layout, files_per_batch=1)

    def deliver(self, rows: list[dict]) -> None:
        make_table(self._spark, self._layout, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self._folder)


@pytest.fixture
def sink(tmp_path, set_conf) -> Sink:
    set_conf("spark.sql.shuffle.partitions", 2)
    return Sink(str(tmp_path / "sink"))


@pytest.fixture
def crash_after_saving(monkeypatch):
    """Return a runner that crashes a query after a table commit but before Spark commits the micro-batch."""
    original_commit = UpsertTable.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise InterruptedError

    def run(start_query) -> None:
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(UpsertTable, "commit", commit_and_fail)
            start_query().awaitTermination()

    return run


def test_states_join_gps_fixes_in_either_arrival_order(
    spark, tmp_path, sink, as_if_large
):
    gps_fix = {"lat": 1, "lon": 2}
    batches = [
        {
            "states": [{"id": 1}, {"id_file": 7}],
            "state_gps": [gps_fix | {"id_state": 2}, gps_fix | {"id_file": 7}],
        },
        {
            "states": [{"id": 2}, {"id": 3}, {"id": 1}],
            "state_gps": [gps_fix, gps_fix, {"id_state": 3, "lat": 91, "lon": 0}],
        },
    ]
    rows_by_table = {name: batches[0][name] + batches[1][name] for name in batches[0]}
    raw = make_telemetry(
        spark,
        state_wifi=[{"id_state": state_id} for state_id in range(2, 99)],
        **rows_by_table,
    )
    sources = {
        name: FileStreamSource(spark, tmp_path / name, layouts.TELEMETRY[name])
        for name in rows_by_table
    }
    for batch in batches:
        for name, rows in batch.items():
            sources[name].deliver(rows)
        streams = {name: source.stream for name, source in sources.items()}
        stream_measurements(replace(raw, **streams), sink).awaitTermination()
    assert extract_measurements(raw).count() == 5
    assert_same_rows(
        get_measurement_table(spark, sink).read(), extract_measurements(raw)
    )


def test_join_uses_no_state_store_and_recovers_from_crash(
    spark, tmp_path, sink, crash_after_saving
):
    batch = {"states": [{"id": 1}], "state_gps": [{"lat": 1, "lon": 2}]}
    raw = make_telemetry(spark, **{name: rows * 2 for name, rows in batch.items()})
    sources = {
        name: FileStreamSource(spark, tmp_path / name, layouts.TELEMETRY[name])
        for name in batch
    }
    streams = replace(raw, **{name: source.stream for name, source in sources.items()})
    for _ in range(2):
        for name, rows in batch.items():
            sources[name].deliver(rows)
        crash_after_saving(lambda: stream_measurements(streams, sink))
        query = stream_measurements(streams, sink)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert_same_rows(
        get_measurement_table(spark, sink).read().select("id_state", "lat"),
        [(1, 1.0)] * 4,
    )


def test_late_rows_update_lag_features(spark, tmp_path, sink, crash_after_saving):
    rng = random.Random(4)
    state_ids = rng.choices(range(12), k=90)
    rows = [
        make_measurement(rng.randrange(8), state_id, 100 * state_id, speed=rng.random())
        for state_id in state_ids
    ]
    source = FileStreamSource(spark, tmp_path / "inbox", layouts.MEASUREMENTS)
    delivered_rows = []
    for batch_id, batch in enumerate([rows[:60], rows[55:85], rows[85:]]):
        source.deliver(batch)
        delivered_rows += batch
        if batch_id == 1:
            crash_after_saving(lambda: stream_lags(source.stream, sink))
        stream_lags(source.stream, sink).awaitTermination()
        actual_df = get_lag_table(spark, sink).read()
        expected_df = add_neighbour_features(
            make_table(spark, layouts.MEASUREMENTS, delivered_rows)
        )
        assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


def test_micro_batch_reads_only_nearby_blocks_and_writes_only_affected_rows(
    spark, tmp_path, sink
):
    step = 2**BLOCK_BITS // 8
    rows = [make_measurement(1, step * i, i) for i in range(400) if not 200 <= i < 232]
    rows += [make_measurement(10**6 * file_index, 1, 0) for file_index in range(1, 6)]
    late_and_new_rows = [make_measurement(1, step * i, i, speed=9) for i in (215, 400)]
    source = FileStreamSource(spark, tmp_path / "inbox", layouts.MEASUREMENTS)
    temp_paths_before = files.glob_paths(
        spark, files.join_path(get_application_folder(spark), "*")
    )
    for batch in (rows, late_and_new_rows):
        source.deliver(batch)
        stream_lags(source.stream, sink).awaitTermination()
    assert (
        files.glob_paths(spark, files.join_path(get_application_folder(spark), "*"))
        == temp_paths_before
    )

    lag_table = get_lag_table(spark, sink)
    assert sorted(row.stime_sec for row in lag_table.revision(1).collect()) == [
        215,
        232,
        400,
    ]
    input_files = (
        MeasurementStore(spark, files.join_path(sink.folder, "lag_features.arrivals"))
        .surroundings(1)
        .inputFiles()
    )
    # Of more than 50 buckets, only those of the two new blocks and their three adjacent blocks are read.
    assert (
        len({path.split("/")[-2] for path in input_files if ".arrivals/rows" in path})
        == 5
    )
    expected_df = add_neighbour_features(
        make_table(spark, layouts.MEASUREMENTS, rows + late_and_new_rows)
    )
    assert_same_rows(lag_table.read(), expected_df.select(*lag_table.read().columns))


def test_flagging_affected_rows_adds_no_extra_shuffle(spark):
    rows = [
        make_measurement(1, state_id, state_id, revision=batch_id)
        for state_id, batch_id in ((1, 0), (2, 1), (3, 0), (4, 0))
    ]
    flagged_df = add_neighbour_features(
        flag_affected_measurements(
            make_table(spark, f"{layouts.MEASUREMENTS}, revision bigint", rows), 1
        )
    )
    assert (
        flagged_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert_same_rows(flagged_df.filter(DISTURBED).select("id_state"), [(2,), (3,)])


def test_flags_affected_rows_in_sliced_and_skewed_files(spark, sink, as_if_large):
    rng = random.Random(5)
    keys = (
        [(1, rng.randrange(300)) for _ in range(600)]
        + [(2, 5)] * 300
        + [(2, state_id) for state_id in range(9)]
    )
    rows = [make_measurement(*key, 0, revision=int(rng.random() < 0.1)) for key in keys]
    traces = flag_affected_measurements(
        make_table(spark, f"{layouts.MEASUREMENTS}, revision bigint", rows), 1
    )
    assert list(traces.slices.cuts) == [1] and traces.slices.lumpy == [2]
    new_keys = {key for key, row in zip(keys, rows, strict=True) if row["revision"]}
    successor_keys = {
        next_key
        for key, next_key in pairwise(sorted(set(keys)))
        if key in new_keys and key[0] == next_key[0]
    }
    affected_df = (
        add_neighbour_features(traces).filter(DISTURBED).select("id_file", "id_state")
    )
    assert_same_rows(
        affected_df, [key for key in keys if key in new_keys | successor_keys]
    )


def test_stream_uses_rocksdb_state_store_without_leaking_session_config(
    spark, tmp_path, sink
):
    new_session = spark.newSession()
    source = FileStreamSource(
        new_session, tmp_path / "inbox", layouts.TELEMETRY["states"]
    )
    source.deliver([{"stime": 0}])
    query = monitors.stream_intake(source.stream, sink)
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert [new_session.conf.get(setting, None) for setting in STREAM_DEFAULTS] == [
        None
    ] * len(STREAM_DEFAULTS)


def test_streaming_predictions_match_batch_scoring(spark, small_dir, tmp_path, sink):
    model = fit_models(load_labelled_features(spark, small_dir), [RANDOM_FOREST])[
        RANDOM_FOREST
    ]
    rows = [
        {},
        {},
        {"speed": 20, "light": 9000, "source": "GPS"},
        {"wifi_connected_int": 1},
    ]
    source = FileStreamSource(spark, tmp_path / "inbox", layouts.MEASUREMENT_FEATURES)
    for batch in (rows[:1], rows[1:]):
        source.deliver(batch)
        stream_predictions(source.stream, model, sink).awaitTermination()
    expected_df = score(
        model, make_table(spark, layouts.MEASUREMENT_FEATURES, rows)
    ).select(*PREDICTION_COLUMNS)
    assert_same_rows(read_table(spark, sink.folder, PREDICTIONS), expected_df)


def test_quality_metrics_update_after_each_micro_batch(
    spark, tmp_path, sink, crash_after_saving
):
    source = FileStreamSource(spark, tmp_path / "inbox", layouts.LABELLED)
    forest = make_decision_stump(spark, "speed", 5)

    def start_query():
        return monitors.stream_quality({"geo_labeled": source.stream}, forest, sink)

    source.deliver([{"env_label": "i", "speed": 0, "stime": "n/a"}] * 3)
    start_query().awaitTermination()
    assert_same_rows(
        monitors.get_quality_table(spark, sink).read(), [("stump", 3, 0, 0, 0, None)]
    )
    source.deliver([{"env_label": "i", "speed": 9}, {"speed": 9}])
    crash_after_saving(start_query)
    source.deliver([{"env_label": "o"}])
    start_query().awaitTermination()
    assert_same_rows(
        monitors.get_quality_table(spark, sink).read(), [("stump", 3, 1, 1, 1, 0.625)]
    )


def test_intake_deduplicates_measurements_across_micro_batches(
    spark, tmp_path, sink, crash_after_saving
):
    source = FileStreamSource(spark, tmp_path / "inbox", layouts.TELEMETRY["states"])
    timer_row = {"stime": 3_599_999, "stype": "TIMER"}
    source.deliver([timer_row, timer_row, {"stime": 7_200_000_000}, {"stime": None}])
    crash_after_saving(lambda: monitors.stream_intake(source.stream, sink))
    source.deliver(
        [timer_row, timer_row | {"id_file": 2}, {"stime": -1, "stype": "timer"}]
    )
    monitors.stream_intake(source.stream, sink).awaitTermination()
    expected = [
        (0, "TIMER", 4, 2),
        (7_200_000, "UNKNOWN", 1, 1),
        (-3600, "UNKNOWN", 1, 1),
    ]
    assert_same_rows(monitors.get_intake_table(spark, sink).read(), expected)
