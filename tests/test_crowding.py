"""Test that skewed files and measurements are distributed across tasks without changing the results."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from doorstep.ml.forests import FOREST_TABLE
from doorstep.operators.extraction import extract_traces
from doorstep.operators.features import add_measurement_features
from doorstep.operators.ordering import add_running_totals, with_adjacent_rows
from doorstep.operators.skew import join_by_file
from doorstep.operators.slices import (
    BORROWED,
    MAX_SLICES,
    SLICE,
    SlicePlan,
    Traces,
    find_skewed_files,
)
from doorstep.operators.stays import find_stays
from doorstep.plans import forests_sql, telemetry_sql
from doorstep.sources.inputs import Telemetry
from doorstep.sources.tables import save_tables, create_small_dataframe
from doorstep.sources.workspace import materialize
from tests.builders import (
    make_measurement,
    get_physical_plan,
    make_decision_stump,
    make_telemetry,
)
from tests.compare import assert_matches_sql, assert_same_rows

SKEWED_FILE_ID = 1
READING_SCHEMA = "id_file bigint, id_state bigint, reading int"


def reference_adjacent_rows(rows: list[tuple]) -> list[tuple]:
    padded_rows = [(None,) * 3, *sorted(rows), (None,) * 3]
    return [
        (
            *row,
            *(
                neighbour[2] if neighbour[0] == row[0] else None
                for neighbour in (prev_row, next_row)
            ),
        )
        for prev_row, row, next_row in zip(
            padded_rows, padded_rows[1:], padded_rows[2:]
        )
    ]


def flatten_adjacent(adjacent_df: DataFrame) -> DataFrame:
    return adjacent_df.select(
        "id_file", "id_state", "reading", "previous.reading", "next.reading"
    )


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(df.select(spark_partition_id()).collect()).values()
    return max(partition_sizes) / sum(partition_sizes)


def generate_skewed_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate raw tables with missing and duplicate rows, where one file holds a third of the measurements."""
    keys = [
        (SKEWED_FILE_ID if id_state % 3 == 0 else id_state // 40 + 2, id_state)
        for id_state in range(3000)
    ]

    def generate_rows(fraction: float, make_values) -> list[dict]:
        return [
            {
                "id_file": id_file,
                "id": id_state,
                "id_state": id_state,
                **make_values(id_state),
            }
            for id_file, id_state in keys
            if rng.random() < fraction
            for _ in range(rng.choice([1] * 15 + [2]))
        ]

    return {
        "upload_files": [{"id_file": id_file} for id_file in range(70)],
        "states": generate_rows(
            0.95,
            lambda id_state: {
                "stime": id_state * 10_000,
                "activity_state": rng.choice(["STILL", None]),
            },
        ),
        "state_gps": generate_rows(
            0.8,
            lambda id_state: {
                "ltime": id_state * 10_000,
                "speed": rng.random(),
                "lat": rng.uniform(0, 99),
                "lon": 8,
            },
        ),
        "state_cell": generate_rows(
            0.9,
            lambda id_state: {"slot": id_state % 5 // 4, "level": -rng.randrange(140)},
        ),
        "state_wifi": generate_rows(0.4, lambda id_state: {}),
        "state_sens": generate_rows(0.8, lambda id_state: {"light": rng.random()}),
        "state_batt": generate_rows(0.9, lambda id_state: {"batt_charge": "FULL"}),
    }


def save_telemetry(spark, tables: dict[str, list[dict]], output_dir: Path) -> Telemetry:
    return Telemetry(
        **save_tables(vars(make_telemetry(spark, **tables)), str(output_dir))
    )


@pytest.mark.parametrize("every", [1, 2, 7])
def test_slice_boundaries_at_existing_measurements_preserve_adjacent_rows(spark, every):
    rng = random.Random(every)
    ids = sorted({-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 60)})
    rows = [
        (id_file, id_state, rng.randrange(1000))
        for id_file in (1, 2)
        for id_state in ids + rng.sample(ids, 20)
    ]
    boundary_ids = ids[::every]
    slice_plan = SlicePlan(
        cuts={SKEWED_FILE_ID: list(zip(boundary_ids, boundary_ids[1:]))}
    )
    traces = Traces(
        slice_plan, slice_plan.deal(create_small_dataframe(spark, rows, READING_SCHEMA))
    )
    assert_same_rows(traces.rows(), rows)
    assert_same_rows(
        flatten_adjacent(
            traces.with_adjacent_rows(["id_state", "reading"], ["reading"])
        ),
        reference_adjacent_rows(rows),
    )


def test_slice_lookup_supports_maximum_number_of_boundaries(spark):
    slice_plan = SlicePlan(
        cuts={SKEWED_FILE_ID: [(end, end + 1) for end in range(3, 4 * MAX_SLICES, 4)]}
    )
    partitioned_df = slice_plan.deal(
        materialize(
            spark.range(4 * MAX_SLICES).selectExpr(
                f"{SKEWED_FILE_ID}L AS id_file", "id AS id_state"
            )
        )
    )
    assert (
        partitioned_df.filter(f"NOT {BORROWED} AND {SLICE} = id_state div 4").count()
        == 4 * MAX_SLICES
    )


def test_slices_of_a_file_are_assigned_evenly_to_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 50)
    slice_plan = SlicePlan(
        cuts={SKEWED_FILE_ID: [(end, end + 1) for end in range(9, 490, 10)]}
    )
    partitioned_df = slice_plan.deal(
        spark.range(500).selectExpr(f"{SKEWED_FILE_ID}L AS id_file", "id AS id_state")
    )
    assert largest_partition_share(partitioned_df.filter(f"NOT {BORROWED}")) == 1 / 50


@pytest.mark.parametrize(("heap_every", "lumpy"), [(12, [SKEWED_FILE_ID]), (500, [])])
def test_hot_key_larger_than_a_partition_is_detected_when_slice_count_is_capped(
    spark, as_if_large, set_conf, monkeypatch, heap_every, lumpy
):
    set_conf("spark.sql.shuffle.partitions", 24)
    monkeypatch.setattr("doorstep.operators.slices.MAX_SLICES", 60)
    is_hot_key = f"id % {heap_every} = 0"
    key_exprs = [
        f"if(id % 3 = 0 OR {is_hot_key}, {SKEWED_FILE_ID}, 2 + id) AS id_file",
        f"if({is_hot_key}, 30000, id) AS id_state",
    ]
    assert (
        Traces.of(materialize(spark.range(60_000).selectExpr(*key_exprs))).slices.lumpy
        == lumpy
    )


def test_sampled_boundaries_balance_slices_for_non_uniform_ids(spark, as_if_large):
    key_exprs = [
        f"if(id % 3 = 0, {SKEWED_FILE_ID}, 2 + id div 50) AS id_file",
        "id * id * id AS id_state",
    ]
    input_df = spark.range(300_000).selectExpr(*key_exprs)
    traces = Traces.of(materialize(input_df))
    assert list(traces.slices.cuts) == [SKEWED_FILE_ID] and not traces.slices.lumpy
    slice_sizes = [
        row["count"]
        for row in traces.dealt.filter(f"id_file = {SKEWED_FILE_ID}")
        .groupBy(SLICE)
        .count()
        .collect()
    ]
    assert max(slice_sizes) < 300_000 / 64
    assert 100_000 < sum(slice_sizes) < 103_000


def test_skewed_file_needs_no_extra_shuffle(spark, as_if_large, tmp_path):
    traces = extract_traces(
        save_telemetry(spark, generate_skewed_tables(random.Random(1)), tmp_path)
    )
    assert len(traces.slices.cuts[SKEWED_FILE_ID]) > 30 and not traces.slices.lumpy
    features_df = add_measurement_features(traces)
    assert get_physical_plan(features_df).count(" Exchange ") == 7
    assert_matches_sql(features_df, telemetry_sql.MEASUREMENT_FEATURES, tmp_path)


@pytest.mark.parametrize("owner", ["states", "state_sens"])
def test_heavily_duplicated_measurement_is_distributed_across_partitions(
    spark, as_if_large, set_conf, tmp_path, owner
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = generate_skewed_tables(random.Random(2))
    hot_key_row = make_measurement(SKEWED_FILE_ID, 1501, 15_010, id=1501)
    for table_name, n_copies in {
        "states": 1,
        "state_gps": 1,
        "state_batt": 2,
        owner: 3000,
    }.items():
        tables[table_name] += [hot_key_row] * n_copies
    traces = extract_traces(save_telemetry(spark, tables, tmp_path))
    assert traces.slices.owners == {(SKEWED_FILE_ID, 1501): owner}
    assert largest_partition_share(traces.lumpy.filter("id_state = 1501")) < 0.45
    assert_matches_sql(
        add_measurement_features(traces), telemetry_sql.MEASUREMENT_FEATURES, tmp_path
    )


def test_skewed_file_with_long_gps_gap_is_not_sliced(spark, as_if_large, tmp_path):
    tables = generate_skewed_tables(random.Random(3))
    tables["state_gps"] = [
        fix
        for fix in tables["state_gps"]
        if fix["id_file"] != SKEWED_FILE_ID or not 200 < fix["id_state"] < 2800
    ]
    traces = extract_traces(save_telemetry(spark, tables, tmp_path))
    assert traces.slices.lumpy == [SKEWED_FILE_ID] and not traces.slices.owners
    assert_matches_sql(
        add_measurement_features(traces), telemetry_sql.MEASUREMENT_FEATURES, tmp_path
    )


@pytest.mark.parametrize("copies", [0, 3000], ids=["sliced", "lumpy"])
def test_stays_span_partition_boundaries_in_skewed_file(
    spark, as_if_large, set_conf, tmp_path, copies
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    tables = generate_skewed_tables(random.Random(4))
    hot_key_row = make_measurement(SKEWED_FILE_ID, 1501, 15_010, id=1501)
    tables["states"] += [hot_key_row] * copies
    tables["state_gps"].append(hot_key_row)
    traces = extract_traces(save_telemetry(spark, tables, tmp_path))
    forest = make_decision_stump(spark, "lag_speed", 0.9)
    assert SKEWED_FILE_ID in (traces.slices.lumpy if copies else traces.slices.cuts)
    save_tables({FOREST_TABLE: forest.nodes}, str(tmp_path))
    stays_df = find_stays(forest.score(add_measurement_features(traces.numbered())))
    assert_matches_sql(stays_df, forests_sql.STAYS, tmp_path)


def test_adjacent_rows_handle_duplicates_across_range_partitions_and_task_retries(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is lost on purpose")

    rows = [(1, 5, 7)] * 400 + [
        (id_file, i, i) for id_file in (1, 2) for i in range(30)
    ]
    flaky_df = (
        create_small_dataframe(spark, rows, READING_SCHEMA)
        .coalesce(2)
        .mapInArrow(fail_first_attempt, READING_SCHEMA)
    )
    result_df = with_adjacent_rows(
        flaky_df, "id_file", ["id_state", "reading"], ["reading"]
    )
    assert_same_rows(flatten_adjacent(result_df), reference_adjacent_rows(rows))


def test_running_totals_carry_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    amounts = {"large": [i % 7 for i in range(500)], "small": [3], None: [1, 2]}
    rows = [
        (name, position, amount)
        for name, group in amounts.items()
        for position, amount in enumerate(group)
    ]
    result_df = add_running_totals(
        create_small_dataframe(spark, rows, "name string, at int, n int"),
        ["name"],
        "at",
        ["n"],
    )
    expected = [
        (name, position, running_total, sum(group))
        for name, group in amounts.items()
        for position, running_total in enumerate(accumulate(group))
    ]
    assert_same_rows(result_df.select("name", "at", "n_so_far", "n_total"), expected)


def test_join_by_file_distributes_skewed_file_across_partitions(
    spark, as_if_large, set_conf
):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(SKEWED_FILE_ID if i < 2000 else i, i, 0) for i in range(4000)]
    measurements_df = create_small_dataframe(spark, rows, READING_SCHEMA)
    skewed_file_ids = find_skewed_files({"measurements": measurements_df})
    assert skewed_file_ids == [SKEWED_FILE_ID]
    files_df = create_small_dataframe(
        spark,
        [(SKEWED_FILE_ID, "probe"), (2500, "phone"), (9999, "idle")],
        "id_file bigint, kind string",
    )
    partitioned_files_df = files_df.groupBy("id_file").agg(F.max("kind").alias("kind"))
    joined_df = join_by_file(measurements_df, partitioned_files_df, skewed_file_ids)
    assert Counter(row.kind for row in joined_df.collect()) == {
        "probe": 2000,
        "phone": 1,
    }
    assert largest_partition_share(joined_df) < 0.45
