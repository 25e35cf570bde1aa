"""Tests for joining the raw telemetry tables into measurements."""

import math

import pytest

from doorstep.operators.audits import compute_extraction_funnel, audit_sensor_keys
from doorstep.operators.extraction import (
    extract_measurements,
    filter_telemetry_by_files,
)
from doorstep.rules import FeatureRules
from doorstep.sources.inputs import read_telemetry
from tests.builders import get_physical_plan, make_table, make_telemetry
from tests.compare import assert_same_rows


def test_measurement_requires_registered_file_and_valid_position(spark):
    positions = {
        1: (90, -180),
        2: (90.0001, 0),
        3: (None, 0),
        4: (0, math.nan),
        5: (0, 0),
    }
    telemetry = make_telemetry(
        spark,
        states=[*({"id": id_state} for id_state in range(1, 7)), {"id_file": 2}],
        state_gps=[
            *(
                {"id_state": id_state, "lat": lat, "lon": lon}
                for id_state, (lat, lon) in positions.items()
            ),
            {"id_file": 2, "lat": 0, "lon": 0},
        ],
    )
    assert_same_rows(
        extract_measurements(telemetry).select("id_file", "id_state"), [(1, 1), (1, 5)]
    )
    expected_funnel = [
        ("kept", 2, 1, 2),
        ("invalid_position", 3, 1, 0),
        ("no_fix", 1, 1, 0),
        ("unknown_file", 1, 1, 0),
    ]
    assert_same_rows(compute_extraction_funnel(telemetry), expected_funnel)


def test_non_gps_sensors_are_optional_and_only_primary_cell_is_joined(spark):
    telemetry = make_telemetry(
        spark, state_cell=[{"slot": 1, "level": -70}, {"slot": None, "level": -80}]
    )
    result_df = extract_measurements(telemetry).select(
        "level", "slot", "light", "batt_charge", "wifi_connected_int"
    )
    assert_same_rows(result_df, [(None, None, None, None, 0)])


def test_duplicate_join_keys_fan_out(spark):
    telemetry = make_telemetry(
        spark,
        states=[{}] * 2,
        state_wifi=[{}] * 3,
        state_batt=[{"batt_charge": "FULL"}, {}],
    )
    result_df = extract_measurements(telemetry).select(
        "wifi_connected_int", "batt_charge"
    )
    assert_same_rows(result_df, [(1, "FULL"), (1, None)] * 6)
    assert (
        compute_extraction_funnel(telemetry)
        .filter("outcome = 'kept'")
        .first()
        .n_extracted
        == 12
    )


@pytest.mark.parametrize(
    "copy_x, expected", [(False, (5.0, None, -7.0)), (True, (5.0, 5.0, 5.0))]
)
def test_each_magnetometer_axis_is_cleaned(spark, copy_x, expected):
    telemetry = make_telemetry(
        spark, state_sens=[{"magnet_x": 5, "magnet_y": 100_000, "magnet_z": -7}]
    )
    result_df = extract_measurements(telemetry, FeatureRules(copy_magnet_x=copy_x))
    assert_same_rows(result_df.select("magnet_x", "magnet_y", "magnet_z"), [expected])


@pytest.mark.parametrize("max_broadcast", [1, 100])
def test_file_filter_works_with_and_without_broadcast(spark, max_broadcast):
    rows = [{"id_file": id_file, "lat": 0, "lon": 0} for id_file in (1, 2, 3)]
    telemetry = make_telemetry(spark, upload_files=rows, states=rows, state_gps=rows)
    file_ids_df = make_table(
        spark, "id_file bigint", [{"id_file": id_file} for id_file in (2, 2, 3, 9)]
    )
    assert_same_rows(
        extract_measurements(
            filter_telemetry_by_files(telemetry, file_ids_df, max_broadcast)
        ).select("id_file"),
        [(2,), (3,)],
    )


def test_file_filter_is_pushed_down_to_scan_above_broadcast_limit(
    spark, small_dir, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", 5000)
    telemetry = read_telemetry(spark, small_dir)
    filtered = filter_telemetry_by_files(
        telemetry, telemetry.upload_files.orderBy("id_file").limit(6), max_broadcast=3
    )
    assert (
        filtered.upload_files.count() == 6
        and 0 < filtered.state_sens.count() < telemetry.state_sens.count() / 2
    )
    assert "GreaterThanOrEqual(id_file" in get_physical_plan(filtered.state_sens)


def test_sensor_key_audit_distinguishes_null_from_nan(spark):
    light_readings = [
        (1, math.nan),
        (1, math.nan),
        (2, None),
        (2, math.nan),
        (2, None),
        (9, 1.0),
    ]
    telemetry = make_telemetry(
        spark,
        states=[{"id": id_state} for id_state in (1, 2, 3, 3)],
        state_sens=[
            {"id_state": id_state, "light": light} for id_state, light in light_readings
        ],
    )
    audit_by_table = {
        row.table_name: row[1:] for row in audit_sensor_keys(telemetry).collect()
    }
    assert audit_by_table["state_sens"] == (6, 3, 2, 1, 3, 1, 1)
    assert audit_by_table["state_wifi"] == (0, 0, 0, 0, 0, 0, 3)
