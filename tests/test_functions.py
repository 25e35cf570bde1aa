"""Tests for column expressions, checked against Python's arithmetic and datetime results."""

import math
from datetime import UTC, datetime
from functools import partial
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from doorstep.functions import geo, readings, times
from doorstep.functions.categories import label_class, category_or_unknown
from doorstep.operators.features import build_calendar_columns
from doorstep.rules import FeatureRules
from doorstep.sources.tables import create_small_dataframe


def evaluate(spark, function, types: str, arguments) -> list:
    data_types = types.split()
    rows = [row if len(data_types) > 1 else [row] for row in arguments]
    input_df = create_small_dataframe(
        spark,
        rows,
        ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(data_types)
        ),
    )
    return [
        row[0]
        for row in input_df.select(function(*map(col, input_df.columns))).collect()
    ]


def assert_evaluates_to(spark, function, types: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, function, types, cases), strict=True)) == cases
    )


def to_epoch_seconds(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())


@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=30))
@example([0, 499, 500, 999, 1499, 1500, -499, -500, -1500, 2**63 - 1, -(2**63)])
def test_converts_milliseconds_to_seconds_exactly(spark, millis):
    def to_seconds(value: int, rounding_offset: int) -> int:
        return (abs(value) + rounding_offset) // 1000 * (1 if value >= 0 else -1)

    assert_evaluates_to(
        spark,
        times.cut_to_seconds,
        "bigint",
        {value: to_seconds(value, 0) for value in millis},
    )
    assert_evaluates_to(
        spark,
        times.round_to_seconds,
        "bigint",
        {value: to_seconds(value, 500) for value in millis},
    )
    assert_evaluates_to(
        spark,
        times.hour_start,
        "bigint",
        {value: value // 3_600_000 * 3600 for value in millis},
    )


def test_parses_valid_timestamp_strings(spark):
    noon = to_epoch_seconds("2024-02-29 12:00:00")
    cases = {
        "2024-02-29 12:00:00": noon,
        "  2024-02-29T12:00:00.999999999999Z ": noon,
        "2024-02-29 13:00:00+01:00": noon,
        "2024-02-29 08:30:00.5-03:30": noon,
        "1969-12-31 23:59:59.9": -1,
        "9999-12-31 23:59:59": to_epoch_seconds("9999-12-31 23:59:59"),
    }
    assert_evaluates_to(spark, times.parse_epoch_seconds, "string", cases)


def test_malformed_timestamps_parse_to_null(spark):
    # Synthetic, deliberately malformed inputs.
    malformed = [
        None,
        "",
        "n/a",
        "2024-02-29",
        "2023-02-29 12:00:00",
        "0000-00-00 00:00:00",
        "2024-2-9 12:00:00",
    ]
    malformed += [
        "17.11.2023 08:41",
        "2024-02-29 24:00:00",
        "2024-02-29 12:00:60",
        "2024-02-29 12:00:00+0100",
    ]
    malformed += [
        "2024-02-29 12:00:00 UTC",
        "2024-02-29 12:00:00.",
        "2024-02-29 12:00:00\n",
        "２０２４-02-29 12:00:00",
    ]
    assert_evaluates_to(
        spark, times.parse_epoch_seconds, "string", dict.fromkeys(malformed)
    )


def make_calendar_function(rules: FeatureRules):
    return lambda seconds: struct(
        *(
            value.alias(name)
            for name, value in build_calendar_columns(seconds, rules).items()
        )
    )


@given(st.lists(st.integers(times.FIRST_SECOND, times.LAST_SECOND), min_size=50))
@example(
    [
        to_epoch_seconds(dst_change) + offset
        for dst_change in ("2023-10-29 01:00:00", "2024-03-31 01:00:00")
        for offset in (-1, 0)
    ]
)
@example(
    [
        0,
        -1,
        times.FIRST_SECOND,
        times.LAST_SECOND,
        *range(to_epoch_seconds("2024-01-05"), to_epoch_seconds("2024-01-09"), 1800),
    ]
)
def test_calendar_columns_use_local_time(spark, seconds):
    def expected_calendar(second: int) -> tuple:
        local_time = datetime.fromtimestamp(second, ZoneInfo("Europe/Berlin"))
        time_of_day = ("NIGHT", "MORNING", "AFTERNOON", "NIGHT")[local_time.hour // 6]
        return (
            local_time.utcoffset().seconds // 3600,
            local_time.hour,
            local_time.isoweekday() % 7,
            int(local_time.weekday() > 4),
            time_of_day,
        )

    assert_evaluates_to(
        spark,
        make_calendar_function(FeatureRules()),
        "bigint",
        {second: expected_calendar(second) for second in seconds},
    )


def test_calendar_columns_are_null_for_invalid_timestamps(spark):
    seconds = [None, times.FIRST_SECOND - 1, times.LAST_SECOND + 1, 2**62]
    assert_evaluates_to(
        spark,
        make_calendar_function(FeatureRules()),
        "bigint",
        dict.fromkeys(seconds, (None,) * 5),
    )


def test_fixed_utc_offset_only_shifts_time_of_day(spark):
    cases = {
        to_epoch_seconds("2024-01-05 23:30"): (0, 23, 5, 0, "NIGHT"),
        to_epoch_seconds("2024-01-06 04:30"): (0, 4, 6, 1, "MORNING"),
    }
    assert_evaluates_to(
        spark, make_calendar_function(FeatureRules(fixed_utc_offset=2)), "bigint", cases
    )


def test_out_of_range_gps_delay_maps_to_sentinel(spark):
    cases = {
        (32000, 0): 32000,
        (32001, 0): -32000,
        (0, 32001): -32000,
        (0, 5): -5,
        (None, 0): None,
        (0, None): None,
    }
    assert_evaluates_to(spark, times.gps_delay, "bigint bigint", cases)


_LAT = st.floats(-90, 90)
_LON = st.floats(-180, 180)


@given(st.lists(st.tuples(_LAT, _LON, _LAT, _LON), min_size=30))
def test_haversine_matches_great_circle_distance(spark, pairs):
    def to_unit_vector(lat: float, lon: float) -> tuple:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chords = (
        math.dist(to_unit_vector(*pair[:2]), to_unit_vector(*pair[2:]))
        for pair in pairs
    )
    expected = [2 * 6_371_000 * math.asin(min(1, chord / 2)) for chord in chords]
    assert evaluate(spark, geo.haversine_metres, "double " * 4, pairs) == pytest.approx(
        expected, abs=1.7
    )


def test_haversine_edge_cases(spark):
    cases = {
        (0, 0, 0, 0): 0,
        (0, 0, 0, 1): 111195,
        (0, 0, 0, 180): 20015087,
        (12.5, 30, -12.5, -150): 20015087,
        (10, 180, 10, -180): 0,
        (0, 0, 0, 0.009): 1000,
        (0, 0, None, 0): None,
        (0, math.nan, 0, 0): None,
    }
    assert_evaluates_to(spark, geo.haversine_metres, "double " * 4, cases)
    assert_evaluates_to(
        spark,
        partial(geo.haversine_metres, nearest=True),
        "double " * 4,
        {(0, 0, 0, 0.009): 1001},
    )


def test_tile_index_is_floored(spark):
    assert_evaluates_to(
        spark,
        lambda degrees: geo.tile_index(degrees, 100),
        "double",
        {52.519: 5251, -0.001: -1, 0: 0, 180: 18000},
    )


def test_converts_dbm_to_milliwatts(spark):
    null_result, *actual = evaluate(
        spark, readings.dbm_to_mw, "int", [None, 0, -30, -100, -95, 4000]
    )
    assert null_result is None
    assert actual == pytest.approx(
        [1, 1e-3, 1e-10, 10**-9.5, math.inf], rel=1e-14, abs=0
    )


def test_magnetometer_spikes_become_null(spark):
    cases = {
        5: 5,
        -99_999.9: -99_999.9,
        100_000: None,
        -100_000: None,
        math.nan: None,
        None: None,
    }
    assert_evaluates_to(spark, readings.without_spikes, "double", cases)


def test_categories_and_labels_require_exact_match(spark):
    cases = {"LTE": "LTE"} | dict.fromkeys(
        ["lte", "LTE ", "ＬＴＥ", "", None], "UNKNOWN"
    )
    assert_evaluates_to(
        spark, lambda value: category_or_unknown(value, ["GSM", "LTE"]), "string", cases
    )
    label_cases = dict.fromkeys(["METRO", "INDOOR", "i"], 0) | dict.fromkeys(
        ["o", "v", "indoor", "I", " i", None], 1
    )
    assert_evaluates_to(spark, label_class, "string", label_cases)
