"""Tests for the time gap and GPS fix age thresholds on lag and lead features."""

from doorstep.operators.neighbours import (
    LAG_FEATURES,
    LEAD_FEATURES,
    add_neighbour_features,
    compute_guard_coverage,
)
from doorstep.rules import FeatureRules
from doorstep.sources import layouts
from tests.builders import make_measurement, make_table
from tests.compare import assert_same_rows


def get_cases_by_feature(
    spark, cases: list[tuple], rules: FeatureRules = FeatureRules()
) -> dict[str, list[tuple]]:
    """Map each feature to the cases where it is non-null.

    Each case is a (gap, first fix age, second fix age) tuple describing a two-row file.
    """
    rows = []
    for file_id, (gap, first_age, second_age) in enumerate(cases):
        rows += [
            make_measurement(file_id, 1, 0, first_age),
            make_measurement(file_id, 2, gap, second_age),
        ]
    result_rows = (
        add_neighbour_features(make_table(spark, layouts.MEASUREMENTS, rows), rules)
        .orderBy("id_file")
        .collect()
    )
    features = LAG_FEATURES + LEAD_FEATURES
    return {
        name: [cases[row.id_file] for row in result_rows if row[name] is not None]
        for name in features
    }


def test_gap_thresholds_differ_by_feature(spark):
    cases_by_feature = get_cases_by_feature(
        spark, [(gap, 0, 0) for gap in (-1, 0, 899, 900, 901, 960, 961, None)]
    )
    gaps = {
        name: [case[0] for case in cases] for name, cases in cases_by_feature.items()
    }
    assert all(gaps[name] == [0, 899, 900] for name in LAG_FEATURES[:-1])
    assert all(gaps[name] == [0, 899, 900, 901, 960] for name in LEAD_FEATURES[:-1])
    assert gaps["lag_activity"] == gaps["lead_activity"] == [-1, 0, 899]


def test_gps_features_require_fresh_fixes_on_both_rows_but_activity_does_not(spark):
    ages = (-1, 1, 180, 181, None)
    cases = [(10, age, 0) for age in ages] + [(10, 0, age) for age in ages]
    cases_by_feature = get_cases_by_feature(spark, cases)
    assert (
        cases_by_feature["lag_speed"]
        == cases_by_feature["lead_ltime"]
        == [(10, 1, 0), (10, 180, 0), (10, 0, 1), (10, 0, 180)]
    )
    assert (
        cases_by_feature["lag_activity"] == cases_by_feature["lead_activity"] == cases
    )


def test_thresholds_are_configurable(spark):
    rules = FeatureRules(
        max_fix_age=5, max_lag_gap=10, max_lead_gap=20, activity_gap=11
    )
    cases_by_feature = get_cases_by_feature(
        spark, [(10, 5, 5), (10, 6, 0), (20, 0, 0)], rules
    )
    assert cases_by_feature["lag_lat"] == [(10, 5, 5)]
    assert cases_by_feature["lead_lat"] == [(10, 5, 5), (20, 0, 0)]
    assert cases_by_feature["lag_activity"] == [(10, 5, 5), (10, 6, 0)]


def test_window_orders_by_id_and_breaks_ties_by_value(spark):
    rows = [
        make_measurement(1, 9, 100, speed=4.0),
        make_measurement(1, 5, 100, speed=3.0, accuracy=float("nan")),
        make_measurement(1, 5, 100, speed=2.0, accuracy=8.0),
        make_measurement(1, 5, 100, speed=7.0),
        make_measurement(1, 10, 40, speed=5.0),
        make_measurement(1, 2, 90, fix_age=3, speed=1.0),
    ]
    result_df = add_neighbour_features(
        make_table(spark, layouts.MEASUREMENTS, rows)
    ).select("speed", "lag_speed", "lag_ltime")
    assert_same_rows(
        result_df,
        [(1, None, None), (7, 1, 13), (2, 7, 0), (3, 2, 0), (4, 3, 0), (5, None, None)],
    )


def test_guard_coverage_counts_rows_by_first_failed_check(spark):
    trace = [
        (0, 0),
        (10, 0),
        (5, 999),
        (2000, 999),
        (2010, 0),
        (2020, None),
        (None, 0),
        (2030, 0),
        (2040, 0),
    ]
    rows = [
        make_measurement(1, state_id, second, age)
        for state_id, (second, age) in enumerate(trace)
    ]
    coverage_df = compute_guard_coverage(
        make_table(spark, layouts.MEASUREMENTS, [*rows, make_measurement(2, 1, None)])
    )
    assert_same_rows(coverage_df, [(1, 9, 1, 2, 1, 1, 2, 2), (2, 1, 1, 0, 0, 0, 0, 0)])
