"""Tests for exact and approximate medians, checked against sorted Python lists."""

import math
import random
from bisect import bisect_left, bisect_right
from statistics import median_low

import pytest

from doorstep.operators import medians
from doorstep.operators.medians import estimate_medians, compute_exact_medians
from doorstep.plans import encoding
from doorstep.plans.common import load_labelled_features
from doorstep.sources.tables import create_small_dataframe
from doorstep.sources.workspace import materialize
from tests.builders import get_physical_plan
from tests.compare import assert_same_rows


def is_within_rank_tolerance(value: float, values: list, quantile: float) -> bool:
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = quantile * len(values)
    tolerance = 0.001 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


@pytest.fixture(scope="module")
def columns() -> dict[str, list[float]]:
    rng = random.Random(5)
    return {
        "spread": [rng.gauss(0, 1) for _ in range(60_000)],
        "heaped": [rng.choice([0.0, rng.uniform(-1, 2)]) for _ in range(60_000)],
    }


@pytest.fixture(scope="module")
def many_rows(spark, columns):
    return materialize(
        create_small_dataframe(
            spark, zip(*columns.values()), "spread double, heaped double"
        )
    )


def test_median_is_not_interpolated(spark):
    rows = [
        (1, None, math.inf),
        (2, math.nan, math.inf),
        (3, None, 0),
        (4, None, None),
        (math.nan, None, None),
    ]
    df = create_small_dataframe(spark, rows, "even double, empty double, huge double")
    assert compute_exact_medians(df, df.columns) == {
        "even": 2,
        "empty": None,
        "huge": math.inf,
    }
    expected_estimates = [
        ("even", 4, 1, 2),
        ("empty", 0, 5, None),
        ("huge", 3, 2, math.inf),
    ]
    assert_same_rows(estimate_medians(df, df.columns), expected_estimates)
    assert_same_rows(estimate_medians(df.limit(0), ["even"]), [("even", 0, 0, None)])


@pytest.mark.parametrize("margin", [0.001, 0.0])
def test_medians_are_exact_even_if_margin_is_too_narrow(many_rows, columns, margin):
    expected = {name: median_low(values) for name, values in columns.items()}
    assert compute_exact_medians(many_rows, list(columns), margin) == expected


@pytest.mark.parametrize(
    "per_merge", [medians.SKETCHES_PER_MERGE, 3], ids=["one merge", "many merges"]
)
def test_approximate_medians_are_within_rank_tolerance(
    many_rows, columns, monkeypatch, per_merge
):
    monkeypatch.setattr(medians, "SKETCHES_PER_MERGE", per_merge)
    estimates_df = estimate_medians(
        many_rows.repartitionByRange(20, "spread"), list(columns)
    )
    assert "Coalesce " not in get_physical_plan(
        estimates_df
    ) and "SinglePartition" not in get_physical_plan(estimates_df)
    estimates = estimates_df.collect()
    assert [row.n_values for row in estimates] == [60_000] * 2
    assert [
        is_within_rank_tolerance(row.median, columns[row.column_name], 0.5)
        for row in estimates
    ] == [True, True]


def test_approximate_medians_of_labelled_features(spark, awkward_dir):
    rows = load_labelled_features(spark, awkward_dir).collect()
    estimates = encoding.approx_medians(spark, awkward_dir).collect()
    assert len(estimates) == 10
    for name, n_values, n_missing, median in estimates:
        values = [
            row[name]
            for row in rows
            if row[name] is not None and not math.isnan(row[name])
        ]
        assert (n_values, n_missing) == (len(values), len(rows) - len(values))
        assert is_within_rank_tolerance(median, values, 0.5)
