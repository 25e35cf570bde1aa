"""Tests for individual feature transformers with configurable input and output columns."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from doorstep.ml import column_stages as stages
from doorstep.ml.stages import MeasurementFeatures
from doorstep.ml.store import load_model, save_model
from doorstep.operators.neighbours import ACTIVITY, FIX_CHANGE
from doorstep.rules import FeatureRules
from doorstep.sources import layouts
from doorstep.sources.tables import create_small_dataframe
from tests.builders import make_measurement, make_table
from tests.compare import assert_same_rows


def test_reloaded_column_stages_match_combined_stage_with_duplicate_rows(
    spark, tmp_path
):
    seconds = [0, 10, 10, 10, 80, 2000, None]
    rows = [
        make_measurement(
            1, second or 0, second, speed=second, level=-70, lat=(second or 0) / 100
        )
        for second in seconds
    ]
    measurements_df = make_table(spark, layouts.MEASUREMENTS, rows).withColumn(
        "remark", lit("mine")
    )
    rules = FeatureRules(max_lag_gap=60, zone="Asia/Tokyo")
    pipeline_stages = [
        stages.Lag(
            ["speed", "lat", "lon"], ["lag_speed", "lag_lat", "lag_lon"], rules=rules
        ),
        stages.Lead(["ltime_sec"], ["lead_ltime"], FIX_CHANGE, rules),
        stages.Lag(["activity_state"], ["lag_activity"], ACTIVITY, rules),
        stages.Distance(["lat", "lon", "lag_lat", "lag_lon"], "distance"),
        stages.Delay(["stime_sec", "ltime_sec"], "gps_delay"),
        stages.Weekend(["stime_sec"], "weekend", rules),
        stages.TimeOfDay(["stime_sec"], "time_day", rules),
        stages.LinearLevel(["level"], "level_mw"),
    ]
    save_model(spark, PipelineModel(pipeline_stages), str(tmp_path))
    result_df = measurements_df
    for stage in load_model(spark, str(tmp_path)).stages:
        result_df = stage.transform(result_df.repartition(3))
    result_df = result_df.drop("trace_place")
    assert "remark" in result_df.columns
    assert_same_rows(
        result_df,
        MeasurementFeatures(rules)
        .transform(measurements_df)
        .select(*result_df.columns),
    )


def test_allowlist_and_fill_value_persist_through_save_and_load(spark, tmp_path):
    pipeline_stages = [
        stages.CategoryAllowlist(["kind"], "clean", ["a", "b"]),
        stages.FillMissing(["count", "share"], 7),
    ]
    save_model(spark, PipelineModel(pipeline_stages), str(tmp_path))
    schema = "kind string, count int, share double, other int"
    input_df = create_small_dataframe(
        spark, [("a", None, float("nan"), None), ("A", 1, 0.5, 2)], schema
    )
    result_df = load_model(spark, str(tmp_path)).transform(input_df)
    assert result_df.dtypes == [*input_df.dtypes, ("clean", "string")]
    assert_same_rows(result_df, [("a", 7, 7.0, None, "a"), ("A", 1, 0.5, 2, "UNKNOWN")])


def test_lag_and_lead_reject_invalid_parameters():
    with pytest.raises(ValueError, match="as many output"):
        stages.Lag(["lat", "lon"], ["lag_lat"])
    with pytest.raises(ValueError, match="a guard"):
        stages.Lead(["lat"], ["lead_lat"], guard="always")
