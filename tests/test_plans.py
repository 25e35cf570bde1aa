"""Tests for the physical plan properties that large-scale runs depend on."""

import re

import pytest

from doorstep.ml.classifiers import score
from doorstep.plans import audits, forests, labelled, telemetry
from doorstep.plans.common import load_telemetry_features
from doorstep.session import CO_PARTITION_SETTING
from tests.builders import get_physical_plan
from tests.compare import assert_same_rows


@pytest.fixture
def features_plan(spark, small_dir, set_conf) -> str:
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    return get_physical_plan(load_telemetry_features(spark, small_dir))


def test_features_plan_has_one_shuffle_per_table_and_one_window(features_plan):
    assert features_plan.count("Exchange") == features_plan.count("FileScan") == 7
    assert features_plan.count("Window [") == 1
    assert features_plan.count("Sort [") == 8
    assert "Broadcast" not in features_plan and "Python" not in features_plan


def test_features_plan_pushes_down_filters_and_prunes_columns(features_plan):
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)]", features_plan))
    assert (
        "EqualTo(slot,0)" in pushed_filters
        and "LessThanOrEqual(lat,90.0)" in pushed_filters
    )
    assert "device_info" not in features_plan


def test_strict_co_partitioning_is_respected_and_gives_same_results(
    spark, small_dir, set_conf
):
    expected = telemetry.lag_features(spark, small_dir).collect()
    set_conf(CO_PARTITION_SETTING, "true")
    assert_same_rows(telemetry.lag_features(spark, small_dir), expected)
    assert spark.conf.get(CO_PARTITION_SETTING) == "true"


def test_extraction_does_not_modify_session_config(spark, small_dir):
    unconfigured_session = spark.newSession()
    original_conf = unconfigured_session.conf.getAll
    assert_same_rows(
        telemetry.lag_features(unconfigured_session, small_dir),
        telemetry.lag_features(spark, small_dir),
    )
    assert unconfigured_session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "query",
    [
        labelled.union_labelled,
        labelled.train_test_split,
        labelled.replicate_rows,
        forests.score_labelled,
    ],
    ids=lambda query: query.__name__,
)
def test_row_wise_queries_scan_each_table_once_without_shuffle(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 4 and "Exchange" not in plan


def test_audit_reads_only_required_columns(spark, small_dir):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*?)>",
        get_physical_plan(audits.label_conflicts(spark, small_dir)),
    )
    assert read_schemas == ["id_state:bigint,id_file:bigint,env_label:string"] * 4
