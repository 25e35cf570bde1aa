"""Compare each query that has a SQL equivalent against that SQL in DuckDB, using edge-case data."""

import pytest

from doorstep.plans import (
    audits,
    audits_sql,
    encoding,
    encoding_sql,
    forests,
    forests_sql,
    labelled,
    labelled_sql,
    scoring,
    scoring_sql,
    storage,
    storage_sql,
    telemetry,
    telemetry_sql,
)
from tests.builders import get_physical_plan
from tests.compare import assert_matches_sql

STATEMENTS = {
    telemetry.extract_measurements: telemetry_sql.MEASUREMENTS,
    telemetry.measurement_features: telemetry_sql.MEASUREMENT_FEATURES,
    telemetry.movement_signal_summary: telemetry_sql.MOVEMENT_AND_SIGNAL,
    telemetry.lag_features: telemetry_sql.LAG_FEATURES,
    telemetry.lead_features: telemetry_sql.LEAD_FEATURES,
    telemetry.haversine_distance: telemetry_sql.DISTANCES,
    telemetry.gps_delay_seconds: telemetry_sql.GPS_DELAYS,
    telemetry.calendar_features: telemetry_sql.CALENDAR_FEATURES,
    telemetry.old_rule_features: telemetry_sql.LEGACY_RULE_FEATURES,
    telemetry.dbm_to_mw: telemetry_sql.CELL_POWER,
    telemetry.epoch_ms_truncate: telemetry_sql.SAMPLE_SECONDS,
    telemetry.first_movements: telemetry_sql.FIRST_MOVEMENTS,
    telemetry.point_lookup: telemetry_sql.VISITS_TO_ZERO,
    labelled.union_labelled: labelled_sql.LABELLED_ROWS,
    labelled.replicate_rows: labelled_sql.REPLICATED_ROWS,
    labelled.distinct_rows: labelled_sql.DISTINCT_ROWS,
    storage.schema_snapshot: storage_sql.INPUT_COLUMNS,
    storage.schema_validate: storage_sql.COLUMN_CHECKS,
    storage.partitioned_sink: storage_sql.STATES_BY_MONTH,
    audits.label_source_counts: audits_sql.LABELS_BY_ORIGIN,
    audits.label_counts: audits_sql.LABELS,
    audits.null_profile: audits_sql.NULL_COUNTS,
    audits.label_conflicts: audits_sql.LABEL_CONFLICTS,
    audits.extraction_funnel: audits_sql.EXTRACTION_FUNNEL,
    audits.satellite_key_audit: audits_sql.SENSOR_KEY_AUDIT,
    audits.unlisted_category_audit: audits_sql.OUT_OF_VOCABULARY_VALUES,
    audits.neighbour_guard_coverage: audits_sql.GUARD_COVERAGE,
    audits.feature_drift: audits_sql.NUMERIC_DRIFT,
    audits.category_drift: audits_sql.INDEX_DRIFT,
    encoding.category_whitelist: encoding_sql.CLEAN_CATEGORIES,
    encoding.fill_missing: encoding_sql.FILLED_ROWS,
    encoding.median_impute: encoding_sql.IMPUTED_ROWS,
    encoding.string_index: encoding_sql.CATEGORY_INDEX,
    encoding.assemble_features: encoding_sql.NONZERO_FEATURES,
    encoding.training_features: encoding_sql.TRAINING_INPUTS,
    encoding.scoring_features: encoding_sql.SCORING_INPUTS,
    encoding.fixed_vocab_dummies: encoding_sql.FIXED_DUMMIES,
    encoding.feature_stages_reload: encoding_sql.PIPELINE_FEATURES,
    encoding.column_feature_stages: encoding_sql.UPLOAD_FEATURES,
    forests.legacy_scoring_job: forests_sql.PREDICTIONS,
    forests.indoor_outdoor_stays: forests_sql.STAYS,
    forests.prediction_counts: forests_sql.CLASS_DISTRIBUTION,
    forests.indoor_coverage_grid: forests_sql.COVERAGE_GRID,
    forests.indoor_signal_quantiles: forests_sql.LEVEL_PERCENTILES,
    forests.score_labelled: forests_sql.LABELLED_SCORES,
    forests.confusion_matrix: forests_sql.CONFUSION_COUNTS,
    forests.classification_metrics: forests_sql.METRICS,
    forests.classification_report: forests_sql.CLASSIFICATION_REPORT,
    forests.metrics_by_slice: forests_sql.CONFUSION_BY_SLICE,
    forests.roc_curve: forests_sql.ROC_POINTS,
    forests.approx_roc_curve: forests_sql.ROC_BY_PERCENT,
    forests.roc_trapezoid_auc: forests_sql.ROC_AUC,
    forests.feature_auc: forests_sql.FEATURE_AUC,
    forests.select_best_model: forests_sql.RANKING,
    scoring.external_model_score: scoring_sql.WIFI_RULE_PREDICTIONS,
    scoring.network_scoring_job: scoring_sql.NETWORK_SCORES,
    scoring.network_quality: scoring_sql.NETWORK_QUALITY,
}

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of a query's intermediate writes, which do not appear in its final plan."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_plan))
    return plans


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_dir, written_plans, query):
    result_df = query(spark, awkward_dir)
    plans = " ".join([*written_plans, get_physical_plan(result_df)])
    assert not [operator for operator in SLOW_OPERATORS if operator in plans]
    assert_matches_sql(result_df, STATEMENTS[query], awkward_dir)
