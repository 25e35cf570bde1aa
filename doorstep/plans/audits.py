"""Data quality checks on the inputs, and drift checks between labelled and scored data."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import audits, drift
from doorstep.operators.extraction import extract_traces
from doorstep.operators.neighbours import compute_guard_coverage
from doorstep.plans.common import load_labelled_features, load_telemetry_features
from doorstep.sources.inputs import read_labelled, read_telemetry


def label_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and class distribution of each labelled table, rarest label first."""
    return audits.compute_label_distribution(read_labelled(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and class distribution across all labelled rows, rarest label first."""
    return audits.compute_label_distribution(read_labelled(spark, data_dir), by=())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the labelled data."""
    return audits.count_nulls(read_labelled(spark, data_dir).drop("origin"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements that are labelled both indoor and outdoor."""
    return audits.find_conflicting_labels(read_labelled(spark, data_dir))


def extraction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measurements that extraction drops, by reason, and report the join fan-out of the rest."""
    return audits.compute_extraction_funnel(read_telemetry(spark, data_dir))


def satellite_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, orphaned and missing keys in each sensor table."""
    return audits.audit_sensor_keys(read_telemetry(spark, data_dir))


def unlisted_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary category values that cleaning would silently map to UNKNOWN."""
    return audits.find_out_of_vocabulary_values(read_telemetry(spark, data_dir))


def neighbour_guard_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per file, how often the previous GPS fix is usable and how often it is rejected for each reason."""
    return compute_guard_coverage(extract_traces(read_telemetry(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of each numeric feature between the labelled data and the telemetry."""
    return drift.compute_numeric_drift(
        read_labelled(spark, data_dir), load_telemetry_features(spark, data_dir)
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category frequencies between the labelled data and the telemetry, and flag index mismatches."""
    return drift.compute_category_index_drift(
        load_labelled_features(spark, data_dir),
        load_telemetry_features(spark, data_dir),
    )
