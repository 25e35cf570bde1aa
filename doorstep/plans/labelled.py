"""Union, rebalancing and train/test splitting of the labelled tables."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.columns import MEASUREMENT_KEY_COLUMNS
from doorstep.jobs.extraction import export_training_table, save_training_set
from doorstep.operators.cleaning import drop_and_sort_columns
from doorstep.operators.labelled import STRATUM_RATES, compute_stratum_sizes
from doorstep.operators.sampling import (
    add_train_test_split,
    replicate,
    sample_stored_rows,
)
from doorstep.plans.common import load_labelled_rows, create_run_config
from doorstep.sources.inputs import read_labelled
from doorstep.sources.tables import read_table


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four labelled tables, adding each row's source table, class label and parsed timestamp."""
    return load_labelled_rows(spark, data_dir)


def extract_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the labelled rows between indoor and outdoor, then validate and save them as one table."""
    return save_training_set(spark, create_run_config(spark, data_dir))


def training_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and audit the training set, with two label columns and unencoded features."""
    config = create_run_config(spark, data_dir)
    save_training_set(spark, config)
    return export_training_table(spark, config)


def rebalance_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stratum before and after rebalancing."""
    return compute_stratum_sizes(read_labelled(spark, data_dir))


def bernoulli_sample(
    spark: SparkSession, data_dir: str, probability: float = STRATUM_RATES["indoor"]
) -> DataFrame:
    """Sample the indoor table, keeping each row independently with the given probability."""
    return sample_stored_rows(read_table(spark, data_dir, "env_indoor"), probability)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row to the train or test set using an 80/20 split."""
    return add_train_test_split(
        read_labelled(spark, data_dir).select("origin", *MEASUREMENT_KEY_COLUMNS)
    )


def replicate_rows(spark: SparkSession, data_dir: str, copies: int = 10) -> DataFrame:
    """Return the labelled rows plus ``copies`` duplicates of each, for load testing model training."""
    return replicate(load_labelled_rows(spark, data_dir), copies)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the labelled rows on label and readings, ignoring source table, IDs and timestamp."""
    return drop_and_sort_columns(
        read_labelled(spark, data_dir), ["origin", *MEASUREMENT_KEY_COLUMNS, "stime"]
    ).distinct()
