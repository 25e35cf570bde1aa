"""Tests that downsampling, rebalancing and splitting match their target rates and are deterministic."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import collect_set, expr

from doorstep.columns import MEASUREMENT_KEY_COLUMNS
from doorstep.functions.draws import assign_fold
from doorstep.operators.labelled import rebalance, compute_stratum_sizes
from doorstep.operators.sampling import (
    add_train_test_split,
    replicate,
    sample_stored_rows,
)
from doorstep.plans import labelled
from doorstep.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows

STRATA = [
    ("env_indoor", None, "indoor", 0.633),
    ("env_outdoor", None, "outdoor", 1),
    ("geo_labeled", "i", "geo_io", 1),
    ("geo_labeled", "v", "geo_v", 0.009),
    ("geo_labeled", "I", "geo_other", 0),
    ("man_labeled", "METRO", "man_indoor", 0.093),
    ("man_labeled", None, "man_null", 0),
    ("man_labeled", "indoor", "man_other", 1),
]


def is_within_sampling_tolerance(sample_size: int, total: int, rate: float) -> bool:
    return abs(sample_size - total * rate) <= 5 * math.sqrt(total * rate * (1 - rate))


@pytest.fixture(scope="module")
def strata(spark):
    """Return 5,000 measurements per stratum, each appearing twice."""
    labels_df = create_small_dataframe(
        spark, (stratum[:2] for stratum in STRATA), "origin string, env_label string"
    )
    numbered_df = labels_df.selectExpr("*", "explode(sequence(0L, 9999L)) AS number")
    return numbered_df.selectExpr(
        "origin", "env_label", "number div 80 AS id_file", "number div 2 AS id_state"
    )


def test_rebalance_samples_each_stratum_at_its_rate_by_measurement_key(strata):
    sizes = {row.stratum: row for row in compute_stratum_sizes(strata).collect()}
    sampled_counts = Counter(
        (row.origin, row.env_label) for row in rebalance(strata).collect()
    )
    for origin, label, name, rate in STRATA:
        size = sizes[name]
        assert (size.rate, size.n_rows, size.n_measurements) == (rate, 10_000, 5_000)
        assert is_within_sampling_tolerance(size.kept_measurements, 5_000, rate)
        assert (
            sampled_counts[origin, label]
            == size.kept_rows
            == 2 * size.kept_measurements
        )


def test_empty_strata_have_zero_counts(strata):
    assert_same_rows(
        compute_stratum_sizes(strata.limit(0)),
        [(name, rate, 0, 0, 0, 0) for _, _, name, rate in STRATA],
    )


def test_sampling_depends_only_on_key_and_seed(strata):
    expected_df = add_train_test_split(rebalance(strata)).filter("id_file < 50")
    repartitioned_df = (
        strata.filter("id_file < 50").repartition(5).sortWithinPartitions("origin")
    )
    assert_same_rows(add_train_test_split(rebalance(repartitioned_df)), expected_df)
    assert (
        not add_train_test_split(rebalance(strata), seed=1)
        .exceptAll(add_train_test_split(rebalance(strata)))
        .isEmpty()
    )


def test_split_and_folds_are_independent_of_downsampling(strata):
    sampled_df = rebalance(strata).filter("origin = 'env_indoor'").distinct()
    split_fold_counts = Counter(
        map(
            tuple,
            add_train_test_split(sampled_df).select("side", assign_fold(10)).collect(),
        )
    )
    assert len(split_fold_counts) == 20
    expected_fractions = {"test": 0.02, "train": 0.08}
    assert all(
        is_within_sampling_tolerance(
            count, split_fold_counts.total(), expected_fractions[split]
        )
        for (split, _), count in split_fold_counts.items()
    )


def test_train_and_test_measurements_are_disjoint(spark, medium_dir):
    split_df = labelled.train_test_split(spark, medium_dir)
    splits_by_key_df = split_df.groupBy(*MEASUREMENT_KEY_COLUMNS).agg(
        collect_set("side").alias("sides")
    )
    counts = Counter(tuple(row.sides) for row in splits_by_key_df.collect())
    assert set(counts) == {("train",), ("test",)}
    assert is_within_sampling_tolerance(counts["test",], counts.total(), 0.2)


def test_duplicates_are_sampled_independently_regardless_of_file_splits(
    spark, tmp_path, set_conf
):
    path = str(tmp_path / "copies")
    spark.range(0, 40_000, 1, 1).selectExpr("id div 2 AS value").write.option(
        "parquet.block.size", 4096
    ).parquet(path)
    sampled_rows = sample_stored_rows(spark.read.parquet(path), 0.3).collect()
    count_histogram = Counter(Counter(sampled_rows).values())
    assert is_within_sampling_tolerance(
        count_histogram[1], 20_000, 2 * 0.3 * 0.7
    ) and is_within_sampling_tolerance(count_histogram[2], 20_000, 0.3 * 0.3)
    set_conf("spark.sql.files.maxPartitionBytes", 8192)
    assert_same_rows(sample_stored_rows(spark.read.parquet(path), 0.3), sampled_rows)


def test_indoor_sample_is_subset_of_input(spark, medium_dir):
    full_df, sample_df = (
        labelled.bernoulli_sample(spark, medium_dir, *rate_args)
        for rate_args in ([1.0], [])
    )
    assert sample_df.exceptAll(full_df).isEmpty()
    assert is_within_sampling_tolerance(sample_df.count(), full_df.count(), 0.633)


def test_training_set_and_export_contain_rebalanced_rows(spark, awkward_dir):
    training_df = labelled.extract_training_set(spark, awkward_dir)
    assert training_df.exceptAll(labelled.union_labelled(spark, awkward_dir)).isEmpty()
    assert training_df.count() == sum(
        row.kept_rows for row in labelled.rebalance_strata(spark, awkward_dir).collect()
    )
    exported_df = labelled.training_table_export(spark, awkward_dir)
    assert exported_df.columns == sorted(exported_df.columns)
    common_columns = [
        name for name in exported_df.columns if name in training_df.columns
    ]
    relabelled_df = training_df.withColumn("env_label", expr("if(y = 0, 'i', 'o')"))
    assert_same_rows(
        exported_df.select(*common_columns), relabelled_df.select(*common_columns)
    )


def test_rejects_invalid_sample_rate_and_replication_factor(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_stored_rows(spark.range(1), 1.5)
    with pytest.raises(ValueError, match="negative"):
        replicate(spark.range(1), -1)
