"""Tests for scoring with a stored neural network. The small networks are synthetic test data."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from doorstep.ml.networks import StoredNetwork
from doorstep.operators.metrics import CONFUSION_CELLS, auc_hard
from doorstep.plans.common import load_labelled_features
from doorstep.plans.scoring import network_quality
from doorstep.sources import layouts
from doorstep.sources.tables import create_small_dataframe
from tests.builders import get_physical_plan
from tests.compare import assert_same_rows

BIAS, ACCURACY, ON_WIFI = 0, 1, 63


def make_network(spark, weights) -> StoredNetwork:
    return StoredNetwork(
        create_small_dataframe(spark, weights, layouts.NETWORK_WEIGHTS)
    )


def test_inputs_are_positional_and_relu_applies_only_to_hidden_units(spark, small_dir):
    weights = [
        (2, 1, 2, -10.0),
        (1, 1, ACCURACY, 1.0),
        (1, 2, ON_WIFI, 1.0),
        (2, 1, 1, 2.0),
        (1, 1, BIAS, 3.0),
    ]
    accuracy_values = explode(lit([5.0, 2.0, -20.0, None, math.nan, -math.inf]))
    single_row_df = (
        load_labelled_features(spark, small_dir)
        .limit(1)
        .withColumn("wifi_connected_int", lit(1))
    )
    scored_df = make_network(spark, weights).score(
        single_row_df.withColumn("accuracy", accuracy_values)
    )
    expected = [(6.0, 1), (0.0, 0), (-10.0, 0), (-6.0, 0), (-6.0, 0), (None, None)]
    assert_same_rows(scored_df.select("raw_score", "prediction"), expected)


def test_scoring_does_not_shuffle(spark, small_dir):
    scored_df = StoredNetwork.read(spark, small_dir).score(
        load_labelled_features(spark, small_dir)
    )
    assert "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    ("weights", "complaint"),
    [
        ([], "numbered from 1"),
        ([(1, 1, BIAS, 1.0), (3, 1, BIAS, 1.0)], "numbered from 1"),
        ([(1, 1, BIAS, math.nan)], "finite"),
        ([(1, 1, BIAS, 1.0), (1, 1, BIAS, 2.0)], "only once"),
        ([(1, 2, BIAS, 1.0)], "one unit"),
        ([(1, 1, ON_WIFI + 1, 1.0)], "does not exist"),
        ([(1, 10**9, BIAS, 1.0), (2, 1, BIAS, 1.0)], "more than"),
    ],
)
def test_rejects_invalid_weights_table(spark, weights, complaint):
    with pytest.raises(ValueError, match=complaint):
        make_network(spark, weights)


def test_stored_network_beats_chance_on_labelled_rows(spark, medium_dir):
    per_table_df = network_quality(spark, medium_dir)
    pooled_df = per_table_df.agg(
        *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
        F.min("accuracy").alias("worst_accuracy")
    )
    assert min(pooled_df.select(auc_hard(), "worst_accuracy").first()) > 0.7
