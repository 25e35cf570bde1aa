"""Tests that training partitions stay close to the row limit, however well the data compresses."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from doorstep.ml import classifiers
from doorstep.ml.encoder import ENCODED_INPUTS, InputEncoderModel

ROWS, LIMIT = 6000, 500


@pytest.fixture
def copies(spark, set_conf) -> DataFrame:
    set_conf(classifiers.ROWS_PER_TASK_SETTING, LIMIT)
    return spark.range(ROWS).selectExpr(
        "int(id % 2) AS y", *(f"double(id % 2) AS {name}" for name in ENCODED_INPUTS)
    )


def assert_complete_and_bounded(df: DataFrame) -> None:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) <= 1.2 * LIMIT


def test_training_matrix_of_duplicates_has_bounded_partitions_and_stable_order(copies):
    matrix = classifiers.build_training_matrix(InputEncoderModel(), copies)
    assert_complete_and_bounded(matrix)
    assert matrix.select("y").collect() == matrix.select("y").collect()


def test_fit_on_vectors_bounds_partition_sizes(copies, monkeypatch):
    classifier = classifiers.create_classifier(
        classifiers.GBT, {"iterations": 1, "max_depth": 1}
    )
    fit_inputs = []
    original_fit = classifier.fit
    monkeypatch.setattr(
        classifier, "fit", lambda df: fit_inputs.append(df) or original_fit(df)
    )
    classifiers.fit_on_vectors(classifier, InputEncoderModel().assemble(copies))
    assert_complete_and_bounded(*fit_inputs)
