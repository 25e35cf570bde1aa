"""Score rows with any Python model that has a ``predict`` method, such as one from scikit-learn."""

from collections.abc import Callable
from typing import Protocol

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType

from doorstep.columns import INDOOR, OUTDOOR
from doorstep.ml.dummies import DUMMY_INPUTS

INPUT_ORDER = tuple(sorted(DUMMY_INPUTS))


class Predictor(Protocol):
    """A model trained outside Spark."""

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return 0 (indoor) or 1 (outdoor) for each row of a matrix whose columns are in INPUT_ORDER."""


def score_with_external_model(
    features_df: DataFrame,
    load_model: Callable[[], Predictor],
    batch_size: int = 10_000,
) -> DataFrame:
    """Add a ``prediction`` column by running batch inference with an external model.

    ``load_model`` runs once per Python worker, so a large model is loaded there rather than serialized with the tasks.
    Any output other than 0 or 1, such as a probability, fails the job.
    """

    def make_predict_fn():
        model = load_model()

        def predict_batch(inputs: np.ndarray) -> np.ndarray:
            predictions = np.asarray(model.predict(inputs))
            invalid = predictions[~np.isin(predictions, (INDOOR, OUTDOOR))]
            if invalid.size:
                raise ValueError(
                    f"a model must predict {INDOOR} or {OUTDOOR}, but this one gave {invalid[0]}"
                )
            return predictions.astype(np.int32)

        return predict_batch

    predict_udf = predict_batch_udf(
        make_predict_fn,
        return_type=IntegerType(),
        batch_size=batch_size,
        input_tensor_shapes=[[len(INPUT_ORDER)]],
    )
    inputs = expr(f"array({', '.join(DUMMY_INPUTS[name] for name in INPUT_ORDER)})")
    return features_df.withColumn("prediction", predict_udf(inputs))


def score_wifi_baseline(features_df: DataFrame) -> DataFrame:
    """Add the baseline ``prediction`` that every model must beat: outdoor unless the phone is on Wi-Fi."""
    return features_df.withColumn(
        "prediction", 1 - expr(DUMMY_INPUTS["wifi_connected_t"])
    )
