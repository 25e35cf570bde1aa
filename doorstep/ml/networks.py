"""Score rows with an externally trained neural network stored as a table of weights.

The table has columns ``layer``, ``unit``, ``from_unit`` and ``weight``. Layers and units are 1-indexed. ``from_unit``
is a unit in the previous layer, or 0 for the bias, and missing weights default to 0. Unlike a forest, the network
identifies its inputs by position only: they follow INPUT_ORDER and are unscaled. Hidden layers use ReLU activation.
The output layer has a single unit, and a positive weighted sum means outdoor.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from doorstep.functions.wide import isolate_codegen_stage
from doorstep.ml.dummies import DUMMY_INPUTS
from doorstep.ml.external import INPUT_ORDER
from doorstep.sources import layouts
from doorstep.sources.tables import read_table

NETWORK_TABLE = "external_net"

# Every worker holds the dense weight matrices, including weights missing from the table, at 8 bytes per weight.
MAX_WEIGHTS = 20_000_000


def _matrices(weights: pd.DataFrame) -> list[np.ndarray]:
    """Validate the weights and build one matrix per layer: a bias row, then one row per unit in the previous layer."""
    layers = [layer for _, layer in weights.groupby("layer")]
    if (
        not layers
        or weights["layer"].min() != 1
        or weights["layer"].max() != len(layers)
    ):
        raise ValueError(
            "a network needs layers that are numbered from 1 without a gap"
        )
    if (
        not np.isfinite(weights["weight"]).all()
        or weights.duplicated(["layer", "unit", "from_unit"]).any()
    ):
        raise ValueError("every weight must be finite and be given only once")
    layer_sizes = [len(INPUT_ORDER), *(int(layer["unit"].max()) for layer in layers)]
    if layer_sizes[-1] != 1:
        raise ValueError(f"the last layer must have one unit, not {layer_sizes[-1]}")
    if sum((n_in + 1) * n_out for n_in, n_out in pairwise(layer_sizes)) > MAX_WEIGHTS:
        raise ValueError(
            f"the network has more than {MAX_WEIGHTS} weights, which is more than a worker should hold"
        )

    matrices = []
    for layer, (n_in, n_out) in zip(layers, pairwise(layer_sizes), strict=True):
        if layer["unit"].min() < 1 or not layer["from_unit"].between(0, n_in).all():
            raise ValueError(
                f"layer {len(matrices) + 1} names a unit that does not exist"
            )
        matrices.append(np.zeros((n_in + 1, n_out)))
        matrices[-1][layer["from_unit"], layer["unit"] - 1] = layer["weight"]
    return matrices


def _compute_raw_score(matrices: list[np.ndarray]) -> Column:
    """Return the output unit's weighted sum, or null if that sum or any input is not finite."""

    @arrow_udf("double")
    def forward_pass(batch: pa.Array) -> pa.Array:
        activations = inputs = batch.flatten().to_numpy().reshape(-1, len(INPUT_ORDER))
        with np.errstate(invalid="ignore", over="ignore"):
            for matrix in matrices:
                weighted_sums = activations @ matrix[1:] + matrix[0]
                activations = np.maximum(weighted_sums, 0)
        return pa.array(
            weighted_sums[:, 0],
            mask=~(np.isfinite(inputs).all(axis=1) & np.isfinite(weighted_sums[:, 0])),
        )

    *other_exprs, last_expr = (DUMMY_INPUTS[name] for name in INPUT_ORDER)
    return forward_pass(
        expr(f"array({', '.join(other_exprs)}, {isolate_codegen_stage(last_expr)})")
    )


class StoredNetwork:
    """A neural network backed by a table of weights. The table is validated on construction, before any scoring."""

    def __init__(self, weights: DataFrame):
        arrow_table = (
            weights.select(*layouts.column_names(layouts.NETWORK_WEIGHTS))
            .limit(MAX_WEIGHTS + 1)
            .toArrow()
        )
        self._matrices = _matrices(arrow_table.to_pandas())

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, table: str = NETWORK_TABLE
    ) -> "StoredNetwork":
        """Load the network from a saved table."""
        return cls(read_table(spark, folder, table))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``raw_score`` (the output unit's weighted sum) and ``prediction`` columns.

        Both are null if a reading is infinite. The query plan needs no shuffle and supports streaming DataFrames.
        """
        scored_df = features_df.withColumn(
            "raw_score", _compute_raw_score(self._matrices)
        )
        return scored_df.withColumn("prediction", (col("raw_score") > 0).cast("int"))
