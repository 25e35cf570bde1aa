"""Score rows with externally trained forests stored as a table of nodes.

The table has columns ``model``, ``tree``, ``node``, ``feature``, ``threshold`` and ``outdoor_permille``.
Traversal starts at node 1 and moves from n to 2n if the input named by ``feature`` is at most ``threshold``,
otherwise to 2n + 1. It stops at a node whose split is incomplete, references an unknown feature or leads to
a missing child; that node's ``outdoor_permille`` is the tree's vote. Trees without node 1 are ignored.
"""

from collections import Counter
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, posexplode

from doorstep.functions.wide import isolate_codegen_stage
from doorstep.ml.dummies import DUMMY_INPUTS
from doorstep.operators.metrics import predicted_class
from doorstep.sources import layouts
from doorstep.sources.tables import read_table

FOREST_TABLE = "legacy_trees"
ROOT_NODE_ID = 1
PERMILLE = 1000

# Every worker holds the forests in memory, at 24 bytes per node. The limit guards against loading a non-model table.
MAX_NODES = 20_000_000

# Maximum number of (row, tree) pairs traversed in one vectorized step.
_MAX_TRAVERSALS_PER_BATCH = 1 << 16


class _FlatForests(NamedTuple):
    """All nodes flattened into arrays. Where traversal stops, a node points to itself as its child."""

    tree_counts: dict[str, int]
    inputs: list[str]
    roots: np.ndarray
    depth: int
    slots: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    votes: np.ndarray


def _flatten_forests(nodes: pd.DataFrame) -> _FlatForests:
    nodes = nodes.sort_values(["model", "tree", "node"], ignore_index=True)
    tree_ids = nodes.groupby(["model", "tree"]).ngroup().to_numpy()
    node_ids = nodes["node"].to_numpy(np.uint64)
    is_split = (
        nodes["feature"].isin(list(DUMMY_INPUTS)) & nodes["threshold"].notna()
    ).to_numpy()
    slots, inputs = pd.factorize(nodes["feature"].where(is_split))
    index = pd.MultiIndex.from_arrays([tree_ids, node_ids])
    child_idx = np.stack(
        [
            index.get_indexer(
                pd.MultiIndex.from_arrays([tree_ids, 2 * node_ids + side])
            )
            for side in (0, 1)
        ]
    )
    return _FlatForests(
        tree_counts=dict(Counter(nodes["model"][node_ids == ROOT_NODE_ID])),
        inputs=list(inputs),
        roots=np.flatnonzero(node_ids == ROOT_NODE_ID),
        depth=int(node_ids[is_split].max(initial=0)).bit_length(),
        slots=slots.clip(0).astype(np.int32),
        thresholds=nodes["threshold"].to_numpy(np.float64),
        children=np.where(is_split & (child_idx >= 0), child_idx, nodes.index)
        .T.astype(np.int32)
        .ravel(),
        votes=nodes["outdoor_permille"].to_numpy(np.int32),
    )


def _predict_forest_probabilities(forests: _FlatForests) -> Column:
    """Return an array column of each forest's outdoor probability. Traversal is vectorized over rows and trees."""
    tree_counts, inputs, roots, depth, slots, thresholds, children, votes = forests
    forest_sizes = np.array(list(tree_counts.values()))

    @arrow_udf("array<double>")
    def average_votes(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy()
        vote_sums = []
        chunk_size = max(1, _MAX_TRAVERSALS_PER_BATCH // len(roots))
        for offsets in np.split(
            np.arange(len(batch)) * (len(inputs) + 1),
            range(chunk_size, len(batch), chunk_size),
        ):
            node_idx = np.tile(roots, (len(offsets), 1))
            for _ in range(depth):
                node_idx = children.take(
                    2 * node_idx
                    + (
                        values.take(offsets[:, None] + slots.take(node_idx))
                        > thresholds.take(node_idx)
                    )
                )
            vote_sums.append(
                np.add.reduceat(
                    votes.take(node_idx),
                    forest_sizes.cumsum() - forest_sizes,
                    axis=1,
                    dtype=np.int64,
                )
            )
        probs = np.concatenate(vote_sums) / (PERMILLE * forest_sizes)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * len(forest_sizes), probs.ravel()
        )

    inputs_sql = ", ".join(
        [*(DUMMY_INPUTS[name] for name in inputs), isolate_codegen_stage("0D")]
    )
    return average_votes(expr(f"array({inputs_sql})"))


class StoredForests:
    """One or more forest models backed by a table of nodes."""

    def __init__(self, nodes_df: DataFrame):
        self.nodes = nodes_df.select(*layouts.column_names(layouts.FOREST_NODES))

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, table: str = FOREST_TABLE
    ) -> "StoredForests":
        """Load the forests from a saved table."""
        return cls(read_table(spark, folder, table))

    @cached_property
    def _flat(self) -> _FlatForests:
        arrow_table = (
            self.nodes.where(col("node") >= ROOT_NODE_ID).limit(MAX_NODES + 1).toArrow()
        )
        if len(arrow_table) > MAX_NODES:
            raise ValueError(
                f"the forests have more than {MAX_NODES} nodes, which is more than a worker should hold"
            )
        return _flatten_forests(arrow_table.to_pandas())

    @property
    def tree_counts(self) -> dict[str, int]:
        """The number of trees in each model."""
        return self._flat.tree_counts

    def only(self, model_name: str) -> "StoredForests":
        """Return only the forest with the given name."""
        if model_name not in self.tree_counts:
            raise ValueError(f"there is no stored forest named {model_name!r}")
        return StoredForests(self.nodes.where(col("model") == model_name))

    def newest(self) -> "StoredForests":
        """Return the forest whose name sorts last."""
        if not self.tree_counts:
            raise ValueError("no stored forest has a tree with a root")
        return self.only(max(self.tree_counts))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return one row per input row and forest, adding ``model``, outdoor ``probability`` and ``prediction``.

        The query plan does not depend on forest size. It needs no shuffle and supports streaming DataFrames.
        """
        probs = (
            _predict_forest_probabilities(self._flat)
            if self.tree_counts
            else array().cast("array<double>")
        )
        model_name = lit(list(self.tree_counts)).cast("array<string>")[col("_model_no")]
        scored_df = features_df.select(
            "*", posexplode(probs).alias("_model_no", "probability")
        )
        prediction = predicted_class(col("probability")).alias("prediction")
        return scored_df.select(
            *features_df.columns, model_name.alias("model"), "probability", prediction
        )
