"""Distributed connected components, using the large-star and small-star steps of Kiveris et al. (2014)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from doorstep.llm.arrays import union_components
from doorstep.llm.frames import Columns, join_skewed_aggregate, map_batches
from doorstep.sources.workspace import materialize

EDGES_PER_TASK = 500_000

_BATCHES_PER_CHUNK = 100


def _contract_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract a partition's edges into star graphs with the same components, to reduce the number of iterations."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoint_indices = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        roots = nodes[
            union_components(np.arange(len(nodes)), *np.split(endpoint_indices, 2))
        ]
        yield nodes[nodes != roots], roots[nodes != roots]


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(named_struct('id', node, 'up', 1), named_struct('id', parent, 'up', 0)))"
    )
    return (
        endpoints_df.groupBy("id")
        .agg(expr("max(up) = 1 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node to the smallest parent of its parent, if there is one."""
    min_parents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    )
    joined_df = join_skewed_aggregate(edges_df, min_parents_df, "parent", how="left")
    return joined_df.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
    child_col = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return join_skewed_aggregate(edges_df, min_parents_df, "node").select(
        child_col.alias("node"), col("lowest").alias("parent")
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its connected component.

    Roots themselves get no row. Self-loops and edges with a null endpoint are ignored. Every iteration is materialized
    to shared storage, and the number of iterations is logarithmic in the length of the longest path.
    """
    edges_df = edges_df.toDF("node", "parent").filter("node != parent")
    while True:
        edges_df = materialize(edges_df)
        coalesced_df = edges_df.coalesce(edges_df.count() // edges_per_task + 1)
        edges_df = materialize(
            map_batches(
                coalesced_df, _contract_local_components, "node long, parent long"
            )
        )
        if _is_star_forest(edges_df):
            return edges_df.withColumnRenamed("parent", "root")
        edges_df = _small_star(_large_star(edges_df))
