"""Exact top-k vector search using one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard
for one block. A query first searches a single shard. Its k-th best score there becomes a lower bound for all other
shards, which prunes bounding boxes from the start and filters out results that cannot reach the top k.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from doorstep.llm import kd_tree
from doorstep.llm.arrays import sizes_to_offsets, offsets_to_row_indices, concat_ranges
from doorstep.sources.workspace import materialize

# Target size of a shard or query block, in total vector components (rows x dimensions).
SHARD_VALUES = 1 << 20

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _clean_embeddings(df: DataFrame, id_column: str) -> DataFrame:
    typed_df = df.select(
        col(id_column).cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = typed_df.filter(col(id_column).isNotNull() & is_finite)
    return materialize(
        valid_df.groupBy(id_column).agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[offsets_to_row_indices(sizes_to_offsets(sizes)), concat_ranges(0, sizes)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _hash_partition_id(id_column: str, salt: str, num_partitions: int) -> Column:
    return pmod(xxhash64(id_column, lit(salt)), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_self: bool = True,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` has ``query_id`` and ``embedding``. The score is the inner
    product, or the negative squared distance for the ``euclidean`` metric. Ties are broken by the smaller id. With
    ``exclude_self``, a query never matches the vector with the same id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep the vector
    that sorts first. Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    if k < 1 or metric not in kd_tree.METRICS:
        raise ValueError(
            f"k must be positive and the metric one of {', '.join(kd_tree.METRICS)}; got {k}, {metric!r}"
        )
    vectors, queries = _clean_embeddings(vectors, "vec_id"), _clean_embeddings(
        queries, "query_id"
    )
    shapes = [
        df.agg(count("*"), F.max(size("embedding"))).first()
        for df in (vectors, queries)
    ]
    dim = max(max_dim or 1 for _, max_dim in shapes)
    num_shards, num_blocks = (
        max(1, math.ceil(num_rows * dim / shard_values)) for num_rows, _ in shapes
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        shard = shard.sort_by("vec_id")
        self_indices = (
            pc.index_in(block["query_id"], shard["vec_id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        vector_matrix = _to_matrix(shard["embedding"], dim)
        query_matrix = _to_matrix(block["embedding"], dim)
        excluded_indices = np.where(exclude_self, self_indices, -1)
        min_scores = block["floor"].fill_null(-np.inf).to_numpy()
        query_indices, vector_indices, scores = kd_tree.search(
            vector_matrix,
            query_matrix,
            min_scores,
            excluded_indices,
            k,
            kd_tree.METRICS[metric],
        )
        return pa.table(
            [
                block["query_id"].take(query_indices),
                shard["vec_id"].take(vector_indices),
                scores,
            ],
            schema=_RESULT_SCHEMA,
        )

    def search_assigned_shards(
        routed_queries: DataFrame, blocks_per_shard: int
    ) -> DataFrame:
        replicated_vectors = vectors.select(
            "*",
            _hash_partition_id("vec_id", "shard", num_shards).alias("shard"),
            _explode_partition_ids(blocks_per_shard).alias("block"),
        )
        partitioned_queries = routed_queries.withColumn(
            "block", _hash_partition_id("query_id", "block", blocks_per_shard)
        )
        cogrouped = replicated_vectors.groupBy("shard", "block").cogroup(
            partitioned_queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )

    initial_shard = _hash_partition_id("query_id", "home", num_shards)
    candidates = search_assigned_shards(
        queries.withColumns({"floor": lit(-math.inf), "shard": initial_shard}),
        math.ceil(num_blocks / num_shards),
    )
    if num_shards > 1:
        candidates = materialize(candidates)
        lower_bounds = candidates.groupBy("query_id").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        replicated_queries = queries.join(lower_bounds, "query_id", "left").withColumn(
            "shard", _explode_partition_ids(num_shards)
        )
        candidates = candidates.union(
            search_assigned_shards(
                replicated_queries.filter(col("shard") != initial_shard), num_blocks
            )
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
