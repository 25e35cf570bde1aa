"""DataFrame utilities shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    col,
    create_map,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.llm.arrays import chunk_by_size
from doorstep.sources.workspace import materialize

# Limit how much text a task processes at a time to keep its arrays small. A single longer text is never split.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048

ID_FILTER_SLOTS = 1 << 22
MAX_STRATA = 1000
_SAMPLE_FILES = 8

Columns = Sequence[np.ndarray | pa.Array | list]


def _slice_by_size(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return chunk_by_size(np.maximum(sizes, SLICE_BYTES // SLICE_ROWS), SLICE_BYTES)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, cast to ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and cast its output to ``schema_ddl``."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_text_batches(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Like ``map_batches``, but slice the batches to bound the amount of ``text`` in each."""
    return map_batches(
        docs,
        lambda batches: func(
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_by_size(batch["text"])
        ),
        schema_ddl,
    )


def annotate_documents(
    docs: DataFrame, func: Callable[..., Columns], schema_ddl: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns of ``schema_ddl``, computed by ``func(texts, *extra_cols)`` for each slice of the documents.

    They replace existing columns of the same name. All other columns stay in the JVM, and nothing is shuffled.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def annotate_udf(*inputs: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(
                func(*(column[row_slice] for column in inputs)), arrow_schema
            )
            for row_slice in _slice_by_size(inputs[0])
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    passthrough_cols = [
        quoted_col(name) for name in docs.drop(*spark_schema.names).columns
    ]
    # Wrapping the UDF in a generator (inline) stops the optimizer from re-evaluating it for a filter on its result.
    return docs.select(
        *passthrough_cols,
        inline(array(annotate_udf(col("text").cast("string"), *extra_cols))),
    )


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from every column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string")).where(
        "doc_id IS NOT NULL"
    )


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its plan contains a shuffle, so that a retried task reads the rows in the same order."""
    return (
        materialize(df)
        if "Exchange" in df._jdf.queryExecution().executedPlan().toString()
        else df
    )


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``keys``, where a single key value may account for most of the rows.

    Using a struct as the join key forces a separate shuffle of the aggregate, which Spark needs to split a skewed key.
    """
    keyed_agg = agg_df.withColumn("summary_key", struct(*keys)).drop(*keys)
    return df.join(keyed_agg, struct(*keys) == col("summary_key"), how).drop(
        "summary_key"
    )


def prefilter_by_ids(
    df: DataFrame, ids_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Keep all rows whose id is in ``ids_df``, plus some false positives, without shuffling ``df``.

    Broadcasts a set of at most ID_FILTER_SLOTS hash slots. The false positive rate grows with the number of ids.
    """
    slot = pmod(xxhash64(id_column), lit(ID_FILTER_SLOTS))
    slots_df = ids_df.select(slot.alias("wanted_slot")).distinct()
    return df.join(broadcast(slots_df), slot == slots_df["wanted_slot"], "left_semi")


def stratified_hash_sample(
    df: DataFrame, limit: int, stratum: Column | None = None
) -> DataFrame:
    """Return a materialized sample of at most ``limit`` distinct rows per ``stratum``, ranked from 1 in ``place``.

    The rows with the smallest hashes are selected, regardless of partitioning. Rows are downsampled before the
    shuffle, so even a heavily skewed stratum sends little more than its limit to one task.
    """
    columns = [quoted_col(name) for name in df.columns]
    hashed = df.select(
        xxhash64(lit(0) if stratum is None else stratum).alias("stratum"),
        (xxhash64(*columns, lit("sample")) / 2.0**64 + 0.5).alias("draw"),
        struct(*columns).alias("row"),
    )
    stratum_sizes = (
        hashed.groupBy("stratum")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_STRATA + 1)
        .collect()
    )
    if len(stratum_sizes) > MAX_STRATA:
        raise ValueError(f"cannot sample more than {MAX_STRATA} classes")
    sampling_rates = create_map(
        *(
            lit(value)
            for key, size in stratum_sizes
            for value in (key, (1.5 * limit + 100) / size)
        )
    )
    sampling_rate = sampling_rates.cast("map<long, double>")[col("stratum")]
    downsampled = hashed.where(col("draw") < sampling_rate).dropDuplicates(
        ["stratum", "draw"]
    )
    rank = (
        row_number().over(Window.partitionBy("stratum").orderBy("draw")).alias("place")
    )
    sample = downsampled.select("row.*", rank).where(col("place") <= limit)
    return materialize(sample.repartition(_SAMPLE_FILES))
