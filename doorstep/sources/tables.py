"""Named Parquet tables. The table ``states`` in a folder is the file or directory ``states.parquet``."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.concurrency import map_concurrently
from doorstep.sources import files

WRITE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def table_path(folder: str, name: str) -> str:
    """Return the path of a named table."""
    return files.join_path(folder, f"{name}.parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table, inferring the schema from its files unless one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def save_table(
    rows: DataFrame,
    folder: str,
    name: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Save ``rows`` as a table and return the saved table.

    With ``partition_by``, each value gets its own directory, which allows partition pruning. Rows are
    rebalanced first, so small partitions produce few files and a skewed partition is written by many tasks.
    """
    if mode not in WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
        )
    path = table_path(folder, name)
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    output_df.write.mode(mode).option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=partition_by or None
    )
    return read_table(rows.sparkSession, folder, name, rows.schema).select(
        *rows.columns
    )


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Save several tables concurrently, each under its name, and return the saved tables."""
    spark = next(iter(tables.values())).sparkSession
    saved_dfs = map_concurrently(
        spark, lambda name: save_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, saved_dfs, strict=True))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table is its total file size. No data is read."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Using Arrow gives Spark accurate size statistics and runs no task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
