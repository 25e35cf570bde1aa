"""Readers for the input tables: raw telemetry and labelled measurements."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorstep.concurrency import map_concurrently
from doorstep.sources import layouts
from doorstep.sources.tables import read_table


@dataclass(frozen=True)
class Telemetry:
    """The seven raw tables: the uploaded file registry, the measurements and one table per sensor type."""

    upload_files: DataFrame
    states: DataFrame
    state_gps: DataFrame
    state_cell: DataFrame
    state_wifi: DataFrame
    state_sens: DataFrame
    state_batt: DataFrame


def read_tables(
    spark: SparkSession, folder: str, names: tuple[str, ...]
) -> dict[str, DataFrame]:
    """Read several tables concurrently, since each requires a file listing and a Parquet footer read."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, folder, name), names
            ),
            strict=True,
        )
    )


def read_telemetry(spark: SparkSession, folder: str) -> Telemetry:
    """Read the raw telemetry tables from a folder."""
    return Telemetry(**read_tables(spark, folder, tuple(layouts.TELEMETRY)))


def union_labelled(tables: dict[str, DataFrame]) -> DataFrame:
    """Union labelled tables or streams by column name, recording each row's source table in ``origin``."""
    columns = layouts.column_names(layouts.LABELLED)
    tagged_dfs = (
        df.withColumn("origin", lit(name)).selectExpr("origin", *columns)
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the raw rows of the four labelled tables, adding an ``origin`` column."""
    return union_labelled(read_tables(spark, folder, layouts.LABELLED_TABLES))
