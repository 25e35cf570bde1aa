"""Salted joins that spread skewed join keys across multiple tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from doorstep.columns import MEASUREMENT_KEY_COLUMNS
from doorstep.sources.tables import create_small_dataframe

SALT = "_salt"
_OWNER = "_owner"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def join_by_file(
    df: DataFrame,
    per_file_df: DataFrame,
    skewed_files: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Join batch or streaming measurements to one row per file, salting ``skewed_files`` by measurement."""
    if not skewed_files:
        return df.join(per_file_df, "id_file", how)
    num_salts = when(
        col("id_file").isin(*skewed_files), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    replicated_df = per_file_df.withColumn(
        SALT, explode(sequence(lit(0), num_salts - 1))
    )
    salted_df = df.withColumn(SALT, pmod(F.hash("id_state"), num_salts))
    # If ``per_file_df`` is already partitioned by file, Spark might reuse that for both sides and undo the salting.
    return salted_df.join(
        replicated_df.repartition("id_file", SALT), ["id_file", SALT], how
    ).drop(SALT)


class Salting:
    """Salts the skewed measurement keys of a multi-table join.

    Adaptive query execution cannot split the right side of a left join, nor a chain of joins that share
    one shuffle. Instead, the table with the most rows for a key (its owner) distributes them across the salts,
    and the other tables replicate their rows for that key to every salt. Non-skewed keys get salt 0.
    """

    def __init__(self, spark: SparkSession, owners: Mapping[tuple[int, int], str]):
        """``owners`` maps each skewed measurement key to the name of its owner table."""
        self._salts = get_shuffle_partitions(spark)
        owner_rows = ((*key, table_name) for key, table_name in owners.items())
        self._owners = create_small_dataframe(
            spark, owner_rows, f"id_file bigint, id_state bigint, {_OWNER} string"
        )

    def salted(self, table_name: str, df: DataFrame) -> DataFrame:
        """Add SALT to a table. Duplicates differ only by position, so pass a scan: its order is stable on retry."""
        owner = col(_OWNER)
        salts = (
            when(owner.isNull(), array(lit(0)))
            .when(owner == table_name, array(pmod(F.hash("_position"), self._salts)))
            .otherwise(sequence(lit(0), lit(self._salts - 1)))
        )
        is_unreplicated = (owner.isNull() | (owner == table_name)).alias(
            f"_in_{table_name}"
        )
        return (
            df.withColumn("_position", monotonically_increasing_id())
            .join(broadcast(self._owners), list(MEASUREMENT_KEY_COLUMNS), "left")
            .select(*df.columns, explode(salts).alias(SALT), is_unreplicated)
        )

    @staticmethod
    def unsalted(joined_df: DataFrame, table_names: Sequence[str]) -> DataFrame:
        """Drop the salt, along with the replicated rows that a left join kept for salts with no owner row."""
        flag_cols = [f"_in_{table_name}" for table_name in table_names]
        return joined_df.filter(" OR ".join(flag_cols)).drop(SALT, *flag_cols)
