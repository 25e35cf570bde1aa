"""Join measurements with their GPS fixes across any number of micro-batches.

Late rows must never be dropped, so all rows are retained. A stream-stream join would read and write them one by one
in the state store. Persisting them to a Parquet table instead allows bulk writes and an ordinary batch join.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from doorstep.operators import narrowing
from doorstep.operators.extraction import (
    REQUIRED_TABLES,
    normalize_telemetry_tables,
    join_states_with_gps,
)
from doorstep.sources.inputs import Telemetry
from doorstep.sources.revisions import REVISION, UpsertTable


def union_states_and_gps(telemetry: Telemetry) -> DataFrame:
    """Union ``states`` and ``state_gps`` (batch or streaming), tagging each row with its source ``table_name``."""
    tables = normalize_telemetry_tables(telemetry)
    states_df, gps_df = (
        tables[name].withColumn("table_name", lit(name)) for name in REQUIRED_TABLES
    )
    return states_df.unionByName(gps_df, allowMissingColumns=True)


def store_and_locate_batch(
    telemetry: Telemetry, batch_df: DataFrame, batch_id: int, table_path: str
) -> DataFrame:
    """Commit a ``union_states_and_gps`` batch to ``table_path`` and return the state-GPS matches involving its rows."""
    arrivals_table = UpsertTable(
        batch_df.sparkSession, table_path, batch_df.schema.toNullable().toDDL()
    )
    arrivals_table.commit(batch_df, batch_id)
    new_df = arrivals_table.revision(batch_id)
    history_df = narrowing.build_file_filter(new_df)(arrivals_table.history())

    def join_with_gps(states_df: DataFrame, gps_df: DataFrame) -> DataFrame:
        states_df = states_df.filter("table_name = 'states'").withColumnRenamed(
            "id_state", "id"
        )
        return join_states_with_gps(
            replace(
                telemetry,
                states=states_df,
                state_gps=gps_df.filter("table_name = 'state_gps'"),
            )
        )

    return join_with_gps(new_df, history_df).unionByName(
        join_with_gps(history_df.filter(col(REVISION) < batch_id), new_df)
    )
