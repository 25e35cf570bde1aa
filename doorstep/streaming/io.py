"""Streaming Parquet file sources, and sinks that append or upsert to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorstep.session import STREAM_DEFAULTS, with_defaults
from doorstep.sources import files
from doorstep.sources.revisions import UpsertTable
from doorstep.sources.tables import table_path
from doorstep.sources.workspace import scratch_scope


def read_stream(
    spark: SparkSession,
    folder: str,
    schema_ddl: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the given schema."""
    reader = spark.readStream.schema(schema_ddl)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


@dataclass(frozen=True)
class Sink:
    """The folder for a streaming job's tables and checkpoint, and its trigger interval.

    Without an ``interval`` (such as '1 minute'), the job processes all available data and stops.
    """

    folder: str
    interval: str | None = None

    def append(self, df: DataFrame, table_name: str) -> StreamingQuery:
        """Append every row exactly once to a table that ``read_table`` can read."""
        with with_defaults(df.sparkSession, STREAM_DEFAULTS):
            return (
                self._writer(df, table_name)
                .format("parquet")
                .start(table_path(self.folder, table_name))
            )

    def revise(
        self,
        df: DataFrame,
        name: str,
        table: UpsertTable,
        transform: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch_df, _batch_id: batch_df,
        mode: str = "append",
    ) -> StreamingQuery:
        """Upsert ``transform(batch_df, batch_id)`` into ``table`` exactly once per micro-batch.

        After a restart, ``transform`` may receive the last batch again. Its scratch tables are deleted after each batch.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # A replayed batch is already committed, but Spark only advances its state if the rows are computed.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope():
                table.commit(transform(batch_df, batch_id), batch_id)

        # A streaming query copies the session config when it starts.
        with with_defaults(df.sparkSession, STREAM_DEFAULTS):
            return (
                self._writer(df, name)
                .outputMode(mode)
                .foreachBatch(upsert_batch)
                .start()
            )

    def _writer(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation",
            files.join_path(self.folder, f"{table_name}.checkpoint"),
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
