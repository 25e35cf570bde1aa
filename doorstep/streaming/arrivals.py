"""Storage for streamed measurements, indexed so that a micro-batch can find its adjacent rows without a full scan.

A late row can belong anywhere in its file, so all rows are retained. They are stored in a table rather than in per-file
streaming state, where a very large file would become one huge value in a single task. Each file is split into blocks of
ids, and a small index lists the existing blocks. A row's neighbours are in its own block or in the nearest existing
block on either side.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, shiftleft, shiftright, when

from doorstep.columns import MEASUREMENT_KEY_COLUMNS
from doorstep.operators.narrowing import file_id_bucket
from doorstep.operators.neighbours import TRACE_ORDER
from doorstep.operators.ordering import NEXT, PREVIOUS
from doorstep.operators.slices import Traces
from doorstep.sources import files, layouts
from doorstep.sources.revisions import REVISION, UpsertTable
from doorstep.sources.workspace import materialize

BLOCK_BITS = 14

DISTURBED = "disturbed"


def _state_block_id() -> Column:
    return shiftright("id_state", BLOCK_BITS)


def _with_adjacent_new_flags(df: DataFrame, batch_id: int) -> DataFrame:
    """Return the distinct keys, flagging whether each key and its adjacent keys are ``new`` in this batch."""
    keys_df = df.groupBy(*MEASUREMENT_KEY_COLUMNS).agg(
        (F.max(REVISION) == batch_id).alias("new")
    )
    return Traces.of(keys_df).with_adjacent_rows(["id_state"], ["new"])


class MeasurementStore:
    """Stores extracted measurements and their block index in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        file_bucket = file_id_bucket()
        self._rows = UpsertTable(
            spark,
            files.join_path(folder, "rows"),
            layouts.MEASUREMENTS,
            cluster=[file_bucket, _state_block_id()],
        )
        # In the index, id_state holds the block id instead of a measurement id.
        index_schema = "id_file bigint, id_state bigint"
        self._blocks = UpsertTable(
            spark,
            files.join_path(folder, "blocks"),
            index_schema,
            MEASUREMENT_KEY_COLUMNS,
            [file_bucket],
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store and index a micro-batch, unless it is already committed."""
        self._rows.commit(batch_df, batch_id)
        blocks_df = self._rows.revision(batch_id).select(
            "id_file", _state_block_id().alias("id_state")
        )
        self._blocks.commit(blocks_df.distinct(), batch_id)

    def surroundings(self, batch_id: int) -> DataFrame:
        """Return the rows in the blocks that the latest batch wrote to and in their adjacent blocks."""
        index_df = _with_adjacent_new_flags(
            self._blocks.history(near=self._blocks.revision(batch_id)), batch_id
        )
        block_start_id = shiftleft("id_state", BLOCK_BITS).alias("id_state")
        blocks_df = materialize(
            index_df.filter(f"new OR {PREVIOUS}.new OR {NEXT}.new").select(
                "id_file", block_start_id
            )
        )
        history_df, block_keys_df = (
            df.withColumn("block", _state_block_id())
            for df in (self._rows.history(near=blocks_df), blocks_df)
        )
        return history_df.join(
            block_keys_df.drop("id_state"), ["id_file", "block"], "left_semi"
        ).drop("block")


def flag_affected_measurements(context_df: DataFrame, batch_id: int) -> Traces:
    """Flag as DISTURBED the measurements whose predecessor may have changed: the batch's rows and their successors.

    The flags reuse the shuffle and sort that the neighbour features already require. Only skewed files need a join.
    """
    traces = Traces.of(context_df)
    trace_window = Window.partitionBy(*traces.slices.key).orderBy("id_state")
    latest_new_rank = F.max(when(col(REVISION) == batch_id, col("_rank"))).over(
        trace_window
    )
    flagged_df = (
        traces.dealt.sortWithinPartitions(*traces.slices.key, *TRACE_ORDER)
        .withColumn("_rank", dense_rank().over(trace_window))
        .withColumn(DISTURBED, col("_rank") - latest_new_rank <= 1)
        .drop("_rank")
    )
    if traces.lumpy is None:
        return replace(traces, dealt=flagged_df)
    keys_df = _with_adjacent_new_flags(traces.lumpy, batch_id)
    key_flags_df = keys_df.selectExpr(
        *MEASUREMENT_KEY_COLUMNS, f"new OR {PREVIOUS}.new AS {DISTURBED}"
    )
    return replace(
        traces,
        dealt=flagged_df,
        lumpy=traces.lumpy.join(key_flags_df, list(MEASUREMENT_KEY_COLUMNS)),
    )
