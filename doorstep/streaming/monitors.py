"""Streaming aggregates for monitoring. Each micro-batch upserts only the aggregates that changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from doorstep.functions.categories import clean_category
from doorstep.functions.times import hour_start
from doorstep.ml.forests import StoredForests
from doorstep.operators.features import add_labelled_features
from doorstep.operators.labelled import prepare_labelled
from doorstep.operators.metrics import auc_hard, confusion_counts
from doorstep.rules import DEFAULT_RULES, FeatureRules
from doorstep.sources import files
from doorstep.sources.inputs import union_labelled
from doorstep.sources.revisions import UpsertTable
from doorstep.streaming.io import Sink

QUALITY_TABLE = "forest_quality"
INTAKE_TABLE = "hourly_intake"


def get_quality_table(spark: SparkSession, sink: Sink) -> UpsertTable:
    """Return the table that ``stream_quality`` upserts into."""
    schema = "model string, tn bigint, fp bigint, fn bigint, tp bigint, auc_hard double"
    return UpsertTable(
        spark, files.join_path(sink.folder, QUALITY_TABLE), schema, ["model"]
    )


def get_intake_table(spark: SparkSession, sink: Sink) -> UpsertTable:
    """Return the table that ``stream_intake`` upserts into."""
    schema = "hour_start bigint, stype_cat string, n_rows bigint, n_measurements bigint"
    return UpsertTable(
        spark,
        files.join_path(sink.folder, INTAKE_TABLE),
        schema,
        ["hour_start", "stype_cat"],
    )


def stream_quality(
    labelled_streams: dict[str, DataFrame],
    forests: StoredForests,
    sink: Sink,
    rules: FeatureRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Track each forest's confusion counts and ``auc_hard`` over streams of labelled rows, keyed by table name."""
    features_df = add_labelled_features(
        prepare_labelled(union_labelled(labelled_streams)), rules
    )
    metrics_df = confusion_counts(forests.score(features_df)).withColumn(
        "auc_hard", auc_hard()
    )
    return sink.revise(
        metrics_df,
        QUALITY_TABLE,
        get_quality_table(metrics_df.sparkSession, sink),
        mode="update",
    )


def stream_intake(states_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Count rows and distinct measurements in a ``states`` stream, per UTC hour and trigger type.

    Structured Streaming has no exact distinct count, so a copy of the stream is deduplicated through the
    state store, flagged, unioned with the original and counted separately.
    """
    hourly_df = states_df.filter(col("stime").isNotNull()).select(
        hour_start(col("stime")).alias("hour_start"),
        clean_category("stype").alias("stype_cat"),
        "id_file",
        "id",
    )
    is_first = col("first")
    counts_df = (
        hourly_df.withColumn("first", lit(False))
        .unionByName(hourly_df.dropDuplicates().withColumn("first", lit(True)))
        .groupBy("hour_start", "stype_cat")
        .agg(
            count_if(~is_first).alias("n_rows"),
            count_if(is_first).alias("n_measurements"),
        )
    )
    return sink.revise(
        counts_df,
        INTAKE_TABLE,
        get_intake_table(counts_df.sparkSession, sink),
        mode="update",
    )
