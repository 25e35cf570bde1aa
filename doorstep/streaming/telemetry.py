"""Streaming queries that extract, enrich and classify measurements."""

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorstep.columns import MEASUREMENT_KEY_COLUMNS
from doorstep.jobs.extraction import MEASUREMENTS
from doorstep.jobs.scoring import PREDICTIONS, PREDICTION_COLUMNS
from doorstep.ml.classifiers import score
from doorstep.ml.forests import StoredForests
from doorstep.operators.extraction import enrich_located_states
from doorstep.operators.neighbours import add_neighbour_features
from doorstep.rules import DEFAULT_RULES, FeatureRules
from doorstep.sources import files, layouts
from doorstep.sources.inputs import Telemetry
from doorstep.sources.revisions import UpsertTable
from doorstep.sources.workspace import materialize
from doorstep.streaming.arrivals import (
    DISTURBED,
    MeasurementStore,
    flag_affected_measurements,
)
from doorstep.streaming.io import Sink
from doorstep.streaming.pairing import store_and_locate_batch, union_states_and_gps

LAG_TABLE = "lag_features"

_LAG_SCHEMA = """
    id_file bigint, id_state bigint, stime_sec bigint, ltime_sec bigint,
    lag_ltime bigint, lag_speed double, lag_lat double, lag_lon double, lag_activity string
"""


def get_measurement_table(spark: SparkSession, sink: Sink) -> UpsertTable:
    """Return the table that ``stream_measurements`` appends to."""
    return UpsertTable(
        spark, files.join_path(sink.folder, MEASUREMENTS), layouts.MEASUREMENTS
    )


def stream_measurements(
    telemetry: Telemetry, sink: Sink, rules: FeatureRules = DEFAULT_RULES
) -> StreamingQuery:
    """Join the ``states`` and ``state_gps`` streams and append the enriched rows to the measurement table.

    Both sides are persisted, so a state and its GPS fix are joined no matter how late either arrives. Each joined
    batch then reads only the rows it needs from the other five tables.
    """

    def transform_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        located_df = store_and_locate_batch(
            telemetry,
            batch_df,
            batch_id,
            files.join_path(sink.folder, f"{MEASUREMENTS}.arrivals"),
        )
        return enrich_located_states(located_df, telemetry, rules)

    return sink.revise(
        union_states_and_gps(telemetry),
        MEASUREMENTS,
        get_measurement_table(telemetry.states.sparkSession, sink),
        transform_batch,
    )


def stream_predictions(
    features_df: DataFrame, model: Model | StoredForests, sink: Sink
) -> StreamingQuery:
    """Score each feature row with a trained model or a single stored forest and append it to ``PREDICTIONS``."""
    scored_df = (
        model.score(features_df)
        if isinstance(model, StoredForests)
        else score(model, features_df)
    )
    return sink.append(scored_df.select(*PREDICTION_COLUMNS), PREDICTIONS)


def get_lag_table(spark: SparkSession, sink: Sink) -> UpsertTable:
    """Return the table that ``stream_lags`` upserts into."""
    return UpsertTable(
        spark,
        files.join_path(sink.folder, LAG_TABLE),
        _LAG_SCHEMA,
        MEASUREMENT_KEY_COLUMNS,
    )


def stream_lags(
    measurements_df: DataFrame, sink: Sink, rules: FeatureRules = DEFAULT_RULES
) -> StreamingQuery:
    """Upsert lag features for a stream of extracted measurements, handling out-of-order arrivals.

    Each batch reads only the stored rows near its own, and writes only its measurements and their direct successors.
    """

    def transform_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        store = MeasurementStore(
            batch_df.sparkSession, files.join_path(sink.folder, f"{LAG_TABLE}.arrivals")
        )
        store.add(batch_df, batch_id)
        context_df = materialize(store.surroundings(batch_id))
        return add_neighbour_features(
            flag_affected_measurements(context_df, batch_id), rules
        ).filter(DISTURBED)

    return sink.revise(
        measurements_df,
        LAG_TABLE,
        get_lag_table(measurements_df.sparkSession, sink),
        transform_batch,
    )
