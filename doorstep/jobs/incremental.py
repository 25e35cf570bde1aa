"""Update predictions incrementally as measurement deliveries arrive, rescoring only the affected files."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from doorstep.ml.forests import StoredForests
from doorstep.operators.extraction import filter_telemetry_by_files
from doorstep.operators.features import extract_measurement_features
from doorstep.operators.narrowing import file_id_bucket
from doorstep.rules import DEFAULT_RULES, FeatureRules
from doorstep.session import JOIN_DEFAULTS, with_defaults
from doorstep.sources import files, layouts
from doorstep.sources.inputs import Telemetry
from doorstep.sources.revisions import UpsertTable
from doorstep.sources.workspace import scratch_scope

_PREDICTIONS_SCHEMA = f"{layouts.VERDICTS}, delivery int"


def get_predictions_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the predictions table in ``base_dir``. ``delivery`` is the latest delivery to affect the row's file."""
    return UpsertTable(
        spark,
        files.join_path(base_dir, "predictions"),
        _PREDICTIONS_SCHEMA,
        key=["id_file"],
    )


def merge_delivery(
    telemetry: Telemetry,
    delivery_id: int,
    forest: StoredForests,
    base_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> None:
    """Score a delivery and upsert the predictions in ``base_dir``. ``telemetry.states`` holds only the new rows.

    A new row changes the features of adjacent rows, so each affected file is rescored from its full history.
    The merge is idempotent: an interrupted merge can be retried, and repeating a completed one is a no-op.
    """
    spark = telemetry.states.sparkSession
    predictions_table = get_predictions_table(spark, base_dir)
    if predictions_table.has(delivery_id):
        return
    states_schema = layouts.TELEMETRY["states"]
    states_table = UpsertTable(
        spark,
        files.join_path(base_dir, "states"),
        states_schema,
        cluster=[file_id_bucket()],
    )
    if states_table.latest() not in (predictions_table.latest(), delivery_id):
        raise ValueError(
            f"the merge of delivery {states_table.latest()} was stopped; run it again first"
        )
    states_table.commit(telemetry.states, delivery_id)
    new_states_df = states_table.revision(delivery_id)
    with scratch_scope(), with_defaults(spark, JOIN_DEFAULTS):
        affected_telemetry = filter_telemetry_by_files(
            replace(telemetry, states=states_table.history(near=new_states_df)),
            new_states_df,
        )
        rescored_df = forest.score(
            extract_measurement_features(affected_telemetry, rules)
        )
        predictions_table.commit(
            rescored_df.withColumn("delivery", lit(delivery_id).cast("int")),
            delivery_id,
        )
