"""Data-quality reports for the raw and labelled tables. All of them aggregate before shuffling."""

from functools import reduce
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from doorstep.columns import INDOOR, MEASUREMENT_KEY_COLUMNS, OUTDOOR, VOCABULARIES
from doorstep.functions.categories import label_class
from doorstep.functions.geo import is_valid_position
from doorstep.operators.extraction import (
    OPTIONAL_SENSORS,
    SENSORS,
    normalize_telemetry_tables,
)
from doorstep.operators.ordering import add_running_totals
from doorstep.operators.slices import union_measurement_keys
from doorstep.sources import layouts
from doorstep.sources.inputs import Telemetry
from doorstep.sources.tables import create_small_dataframe

FUNNEL_OUTCOMES = ("unknown_file", "no_fix", "invalid_position", "kept")


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and each column's null count. NaN and empty strings do not count as null."""
    return df.selectExpr(
        "count(*) AS n_rows",
        *(f"count_if(`{name}` IS NULL) AS `{name}`" for name in df.columns),
    )


def compute_label_distribution(
    labelled_df: DataFrame, by: tuple[str, ...] = ("origin",)
) -> DataFrame:
    """Count rows per group and label, ranked rarest first. ``class_rows`` is the group's total for the label's class.

    Labels are free text with unbounded cardinality, so each group is ranked using range partitioning.
    """
    n_rows, y = col("n_rows"), col("y")
    counts_df = (
        labelled_df.groupBy(*by, "env_label")
        .agg(count("*").alias("n_rows"))
        .withColumn("y", label_class(col("env_label")))
        .withColumns(
            {"labels": lit(1), "outdoor": n_rows * y, "indoor": n_rows * (1 - y)}
        )
    )
    return add_running_totals(
        counts_df, by, struct("n_rows", "env_label"), ["labels", "indoor", "outdoor"]
    ).select(
        *by,
        col("labels_so_far").cast("int").alias("place"),
        "env_label",
        "y",
        "n_rows",
        when(y == INDOOR, col("indoor_total"))
        .otherwise(col("outdoor_total"))
        .alias("class_rows"),
    )


def find_conflicting_labels(labelled_df: DataFrame) -> DataFrame:
    """Return the measurements labelled both indoor and outdoor, along with their source tables."""
    y = label_class(col("env_label"))
    origins = (
        when(bool_or(col("origin") == name), name)
        for name in sorted(layouts.LABELLED_TABLES)
    )
    return (
        labelled_df.groupBy(*MEASUREMENT_KEY_COLUMNS)
        .agg(
            count_if(y == INDOOR).alias("n_indoor"),
            count_if(y == OUTDOOR).alias("n_outdoor"),
            concat_ws(",", *origins).alias("origins"),
        )
        .filter((col("n_indoor") > 0) & (col("n_outdoor") > 0))
    )


def _count_rows_per_measurement(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per measurement key found in any table, with a row count column for each table."""
    counts = (count_if(col("table_name") == name).alias(name) for name in tables)
    return union_measurement_keys(tables).groupBy(*MEASUREMENT_KEY_COLUMNS).agg(*counts)


def compute_extraction_funnel(telemetry: Telemetry) -> DataFrame:
    """Count the ``states`` rows that extraction drops for each reason, and the output rows that the rest produce.

    The extraction joins are not executed: a measurement's join fan-out is the product of its per-table row counts.
    """
    tables = normalize_telemetry_tables(telemetry)
    tables["valid_fixes"] = tables["state_gps"].filter(
        is_valid_position(col("lat"), col("lon"))
    )
    optional_fanouts = [greatest(name, lit(1)) for name in OPTIONAL_SENSORS]
    drop_reason = when(col("state_gps") == 0, "no_fix").when(
        col("valid_fixes") == 0, "invalid_position"
    )
    per_file_df = (
        _count_rows_per_measurement(tables)
        .filter(col("states") > 0)
        .groupBy("id_file", drop_reason.otherwise("kept").alias("outcome"))
        .agg(
            F.sum("states").alias("n_states"),
            F.sum(
                prod(optional_fanouts, start=col("states") * col("valid_fixes"))
            ).alias("n_extracted"),
        )
    )
    is_registered = col("registered")
    totals_df = (
        per_file_df.join(
            telemetry.upload_files.select("id_file", lit(True).alias("registered")),
            "id_file",
            "left",
        )
        .groupBy(
            when(is_registered, col("outcome"))
            .otherwise("unknown_file")
            .alias("outcome")
        )
        .agg(
            F.sum("n_states").alias("n_states"),
            count_distinct("id_file").alias("n_files"),
            F.sum(when(is_registered, col("n_extracted"))).alias("n_extracted"),
        )
    )
    outcomes_df = create_small_dataframe(
        telemetry.states.sparkSession, zip(FUNNEL_OUTCOMES), "outcome string"
    )
    return outcomes_df.join(totals_df, "outcome", "left").fillna(0)


def audit_sensor_keys(telemetry: Telemetry) -> DataFrame:
    """Count each sensor table's duplicate, conflicting, orphan (not in ``states``) and missing keys."""

    def aggregate_by_key(name: str, df: DataFrame) -> DataFrame:
        value_cols = (
            []
            if name == "states"
            else [
                column for column in df.columns if column not in MEASUREMENT_KEY_COLUMNS
            ]
        )
        has_conflict = (
            F.min(struct(*value_cols)) != F.max(struct(*value_cols))
            if value_cols
            else lit(False)
        )
        return df.groupBy(*MEASUREMENT_KEY_COLUMNS).agg(
            count("*").alias(name), has_conflict.alias(f"{name}_conflicts")
        )

    def build_metrics_expr(name: str) -> str:
        return f"""struct(
            '{name}' AS table_name,
            zeroifnull(sum({name})) AS n_rows,
            count({name}) AS n_keys,
            count_if({name} > 1) AS repeated_keys,
            count_if({name}_conflicts) AS conflicting_keys,
            zeroifnull(max({name})) AS max_rows_per_key,
            count_if({name} > 0 AND states IS NULL) AS orphan_keys,
            count_if(states > 0 AND {name} IS NULL) AS missing_keys)"""

    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            aggregate_by_key(name, df)
            for name, df in normalize_telemetry_tables(telemetry).items()
        ),
    )
    metric_cols = [
        name for name in unioned_df.columns if name not in MEASUREMENT_KEY_COLUMNS
    ]
    per_key_df = unioned_df.groupBy(*MEASUREMENT_KEY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
    return per_key_df.selectExpr(
        f"array({', '.join(map(build_metrics_expr, SENSORS))}) AS tables"
    ).select(inline("tables"))


def find_out_of_vocabulary_values(telemetry: Telemetry) -> DataFrame:
    """Return the non-null raw category values that cleaning would map to UNKNOWN, with row and file counts."""
    out_of_vocab_dfs = (
        getattr(telemetry, table)
        .filter(~col(name).isin(*VOCABULARIES[name]))
        .select(lit(name).alias("column_name"), col(name).alias("raw_value"), "id_file")
        for table, schema in layouts.TELEMETRY.items()
        for name in layouts.column_names(schema)
        if name in VOCABULARIES
    )
    return (
        reduce(DataFrame.unionByName, out_of_vocab_dfs)
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("n_rows"), count_distinct("id_file").alias("n_files"))
    )
