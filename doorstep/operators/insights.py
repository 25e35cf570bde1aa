"""Movement and radio coverage analytics over measurement features and predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    row_number,
    when,
    zeroifnull,
)

from doorstep.columns import INDOOR, MEASUREMENT_KEY_COLUMNS, OUTDOOR
from doorstep.functions.categories import clean_category
from doorstep.functions.geo import tile_index

_TIME_COLUMNS = ("stime_sec", "ltime_sec")
_SPEED_COLUMNS = ("speed", "lag_speed", "lead_speed")
_MOVEMENT_COLUMNS = ("lon", "lat", "lag_lon", "lag_lat", "distance")


def get_earliest_movements(features_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the first ``limit`` measurements with a positive distance, ordered by sample time and then GPS fix time."""
    sort_columns = [
        *_TIME_COLUMNS,
        *MEASUREMENT_KEY_COLUMNS,
        "lat",
        "lon",
        "lag_lat",
        "lag_lon",
        *_SPEED_COLUMNS,
    ]
    earliest_df = (
        features_df.filter(col("distance") > 0).orderBy(*sort_columns).limit(limit)
    )
    rank = row_number().over(Window.orderBy(*sort_columns)).alias("place")
    return earliest_df.select(
        rank,
        *MEASUREMENT_KEY_COLUMNS,
        *_TIME_COLUMNS,
        *_SPEED_COLUMNS,
        *_MOVEMENT_COLUMNS,
    )


def is_at_position(lat: float, lon: float, prefix: str = "") -> Column:
    """Return whether ``<prefix>lat`` and ``<prefix>lon`` exactly match the given coordinates."""
    return (col(f"{prefix}lat") == lat) & (col(f"{prefix}lon") == lon)


def find_visits(features_df: DataFrame, lat: float, lon: float) -> DataFrame:
    """Return measurements whose current or previous position matches, tagged as 'current', 'previous' or 'both'."""
    matches_current = is_at_position(lat, lon)
    matches_previous = is_at_position(lat, lon, "lag_")
    match_type = (
        when(matches_current & matches_previous, "both")
        .when(matches_current, "current")
        .otherwise("previous")
        .alias("matched")
    )
    return features_df.filter(matches_current | matches_previous).select(
        *MEASUREMENT_KEY_COLUMNS, match_type, *_TIME_COLUMNS, *_MOVEMENT_COLUMNS
    )


def summarize_movement_and_signal(features_df: DataFrame) -> DataFrame:
    """Aggregate total distance in metres and mean signal level by time of day and Wi-Fi state."""
    return features_df.groupBy(
        clean_category("time_day").alias("time_day"), "wifi_connected_int"
    ).agg(
        count("*").alias("n_rows"),
        count("distance").alias("n_steps"),
        zeroifnull(F.sum("distance")).alias("total_metres"),
        avg("level").alias("mean_level"),
        avg("level_mw").alias("mean_level_mw"),
    )


def class_shares(scored_df: DataFrame) -> DataFrame:
    """Return the row count, measurement count and share of each predicted class, ranked by ascending frequency."""
    class_counts_df = scored_df.groupBy("prediction").agg(
        count("*").alias("n_rows"),
        count_distinct(*MEASUREMENT_KEY_COLUMNS).alias("n_measurements"),
    )
    rank_window = Window.orderBy("n_rows", "prediction")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return class_counts_df.select(
        "prediction",
        row_number().over(rank_window).alias("place"),
        "n_rows",
        "n_measurements",
        (col("n_rows") / F.sum("n_rows").over(total_window)).alias("share"),
    )


def build_coverage_grid(scored_df: DataFrame, tiles_per_degree: int = 100) -> DataFrame:
    """Aggregate indoor and outdoor row counts and mean signal levels by map tile and radio technology."""
    class_conditions = {
        "indoor": col("prediction") == INDOOR,
        "outdoor": col("prediction") == OUTDOOR,
    }
    return scored_df.groupBy(
        tile_index(col("lat"), tiles_per_degree).alias("tile_lat"),
        tile_index(col("lon"), tiles_per_degree).alias("tile_lon"),
        clean_category("type").alias("type_cat"),
    ).agg(
        *(
            count_if(condition).alias(f"n_{name}")
            for name, condition in class_conditions.items()
        ),
        *(
            avg(when(condition, col("level"))).alias(f"{name}_level")
            for name, condition in class_conditions.items()
        ),
    )


def compute_signal_percentiles(
    scored_df: DataFrame, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute signal level percentiles, as ``p<percent>``, per radio technology and predicted class.

    Each percentile is the level at rank ceil(n * percent / 100). Levels are low-cardinality integers, so counting
    them is both exact and cheaper than a quantile sketch.
    """
    level_counts_df = (
        scored_df.filter(col("level").isNotNull())
        .groupBy(clean_category("type").alias("type_cat"), "prediction", "level")
        .count()
    )
    group_columns = ["type_cat", "prediction"]
    percentile_exprs = (
        expr(
            f"min(level) FILTER (WHERE 100 * count_so_far >= {percent} * count_total) AS p{percent}"
        )
        for percent in percents
    )
    window = Window.partitionBy(*group_columns)
    total_columns = {
        "count_so_far": F.sum("count").over(window.orderBy("level")),
        "count_total": F.sum("count").over(window),
    }
    cumulative_df = level_counts_df.withColumns(total_columns)
    return cumulative_df.groupBy(*group_columns).agg(
        F.sum("count").alias("n_rows"), *percentile_exprs
    )
