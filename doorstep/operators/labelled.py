"""Prepare labelled data for training: normalize labels and timestamps, and balance the indoor and outdoor classes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, lit, when

from doorstep.columns import INDOOR, MEASUREMENT_KEY_COLUMNS
from doorstep.functions.categories import label_class
from doorstep.functions.draws import SEED, uniform
from doorstep.functions.times import parse_epoch_seconds
from doorstep.operators.cleaning import drop_and_sort_columns
from doorstep.operators.features import add_labelled_features
from doorstep.rules import DEFAULT_RULES, FeatureRules
from doorstep.sources import layouts
from doorstep.sources.tables import create_small_dataframe

# The fraction of each stratum's measurements that is sampled for training.
STRATUM_RATES = {
    "indoor": 0.633,
    "outdoor": 1.0,
    "geo_io": 1.0,
    "geo_v": 0.009,
    "geo_other": 0.0,
    "man_indoor": 0.093,
    "man_null": 0.0,
    "man_other": 1.0,
}


def prepare_labelled(raw_df: DataFrame) -> DataFrame:
    """Add the class ``y``, the time in epoch seconds and a numeric Wi-Fi flag to the unioned labelled data."""
    derived_columns = {
        "y": label_class(col("env_label")),
        "stime_sec": parse_epoch_seconds(col("stime")),
        "wifi_connected_int": col("wifi_connected").cast("int"),
    }
    return raw_df.withColumns(derived_columns).selectExpr(
        *layouts.column_names(layouts.TRAINING_SET)
    )


def _stratum() -> Column:
    origin = col("origin")
    label = col("env_label")
    geo_stratum = when(label.isin("i", "o"), "geo_io").when(label == "v", "geo_v")
    manual_stratum = when(label.isin("METRO", "INDOOR"), "man_indoor").when(
        label.isNull(), "man_null"
    )
    return (
        when(origin == "env_indoor", "indoor")
        .when(origin == "env_outdoor", "outdoor")
        .when(origin == "geo_labeled", geo_stratum.otherwise("geo_other"))
        .when(origin == "man_labeled", manual_stratum.otherwise("man_other"))
    )


def _is_sampled(rates: Mapping[str, float], seed: int) -> Column:
    rate_by_stratum = create_map(
        *(lit(item) for name, rate in rates.items() for item in (name, float(rate)))
    )
    return uniform("rebalance", seed=seed) < rate_by_stratum[_stratum()]


def rebalance(
    labelled_df: DataFrame, rates: Mapping[str, float] = STRATUM_RATES, seed: int = SEED
) -> DataFrame:
    """Downsample each stratum to its rate in one scan, without a shuffle. A measurement's rows are sampled together."""
    return labelled_df.filter(_is_sampled(rates, seed))


def compute_stratum_sizes(
    labelled_df: DataFrame, rates: Mapping[str, float] = STRATUM_RATES, seed: int = SEED
) -> DataFrame:
    """Count the rows and measurements in each stratum, before and after ``rebalance``."""
    sizes_df = (
        labelled_df.groupBy(
            _stratum().alias("stratum"),
            _is_sampled(rates, seed).alias("kept"),
            *MEASUREMENT_KEY_COLUMNS
        )
        .count()
        .groupBy("stratum")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_measurements"),
            F.sum(when(col("kept"), col("count"))).alias("kept_rows"),
            count_if("kept").alias("kept_measurements"),
        )
    )
    strata_df = create_small_dataframe(
        labelled_df.sparkSession, rates.items(), "stratum string, rate double"
    )
    return strata_df.join(sizes_df, "stratum", "left").fillna(0)


def binary_label() -> Column:
    """Map the class ``y`` to a string label: 'i' for indoor and 'o' for outdoor."""
    return when(col("y") == INDOOR, "i").otherwise("o")


def format_for_export(
    training_df: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Format the training set for external tools, with 'i'/'o' labels, derived features and no helper columns."""
    features_df = add_labelled_features(training_df, rules).withColumn(
        "env_label", binary_label()
    )
    return drop_and_sort_columns(features_df, ["origin", "y", "stime_sec"])
