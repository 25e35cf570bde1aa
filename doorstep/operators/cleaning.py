"""Clean categorical columns, fill missing values and reshape columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, inline, lit, row_number

from doorstep.columns import MISSING_VALUE_SENTINEL, UNKNOWN, VOCABULARIES
from doorstep.functions.categories import clean_category, category_or_unknown
from doorstep.functions.readings import nan_to_null


def add_clean_categories(
    df: DataFrame, vocabularies: Mapping[str, Sequence[str]] = VOCABULARIES
) -> DataFrame:
    """Add ``<category>_cat`` columns, mapping null and out-of-vocabulary values to UNKNOWN."""
    return df.withColumns(
        {
            f"{name}_cat": category_or_unknown(col(name), values)
            for name, values in vocabularies.items()
        }
    )


def fill_numeric_nulls(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    value: float = MISSING_VALUE_SENTINEL,
) -> DataFrame:
    """Replace null and NaN in the given numeric columns (all by default), preserving their data types."""
    return df.fillna(value, None if columns is None else list(columns))


def fill_categorical_nulls(
    df: DataFrame, columns: Sequence[str], value: str = UNKNOWN
) -> DataFrame:
    """Replace nulls in the given string columns. Empty and out-of-vocabulary strings are left unchanged."""
    return df.fillna(value, list(columns))


def impute(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null and NaN with a per-column fill value. The imputed columns become doubles."""
    return df.withColumns(
        {
            name: coalesce(nan_to_null(col(name)), lit(value))
            for name, value in fill_values.items()
        }
    )


def drop_and_sort_columns(df: DataFrame, helper_columns: Sequence[str]) -> DataFrame:
    """Drop helper columns and sort the remaining columns alphabetically."""
    return df.select(*sorted(set(df.columns) - set(helper_columns)))


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a double ``value``, converting NaN to null."""
    numeric_df = df.select(
        *keep, *(nan_to_null(col(name)).alias(name) for name in columns)
    )
    return numeric_df.unpivot(list(keep), list(columns), "column_name", "value")


def index_categories(df: DataFrame) -> DataFrame:
    """Count each category's cleaned values and index them from 0 by descending frequency, breaking ties by name."""
    cleaned_df = df.select(*(clean_category(name).alias(name) for name in VOCABULARIES))
    count_exprs = (
        f"struct('{name}' AS column_name, '{value}' AS category, count_if({name} = '{value}') AS n_rows)"
        for name, values in VOCABULARIES.items()
        for value in dict.fromkeys([*values, UNKNOWN])
    )
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("n_rows"), "category"
    )
    return (
        cleaned_df.selectExpr(f"array({', '.join(count_exprs)}) AS tallies")
        .select(inline("tallies"))
        .filter("n_rows > 0")
        .withColumn("idx", row_number().over(frequency_window) - 1)
    )
