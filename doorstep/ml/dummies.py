"""The 63 inputs for models trained outside Spark: 16 readings plus one dummy (0/1) column per category value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorstep.columns import MISSING_VALUE_SENTINEL, READING_COLUMNS, VOCABULARIES
from doorstep.functions.wide import isolate_codegen_stage


def _indicator(column: str, literal: str) -> str:
    return f"CAST({column} <=> {literal} AS INT)"


# Input name -> SQL expression. Null and out-of-vocabulary values encode as all zeros; no reference level is dropped.
DUMMY_INPUTS = {
    **{
        name: f"coalesce(nanvl(CAST({name} AS DOUBLE), NULL), {MISSING_VALUE_SENTINEL}D)"
        for name in READING_COLUMNS
    },
    **{
        f"{name}_{value.lower()}": _indicator(name, f"'{value}'")
        for name, values in VOCABULARIES.items()
        for value in values
    },
    "wifi_connected_f": _indicator("wifi_connected_int", "0"),
    "wifi_connected_t": _indicator("wifi_connected_int", "1"),
    "weekend_0": _indicator("weekend", "0"),
    "weekend_1": _indicator("weekend", "1"),
}


def to_dummies(features_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``keep_cols`` and the 63 model inputs. The schema is fixed, so no fitting is needed."""
    input_exprs = DUMMY_INPUTS | {
        "weekend_1": isolate_codegen_stage(DUMMY_INPUTS["weekend_1"])
    }
    return features_df.selectExpr(
        *keep_cols,
        *(f"{expression} AS {name}" for name, expression in input_exprs.items()),
    )
