"""Encode feature columns into the feature vector used to train classifiers.

The encoder fits medians and category indexes once, on the training set, and is saved with the model, so
vector slots stay consistent across batches. It replaces MLlib's Imputer, StringIndexer, OneHotEncoder and
VectorAssembler with plain SQL expressions and, unlike them, handles all-null columns, categorical columns
with a single value, and unseen values.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from doorstep.columns import (
    CATEGORICAL_COLUMNS,
    IMPUTED_INPUTS,
    MISSING_VALUE_SENTINEL,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    UNKNOWN,
    VOCABULARIES,
)
from doorstep.functions.categories import clean_category
from doorstep.functions.wide import isolate_codegen_stage
from doorstep.operators.cleaning import index_categories
from doorstep.operators.medians import RANK_ERROR, compute_medians_and_counts

FEATURES = "features"

# The imputed numeric columns, plus an index column for each categorical column.
ENCODED_INPUTS = (*NUMERIC_INPUTS, *(f"{name}_index" for name in CATEGORICAL_COLUMNS))

_MAX_FINITE_VALUE = 1e300


def clip_to_finite(expression: str) -> str:
    """Clip a SQL expression to a finite range.

    MLlib rejects infinite inputs when fitting. Trees only compare values, so a very large finite one is equivalent.
    """
    return f"greatest(least({expression}, {_MAX_FINITE_VALUE}), -{_MAX_FINITE_VALUE})"


class InputEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the FEATURES vector column, leaving the other columns unchanged.

    A numeric column takes one slot; missing values are imputed with its median, or -1 if it has none.
    A categorical column with k values is one-hot encoded into k - 1 slots named like ``type=LTE``.
    Its least frequent value and any unseen value encode as all zeros.
    """

    medians = Param(
        Params._dummy(),
        "medians",
        "the value that fills the gaps of each imputed input",
    )
    categories = Param(
        Params._dummy(),
        "categories",
        "the cleaned values of each category, most frequent first",
    )

    def __init__(
        self,
        medians: dict[str, float] | None = None,
        categories: dict[str, list[str]] | None = None,
    ):
        super().__init__()
        self._set(medians=medians or {}, categories=categories or {})

    def without_medians(self) -> "InputEncoderModel":
        """Return an encoder with the same vector layout that imputes all missing values with -1."""
        return InputEncoderModel(categories=self.getOrDefault(self.categories))

    @property
    def slot_names(self) -> list[str]:
        """The name of each slot in the feature vector."""
        return list(self._slots())

    def encode(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Encode the feature columns, returning ``keep_cols``, the ENCODED_INPUTS and the FEATURES vector."""
        input_exprs = (
            f"{expression} AS {name}" for name, expression in self._inputs().items()
        )
        return df.selectExpr(*keep_cols, *input_exprs).select(
            "*", self._vector(finite=False)
        )

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the same FEATURES vector as ``transform`` to a DataFrame that already has the ENCODED_INPUTS."""
        return encoded_df.select("*", self._vector())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_exprs = (
            f"{expression} AS _{name}" for name, expression in self._inputs().items()
        )
        return dataset.selectExpr("*", *input_exprs).select(
            *dataset.columns, self._vector(prefix="_")
        )

    def _values(self, column: str) -> list[str]:
        return self.getOrDefault(self.categories).get(column) or [UNKNOWN]

    def _inputs(self) -> dict[str, str]:
        medians = self.getOrDefault(self.medians)
        input_exprs = {
            name: f"coalesce(nanvl(double({name}), NULL), double('{medians.get(name, MISSING_VALUE_SENTINEL)!r}'))"
            for name in NUMERIC_INPUTS
        }
        for name in CATEGORICAL_COLUMNS:
            index = {value: idx for idx, value in enumerate(self._values(name))}
            rarest_idx = len(index) - 1
            cases = " ".join(
                f"WHEN '{value}' THEN {index.get(value, rarest_idx)}"
                for value in VOCABULARIES[name]
            )
            input_exprs[f"{name}_index"] = (
                f"CASE {name} {cases} ELSE {index.get(UNKNOWN, rarest_idx)} END"
            )
        return input_exprs | {"weekend": isolate_codegen_stage(input_exprs["weekend"])}

    def _slots(self, prefix: str = "") -> dict[str, str]:
        slots = {}
        for name in MODEL_INPUTS:
            if name in CATEGORICAL_COLUMNS:
                values = self._values(name)[:-1]
                slots |= {
                    f"{name}={value}": f"double({prefix}{name}_index = {idx})"
                    for idx, value in enumerate(values)
                }
            else:
                slots[name] = prefix + name
        return slots

    def _vector(self, prefix: str = "", finite: bool = True) -> Column:
        slots = self._slots(prefix)
        if finite:
            slots |= {name: clip_to_finite(slots[name]) for name in NUMERIC_INPUTS}
        slots["weekend"] = isolate_codegen_stage(slots["weekend"])
        attrs = [{"idx": idx, "name": name} for idx, name in enumerate(slots)]
        metadata = {"ml_attr": {"attrs": {"numeric": attrs}, "num_attrs": len(attrs)}}
        return array_to_vector(expr(f"array({', '.join(slots.values())})")).alias(
            FEATURES, metadata=metadata
        )


class InputEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the imputation medians and the frequency order of category values."""

    rankError = Param(
        Params._dummy(),
        "rankError",
        "rank error of the medians; 0 is exact",
        TypeConverters.toFloat,
    )

    def __init__(self, rankError: float = RANK_ERROR):
        super().__init__()
        self._set(rankError=rankError)

    def _fit(self, dataset: DataFrame) -> InputEncoderModel:
        clean_df = dataset.select(
            *IMPUTED_INPUTS,
            *(clean_category(name).alias(name) for name in CATEGORICAL_COLUMNS),
        )
        pairs = [
            (name, value)
            for name in CATEGORICAL_COLUMNS
            for value in sorted({*VOCABULARIES[name], UNKNOWN})
        ]
        conditions = [f"{name} = '{value}'" for name, value in pairs]
        medians, counts = compute_medians_and_counts(
            clean_df, IMPUTED_INPUTS, conditions, self.getOrDefault(self.rankError)
        )
        ranked = sorted(
            (-count, *pair) for pair, count in zip(pairs, counts, strict=True) if count
        )
        categories = {
            name: [value for _, column, value in ranked if column == name]
            for name in CATEGORICAL_COLUMNS
        }
        return InputEncoderModel(medians, categories)


def fit_category_labels(df: DataFrame) -> dict[str, list[str]]:
    """Return the distinct cleaned values of each categorical column, most frequent first."""
    index_rows = sorted(index_categories(df).collect(), key=lambda row: row.idx)
    return {
        name: [row.category for row in index_rows if row.column_name == name]
        for name in CATEGORICAL_COLUMNS
    }


def slot_names(encoded_df: DataFrame, column: str = FEATURES) -> list[str]:
    """Return the slot names from a vector column's metadata, which is preserved in Parquet."""
    groups = encoded_df.schema[column].metadata["ml_attr"]["attrs"].values()
    return [
        attr["name"]
        for attr in sorted(
            (attr for group in groups for attr in group), key=lambda attr: attr["idx"]
        )
    ]


def explode_nonzero_features(
    encoded_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each feature vector into one row per non-zero slot, for tools that cannot read vectors."""
    names = slot_names(encoded_df)
    return (
        encoded_df.select(
            *keep_cols,
            posexplode(vector_to_array(FEATURES)).alias("slot_no", "slot_value"),
        )
        .filter(col("slot_value") != 0)
        .select(
            *keep_cols,
            "slot_no",
            lit(names)[col("slot_no")].alias("slot_name"),
            "slot_value",
            lit(len(names)).alias("n_slots"),
        )
    )
