"""MLlib transformers that wrap the feature operators, so they can be saved in a pipeline with encoders and models."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from doorstep.columns import MISSING_VALUE_SENTINEL, NUMERIC_INPUTS, VOCABULARIES
from doorstep.operators.cleaning import add_clean_categories, impute
from doorstep.operators.features import add_labelled_features, add_measurement_features
from doorstep.rules import DEFAULT_RULES, FeatureRules


class ParamsTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable transformers whose state is stored entirely in params."""


class FeatureRulesTransformer(ParamsTransformer):
    """Base class for transformers configured by FeatureRules."""

    rules = Param(Params._dummy(), "rules", "the fields of FeatureRules")

    def __init__(self, rules: FeatureRules = DEFAULT_RULES):
        super().__init__()
        self._set(rules=asdict(rules))

    def getRules(self) -> FeatureRules:
        """Return the feature rules that this transformer applies."""
        return FeatureRules(**self.getOrDefault(self.rules))


class MeasurementFeatures(FeatureRulesTransformer):
    """Adds neighbour, distance, delay, calendar and signal features to extracted measurements."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_measurement_features(dataset, self.getRules())


class LabelledFeatures(FeatureRulesTransformer):
    """Adds calendar and signal features to prepared labelled rows."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_labelled_features(dataset, self.getRules())


class CategoryCleaner(ParamsTransformer):
    """Adds ``<category>_cat`` columns, with null and out-of-vocabulary values mapped to UNKNOWN."""

    vocabularies = Param(
        Params._dummy(), "vocabularies", "the listed values of each category"
    )

    def __init__(self, vocabularies: Mapping[str, Sequence[str]] = VOCABULARIES):
        super().__init__()
        self._set(
            vocabularies={name: list(values) for name, values in vocabularies.items()}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_clean_categories(dataset, self.getOrDefault(self.vocabularies))


class ConstantImputer(ParamsTransformer):
    """Casts numeric columns to double and replaces null and NaN with a constant."""

    fillValue = Param(
        Params._dummy(), "fillValue", "the constant", TypeConverters.toFloat
    )
    inputCols = Param(
        Params._dummy(), "inputCols", "the columns to fill", TypeConverters.toListString
    )

    def __init__(
        self,
        fillValue: float = MISSING_VALUE_SENTINEL,
        inputCols: Sequence[str] = NUMERIC_INPUTS,
    ):
        super().__init__()
        self._set(fillValue=fillValue, inputCols=inputCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return impute(
            dataset,
            dict.fromkeys(
                self.getOrDefault(self.inputCols), self.getOrDefault(self.fillValue)
            ),
        )


def build_feature_pipeline(
    rules: FeatureRules = DEFAULT_RULES, fill_value: float = MISSING_VALUE_SENTINEL
) -> PipelineModel:
    """Build a pipeline that adds features to extracted measurements, cleans categories and imputes missing values."""
    return PipelineModel(
        [MeasurementFeatures(rules), CategoryCleaner(), ConstantImputer(fill_value)]
    )
