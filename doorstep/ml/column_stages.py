"""Single-feature MLlib transformers for building custom pipelines.

Each takes its input and output columns as params and preserves all other columns, so it can be used on its own or
several times in a pipeline. All params are persisted with the pipeline.
"""

from collections.abc import Sequence

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasOutputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from doorstep.columns import MISSING_VALUE_SENTINEL
from doorstep.functions.categories import category_or_unknown
from doorstep.functions.geo import haversine_metres
from doorstep.functions.readings import dbm_to_mw
from doorstep.functions.times import gps_delay
from doorstep.ml.stages import FeatureRulesTransformer, ParamsTransformer
from doorstep.operators.cleaning import fill_numeric_nulls
from doorstep.operators.features import build_calendar_columns
from doorstep.operators.neighbours import FIX, GUARDS, add_neighbour_columns
from doorstep.operators.ordering import NEXT, PREVIOUS
from doorstep.rules import DEFAULT_RULES, FeatureRules


class _NeighbourStage(FeatureRulesTransformer, HasInputCols, HasOutputCols):
    """Base class for lag and lead transformers.

    Requires the measurement key, ``stime_sec`` and ``ltime_sec``. The first such stage adds ``trace_place``.
    """

    side: str
    guard = Param(
        Params._dummy(), "guard", f"one of {', '.join(GUARDS)}", TypeConverters.toString
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        outputCols: Sequence[str] = (),
        guard: str = FIX,
        rules: FeatureRules = DEFAULT_RULES,
    ):
        if guard not in GUARDS or len(inputCols) != len(outputCols):
            raise ValueError(
                f"give as many output as input columns, and a guard out of {', '.join(GUARDS)}"
            )
        super().__init__(rules)
        self._set(inputCols=inputCols, outputCols=outputCols, guard=guard)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        source_cols = dict(zip(self.getOutputCols(), self.getInputCols(), strict=True))
        return add_neighbour_columns(
            dataset,
            self.side,
            source_cols,
            self.getOrDefault(self.guard),
            self.getRules(),
        )


class Lag(_NeighbourStage):
    """Adds values from the previous row in the same file, subject to the ``guard`` condition."""

    side = PREVIOUS


class Lead(_NeighbourStage):
    """Adds values from the next row in the same file, subject to the ``guard`` condition."""

    side = NEXT


class _RowStage(FeatureRulesTransformer, HasInputCols, HasOutputCol):
    """Base class for transformers that derive one column from other columns of the same row."""

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        outputCol: str = "",
        rules: FeatureRules = DEFAULT_RULES,
    ):
        super().__init__(rules)
        self._set(inputCols=inputCols, outputCol=outputCol)

    def _derive(self, *cols: Column) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), self._derive(*map(col, self.getInputCols()))
        )


class Distance(_RowStage):
    """Computes the haversine distance in whole metres. Input order is latitude, longitude, latitude, longitude."""

    def _derive(self, *cols: Column) -> Column:
        return haversine_metres(*cols, nearest=self.getRules().nearest_metre)


class Delay(_RowStage):
    """Subtracts the second epoch timestamp from the first, in seconds. Implausible delays become a sentinel value."""

    def _derive(self, *cols: Column) -> Column:
        return gps_delay(*cols)


class Weekend(_RowStage):
    """Outputs 1 if a timestamp in epoch seconds falls on a Saturday or Sunday in local time, otherwise 0."""

    def _derive(self, *cols: Column) -> Column:
        return build_calendar_columns(*cols, self.getRules())["weekend"]


class TimeOfDay(_RowStage):
    """Maps a timestamp in epoch seconds to its local time-of-day bucket."""

    def _derive(self, *cols: Column) -> Column:
        return build_calendar_columns(*cols, self.getRules())["time_day"]


class LinearLevel(_RowStage):
    """Converts decibels to a linear scale, e.g. dBm to milliwatts."""

    def _derive(self, *cols: Column) -> Column:
        return dbm_to_mw(*cols)


class CategoryAllowlist(_RowStage):
    """Keeps strings that are in ``values`` and maps everything else, including null, to UNKNOWN."""

    values = Param(
        Params._dummy(), "values", "the listed values", TypeConverters.toListString
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        outputCol: str = "",
        values: Sequence[str] = (),
    ):
        super().__init__(inputCols, outputCol)
        self._set(values=values)

    def _derive(self, *cols: Column) -> Column:
        return category_or_unknown(*cols, self.getOrDefault(self.values))


class FillMissing(ParamsTransformer, HasInputCols):
    """Replaces null and NaN in numeric columns with a constant, preserving the column types."""

    fillValue = Param(
        Params._dummy(), "fillValue", "the constant", TypeConverters.toFloat
    )

    def __init__(
        self, inputCols: Sequence[str] = (), fillValue: float = MISSING_VALUE_SENTINEL
    ):
        super().__init__()
        self._set(inputCols=inputCols, fillValue=fillValue)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_numeric_nulls(
            dataset, self.getInputCols(), self.getOrDefault(self.fillValue)
        )
