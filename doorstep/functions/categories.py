"""Category and label expressions. String matching is exact: case- and whitespace-sensitive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from doorstep.columns import INDOOR, INDOOR_LABELS, OUTDOOR, UNKNOWN, VOCABULARIES


def category_or_unknown(value: Column, vocabulary: Sequence[str]) -> Column:
    """Replace null and out-of-vocabulary values with UNKNOWN."""
    return when(value.isin(*vocabulary), value).otherwise(UNKNOWN)


def clean_category(column_name: str) -> Column:
    """Normalize the named categorical column to its standard vocabulary."""
    return category_or_unknown(col(column_name), VOCABULARIES[column_name])


def label_class(label: Column) -> Column:
    """Map indoor labels to INDOOR and everything else, including vehicle labels and null, to OUTDOOR."""
    return when(label.isin(*INDOOR_LABELS), INDOOR).otherwise(OUTDOOR)
