"""Sample, split and replicate tables. All operations are deterministic and require no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from doorstep.columns import MEASUREMENT_KEY_COLUMNS
from doorstep.functions.draws import SEED, uniform

TRAIN, TEST = "train", "test"
HOLDOUT_FRACTION = 0.2


def sample_stored_rows(
    df: DataFrame, probability: float, seed: int = SEED
) -> DataFrame:
    """Sample each row of a file-backed table independently, including duplicate rows.

    Selection depends on a row's position in its file. ``DataFrame.sample`` would vary with how
    files are split into tasks, and therefore with the cluster size.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"probability must lie between 0 and 1, not {probability}")
    metadata = df.metadataColumn("_metadata")
    row_id_cols = [metadata["file_name"], metadata["file_size"], metadata["row_index"]]
    return df.filter(uniform("sample", row_id_cols, seed) < probability).select(
        *df.columns
    )


def add_train_test_split(
    df: DataFrame,
    key_cols: Sequence[str] = MEASUREMENT_KEY_COLUMNS,
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side``, either TRAIN or TEST. It depends only on the key and the seed, so no key is in both splits."""
    return df.withColumn(
        "side",
        when(uniform("holdout", key_cols, seed) < holdout_fraction, TEST).otherwise(
            TRAIN
        ),
    )


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the training rows."""
    return df.filter(col("side") == TRAIN)


def get_holdout_split(df: DataFrame) -> DataFrame:
    """Return the rows held out for evaluation."""
    return df.filter(col("side") == TEST)


def replicate(df: DataFrame, num_copies: int) -> DataFrame:
    """Return each row with ``copy_no`` 0, plus ``num_copies`` additional copies, in a single scan."""
    if num_copies < 0:
        raise ValueError(f"copies must not be negative, but is {num_copies}")
    return df.withColumn("copy_no", explode(sequence(lit(0), lit(num_copies))))
