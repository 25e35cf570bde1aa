"""Deterministic pseudo-random values hashed from the row key, stable across retries and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

from doorstep.columns import MEASUREMENT_KEY_COLUMNS

SEED = 42

_MANTISSA_BITS = 53


def uniform(
    salt: str,
    key_columns: Sequence[Column | str] = MEASUREMENT_KEY_COLUMNS,
    seed: int = SEED,
) -> Column:
    """Return a deterministic uniform value in [0, 1) for each key.

    Different salts give independent values. Without a salt, every row retained by downsampling
    would also end up in the same train/test split.
    """
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key_columns)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def assign_fold(
    num_folds: int,
    key_columns: Sequence[Column | str] = MEASUREMENT_KEY_COLUMNS,
    seed: int = SEED,
) -> Column:
    """Assign each key to a cross-validation fold from 0 to ``num_folds - 1``."""
    return floor(uniform("fold", key_columns, seed) * num_folds).cast("int")
