"""Expressions for converting and cleaning radio and sensor readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, when

# In microtesla. Readings at or above this magnitude indicate a sensor fault.
MAGNET_LIMIT = 100_000


def dbm_to_mw(level: Column) -> Column:
    """Convert a signal level in dBm to power in milliwatts."""
    return F.pow(10.0, level / 10.0)


def without_spikes(field: Column) -> Column:
    """Replace NaN and physically impossible magnetometer readings with null."""
    return when(F.abs(field) < MAGNET_LIMIT, field)


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null, so both are handled as missing values."""
    return nanvl(value.cast("double"), lit(None))
