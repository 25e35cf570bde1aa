"""Epoch arithmetic, strict timestamp parsing and date/time field extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    trim,
    unix_date,
    unix_seconds,
    when,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Valid timestamps range from 1900-01-01 to 2999-12-31 (UTC); anything else indicates a faulty device clock.
FIRST_SECOND = -2_208_988_800
LAST_SECOND = 32_503_679_999

# 1970-01-01 was a Thursday, which is day 4 when Sunday is 0.
EPOCH_WEEKDAY = 4

# Maximum plausible age of a GPS fix in seconds, and the sentinel for out-of-range ages.
MAX_GPS_DELAY = 32_000
INVALID_GPS_DELAY = -32_000

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP = rf"\A\d{{4}}-\d\d-\d\d[ T]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?\z"


def _div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _floor_div(value: Column, divisor: int) -> Column:
    return _div(value, divisor) - (value % divisor < 0).cast("int")


def cut_to_seconds(millis: Column) -> Column:
    """Convert milliseconds to whole seconds, truncating toward zero."""
    return _div(millis, 1000)


def round_to_seconds(millis: Column) -> Column:
    """Round milliseconds to seconds, half away from zero. Integer arithmetic keeps it exact for every bigint."""
    return _div(millis, 1000) + _div(millis % 1000, 500)


def hour_start(millis: Column) -> Column:
    """Floor epoch milliseconds to the start of the UTC hour, returned in epoch seconds."""
    return _floor_div(millis, HOUR * 1000) * HOUR


def parse_epoch_seconds(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional ``T``, fraction and offset to epoch seconds, or null if malformed.

    Spark's built-in cast would also accept bare dates and would use the session time zone when there is no offset.
    """
    trimmed = trim(text)

    def parse_hh_mm_to_seconds(pos: int) -> Column:
        return (
            trimmed.substr(pos, 2).try_cast("int") * HOUR
            + trimmed.substr(pos + 3, 2).try_cast("int") * MINUTE
        )

    epoch_days = unix_date(trimmed.substr(1, 10).try_cast("date")).cast("long")
    local_seconds = (
        epoch_days * DAY
        + parse_hh_mm_to_seconds(12)
        + trimmed.substr(18, 2).try_cast("int")
    )
    sign = trimmed.substr(-6, 1)
    offset = parse_hh_mm_to_seconds(-5)
    signed_offset = when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    return when(trimmed.rlike(_TIMESTAMP), local_seconds - signed_offset)


def valid_epoch_or_null(seconds: Column) -> Column:
    """Replace epoch seconds outside the valid range with null."""
    return when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def to_local_seconds(seconds: Column, time_zone: str) -> Column:
    """Shift epoch seconds by the UTC offset in effect in ``time_zone`` at that instant."""
    return unix_seconds(
        from_utc_timestamp(timestamp_seconds(valid_epoch_or_null(seconds)), time_zone)
    )


def hour_of_day(local_seconds: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return _div(pmod(local_seconds, DAY), HOUR).cast("int")


def weekday(local_seconds: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return _div(pmod(local_seconds + EPOCH_WEEKDAY * DAY, 7 * DAY), DAY).cast("int")


def weekend_flag(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return day_of_week.isin(0, 6).cast("int")


def time_of_day(hour: Column) -> Column:
    """Bucket the hour into MORNING (6-11), AFTERNOON (12-17) or NIGHT (any other hour)."""
    daytime = when(hour.between(6, 11), "MORNING").when(
        hour.between(12, 17), "AFTERNOON"
    )
    return daytime.when(hour.isNotNull(), "NIGHT")


def gps_delay(sampled_at: Column, fixed_at: Column) -> Column:
    """Return the age of a GPS fix in seconds, or INVALID_GPS_DELAY if it is out of range in either direction."""
    age = sampled_at - fixed_at
    return when(F.abs(age) > MAX_GPS_DELAY, INVALID_GPS_DELAY).otherwise(age)
