"""Shared DuckDB SQL fragments. Constants are deliberately redefined here to check the library's independently."""

NUMERIC_COLUMNS = (
    "level qual gps_delay speed distance light magnet_x magnet_y magnet_z proximity "
    "accuracy activity_confid lag_ltime lag_speed lead_ltime lead_speed"
).split()

_ACTIVITIES = "IN_VEHICLE ON_BICYCLE ON_FOOT STILL TILTING WALKING UNKNOWN".split()
VOCABULARIES = {
    "stype": "LOCATION NF_BOOST_TECHNOLOGY NF_SERVICE NF_BOOST_COVERAGE TIMER WORKER UNKNOWN".split(),
    "type": "GSM LTE UNKNOWN WCDMA".split(),
    "source": "FUSED GPS NET".split(),
    "batt_charge": "CHARGING FULL NOT_CHARGING UNCHARGING UNKNOWN".split(),
    "activity_state": _ACTIVITIES,
    "lag_activity": _ACTIVITIES,
    "lead_activity": _ACTIVITIES,
    "time_day": "MORNING AFTERNOON NIGHT".split(),
}
TEXT_COLUMNS = list(VOCABULARIES)[:-1]


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Render the template once per name, replacing every ``#`` with the name, and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def nan_to_null(expr: str) -> str:
    """Return SQL that casts an expression to a double and maps NaN to NULL."""
    return f"CASE WHEN NOT isnan({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def cleaned(category: str) -> str:
    """Return SQL that maps a category column's out-of-vocabulary values and NULLs to UNKNOWN."""
    return f"CASE WHEN {category} IN {tuple(VOCABULARIES[category])} THEN {category} ELSE 'UNKNOWN' END"


def round_to_seconds(millis: str) -> str:
    """Return SQL that converts milliseconds to seconds, rounding half away from zero."""
    return f"(sign({millis}) * ((abs({millis}::HUGEINT) + 500) // 1000))::BIGINT"


def distance_metres(from_prefix: str, to_prefix: str) -> str:
    """Return SQL for the haversine distance between two positions, given their ``lat``/``lon`` column prefixes."""
    haversine = f"""pow(sin(radians({to_prefix}lat - {from_prefix}lat) / 2), 2)
        + cos(radians({from_prefix}lat)) * cos(radians({to_prefix}lat)) * pow(sin(radians({to_prefix}lon - {from_prefix}lon) / 2), 2)"""
    return f"""CASE WHEN {from_prefix}lat + {to_prefix}lat IS NOT NULL
                    THEN trunc(round(2 * 6371 * asin(sqrt(least({haversine}, 1))), 3) * 1000)::INT END"""


def time_of_day(hour: str) -> str:
    """Return SQL that buckets an hour into MORNING, AFTERNOON or NIGHT."""
    return f"""CASE WHEN {hour} BETWEEN 6 AND 11 THEN 'MORNING' WHEN {hour} BETWEEN 12 AND 17 THEN 'AFTERNOON'
                    WHEN {hour} IS NOT NULL THEN 'NIGHT' END"""


UTC_TIME = """make_timestamp(1000000 * CASE
    WHEN stime_sec >= epoch(DATE '1900-01-01') AND stime_sec < epoch(DATE '3000-01-01') THEN stime_sec END)"""

BERLIN_TIME = f"timezone('Europe/Berlin', timezone('UTC', {UTC_TIME}))"

CALENDAR_COLUMNS = f"""
    hour({BERLIN_TIME})::INT AS local_hour, dayofweek({BERLIN_TIME})::INT AS weekday,
    (dayofweek({BERLIN_TIME}) IN (0, 6))::INT AS weekend, {time_of_day(f"hour({BERLIN_TIME})")} AS time_day"""

LEVEL_MW = "pow(10::DOUBLE, level / 10::DOUBLE) AS level_mw"

LABEL_CLASS = "CASE WHEN env_label IN ('METRO', 'INDOOR', 'i') THEN 0 ELSE 1 END"
