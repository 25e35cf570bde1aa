"""DDL schemas of the input tables and of the intermediate tables passed between jobs."""

_KEY = "id_state bigint, id_file bigint"

_FEATURE_FIELDS = """
    level int, qual double, gps_delay double, speed double, distance double, light double,
    magnet_x double, magnet_y double, magnet_z double, proximity double, accuracy double, activity_confid double,
    lag_ltime double, lag_speed double, lead_ltime double, lead_speed double,
    stype string, type string, source string, batt_charge string,
    activity_state string, lag_activity string, lead_activity string
"""

# Columns required by the jobs; a table may have additional ones.
TELEMETRY = {
    "upload_files": "id_file bigint",
    "states": """
        id bigint, id_file bigint, day int, month int, year int, stime bigint,
        stype string, activity_state string, activity_confid int
    """,
    "state_gps": f"{_KEY}, ltime bigint, source string, speed double, accuracy double, lon double, lat double",
    "state_cell": f"{_KEY}, type string, level int, qual double, slot int",
    "state_wifi": _KEY,
    "state_sens": f"{_KEY}, light double, magnet_x double, magnet_y double, magnet_z double, proximity double",
    "state_batt": f"{_KEY}, batt_charge string",
}

LABELLED_TABLES = ("env_indoor", "env_outdoor", "geo_labeled", "man_labeled")
LABELLED = (
    f"{_KEY}, env_label string, stime string, wifi_connected boolean, {_FEATURE_FIELDS}"
)

FOREST_NODES = "model string, tree int, node bigint, feature string, threshold double, outdoor_permille int"
NETWORK_WEIGHTS = "layer bigint, unit bigint, from_unit bigint, weight double"

MEASUREMENTS = """
    id_file bigint, id_state bigint, day int, month int, year int, stime bigint, stime_sec bigint,
    stype string, activity_state string, activity_confid int,
    ltime bigint, ltime_sec bigint, source string, speed double, accuracy double, lon double, lat double,
    type string, level int, qual double, slot int,
    light double, magnet_x double, magnet_y double, magnet_z double, proximity double,
    batt_charge string, wifi_connected_int int
"""

MEASUREMENT_FEATURES = f"""
    {MEASUREMENTS},
    lag_ltime bigint, lag_speed double, lag_lat double, lag_lon double, lag_activity string,
    lead_ltime bigint, lead_speed double, lead_activity string, distance int, gps_delay bigint,
    local_hour int, weekday int, weekend int, time_day string, level_mw double
"""

TRAINING_SET = f"""
    origin string, id_file bigint, id_state bigint, env_label string, y int, stime_sec bigint, wifi_connected_int int,
    {_FEATURE_FIELDS}
"""

VERDICTS = "id_file bigint, id_state bigint, probability double, prediction int"


def column_names(schema_ddl: str) -> list[str]:
    """Return the column names of one of this module's DDL schemas, in order."""
    return [field.split()[0] for field in schema_ddl.split(",")]
