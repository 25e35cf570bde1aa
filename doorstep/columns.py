"""Data model constants: key columns, category vocabularies and column groups shared across jobs."""

MEASUREMENT_KEY_COLUMNS = ("id_file", "id_state")

INDOOR, OUTDOOR = 0, 1
INDOOR_LABELS = ("METRO", "INDOOR", "i")

UNKNOWN = "UNKNOWN"
MISSING_VALUE_SENTINEL = -1

# Allowed values for each categorical column. Any other value is out of vocabulary.
ACTIVITIES = (
    "IN_VEHICLE",
    "ON_BICYCLE",
    "ON_FOOT",
    "STILL",
    "TILTING",
    "WALKING",
    "UNKNOWN",
)
VOCABULARIES = {
    "stype": (
        "LOCATION",
        "NF_BOOST_TECHNOLOGY",
        "NF_SERVICE",
        "NF_BOOST_COVERAGE",
        "TIMER",
        "WORKER",
        "UNKNOWN",
    ),
    "type": ("GSM", "LTE", "UNKNOWN", "WCDMA"),
    "source": ("FUSED", "GPS", "NET"),
    "batt_charge": ("CHARGING", "FULL", "NOT_CHARGING", "UNCHARGING", "UNKNOWN"),
    "activity_state": ACTIVITIES,
    "lag_activity": ACTIVITIES,
    "lead_activity": ACTIVITIES,
    "time_day": ("MORNING", "AFTERNOON", "NIGHT"),
}
CATEGORICAL_COLUMNS = tuple(VOCABULARIES)

# Categorical columns present in the labelled source tables; time_day is derived.
RAW_CATEGORICAL_COLUMNS = tuple(
    name for name in CATEGORICAL_COLUMNS if name != "time_day"
)

MAGNET_AXES = ("magnet_x", "magnet_y", "magnet_z")

# Numeric columns shared by the labelled data and the telemetry features.
READING_COLUMNS = (
    "level",
    "qual",
    "gps_delay",
    "speed",
    "distance",
    "light",
    *MAGNET_AXES,
    "proximity",
    "accuracy",
    "activity_confid",
    "lag_ltime",
    "lag_speed",
    "lead_ltime",
    "lead_speed",
)

# Inputs whose missing values are imputed with the training median instead of MISSING_VALUE_SENTINEL.
IMPUTED_INPUTS = (
    "level_mw",
    "qual",
    "gps_delay",
    "speed",
    "distance",
    "light",
    *MAGNET_AXES,
    "proximity",
)

# Classifiers use signal power (mW) instead of level (dBm). The feature vector has 26 inputs in alphabetical order.
NUMERIC_INPUTS = tuple(
    sorted({*READING_COLUMNS, "level_mw", "weekend", "wifi_connected_int"} - {"level"})
)
MODEL_INPUTS = tuple(sorted(NUMERIC_INPUTS + CATEGORICAL_COLUMNS))
