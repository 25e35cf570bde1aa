"""DuckDB reference queries for ``plans.encoding``. Approximate results have no SQL equivalent."""

from doorstep.plans.common_sql import (
    CALENDAR_COLUMNS,
    VOCABULARIES,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    cleaned,
    expand_template,
    nan_to_null,
    distance_metres,
)
from doorstep.plans.labelled_sql import RAW_LABELLED_ROWS, LABELLED_FEATURES
from doorstep.plans.telemetry_sql import MEASUREMENT_FEATURES, NEIGHBOURS

_IMPUTED_COLUMNS = "level_mw qual gps_delay speed distance light magnet_x magnet_y magnet_z proximity".split()
_NUMERIC_INPUTS = sorted(
    [*NUMERIC_COLUMNS[1:], "level_mw", "weekend", "wifi_connected_int"]
)
_INPUTS = sorted([*_NUMERIC_INPUTS, *VOCABULARIES])

_MEDIAN = f"(SELECT quantile_disc({nan_to_null('#')}, 0.5) FROM labelled)"


def build_category_index_query(source_query: str) -> str:
    """Build a query that counts the cleaned categories in ``source_query`` and indexes them by descending frequency."""
    categories_query = " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {cleaned(name)} AS category FROM counted"
        for name in VOCABULARIES
    )
    return f"""
    WITH counted AS ({source_query})
    SELECT column_name, category, count(*) AS n_rows,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT - 1 AS idx
    FROM ({categories_query}) GROUP BY column_name, category"""


def build_dummy_expressions() -> dict[str, str]:
    """Return the SQL expression for each of the 63 numeric and one-hot features, keyed by name."""
    dummy_conditions = {
        f"{name}_{value.lower()}": f"{name} = '{value}'"
        for name in VOCABULARIES
        for value in VOCABULARIES[name]
    }
    dummy_conditions |= {
        "wifi_connected_f": "wifi_connected_int = 0",
        "wifi_connected_t": "wifi_connected_int = 1",
    }
    dummy_conditions |= {"weekend_0": "weekend = 0", "weekend_1": "weekend = 1"}
    numeric_exprs = {
        name: f"coalesce({nan_to_null(name)}, -1)" for name in NUMERIC_COLUMNS
    }
    return numeric_exprs | {
        name: f"coalesce({condition}, false)::INT"
        for name, condition in dummy_conditions.items()
    }


CLEAN_CATEGORIES = f"""
SELECT origin, id_file, id_state, {", ".join(f"{cleaned(name)} AS {name}_cat" for name in VOCABULARIES)}
FROM ({LABELLED_FEATURES})
"""

FILLED_ROWS = f"""
SELECT origin, id_file, id_state, env_label, wifi_connected, coalesce(level, -1) AS level,
       {expand_template(f"coalesce({nan_to_null('#')}, -1) AS #", NUMERIC_COLUMNS[1:])}, {expand_template("coalesce(#, 'UNKNOWN') AS #", TEXT_COLUMNS)}
FROM ({RAW_LABELLED_ROWS})
"""

IMPUTED_ROWS = f"""
WITH labelled AS ({LABELLED_FEATURES})
SELECT origin, id_file, id_state, {expand_template(f"coalesce({nan_to_null('#')}, {_MEDIAN}) AS #", _IMPUTED_COLUMNS)} FROM labelled
"""

CATEGORY_INDEX = build_category_index_query(LABELLED_FEATURES)

_INDEXES = ", ".join(
    f"""coalesce((SELECT idx FROM numbered WHERE column_name = '{name}' AND category = {cleaned(name)}),
                 (SELECT max(idx) FROM numbered WHERE column_name = '{name}'), 0) AS {name}_index"""
    for name in VOCABULARIES
)

_TRAINING_NUMERIC_EXPRS = ", ".join(
    expand_template(
        f"coalesce({nan_to_null('#')}, {_MEDIAN if name in _IMPUTED_COLUMNS else 'NULL'}, -1) AS #",
        [name],
    )
    for name in _NUMERIC_INPUTS
)

TRAINING_INPUTS = f"""
WITH labelled AS ({LABELLED_FEATURES}), numbered AS ({CATEGORY_INDEX})
SELECT origin, id_file, id_state, y, {_TRAINING_NUMERIC_EXPRS}, {_INDEXES} FROM labelled
"""

SCORING_INPUTS = f"""
WITH numbered AS ({CATEGORY_INDEX})
SELECT id_file, id_state, {expand_template(f"coalesce({nan_to_null('#')}, -1) AS #", _NUMERIC_INPUTS)}, {_INDEXES}
FROM ({MEASUREMENT_FEATURES})
"""

NONZERO_FEATURES = f"""
WITH slots AS (
    SELECT *, row_number() OVER (ORDER BY list_position({_INPUTS}, input), idx)::INT - 1 AS slot_no,
           count(*) OVER ()::INT AS n_slots
    FROM (SELECT input, NULL AS idx, input AS slot_name FROM unnest({_NUMERIC_INPUTS}) AS numbers(input)
          UNION ALL
          SELECT column_name, idx, column_name || '=' || category FROM ({CATEGORY_INDEX})
          QUALIFY idx < max(idx) OVER (PARTITION BY column_name))),
cells AS (
    SELECT origin, id_file, id_state, unnest({[*_NUMERIC_INPUTS, *VOCABULARIES]}) AS input,
           unnest([{expand_template("#", _NUMERIC_INPUTS)}, {expand_template("#_index::DOUBLE", VOCABULARIES)}]) AS content
    FROM ({TRAINING_INPUTS}))
SELECT origin, id_file, id_state, slot_no, slot_name,
       CASE WHEN idx IS NULL THEN content ELSE (content = idx)::DOUBLE END AS slot_value, n_slots
FROM cells JOIN slots USING (input) WHERE slot_value <> 0
"""

FIXED_DUMMIES = f"""
SELECT id_file, id_state, {", ".join(f"{expression} AS {name}" for name, expression in build_dummy_expressions().items())}
FROM ({MEASUREMENT_FEATURES})
"""

PIPELINE_FEATURES = f"""
SELECT id_file, id_state,
       {expand_template(f"coalesce({nan_to_null('#')}, -9) AS #", "lag_speed lead_speed distance gps_delay weekend level_mw".split())},
       {", ".join(f"{cleaned(name)} AS {name}_cat" for name in ("type", "lag_activity", "time_day"))}
FROM ({MEASUREMENT_FEATURES})
"""

UPLOAD_FEATURES = f"""
WITH uploads AS (
    SELECT id_file, stime_sec AS uploaded_sec, {CALENDAR_COLUMNS}
    FROM (SELECT id_file, floor(epoch_us(uploaded_at) / 1e6)::BIGINT AS stime_sec FROM upload_files))
SELECT id_file, id_state, uploaded_sec, lag_lat, lag_lon, lead_lat, lead_lon,
       {distance_metres("", "lead_")} AS lead_distance, coalesce({distance_metres("lag_", "lead_")}, -1) AS span_distance,
       CASE WHEN abs(uploaded_sec - stime_sec) > 32000 THEN -32000 ELSE uploaded_sec - stime_sec END AS upload_delay,
       weekend AS upload_weekend, time_day AS upload_time_day,
       coalesce(pow(10::DOUBLE, {nan_to_null("qual")} / 10), -1) AS qual_ratio,
       CASE WHEN type IN ('LTE', 'NR') THEN type ELSE 'UNKNOWN' END AS type_cat
FROM ({NEIGHBOURS}) JOIN uploads USING (id_file)
"""
