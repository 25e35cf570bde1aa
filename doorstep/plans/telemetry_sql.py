"""DuckDB SQL equivalents of the queries in ``plans.telemetry``."""

from doorstep.plans.common_sql import (
    BERLIN_TIME,
    CALENDAR_COLUMNS,
    LEVEL_MW,
    UTC_TIME,
    expand_template,
    distance_metres,
    round_to_seconds,
    time_of_day,
)

MEASUREMENTS = f"""
SELECT s.id_file, s.id AS id_state, day, month, year, stime, {round_to_seconds("stime")} AS stime_sec,
       stype, activity_state, activity_confid, ltime, {round_to_seconds("ltime")} AS ltime_sec,
       source, speed, accuracy, lon, lat, type, level, qual, slot, light,
       {expand_template("CASE WHEN abs(#) < 100000 THEN # END AS #", ["magnet_x", "magnet_y", "magnet_z"])},
       proximity, batt_charge, (w.id_file IS NOT NULL)::INT AS wifi_connected_int
FROM states s
JOIN state_gps g ON g.id_file = s.id_file AND g.id_state = s.id AND abs(lat) <= 90 AND abs(lon) <= 180
LEFT JOIN state_cell c ON c.id_file = s.id_file AND c.id_state = s.id AND slot = 0
LEFT JOIN state_wifi w ON w.id_file = s.id_file AND w.id_state = s.id
LEFT JOIN state_sens n ON n.id_file = s.id_file AND n.id_state = s.id
LEFT JOIN state_batt b ON b.id_file = s.id_file AND b.id_state = s.id
WHERE s.id_file IN (SELECT id_file FROM upload_files)
"""

_TIE_BREAKERS = (
    "stime ltime accuracy activity_confid activity_state batt_charge day lat level light lon magnet_x magnet_y "
    "magnet_z month proximity qual slot source speed stype type wifi_connected_int year"
).split()
_NEIGHBOUR_COLUMNS = [
    "stime_sec",
    "ltime_sec",
    "speed",
    "lat",
    "lon",
    "activity_state",
    "fresh",
]

TRACES = f"""
SELECT *, {expand_template("lag(#) OVER trace AS previous_#, lead(#) OVER trace AS next_#", _NEIGHBOUR_COLUMNS)},
       row_number() OVER trace AS trace_place
FROM (SELECT *, coalesce(stime_sec - ltime_sec BETWEEN 0 AND 180, false) AS fresh FROM ({MEASUREMENTS}))
WINDOW trace AS (PARTITION BY id_file ORDER BY id_state, {expand_template("# NULLS FIRST", _TIE_BREAKERS)})
"""

NEIGHBOURS = f"""
SELECT *,
       CASE WHEN lag_usable THEN ltime_sec - previous_ltime_sec END AS lag_ltime,
       {expand_template("CASE WHEN lag_usable THEN previous_# END AS lag_#", ["speed", "lat", "lon"])},
       CASE WHEN stime_sec - previous_stime_sec < 900 THEN previous_activity_state END AS lag_activity,
       CASE WHEN lead_usable THEN next_ltime_sec - ltime_sec END AS lead_ltime,
       {expand_template("CASE WHEN lead_usable THEN next_# END AS lead_#", ["speed", "lat", "lon"])},
       CASE WHEN next_stime_sec - stime_sec < 900 THEN next_activity_state END AS lead_activity
FROM (SELECT *,
             fresh AND previous_fresh AND stime_sec - previous_stime_sec BETWEEN 0 AND 900 AS lag_usable,
             fresh AND next_fresh AND next_stime_sec - stime_sec BETWEEN 0 AND 960 AS lead_usable
      FROM ({TRACES}))
"""

FEATURES_WITH_TRACE_POSITION = f"""
SELECT * EXCLUDE ({expand_template("previous_#, next_#", _NEIGHBOUR_COLUMNS)}, fresh, lag_usable, lead_usable, lead_lat, lead_lon),
       {distance_metres("", "lag_")} AS distance,
       CASE WHEN abs(stime_sec - ltime_sec) > 32000 THEN -32000 ELSE stime_sec - ltime_sec END AS gps_delay,
       {CALENDAR_COLUMNS}, {LEVEL_MW}
FROM ({NEIGHBOURS})
"""

MEASUREMENT_FEATURES = (
    f"SELECT * EXCLUDE (trace_place) FROM ({FEATURES_WITH_TRACE_POSITION})"
)

LAG_FEATURES = f"""
SELECT id_file, id_state, stime_sec, ltime_sec, lag_ltime, lag_speed, lag_lat, lag_lon, lag_activity
FROM ({NEIGHBOURS})
"""

LEAD_FEATURES = f"""
SELECT id_file, id_state, stime_sec, ltime_sec, lead_ltime, lead_speed, lead_lat, lead_lon, lead_activity
FROM ({NEIGHBOURS})
"""

DISTANCES = f"SELECT id_file, id_state, lat, lon, lag_lat, lag_lon, distance FROM ({MEASUREMENT_FEATURES})"

GPS_DELAYS = f"""
SELECT s.id_file, id_state, {round_to_seconds("stime")} AS stime_sec, {round_to_seconds("ltime")} AS ltime_sec,
       CASE WHEN stime_sec - ltime_sec NOT BETWEEN -32000 AND 32000 THEN -32000
            ELSE stime_sec - ltime_sec END AS gps_delay
FROM states s JOIN state_gps g ON g.id_file = s.id_file AND g.id_state = s.id
"""

CALENDAR_FEATURES = f"""
SELECT id_file, id_state, stime_sec, date_diff('hour', {UTC_TIME}, {BERLIN_TIME})::INT AS utc_offset, {CALENDAR_COLUMNS}
FROM (SELECT id_file, id AS id_state, {round_to_seconds("stime")} AS stime_sec FROM states)
"""

LEGACY_RULE_FEATURES = f"""
SELECT id_file, id_state, magnet_x, magnet_x AS magnet_y, magnet_x AS magnet_z,
       hour({UTC_TIME})::INT AS utc_hour, dayofweek({UTC_TIME})::INT AS weekday,
       (weekday IN (0, 6))::INT AS weekend, {time_of_day("utc_hour + 2")} AS time_day
FROM ({MEASUREMENTS})
"""

CELL_POWER = f"SELECT id_file, id_state, slot, level, {LEVEL_MW} FROM state_cell"

SAMPLE_SECONDS = f"""
SELECT id_file, id AS id_state, stime, stime // 1000 AS sec_cut, {round_to_seconds("stime")} AS sec_rounded FROM states
"""

_MOVEMENT_ORDER = "stime_sec ltime_sec id_file id_state lat lon lag_lat lag_lon speed lag_speed lead_speed".split()

FIRST_MOVEMENTS = f"""
SELECT row_number() OVER (ORDER BY {expand_template("# NULLS FIRST", _MOVEMENT_ORDER)})::INT AS place,
       id_file, id_state, stime_sec, ltime_sec, speed, lag_speed, lead_speed, lon, lat, lag_lon, lag_lat, distance
FROM ({MEASUREMENT_FEATURES}) WHERE distance > 0 QUALIFY place <= 50
"""

VISITS_TO_ZERO = f"""
SELECT id_file, id_state, CASE WHEN is_there AND was_there THEN 'both' WHEN is_there THEN 'current'
                               ELSE 'previous' END AS matched,
       stime_sec, ltime_sec, lon, lat, lag_lon, lag_lat, distance
FROM (SELECT *, lat = 0 AND lon = 0 AS is_there, lag_lat = 0 AND lag_lon = 0 AS was_there FROM ({MEASUREMENT_FEATURES}))
WHERE is_there OR was_there
"""

MOVEMENT_AND_SIGNAL = f"""
SELECT coalesce(time_day, 'UNKNOWN') AS time_day, wifi_connected_int, count(*) AS n_rows, count(distance) AS n_steps,
       coalesce(sum(distance), 0)::BIGINT AS total_metres, avg(level) AS mean_level, avg(level_mw) AS mean_level_mw
FROM ({MEASUREMENT_FEATURES}) GROUP BY ALL
"""
