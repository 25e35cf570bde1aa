"""DuckDB reference queries for ``plans.audits``."""

from doorstep.plans.common_sql import (
    LABEL_CLASS,
    VOCABULARIES,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    expand_template,
    nan_to_null,
)
from doorstep.plans.encoding_sql import CATEGORY_INDEX, build_category_index_query
from doorstep.plans.labelled_sql import RAW_LABELLED_ROWS
from doorstep.plans.telemetry_sql import MEASUREMENT_FEATURES, MEASUREMENTS, TRACES

LABELS_BY_ORIGIN = f"""
SELECT origin, row_number() OVER (PARTITION BY origin ORDER BY n_rows, env_label NULLS FIRST)::INT AS place,
       env_label, y, n_rows, sum(n_rows) OVER (PARTITION BY origin, y)::BIGINT AS class_rows
FROM (SELECT origin, env_label, {LABEL_CLASS} AS y, count(*) AS n_rows FROM ({RAW_LABELLED_ROWS}) GROUP BY ALL)
"""

LABELS = f"""
SELECT row_number() OVER (ORDER BY n_rows, env_label NULLS FIRST)::INT AS place,
       env_label, y, n_rows, sum(n_rows) OVER (PARTITION BY y)::BIGINT AS class_rows
FROM (SELECT env_label, {LABEL_CLASS} AS y, count(*) AS n_rows FROM ({RAW_LABELLED_ROWS}) GROUP BY ALL)
"""

_LABELLED_COLUMNS = [
    "id_state",
    "id_file",
    "env_label",
    "stime",
    "wifi_connected",
    *NUMERIC_COLUMNS,
    *TEXT_COLUMNS,
]

NULL_COUNTS = f"""
SELECT count(*) AS n_rows, {expand_template("count(*) - count(#) AS #", _LABELLED_COLUMNS)} FROM ({RAW_LABELLED_ROWS})
"""

LABEL_CONFLICTS = f"""
SELECT id_file, id_state, count(*) FILTER ({LABEL_CLASS} = 0) AS n_indoor, count(*) FILTER ({LABEL_CLASS} = 1) AS n_outdoor,
       string_agg(DISTINCT origin, ',' ORDER BY origin) AS origins
FROM ({RAW_LABELLED_ROWS}) GROUP BY id_file, id_state HAVING n_indoor > 0 AND n_outdoor > 0
"""

EXTRACTION_FUNNEL = f"""
WITH sorted_out AS (
    SELECT id_file, CASE
        WHEN id_file NOT IN (SELECT id_file FROM upload_files) THEN 'unknown_file'
        WHEN NOT EXISTS (FROM state_gps g WHERE g.id_file = s.id_file AND g.id_state = s.id) THEN 'no_fix'
        WHEN NOT EXISTS (FROM state_gps g WHERE g.id_file = s.id_file AND g.id_state = s.id
                         AND abs(lat) <= 90 AND abs(lon) <= 180) THEN 'invalid_position'
        ELSE 'kept' END AS outcome
    FROM states s)
SELECT outcome, count(id_file) AS n_states, count(DISTINCT id_file) AS n_files,
       CASE WHEN outcome = 'kept' THEN (SELECT count(*) FROM ({MEASUREMENTS})) ELSE 0 END AS n_extracted
FROM unnest(['unknown_file', 'no_fix', 'invalid_position', 'kept']) AS outcomes(outcome)
LEFT JOIN sorted_out USING (outcome)
GROUP BY outcome
"""

_KEY_AUDIT_TEMPLATE = """(
WITH sensor AS (FROM #),
keys AS (
    SELECT id_file, id_state, count(*) AS n, count(DISTINCT sensor) AS versions
    FROM sensor GROUP BY id_file, id_state),
measured AS (SELECT DISTINCT id_file, id AS id_state FROM states)
SELECT split_part('#', ' ', 1) AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys,
       count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys,
       coalesce(max(n), 0) AS max_rows_per_key,
       (SELECT count(*) FROM keys ANTI JOIN measured USING (id_file, id_state)) AS orphan_keys,
       (SELECT count(*) FROM measured ANTI JOIN keys USING (id_file, id_state)) AS missing_keys
FROM keys)"""

SENSOR_KEY_AUDIT = expand_template(
    _KEY_AUDIT_TEMPLATE,
    [
        "state_gps",
        "state_cell WHERE slot = 0",
        "state_wifi",
        "state_sens",
        "state_batt",
    ],
    " UNION ALL ",
)

_RAW_CATEGORIES = {
    "stype": "states",
    "activity_state": "states",
    "source": "state_gps",
    "type": "state_cell",
    "batt_charge": "state_batt",
}

OUT_OF_VOCABULARY_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS n_rows, count(DISTINCT id_file) AS n_files
        FROM {table} WHERE {name} NOT IN {tuple(VOCABULARIES[name])} GROUP BY {name}"""
    for name, table in _RAW_CATEGORIES.items()
)

GUARD_COVERAGE = f"""
SELECT id_file, count(*) AS n_rows,
       {expand_template("count(*) FILTER (outcome = '#') AS n_#", ["first", "no_time", "backward", "long_gap", "stale", "usable"])}
FROM (SELECT id_file, CASE
          WHEN previous_fresh IS NULL THEN 'first'
          WHEN stime_sec IS NULL OR previous_stime_sec IS NULL THEN 'no_time'
          WHEN stime_sec < previous_stime_sec THEN 'backward'
          WHEN stime_sec > previous_stime_sec + 900 THEN 'long_gap'
          WHEN NOT fresh OR NOT previous_fresh THEN 'stale'
          ELSE 'usable' END AS outcome
      FROM ({TRACES}))
GROUP BY id_file
"""

UNPIVOTED_NUMERIC_COLUMNS = f"unnest({NUMERIC_COLUMNS}) AS column_name, unnest([{expand_template(nan_to_null('#'), NUMERIC_COLUMNS)}]) AS reading"

_CDF_TEMPLATE = """count(reading) FILTER (side = '#') OVER (PARTITION BY column_name ORDER BY reading)
    / nullif(count(reading) FILTER (side = '#') OVER (PARTITION BY column_name), 0) AS #_share"""

NUMERIC_DRIFT = f"""
WITH readings AS (
    SELECT 'train' AS side, {UNPIVOTED_NUMERIC_COLUMNS} FROM ({RAW_LABELLED_ROWS})
    UNION ALL SELECT 'score', {UNPIVOTED_NUMERIC_COLUMNS} FROM ({MEASUREMENT_FEATURES})),
shares AS (
    SELECT *, {expand_template(_CDF_TEMPLATE, ["train", "score"])} FROM readings)
SELECT column_name, {expand_template("count(reading) FILTER (side = '#') AS n_#", ["train", "score"])},
       {expand_template("count(*) FILTER (side = '#' AND reading IS NULL) AS missing_#", ["train", "score"])},
       max(abs(train_share - score_share)) AS ks
FROM unnest({NUMERIC_COLUMNS}) AS names(column_name) LEFT JOIN shares USING (column_name) GROUP BY column_name
"""

INDEX_DRIFT = f"""
SELECT column_name, category, coalesce(t.n_rows, 0) AS n_train, coalesce(s.n_rows, 0) AS n_score,
       t.idx AS idx_train, s.idx AS idx_score, coalesce(t.idx = s.idx, false) AS same_index
FROM ({CATEGORY_INDEX}) t FULL JOIN ({build_category_index_query(MEASUREMENT_FEATURES)}) s USING (column_name, category)
"""
