"""DuckDB reference queries for ``plans.storage``."""

from doorstep.plans.common_sql import expand_template

_TABLES = (
    "upload_files states state_gps state_cell state_wifi state_sens state_batt "
    "env_indoor env_outdoor geo_labeled man_labeled"
).split()

_COLUMNS_TEMPLATE = """
SELECT '#' AS table_name, column_name, row_number() OVER ()::INT AS place,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type
FROM (DESCRIBE #)
"""

INPUT_COLUMNS = expand_template(_COLUMNS_TEMPLATE, _TABLES, " UNION ALL ")

COLUMN_CHECKS = f"""
WITH described AS ({INPUT_COLUMNS}),
expected AS (
    SELECT unnest(['env_outdoor', 'geo_labeled', 'man_labeled', 'states']) AS checked, column_name, data_type
    FROM described WHERE table_name = 'env_indoor'),
checks AS (
    SELECT checked AS table_name, e.column_name, e.data_type AS expected_type, a.data_type AS actual_type,
           CASE WHEN actual_type IS NULL THEN 'missing' WHEN actual_type <> expected_type THEN 'retyped'
                ELSE 'ok' END AS status
    FROM expected e LEFT JOIN described a ON a.table_name = checked AND a.column_name = e.column_name)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY table_name) AS table_passes FROM checks
"""

STATES_BY_MONTH = """
SELECT year, month, count(*) AS n_rows, count(DISTINCT id_file) AS n_files,
       min(stime) AS first_stime, max(stime) AS last_stime
FROM states GROUP BY ALL
"""
