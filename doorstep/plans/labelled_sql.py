"""DuckDB reference queries for ``plans.labelled``. Queries that use random sampling have no SQL equivalent."""

from doorstep.plans.common_sql import (
    CALENDAR_COLUMNS,
    LABEL_CLASS,
    LEVEL_MW,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    expand_template,
)

RAW_LABELLED_ROWS = expand_template(
    "SELECT '#' AS origin, * FROM #",
    ["env_indoor", "env_outdoor", "geo_labeled", "man_labeled"],
    " UNION ALL BY NAME ",
)

_TIME_PARTS = r"""regexp_extract(
    stime,
    '^ *(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))? *$',
    ['written', 'sign', 'hours', 'minutes'])"""

LABELLED_ROWS = f"""
SELECT origin, id_file, id_state, env_label, {LABEL_CLASS} AS y,
       epoch(TRY_CAST(t.written AS TIMESTAMP))::BIGINT
           - coalesce(TRY_CAST(t.sign || t.hours AS INT) * 3600 + TRY_CAST(t.sign || t.minutes AS INT) * 60, 0)
           AS stime_sec,
       wifi_connected::INT AS wifi_connected_int, {expand_template("#", NUMERIC_COLUMNS + TEXT_COLUMNS)}
FROM (SELECT *, {_TIME_PARTS} AS t FROM ({RAW_LABELLED_ROWS}))
"""

LABELLED_FEATURES = f"SELECT *, {CALENDAR_COLUMNS}, {LEVEL_MW} FROM ({LABELLED_ROWS})"

REPLICATED_ROWS = f"SELECT *, unnest(range(11))::INT AS copy_no FROM ({LABELLED_ROWS})"

DISTINCT_ROWS = f"""
SELECT DISTINCT {expand_template("#", sorted([*NUMERIC_COLUMNS, *TEXT_COLUMNS, "env_label", "wifi_connected"]))} FROM ({RAW_LABELLED_ROWS})
"""
