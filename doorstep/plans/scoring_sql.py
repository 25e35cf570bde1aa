"""DuckDB reference queries for ``plans.scoring``. Models trained at run time have no SQL equivalent."""

from doorstep.plans.encoding_sql import build_dummy_expressions
from doorstep.plans.labelled_sql import LABELLED_FEATURES
from doorstep.plans.telemetry_sql import MEASUREMENT_FEATURES, MEASUREMENTS


def _build_layer_cte(layer_number: int, activation_expr: str) -> str:
    return f"""layer_{layer_number} AS (
        SELECT row_no, w.unit, {activation_expr} AS value
        FROM (FROM layer_{layer_number - 1} UNION ALL SELECT row_no, 0, 1 FROM finite) earlier
        JOIN external_net w ON w.layer = {layer_number} AND w.from_unit = earlier.unit GROUP BY row_no, w.unit)"""


def _build_network_scoring_query(features_query: str) -> str:
    """Build a query that adds a three-layer neural network's raw score and prediction to each feature row."""
    feature_exprs = ", ".join(
        f"({expression})::DOUBLE"
        for _, expression in sorted(build_dummy_expressions().items())
    )
    weighted_sum = "sum(earlier.value * weight)"
    return f"""
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, *, [{feature_exprs}] AS inputs FROM ({features_query})),
    finite AS (SELECT row_no, inputs FROM numbered WHERE isfinite(list_min(inputs)) AND isfinite(list_max(inputs))),
    layer_0 AS (SELECT row_no, generate_subscripts(inputs, 1) AS unit, unnest(inputs) AS value FROM finite),
    {_build_layer_cte(1, f"greatest({weighted_sum}, 0)")}, {_build_layer_cte(2, f"greatest({weighted_sum}, 0)")}, {_build_layer_cte(3, weighted_sum)}
    SELECT numbered.*, value AS raw_score, (value > 0)::INT AS prediction
    FROM numbered LEFT JOIN layer_3 USING (row_no)"""


WIFI_RULE_PREDICTIONS = f"SELECT id_file, id_state, 1 - wifi_connected_int AS prediction FROM ({MEASUREMENTS})"

NETWORK_SCORES = f"SELECT id_file, id_state, raw_score, prediction FROM ({_build_network_scoring_query(MEASUREMENT_FEATURES)})"

NETWORK_QUALITY = f"""
SELECT origin, count(*) FILTER (y = 0 AND prediction = 0) AS tn, count(*) FILTER (y = 0 AND prediction = 1) AS fp,
       count(*) FILTER (y = 1 AND prediction = 0) AS fn, count(*) FILTER (y = 1 AND prediction = 1) AS tp,
       coalesce((tn + tp) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy
FROM ({_build_network_scoring_query(LABELLED_FEATURES)}) GROUP BY origin
"""
