"""DuckDB reference queries for ``plans.forests``."""

from doorstep.plans.audits_sql import UNPIVOTED_NUMERIC_COLUMNS
from doorstep.plans.common_sql import (
    NUMERIC_COLUMNS,
    cleaned,
    expand_template,
    nan_to_null,
)
from doorstep.plans.encoding_sql import build_dummy_expressions
from doorstep.plans.labelled_sql import LABELLED_FEATURES, LABELLED_ROWS
from doorstep.plans.telemetry_sql import FEATURES_WITH_TRACE_POSITION


def _build_scoring_query(features_query: str, model_filter: str = "true") -> str:
    """Build a query that returns a probability and prediction per feature row and model matching ``model_filter``."""
    feature_exprs = build_dummy_expressions()
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({features_query})),
    inputs AS MATERIALIZED (
        SELECT row_no, unnest({list(feature_exprs)}) AS feature, unnest([{expand_template("(#)::DOUBLE", feature_exprs.values())}]) AS input
        FROM numbered),
    walk AS (
        SELECT row_no, model, tree, node, feature, threshold, outdoor_permille
        FROM numbered, legacy_trees WHERE node = 1 AND {model_filter}
        UNION ALL
        SELECT w.row_no, c.model, c.tree, c.node, c.feature, c.threshold, c.outdoor_permille
        FROM walk w JOIN inputs i ON i.row_no = w.row_no AND i.feature = w.feature
        JOIN legacy_trees c ON c.model = w.model AND c.tree = w.tree
                           AND c.node = 2 * w.node::HUGEINT + (input > {nan_to_null("w.threshold")})::INT),
    votes AS (SELECT row_no, model, arg_max(outdoor_permille, node) AS vote FROM walk GROUP BY row_no, model, tree)
    SELECT *, (probability > 0.5)::INT AS prediction
    FROM numbered
    JOIN (SELECT row_no, model, sum(vote) / (1000 * count(*)) AS probability FROM votes GROUP BY ALL) USING (row_no)"""


def _build_auc_query(source_query: str, group_column: str, score_column: str) -> str:
    """Build a query for ROC AUC per group using the Mann-Whitney U statistic, with average ranks for ties."""
    return f"""
    SELECT {group_column}, count(*) FILTER (y = 0) AS n_indoor, count(*) FILTER (y = 1) AS n_outdoor,
           (sum(mean_rank * y) - n_outdoor * (n_outdoor + 1) / 2) / nullif(n_indoor * n_outdoor, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_column} ORDER BY {score_column})
                    + (count(*) OVER (PARTITION BY {group_column}, {score_column}) - 1) / 2 AS mean_rank FROM ({source_query}))
    GROUP BY {group_column}"""


_SCORED_TELEMETRY = _build_scoring_query(
    FEATURES_WITH_TRACE_POSITION,
    "model = (SELECT max(model) FROM legacy_trees WHERE node = 1)",
)
_SCORED_LABELLED = _build_scoring_query(LABELLED_FEATURES)

PREDICTIONS = (
    f"SELECT id_file, id_state, probability, prediction FROM ({_SCORED_TELEMETRY})"
)

STAYS = f"""
WITH marked AS (
    SELECT *, coalesce(prediction = lag(prediction) OVER trace
                       AND stime_sec - lag(stime_sec) OVER trace BETWEEN 0 AND 900, false) AS continues
    FROM ({_SCORED_TELEMETRY}) WHERE stime_sec IS NOT NULL WINDOW trace AS (PARTITION BY id_file ORDER BY trace_place)),
numbered AS (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY id_file ORDER BY trace_place) AS stay_no
             FROM marked)
SELECT id_file, stay_no, prediction, min(id_state) AS first_state, max(id_state) AS last_state,
       min(stime_sec) AS start_sec, max(stime_sec) AS end_sec, end_sec - start_sec AS duration_sec,
       count(*) AS n_rows, avg(level) AS mean_level
FROM numbered GROUP BY id_file, stay_no, prediction
"""

CLASS_DISTRIBUTION = f"""
SELECT prediction, row_number() OVER (ORDER BY count(*), prediction)::INT AS place, count(*) AS n_rows,
       count(DISTINCT (id_file, id_state)) AS n_measurements, count(*) / sum(count(*)) OVER () AS share
FROM ({PREDICTIONS}) GROUP BY prediction
"""

COVERAGE_GRID = f"""
SELECT floor(lat * 100)::INT AS tile_lat, floor(lon * 100)::INT AS tile_lon, {cleaned("type")} AS type_cat,
       count(*) FILTER (prediction = 0) AS n_indoor, count(*) FILTER (prediction = 1) AS n_outdoor,
       avg(level) FILTER (prediction = 0) AS indoor_level, avg(level) FILTER (prediction = 1) AS outdoor_level
FROM ({_SCORED_TELEMETRY}) GROUP BY ALL
"""

LEVEL_PERCENTILES = f"""
SELECT {cleaned("type")} AS type_cat, prediction, count(*) AS n_rows,
       {expand_template("list(level ORDER BY level)[(# * count(*) + 99) // 100] AS p#", ["10", "50", "90"])}
FROM ({_SCORED_TELEMETRY}) WHERE level IS NOT NULL GROUP BY ALL
"""

LABELLED_SCORES = f"SELECT model, origin, id_file, id_state, y, probability, prediction FROM ({_SCORED_LABELLED})"

_CONFUSION_CELLS = """
    count(*) FILTER (y = 0 AND prediction = 0) AS tn, count(*) FILTER (y = 0 AND prediction = 1) AS fp,
    count(*) FILTER (y = 1 AND prediction = 0) AS fn, count(*) FILTER (y = 1 AND prediction = 1) AS tp"""

CONFUSION_COUNTS = (
    f"SELECT model, {_CONFUSION_CELLS} FROM ({LABELLED_SCORES}) GROUP BY model"
)

_PER_CLASS_METRICS = f"""
SELECT model, line, coalesce(correct / nullif(called, 0), 0) AS precision_score,
       coalesce(correct / nullif(support, 0), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
       support, correct
FROM (SELECT model, unnest(['indoor', 'outdoor']) AS line, unnest([tn, tp]) AS correct,
             unnest([tn + fn, tp + fp]) AS called, unnest([tn + fp, tp + fn]) AS support
      FROM ({CONFUSION_COUNTS}))
"""

_SCORE_COLUMNS = ["precision_score", "recall_score", "f1_score"]

CLASSIFICATION_REPORT = f"""
WITH classes AS ({_PER_CLASS_METRICS})
SELECT * EXCLUDE (correct) FROM classes
UNION ALL SELECT model, 'macro', {expand_template("avg(#)", _SCORE_COLUMNS)}, sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted', {expand_template("sum(# * support) / sum(support)", _SCORE_COLUMNS)}, sum(support)::BIGINT
          FROM classes GROUP BY model
"""

METRICS = f"""
SELECT model, sum(correct) / sum(support) AS acc, sum(f1_score * support) / sum(support) AS f1,
       {expand_template("sum(#_score * support) / sum(support) AS weighted_#", ["precision", "recall"])},
       CASE WHEN min(support) > 0 THEN avg(recall_score) END AS auc_hard
FROM ({_PER_CLASS_METRICS}) GROUP BY model
"""

RANKING = f"""
SELECT metric, model, score,
       row_number() OVER (PARTITION BY metric ORDER BY score DESC NULLS LAST, model)::INT AS place,
       metric = 'auc_hard' AND place = 1 AS published
FROM (SELECT model, unnest(['auc_hard', 'acc', 'f1', 'weighted_precision']) AS metric,
             unnest([auc_hard, acc, f1, weighted_precision]) AS score FROM ({METRICS}))
"""

_SLICE_COLUMNS = ["time_day", "type", "source", "activity_state"]

CONFUSION_BY_SLICE = f"""
SELECT model, dimension, slice, {_CONFUSION_CELLS}, (tn + tp) / count(*) AS acc
FROM (SELECT model, y, prediction, unnest({["origin", *_SLICE_COLUMNS]}) AS dimension,
             unnest([origin, {", ".join(map(cleaned, _SLICE_COLUMNS))}]) AS slice FROM ({_SCORED_LABELLED}))
GROUP BY model, dimension, slice
"""

ROC_POINTS = f"""
WITH steps AS (
    SELECT DISTINCT model, dense_rank() OVER downward AS place, probability AS threshold,
           count(*) FILTER (y = 0) OVER downward AS fp, count(*) FILTER (y = 1) OVER downward AS tp
    FROM ({LABELLED_SCORES}) WINDOW downward AS (PARTITION BY model ORDER BY probability DESC))
SELECT *, {expand_template("# / nullif(max(#) OVER (PARTITION BY model), 0) AS #r", ["fp", "tp"])}
FROM (FROM steps UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0 FROM steps)
"""

ROC_BY_PERCENT = f"""
WITH segments AS (
    SELECT model, fp, tpr, lag(fp) OVER curve AS from_fp, lag(tpr) OVER curve AS from_tpr,
           nullif(max(fp) OVER (PARTITION BY model), 0) AS n_indoor
    FROM ({ROC_POINTS}) WINDOW curve AS (PARTITION BY model ORDER BY place)),
marks AS (SELECT model, unnest(range(101))::INT AS fpr_percent FROM (SELECT DISTINCT model FROM segments))
SELECT m.model, fpr_percent,
       max(CASE WHEN fp = from_fp THEN tpr
                ELSE from_tpr + (tpr - from_tpr) * (fpr_percent * n_indoor / 100 - from_fp) / (fp - from_fp) END) AS tpr
FROM marks m LEFT JOIN segments s ON s.model = m.model AND fpr_percent * n_indoor BETWEEN 100 * from_fp AND 100 * fp
GROUP BY m.model, fpr_percent
"""

ROC_AUC = f"""
WITH scores AS ({LABELLED_SCORES})
SELECT soft.*, hard.auc AS auc_hard
FROM ({_build_auc_query("FROM scores", "model", "probability")}) soft
JOIN ({_build_auc_query("FROM scores", "model", "prediction")}) hard USING (model)
"""

_READINGS = f"FROM (SELECT y, {UNPIVOTED_NUMERIC_COLUMNS} FROM ({LABELLED_ROWS})) WHERE reading IS NOT NULL"

FEATURE_AUC = f"""
SELECT column_name, coalesce(n_indoor, 0) AS n_indoor, coalesce(n_outdoor, 0) AS n_outdoor, auc
FROM unnest({NUMERIC_COLUMNS}) AS names(column_name)
LEFT JOIN ({_build_auc_query(_READINGS, "column_name", "reading")}) USING (column_name)
"""
