"""Lag and lead features derived from the previous and next row within each file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from doorstep.operators.ordering import NEXT, TRACE_POSITION, PREVIOUS
from doorstep.operators.slices import Traces
from doorstep.rules import DEFAULT_RULES, FeatureRules
from doorstep.sources import layouts

LAG_FEATURES = ("lag_ltime", "lag_speed", "lag_lat", "lag_lon", "lag_activity")
LEAD_FEATURES = ("lead_ltime", "lead_speed", "lead_lat", "lead_lon", "lead_activity")

# Sort by id first because clocks can jump. All other columns break ties, so results never depend on input order.
_PRIMARY_SORT_COLUMNS = ("id_state", "stime", "ltime")
_NON_TIE_BREAK_COLUMNS = {"id_file", *_PRIMARY_SORT_COLUMNS, "stime_sec", "ltime_sec"}
TRACE_ORDER = (
    *_PRIMARY_SORT_COLUMNS,
    *sorted({*layouts.column_names(layouts.MEASUREMENTS)} - _NON_TIE_BREAK_COLUMNS),
)

# FIX returns the neighbour's value if the GPS fix is usable. FIX_CHANGE returns the later value minus the earlier one
# under the same condition. ACTIVITY returns the neighbour's value if the time gap is below the activity threshold.
GUARDS = FIX, FIX_CHANGE, ACTIVITY = "fix", "fix_change", "activity"

_FEATURE_SOURCES = (
    ("ltime_sec", FIX_CHANGE),
    ("speed", FIX),
    ("lat", FIX),
    ("lon", FIX),
    ("activity_state", ACTIVITY),
)
_NEIGHBOUR_COLUMNS = ("stime_sec", *(name for name, _ in _FEATURE_SOURCES))


def _add_adjacent_rows(measurements: DataFrame | Traces) -> DataFrame:
    return Traces.of(measurements).with_adjacent_rows(TRACE_ORDER, _NEIGHBOUR_COLUMNS)


def _current_row_times() -> Column:
    return struct("stime_sec", "ltime_sec")


def _time_gap(earlier: Column, later: Column) -> Column:
    return later["stime_sec"] - earlier["stime_sec"]


def _has_fresh_fix(row: Column, rules: FeatureRules) -> Column:
    return (row["stime_sec"] - row["ltime_sec"]).between(0, rules.max_fix_age)


def _get_neighbour_values(
    direction: str, rules: FeatureRules, column_guards: Sequence[tuple[str, str]]
) -> list[Column]:
    """Return the guarded value from the adjacent row in ``direction`` for each ``(column, guard)`` pair."""
    neighbour = col(direction)
    current = _current_row_times()
    earlier, later = (
        (neighbour, current) if direction == PREVIOUS else (current, neighbour)
    )
    gap = _time_gap(earlier, later)
    max_gap = rules.max_lag_gap if direction == PREVIOUS else rules.max_lead_gap
    has_usable_fix = (
        gap.between(0, max_gap)
        & _has_fresh_fix(earlier, rules)
        & _has_fresh_fix(later, rules)
    )

    def get_guarded_value(name: str, guard: str) -> Column:
        if guard == FIX_CHANGE:
            delta = (
                col(name) - neighbour[name]
                if direction == PREVIOUS
                else neighbour[name] - col(name)
            )
            return when(has_usable_fix, delta)
        return when(
            has_usable_fix if guard == FIX else gap < rules.activity_gap,
            neighbour[name],
        )

    return [get_guarded_value(name, guard) for name, guard in column_guards]


def add_neighbour_features(
    measurements: DataFrame | Traces, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add LAG_FEATURES and LEAD_FEATURES to extracted measurements.

    Only the adjacent row is considered. Its GPS fix is used if both rows have a fresh fix and are close enough in time,
    and its activity if the time gap is small or negative. Otherwise, or if a required time is null, the feature is null.
    """
    feature_exprs = _get_neighbour_values(
        PREVIOUS, rules, _FEATURE_SOURCES
    ) + _get_neighbour_values(NEXT, rules, _FEATURE_SOURCES)
    feature_columns = dict(
        zip(LAG_FEATURES + LEAD_FEATURES, feature_exprs, strict=True)
    )
    return (
        _add_adjacent_rows(measurements)
        .withColumns(feature_columns)
        .drop(PREVIOUS, NEXT)
    )


def add_neighbour_columns(
    measurements_df: DataFrame,
    direction: str,
    source_columns: Mapping[str, str],
    guard: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Add guarded values from the adjacent row in ``direction``. ``source_columns`` maps each new column to its source.

    Also adds TRACE_POSITION if it is missing, so that subsequent calls order duplicate rows consistently.
    """
    traces = Traces.of(measurements_df)
    if TRACE_POSITION in measurements_df.columns:
        sort_columns = ["id_state", TRACE_POSITION]
    else:
        sort_columns = [
            name
            for name in dict.fromkeys([*TRACE_ORDER, *source_columns.values()])
            if name in measurements_df.columns
        ]
        traces = traces.numbered()
    adjacent_df = traces.with_adjacent_rows(
        sort_columns,
        list(dict.fromkeys(["stime_sec", "ltime_sec", *source_columns.values()])),
    )
    feature_exprs = _get_neighbour_values(
        direction, rules, [(source, guard) for source in source_columns.values()]
    )
    return adjacent_df.withColumns(
        dict(zip(source_columns, feature_exprs, strict=True))
    ).drop(PREVIOUS, NEXT)


def compute_guard_coverage(
    measurements: DataFrame | Traces, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per file, the rows that can use the previous GPS fix, and the other rows by the first check they fail."""
    previous = col(PREVIOUS)
    current = _current_row_times()
    gap = _time_gap(previous, current)
    failure_conditions = {
        "n_first": previous.isNull(),
        "n_no_time": gap.isNull(),
        "n_backward": gap < 0,
        "n_long_gap": gap > rules.max_lag_gap,
        "n_stale": ~(
            _has_fresh_fix(previous, rules) & _has_fresh_fix(current, rules)
        ).eqNullSafe(True),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items()),
        lit("n_usable")
    )
    count_exprs = (
        count_if(col("outcome") == name).alias(name)
        for name in (*failure_conditions, "n_usable")
    )
    return (
        _add_adjacent_rows(measurements)
        .select("id_file", outcome.alias("outcome"))
        .groupBy("id_file")
        .agg(count("*").alias("n_rows"), *count_exprs)
    )
