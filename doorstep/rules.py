"""Feature engineering settings."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureRules:
    """Thresholds (in seconds) and conventions for deriving features.

    Attributes:
        max_fix_age: Maximum age of a row's position fix for the row to count as fresh.
        max_lag_gap: Maximum sampling gap to the previous row for its fix to be used in lag features.
        max_lead_gap: Maximum sampling gap to the next row for its fix to be used in lead features.
        activity_gap: An adjacent row's activity is used only if the gap is strictly below this.
        max_stay_gap: Maximum gap between consecutive rows within one indoor or outdoor stay.
        zone: Time zone used to derive hours and weekdays.
        fixed_utc_offset: Reproduces legacy runs: hour and weekday stay in UTC, and this offset in hours
            is applied only to the time of day, regardless of the date.
        copy_magnet_x: Reproduces legacy runs, which reported the x value for all three magnetometer axes.
        nearest_metre: Rounds distances to the nearest metre. The default matches the source training data,
            which converts rounded kilometres to metres and truncates, and so can be one metre too low.
    """

    max_fix_age: int = 180
    max_lag_gap: int = 900
    max_lead_gap: int = 960
    activity_gap: int = 900
    max_stay_gap: int = 900
    zone: str = "Europe/Berlin"
    fixed_utc_offset: int | None = None
    copy_magnet_x: bool = False
    nearest_metre: bool = False


DEFAULT_RULES = FeatureRules()
