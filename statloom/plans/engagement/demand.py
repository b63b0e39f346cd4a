"""Login demand in 15-minute windows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from statloom.operators.events import resample, time_of_day_profile

WINDOW_MINUTES = 15


def login_demand(
    logins: DataFrame, minutes: int = WINDOW_MINUTES
) -> dict[str, DataFrame]:
    """Count logins per window from the first login to the last (`demand`) and by time of day (`time_of_day`)."""
    windows = resample(logins, "time_stamp", minutes, "login_count")
    return {
        "demand": windows,
        "time_of_day": time_of_day_profile(windows, "login_count"),
    }
