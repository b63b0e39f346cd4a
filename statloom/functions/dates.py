"""Calendar arithmetic on dates and TIMESTAMP_NTZ values. Nothing here depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.columns import as_column

SECONDS_PER_DAY = 86_400
_FRIDAY = 4


def parse_day(text: Column | str, separators: str = "-") -> Column:
    """Parse a strict yyyy-MM-dd date with the same allowed separator in both positions; return null if invalid."""
    text = as_column(text)
    escaped_separators = "".join("\\" + separator for separator in separators)
    well_formed = text.rlike(
        rf"\A(?!0000)[0-9]{{4}}([{escaped_separators}])[0-9]{{2}}\1[0-9]{{2}}\z"
    )
    return F.when(
        well_formed,
        F.translate(text, separators, "-" * len(separators)).try_cast("date"),
    )


def from_epoch(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a TIMESTAMP_NTZ in UTC; return null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    timestamp = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + seconds * F.expr(
        "interval '1' second"
    )
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), timestamp)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count 24-hour periods from start to end, rounded down. `datediff` would count date boundaries instead."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(24,6)")
    return F.floor(seconds / SECONDS_PER_DAY).cast("int")


def last_weekday_of_month(date: Column | str) -> Column:
    """Return the last weekday (Monday to Friday) of the date's month."""
    month_end = F.last_day(date)
    return F.date_sub(month_end, F.greatest(F.weekday(month_end) - _FRIDAY, F.lit(0)))


def business_month_end(date: Column | str) -> Column:
    """Return the first business month end on or after the date. Holidays are ignored."""
    date = as_column(date)
    return F.when(
        date <= last_weekday_of_month(date), last_weekday_of_month(date)
    ).otherwise(last_weekday_of_month(F.add_months(date, 1)))


def time_of_day(timestamp: Column | str) -> Column:
    """Format a timestamp as HH:mm."""
    timestamp = as_column(timestamp)
    return F.when(
        timestamp.isNotNull(),
        F.format_string("%02d:%02d", F.hour(timestamp), F.minute(timestamp)),
    )
