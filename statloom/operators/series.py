"""Window expressions over a time series with at most one row per key and day or month.

The date range bounds the size of each series, so a plain window is safe for any number of keys, and all expressions
over one series share a single shuffle and sort. For groups of unbounded size, use `statloom.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from statloom.functions.columns import as_column


class Series:
    """Builds window expressions partitioned by key and ordered by time."""

    def __init__(self, keys: Sequence[str], time_col: str):
        self._ordered = Window.partitionBy(*keys).orderBy(time_col)
        self._so_far = self._ordered.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self._earlier = self._ordered.rowsBetween(Window.unboundedPreceding, -1)
        self._whole = self._ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def position(self) -> Column:
        """Return the 1-based row number within the series."""
        return F.row_number().over(self._ordered)

    def overall(self, aggregate: Column) -> Column:
        """Evaluate an aggregate over the entire series."""
        return aggregate.over(self._whole)

    def first(self, value: Column | str) -> Column:
        return self.overall(F.first(value))

    def last(self, value: Column | str) -> Column:
        return self.overall(F.last(value))

    def previous(self, value: Column | str, periods: int = 1) -> Column:
        return F.lag(value, periods).over(self._ordered)

    def previous_known(self, value: Column | str) -> Column:
        """Return the latest non-null value before the current row."""
        return F.last(value, ignorenulls=True).over(self._earlier)

    def filled(self, value: Column | str) -> Column:
        """Forward-fill nulls with the latest non-null value."""
        return F.last(value, ignorenulls=True).over(self._so_far)

    def diff(self, value: Column | str) -> Column:
        return as_column(value) - self.previous(value)

    def pct_change(self, value: Column | str) -> Column:
        """Return the relative change from the previous non-null value. A null means no change; a zero base gives null."""
        base = self.previous_known(value)
        return F.try_divide(F.coalesce(value, base) - base, base)

    def running_sum(self, value: Column | str) -> Column:
        """Return the cumulative sum, or null where the current value is null."""
        return F.when(as_column(value).isNotNull(), F.sum(value).over(self._so_far))

    def recent(self, value: Column | str, window_size: int) -> Column:
        """Collect the non-null values of the last `window_size` rows, including the current one, oldest first."""
        return F.collect_list(value).over(
            self._ordered.rowsBetween(1 - window_size, Window.currentRow)
        )

    def rolling_sum(
        self, value: Column | str, window_size: int, min_rows: int | None = None
    ) -> Column:
        """Sum the last `window_size` rows, or return null if fewer than `min_rows` (default: all) are non-null."""
        frame = self._ordered.rowsBetween(1 - window_size, Window.currentRow)
        return F.when(
            F.count(value).over(frame) >= (min_rows or window_size),
            F.sum(value).over(frame),
        )
