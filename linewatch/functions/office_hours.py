"""Duration calculations restricted to office hours."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, least, lit, pmod, unix_seconds, when

from linewatch.functions.instants import DAY, HOUR, WEEK

# The Unix epoch falls on a Thursday; this offset aligns weeks to Monday.
_EPOCH_WEEK_OFFSET = 3 * DAY


@dataclass(frozen=True)
class OfficeHours:
    """Office hours from `opens` to `closes` (UTC), on `days` days per week starting Monday."""

    opens: int = 8
    closes: int = 18
    days: int = 5

    def seconds_between(self, start: str, end: str) -> Column:
        """Return the office-hour seconds in an interval of any length, flooring both endpoints."""
        return self._clock(end) - self._clock(start)

    def _clock(self, time_col: str) -> Column:
        """Return cumulative office-hour seconds from the Monday before the epoch to `time_col`."""
        seconds = unix_seconds(time_col) + _EPOCH_WEEK_OFFSET
        daily_seconds = (self.closes - self.opens) * HOUR
        weekday = floor(pmod(seconds, lit(WEEK)) / DAY)
        full_workdays = floor(seconds / WEEK) * self.days + least(
            weekday, lit(self.days)
        )
        since_opening = greatest(pmod(seconds, lit(DAY)) - self.opens * HOUR, lit(0))
        partial_day_seconds = when(
            weekday < self.days, least(since_opening, lit(daily_seconds))
        ).otherwise(0)
        return full_workdays * daily_seconds + partial_day_seconds
