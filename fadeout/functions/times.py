"""UTC calendar arithmetic on the ``ts`` column, which holds epoch milliseconds.

These helpers avoid timezone-aware timestamps, so results are independent of the session time zone.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_add, when

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# np.datetime64 is needed to represent the day after 9999-12-31, which is Python's maximum date.
Day = date | np.datetime64

_EPOCH = date(1970, 1, 1)
_EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def day_no(day: Day) -> int:
    """Convert a date to days since the epoch."""
    return int(np.datetime64(day, "D").astype(int))


def midnight_ms(day: Day) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return day_no(day) * DAY_MS


def interval_index(interval_ms: int) -> Column:
    """Return the index of the fixed-length interval containing ``ts``, counted from the epoch."""
    return expr(f"floor(ts / {interval_ms})")


def week_index() -> Column:
    """Return the index of the Monday-to-Sunday week containing ``ts``."""
    return expr(f"floor((ts + {_EPOCH.weekday() * DAY_MS}) / {WEEK_MS})")


def date_from_epoch_days(days: Column) -> Column:
    """Convert days since the epoch to a date."""
    return date_from_unix_date(days.cast("int"))


def week_start_date(week: Column) -> Column:
    """Return the start date of a week indexed by :func:`week_index`."""
    return date_from_epoch_days(week * 7 - _EPOCH.weekday())


def event_date() -> Column:
    """Return the UTC date of ``ts``, or null for invalid timestamps outside the years 1970 to 9999."""
    in_range = expr(f"ts >= 0 AND ts < {midnight_ms(date.max) + DAY_MS}")
    return when(in_range, date_from_epoch_days(interval_index(DAY_MS)))


def epoch_ms_to_timestamp_ntz(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MILLISECOND", epoch_ms, expr(_EPOCH_SQL))


def epoch_millis(col_name: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column in UTC to integer epoch milliseconds."""
    return expr(f"({col_name} - {_EPOCH_SQL}) div INTERVAL '0.001' SECOND")
