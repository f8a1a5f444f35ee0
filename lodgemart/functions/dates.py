"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName, as_column
from lodgemart.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)


def day_of(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def month_of(ts: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_of(ts), "month")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def start_of_next_day(day: date) -> Column:
    """Return midnight at the start of the next day, the exclusive upper bound of ``day``."""
    return start_of_day(day + timedelta(days=1))


def within_days(ts: ColumnOrName, first: date, last: date) -> Column:
    """Check whether a timestamp's date is between ``first`` and ``last``, inclusive."""
    return (as_column(ts) >= start_of_day(first)) & (
        as_column(ts) < start_of_next_day(last)
    )


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_range(first: ColumnOrName, last: date) -> Column:
    """Return an array of months from ``first`` through ``last``. Requires ``first <= last``."""
    offsets = F.sequence(F.lit(0), month_diff(first, F.lit(last)))
    return F.transform(offsets, lambda offset: F.add_months(first, offset))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00."""
    elapsed = as_column(ts) - start_of_day(date(1970, 1, 1))
    return F.call_function("div", elapsed, F.lit(MICROSECOND))


def time_bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return floor_div(epoch_micros(ts), width // MICROSECOND)
