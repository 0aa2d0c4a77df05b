"""Date and time functions that are independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    dayofweek,
    dayofyear,
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    trunc,
)

# Sentinel end date for open-ended periods.
OPEN_END_DATE = datetime.date(9999, 12, 31)

# Hardcoded so that reports use English names regardless of the system locale.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
WEEKDAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month number for computing differences in months."""
    return F.year(date) * 12 + F.month(date)


def whole_months_between(start: Column, end: Column) -> Column:
    """Return the largest ``n`` such that ``add_months(start, n) <= end``."""
    months = month_index(end) - month_index(start)
    return months - (add_months(start, months) > end).cast("int")


def month_name(month: Column) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return get(lit(MONTH_NAMES), month - 1)


def weekday_name(day_of_week: Column) -> Column:
    """Return the full English name for a ``dayofweek`` value from 1 (Sunday) to 7."""
    return get(lit(WEEKDAY_NAMES), day_of_week - 1)


def sunday_week_of_year(date: Column | str) -> Column:
    """Return the week of the year (0 to 53), where week 1 starts on the first Sunday."""
    return floor((dayofyear(date) + 7 - dayofweek(date)) / 7)


def is_in_year(date: Column, year: int) -> Column:
    """Check whether the date is in ``year``, using a range filter to allow predicate pushdown."""
    return date.between(datetime.date(year, 1, 1), datetime.date(year, 12, 31))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would shift times in a DST gap."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes between two ``timestamp_ntz`` values, truncated toward zero."""
    return (end - start).cast("interval minute").cast("bigint")
