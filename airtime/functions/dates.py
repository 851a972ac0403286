"""Raw air-date text -> calendar date, and weekday labels.

Month/day/year dates (``/`` or ``-`` separators) and ``YYYY-M-D`` dates roll
over out-of-range parts the way spreadsheet tools do: ``2/30/2024`` is
1 March and ``13/1/2024`` is 1 January 2025.  A few other spellings must be
real calendar dates.  Two-digit years, words and blanks give NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions.measures import trim_ws

MONTH_DAY_YEAR = r"^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})$"
YEAR_MONTH_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
# Strict spellings tried when neither rolling pattern matches.
STRICT_FORMATS = ["yyyy/M/d", "MMM d, yyyy", "MMMM d, yyyy"]


def _part(t: Column, mdy: Column, ymd: Column, mdy_group: int, ymd_group: int) -> Column:
    text = (F.when(mdy, F.regexp_extract(t, MONTH_DAY_YEAR, mdy_group))
            .when(ymd, F.regexp_extract(t, YEAR_MONTH_DAY, ymd_group)))
    return text.try_cast("int")


def air_date(c: Column) -> Column:
    """Parse one raw air-date text column into a DateType column."""
    t = trim_ws(c)
    mdy = t.rlike(MONTH_DAY_YEAR)
    ymd = t.rlike(YEAR_MONTH_DAY)
    year = _part(t, mdy, ymd, 3, 1)
    month = _part(t, mdy, ymd, 1, 2)
    day = _part(t, mdy, ymd, 2, 3)
    first_of_year = F.when(year >= 1, F.make_date(year, F.lit(1), F.lit(1)))
    rolled = F.date_add(F.add_months(first_of_year, month - 1), day - 1)
    strict = F.coalesce(*[F.try_to_date(t, fmt) for fmt in STRICT_FORMATS])
    return F.when(mdy | ymd, rolled).otherwise(strict)


def day_order(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def day_name(d: Column) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(d, "EEEE")
