"""Calendar helpers. The clock is always an explicit ``as_of`` date.

Year filters are written as half-open ranges on literal dates so that they
reach the Parquet scan as pushed filters; ``year(col) = y`` would not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col_

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def ts_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a timestamp without time zone."""
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def in_year(c: str | Column, year: int, timestamp: bool = False) -> Column:
    """``c`` falls in calendar ``year`` (half-open range, pushdown friendly)."""
    lo, hi = year_bounds(year)
    c = col_(c)
    if timestamp:
        return (c >= ts_literal(lo)) & (c < ts_literal(hi))
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def in_previous_year(c: str | Column, as_of: dt.date, timestamp: bool = False) -> Column:
    return in_year(c, as_date(as_of).year - 1, timestamp)


def in_current_year(c: str | Column, as_of: dt.date, timestamp: bool = False) -> Column:
    return in_year(c, as_date(as_of).year, timestamp)


def add_months_keep_end(d: str | Column, n: str | Column | int) -> Column:
    """Adds months; a month-end date stays a month end (28 Feb + 1 is 31 Mar),
    and a day missing from the target month gives that month's last day."""
    d = col_(d)
    n = F.lit(n) if isinstance(n, int) else col_(n)
    return F.when(d == F.last_day(d), F.last_day(F.add_months(d, n))).otherwise(F.add_months(d, n))


def months_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional months, unrounded (31-day months for the fraction)."""
    return F.months_between(col_(later), col_(earlier), False)


def years_truncated(later: str | Column, earlier: str | Column) -> Column:
    """Whole years between, truncated toward zero, as int."""
    return (months_between(later, earlier) / 12).cast("int")


def years_floored(later: str | Column, earlier: str | Column) -> Column:
    return F.floor(months_between(later, earlier) / 12).cast("int")


def years_rounded(later: str | Column, earlier: str | Column) -> Column:
    """Years rounded half up."""
    return F.round(months_between(later, earlier) / 12, 0).cast("int")


def days_rounded(ts: str | Column, day: str | Column) -> Column:
    """Days from midnight of ``day`` to timestamp ``ts``, rounded half up.

    Computed from the calendar difference plus the time of day, so the result
    does not depend on the session time zone.
    """
    ts = col_(ts)
    whole = F.datediff(F.to_date(ts), col_(day)).cast("bigint")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    # Half a day or more rounds up; for negative differences round half up too.
    return whole + F.when(seconds >= 43200, 1).otherwise(0)


def month_text(c: str | Column, pattern: str) -> Column:
    return F.date_format(col_(c), pattern)
