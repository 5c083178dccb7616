"""Date and time Column functions. Unparseable input gives NULL, never an error.

Text times are read as UTC wall-clock values regardless of the session time zone, because the
instant is built with ``try_make_timestamp(..., 'UTC')`` from the matched fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations accepted in catalogue dates.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

DAY_MONTH_YEAR = r"^[0-9]{1,2}-(" + "|".join(MONTHS) + r")-[0-9]{4}\z"
DAY_FIRST_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
MONTH_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_day_month_year(col: Column | str) -> Column:
    """``d-MMM-yyyy`` text such as ``5-Feb-1962`` to DATE; impossible dates such as 31-Feb are NULL."""
    c = _c(col)
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d-MMM-yyyy"))


def parse_day_first_time(col: Column | str) -> Column:
    """``d/M/yyyy H:mm`` text, read in UTC, to TIMESTAMP; hour 24 and impossible dates are NULL."""
    c = _c(col)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DAY_FIRST_TIME, i).try_cast("int")

    built = F.try_make_timestamp(part(3), part(2), part(1), part(4), part(5), F.lit(0), F.lit("UTC"))
    return F.when(c.rlike(DAY_FIRST_TIME), built)


def parse_month_first_date(col: Column | str) -> Column:
    """``M/d/yyyy`` text to DATE; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(MONTH_FIRST_DATE), F.try_to_date(c, "M/d/yyyy"))


def from_epoch_seconds(col: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC to a TIMESTAMP instant (NULL stays NULL)."""
    return F.timestamp_seconds(_c(col))


def from_epoch_millis(col: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC to a TIMESTAMP instant (NULL stays NULL)."""
    return F.timestamp_millis(_c(col))


def is_leap_year(year: Column | str) -> Column:
    """Divisible by 4 and not by 100, or divisible by 400."""
    y = _c(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def utc_day(ts: Column | str) -> Column:
    """The calendar day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / 86_400_000_000).cast("int"))


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar parts of a timestamp, read in UTC: year .. second, weekday (Monday 0) and leap flag."""
    t = utc_day(ts)
    seconds = F.pmod(F.floor(F.unix_micros(_c(ts)) / 1_000_000), F.lit(86_400)).cast("int")
    year = F.year(t)
    return {
        "year": year,
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.floor(seconds / 3_600).cast("int"),
        "minute": F.floor(seconds % 3_600 / 60).cast("int"),
        "second": seconds % 60,
        "weekday": F.weekday(t),
        "is_leap_year": is_leap_year(year),
    }


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days from ``start`` to ``end``, rounded down (not calendar-day boundaries)."""
    seconds = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.floor(seconds / F.lit(86_400_000_000)).cast("bigint")
