"""Strict text-to-date coercion and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, then a month and a day of one or two digits.  The
# pattern rules out what a cast alone would let through ('2023', ' 2022-07-04')
# and every placeholder token; the cast then rejects days that do not exist
# ('2023-02-30').  There is no year 0.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def coerce_date(c: Column | str) -> Column:
    """Text 'yyyy-M-d' to a date; NULL when missing, malformed or not a real day."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def month_key(d: Column | str) -> Column:
    """Calendar month of a date as 'yyyy-MM'."""
    return F.date_format(d, "yyyy-MM")


def year_key(d: Column | str) -> Column:
    """Calendar year of a date."""
    return F.year(d)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(86400)).cast("int"))
