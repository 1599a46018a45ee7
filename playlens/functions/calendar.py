"""Month calendar expressions (UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The leaderboard calendar: UTC month starts from 2017-01 to 2019-10 (34 months).
DEFAULT_START = dt.date(2017, 1, 1)
DEFAULT_END = dt.date(2019, 10, 1)


def month_index(month: Column) -> Column:
    """Months since year 0 for a date; consecutive months differ by 1."""
    return F.year(month) * 12 + F.month(month)


def utc_date_of_epoch(seconds: Column) -> Column:
    """The UTC calendar date of an epoch second, independent of the session time zone.

    NULL outside the years 1 to 9999, as for times given in microseconds.
    """
    dated = seconds.between(F.lit(-62_135_596_800), F.lit(253_402_300_799))
    return F.when(dated, F.date_from_unix_date(F.floor(seconds / 86400).try_cast("int")))


def utc_date_of(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return utc_date_of_epoch(F.unix_seconds(ts))


def month_start_of_epoch(seconds: Column) -> Column:
    """The UTC month (first day, a date) that an epoch second falls in."""
    return F.trunc(utc_date_of_epoch(seconds), "month")


def is_calendar_month_start(seconds: Column, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> Column:
    """True when ``seconds`` is exactly the UTC midnight starting a month in [start, end].

    A filter expression rather than a join to a calendar table, so it runs
    inside the scan stage and needs no broadcast.
    """
    month = month_start_of_epoch(seconds)
    exact = F.unix_date(month).cast("bigint") * 86400 == seconds
    return exact & (month >= F.lit(start)) & (month <= F.lit(end))
