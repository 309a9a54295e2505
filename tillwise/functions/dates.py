"""Date helpers for `yyyyMM` month keys and ages in years."""

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365


def month_key(day: Column) -> Column:
    """Format a date as `yyyyMM` using arithmetic, avoiding date formatters and time zones."""
    return F.lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def month_bounds(key: Column) -> tuple[Column, Column]:
    """Return the first and last day for a string or numeric `yyyyMM` key, or nulls if it is invalid."""
    month_start = F.try_to_date(key.cast("string"), "yyyyMM")
    return month_start, F.last_day(month_start)


def month_sequence(start: Column, end: Column) -> Column:
    """Return the first day of each month from `start` to `end` inclusive; empty if `end` is in an earlier month."""
    start_month = F.trunc(start, "month")
    end_month = F.trunc(end, "month")
    months = F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH"))
    return F.when(start_month <= end_month, months).when(
        start_month > end_month, F.array().cast("array<date>")
    )


def month_ordinal(key: Column) -> Column:
    """Convert a `yyyyMM` key to months since year 0, so that consecutive months differ by one."""
    year_month = key.cast("int")
    return F.floor(year_month / 100).cast("int") * 12 + year_month % 100 - 1


def ordinal_to_month_key(ordinal: Column) -> Column:
    """Convert a `month_ordinal` value back to a `yyyyMM` key."""
    return F.lpad(
        (F.floor(ordinal / 12) * 100 + ordinal % 12 + 1).cast("string"), 6, "0"
    )


def age_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the fractional age in years, assuming 365 days per year."""
    return F.datediff(as_of_date, birth_date) / DAYS_PER_YEAR


def in_period_or_missing(day: Column, start: Column, end: Column) -> Column:
    """Return true if `day` is null or falls within the months from `start` to `end` inclusive."""
    return day.isNull() | day.between(F.trunc(start, "month"), F.last_day(end))


def first_day(key: str) -> dt.date:
    """Parse a `yyyyMM` job parameter and return the first day of that month."""
    if not re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", key):
        raise ValueError(f"expected a month as yyyyMM, got {key!r}")
    return dt.date(int(key[:4]), int(key[4:]), 1)


def last_day(key: str) -> dt.date:
    """Parse a `yyyyMM` job parameter and return the last day of that month."""
    month_start = first_day(key)
    return month_start.replace(
        day=calendar.monthrange(month_start.year, month_start.month)[1]
    )


def month_keys(start_key: str, end_key: str) -> list[str]:
    """Return the `yyyyMM` keys from `start_key` to `end_key` inclusive."""
    start, end = (
        day.year * 12 + day.month - 1
        for day in (first_day(start_key), first_day(end_key))
    )
    return [
        f"{ordinal // 12:04d}{ordinal % 12 + 1:02d}"
        for ordinal in range(start, end + 1)
    ]
