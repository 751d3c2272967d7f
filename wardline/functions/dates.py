"""Helpers for calendar years, fiscal periods and date formatting."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The latest date that other systems can represent, in days since 1970-01-01.
MAX_EPOCH_DAY = (datetime.date.max - datetime.date(1970, 1, 1)).days


def in_year(day: Column, year: int) -> Column:
    """Check whether a date is in a calendar year, using a range filter to allow predicate pushdown."""
    return day.between(
        F.lit(f"{year:04d}-01-01").cast("date"), F.lit(f"{year:04d}-12-31").cast("date")
    )


def to_epoch_day(day: Column) -> Column:
    """Convert a date to days since 1970-01-01, as a bigint so that adding a days' supply cannot overflow."""
    return F.unix_date(day).cast("bigint")


def from_epoch_day(epoch_day: Column) -> Column:
    """Convert an epoch day to a date, or null if it is after the year 9999."""
    return F.date_from_unix_date(
        F.when(epoch_day <= MAX_EPOCH_DAY, epoch_day).try_cast("int")
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def is_period(text: Column) -> Column:
    """Check whether a string is a calendar quarter in the format ``2020Q3``."""
    return text.rlike(r"\A[0-9]{4}Q[1-4]\z")


def period_start(period: Column) -> Column:
    """Return the first day of a calendar quarter, or null if the period is invalid."""
    year = period.substr(1, 4).try_cast("int")
    quarter = period.substr(6, 1).try_cast("int")
    return F.when(is_period(period), F.make_date(year, quarter * 3 - 2, F.lit(1)))


def fiscal_year(day: Column) -> Column:
    """Return a date's fiscal year (October to September), identified by the calendar year in which it ends."""
    return F.year(F.add_months(day, 3))


def fiscal_quarter(day: Column) -> Column:
    """Return a date's fiscal quarter, where Q1 is October to December."""
    return F.quarter(F.add_months(day, 3))


def get_fiscal_year_periods(year: int) -> list[str]:
    """Return the four calendar quarters of a fiscal year, e.g. 2019Q4 to 2020Q3 for 2020."""
    return [f"{year - 1}Q4", f"{year}Q1", f"{year}Q2", f"{year}Q3"]
