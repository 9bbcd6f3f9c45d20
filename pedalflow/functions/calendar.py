"""Calendar parts with the conventions the reports use.

Two weekday conventions are in use: the date dimension and the summaries count
Sunday = 1 ... Saturday = 7, the exploratory trip views Monday = 1 ... Sunday = 7.
Weeks start on Sunday; the days before a year's first Sunday are week 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.columns import as_col


def year_of(d: Column | str) -> Column:
    return F.year(as_col(d)).cast("long")


def month_of(d: Column | str) -> Column:
    return F.month(as_col(d)).cast("long")


def day_of(d: Column | str) -> Column:
    return F.dayofmonth(as_col(d)).cast("long")


def hour_of(ts: Column | str) -> Column:
    return F.hour(as_col(ts)).cast("long")


def weekday_sunday_first(d: Column | str) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(as_col(d)).cast("long")


def weekday_monday_first(d: Column | str) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(as_col(d)) + 1).cast("long")


def sunday_week(d: Column | str) -> Column:
    """Week of the year, weeks starting on Sunday, range 0-53.

    ``floor((day_of_year + 7 - weekday) / 7)`` with Sunday = 1, which equals
    the ``%U`` week number: 2022-01-01 (a Saturday) is week 0, 2022-01-02 week 1.
    Spark's ``weekofyear`` is the ISO week and would give 52 for 2022-01-01.
    """
    c = as_col(d)
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("long")


def quarter_of(d: Column | str) -> Column:
    return F.quarter(as_col(d)).cast("long")
