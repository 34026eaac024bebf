"""Date parsing, yyyymmdd keys and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit year; month and day may or may not be zero-padded.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_FORMAT = "M/d/yyyy"


def parse_mdy(text: Column) -> Column:
    """Parse month/day/year text to a date; null when it is not a real date."""
    return F.when(text.rlike(DATE_TEXT_PATTERN),
                  F.try_to_date(text, DATE_FORMAT))


def date_key(d: Column) -> Column:
    """yyyymmdd integer of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_of_key(key: Column) -> Column:
    """Calendar year of a yyyymmdd key, without a calendar lookup."""
    return F.floor(key / 10000).cast("smallint")


def calendar_columns(d: Column) -> list[Column]:
    """All calendar fields of a date, named as in ``dim_date``.

    Weekday and week are ISO (Monday is day 1); the year is the calendar year.
    """
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        (F.weekday(d) + 1).cast("smallint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.dayofyear(d).cast("smallint").alias("day_of_year"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.month(d).cast("smallint").alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]


def days_between(later: Column, earlier: Column) -> Column:
    """Signed whole days from ``earlier`` to ``later`` as smallint."""
    return F.datediff(later, earlier).cast("smallint")


def month_of_key(key: Column) -> Column:
    """Month number of a yyyymmdd key."""
    return (F.floor(key / 100) % 100).cast("smallint")


def quarter_of_key(key: Column) -> Column:
    return (F.floor((month_of_key(key) - 1) / 3) + 1).cast("smallint")


def key_to_date(key: Column) -> Column:
    """The date of a yyyymmdd key."""
    return F.make_date(F.floor(key / 10000).cast("int"), F.floor(key / 100).cast("int") % 100,
                       (key % 100).cast("int"))
