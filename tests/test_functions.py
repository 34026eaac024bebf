import datetime as dt
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_columns, parse_mdy


def test_dates_parse_padded_and_unpadded(spark):
    df = spark.createDataFrame([("1/8/2016",), ("01/08/2016",), ("2/30/2016",), ("1/8/16",), (" 1/8/2016",)], "t string")
    got = [r[0] for r in df.select(parse_mdy(F.col("t"))).collect()]
    assert got == [dt.date(2016, 1, 8), dt.date(2016, 1, 8), None, None, None]


def test_calendar_fields_are_iso_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),), (dt.date(2014, 12, 29),)], "d date")
    rows = {r.full_date: r for r in df.select(*calendar_columns(F.col("d"))).collect()}
    sun = rows[dt.date(2016, 1, 3)]
    assert (sun.date_key, sun.day_of_week, sun.day_name, sun.week_of_year, sun.year, sun.is_weekend) == \
        (20160103, 7, "Sunday", 53, 2016, True)
    mon = rows[dt.date(2014, 12, 29)]
    assert (mon.day_of_week, mon.day_name, mon.week_of_year, mon.year, mon.month_name, mon.quarter) == \
        (1, "Monday", 1, 2014, "December", 4)
