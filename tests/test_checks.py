import datetime as dt

from pyspark.sql import types as T

from starloom import jobs

DAY = dt.date(2024, 1, 5)
SOUND = {
    "dim_date": [(20240105, DAY, 5, "Friday", 5, 5, 1, 1, "January", 1, 2024, False)],
    "dim_customer": [(1, "C1", "Ann", "Consumer"), (2, "C2", "Bo", "Consumer")],
    "dim_product": [(1, "P1", "Pen", "Office", "Pens"), (2, "P1", "Ink", "Office", "Pens")],
    "dim_geography": [(1, "10", "Bern", "BE", "Mid", "CH"), (2, "10", "Thun", "BE", "Mid", "CH")],
    "dim_ship_mode": [(1, "First Class")],
    "fact_order_lines": [(n, n, "O1", 20240105, 20240105, 1, 1, 1, 1, 9.5, 1, 0.2, -1.0, 0) for n in (1, 2, 3)],
    "dim_product_recommendations": [(1, 1, DAY, "a", "use_case", "u"), (2, 1, DAY, "a", "use_case", "v")],
}
WIDE = {T.ShortType: T.LongType, T.DecimalType: T.DoubleType}


def test_the_loaded_star_is_sound(spark, small):
    assert all(r["violations"] == 0 for r in jobs.constraint_violations(spark, small).collect())
