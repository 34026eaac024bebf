"""Small hand-made extract lines for tests. All names, places and values are made up."""

from __future__ import annotations

from starloom.tables import EXTRACT_COLUMNS, RAW_EXTRACT_SCHEMA

BASE = dict(order_id="OR-1", order_date="1/8/2016", ship_date="1/10/2016", ship_mode="Express",
            customer_id="C-1", customer_name="Ann Test", segment="Household", country="Testland",
            city="Alpha", state="North State", postal_code="05408", region="North", product_id="P-1",
            category="Stationery", sub_category="Pens", product_name='Café 24" stand, oak',
            sales="10.00", quantity="2", discount="0.1", profit="1.5")


def line(row_id: int, **changes) -> tuple:
    values = {**BASE, **changes}
    return tuple([row_id] + [values[c] for c in EXTRACT_COLUMNS[1:]])


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_EXTRACT_SCHEMA)
