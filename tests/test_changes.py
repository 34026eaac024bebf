from decimal import Decimal

from starloom.plans.changes import fact_changes
from starloom.tables import FACT_ORDER_LINES


def test_inserted_and_changed_lines_are_named_with_their_columns(spark):
    def fact(*rows):
        sound = dict(order_line_key=1, order_id="O1", order_date_key=20231230, ship_date_key=20240102, customer_key=1,
                     product_key=1, geography_key=1, ship_mode_key=1, sales=Decimal("9.5"), quantity=1,
                     discount=Decimal("0.2"), profit=Decimal(-1), days_to_ship=3)
        full = [{**sound, "source_row_id": key, **other} for key, other in rows]
        return spark.createDataFrame([tuple(r[c] for c in FACT_ORDER_LINES.columns) for r in full], FACT_ORDER_LINES.schema)

    before = fact((1, {}), (2, {}), (3, {}), (5, {}))
    after = fact((1, {}), (2, {"sales": Decimal("9.6")}), (3, {"order_date_key": 20240101, "quantity": 2}), (4, {}), (5, {}))
    got = {r["source_row_id"]: (r["change"], sorted(r["changed_columns"]), r["order_year_before"], r["order_year_after"])
           for r in fact_changes(before, after).collect()}
    assert got == {2: ("updated", ["sales"], 2023, 2023), 3: ("updated", ["order_date_key", "quantity"], 2023, 2024),
                   4: ("inserted", [], None, 2023)}
