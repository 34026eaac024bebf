"""Builds, expired loads, the sales summary and SQL questions over hand-made lines; all values are made up."""

import json

import pytest

from starloom import jobs
from starloom.plans.build import ConstraintError, build_warehouse, check_constraints
from starloom.plans.history import expire_loads, load_history
from starloom.plans.questions import answer_questions, default_questions
from starloom.plans.reports import sales_by_region, top_products
from starloom.plans.star import load_star, load_star_incremental, open_star
from starloom.sources.warehouse import Warehouse
from starloom.tables import ALL_TABLES

from .lines import frame, line

ORDERS = [line(1), line(2, customer_id="C-2", order_date="2/8/2016"), line(3, sales="bad"),
          line(4, customer_id="C-3", order_date="3/8/2016", region="South", city="Beta")]
UPDATES = [line(2, customer_id="C-2", segment="Enterprise", order_date="4/8/2016"), line(5, quantity="x"), line(6, quantity="y"),
           line(7, product_id="P-7", category="Tables")]


def note(key, text):
    return {"product_key": key, "recommendations": [
        {"recommendation_type": "use_case", "recommendation_text": text, "source_url": "https://notes.example/1"}]}


def contents(wh):
    return {t.name: sorted(map(str, wh.table(t.name).select(t.columns).collect())) for t in ALL_TABLES}


def test_constraints_name_the_broken_rule(spark, scratch):
    wh = Warehouse(spark, scratch)
    load_star(spark, frame(spark, ORDERS), wh)
    star = open_star(wh)
    twice = star.dim_customer.union(star.dim_customer.limit(1)).where("customer_id != 'C-3'")
    wh.write(twice, "dim_customer", "L000002")
    wh.commit("L000002", wh.manifest() | {"dim_customer": "L000002"})
    with pytest.raises(ConstraintError, match=r"(?s)dim_customer, unique_key: 2.*fact_order_lines, foreign_key: 1"):
        check_constraints(wh)


def test_questions_are_answered_cell_by_cell(spark, scratch):
    wh = Warehouse(spark, scratch)
    load_star(spark, frame(spark, ORDERS), wh)
    cells = answer_questions(wh, default_questions() | {
        "own": "SELECT customer_id, customer_id = 'C-2' AS second, NULL AS none FROM dim_customer ORDER BY customer_id DESC",
        "none": "SELECT 1 AS one WHERE false"}).collect()
    found = {(c.question, c.row_no, c.column_name): c.text_value if c.number_value is None else c.number_value for c in cells}
    assert [found["own", n, "customer_id"] for n in (1, 2, 3)] == ["C-3", "C-2", "C-1"]
    assert found["own", 2, "second"] == "true" and found["own", 1, "none"] is None
    assert not any(c.question == "none" for c in cells) and {f"Q{n}" for n in range(1, 9)} - {"Q7"} <= {c.question for c in cells}
    for question, report in (("Q3", sales_by_region), ("Q5", top_products)):
        for n, row in enumerate(report(open_star(wh)).collect(), 1):
            for name, value in row.asDict().items():
                assert found[question, n, name] == value or float(found[question, n, name]) == value
