"""Loads of a warehouse over hand-made lines; all values are made up."""

import pytest
from starloom.plans.history import create_views, load_history, roll_back
from starloom.plans.star import load_star, load_star_incremental, open_star
from starloom.sources.extract import align_export
from starloom.sources.warehouse import Warehouse
from starloom.tables import STAR_TABLES

from .lines import frame, line


def rows_of(wh):
    star = open_star(wh)
    return {t.name: sorted(map(str, star[t.name].select(t.columns).collect())) for t in STAR_TABLES}


def test_rollback_restores_all_tables_and_history_lists_loads(spark, scratch):
    wh = Warehouse(spark, scratch)
    load_star(spark, frame(spark, [line(1), line(2, customer_id="C-2")]), scratch)
    first = rows_of(wh)
    updates = frame(spark, [line(1, segment="Enterprise"), line(3, customer_id="C-3", product_id="P-3")])
    load_star_incremental(spark, updates, scratch)
    second = rows_of(wh)
    with pytest.raises(ValueError, match="never committed"):
        roll_back(wh, 7)
    roll_back(wh, 2)
    assert rows_of(wh) == second and len(wh.load_ids()) == 2
    history = {(r.load_no, r.table_name): (r.source, r.table_version, r.rows) for r in load_history(wh).collect()}
    assert len(history) == 12 and history[2, "fact_order_lines"] == ("order_line_updates", 2, 3)
    assert history[1, "dim_customer"] == ("order_lines", 1, 2)
    roll_back(wh, 1)
    assert rows_of(wh) == first
    assert "fact_order_lines" in create_views(wh)
    assert spark.sql("SELECT count(DISTINCT customer_id) FROM fact_order_lines JOIN dim_customer "
                     "USING (customer_key)").first()[0] == 2
    load_star_incremental(spark, updates, scratch)
    assert rows_of(wh) == second


def test_exports_are_matched_by_name_and_take_the_default_country(spark):
    export = frame(spark, [line(1)])
    moved = export.select(*reversed(export.columns)).withColumnRenamed("country", "remark")
    assert align_export(moved).columns == export.columns
    assert align_export(moved).first().country == "United States"
    assert align_export(export).first().country == "Testland"
    with pytest.raises(ValueError, match="region"):
        align_export(export.drop("region"))
