import pytest
from pyspark.sql import functions as F

from starloom.plans.star import LookupMissError, load_star, load_star_incremental, open_star, resolve_keys
from starloom.sources.warehouse import Warehouse
from starloom.tables import STAR_TABLES

from .lines import frame, line


def _first_load(spark, root):
    rows = [
        line(1, customer_id="C-1", segment="Household"),
        line(2, customer_id="C-1", segment="Enterprise", order_id="OR-2"),     # later line, other segment
        line(3, product_id="P-1", product_name="Other name", city="Beta"),      # same id, second name; code, second city
        line(4, product_id="P-1", order_id="OR-1", ship_date="1/5/2016"),      # same order and product again; shipped early
        line(5, order_date="12/30/2016", ship_date="1/3/2017", ship_mode="express"),
    ]
    load_star(spark, frame(spark, rows), root)
    return open_star(Warehouse(spark, root))


def test_full_load_rules(spark, scratch):
    s = _first_load(spark, scratch)
    cust = {r.customer_id: (r.customer_key, r.segment) for r in s.dim_customer.collect()}
    assert cust == {"C-1": (1, "Household")}
    assert s.dim_product.count() == 2 and s.dim_geography.count() == 2
    assert [r.ship_mode for r in s.dim_ship_mode.orderBy("ship_mode_key").collect()] == ["Express", "express"]
    fact = {r.source_row_id: r for r in s.fact_order_lines.collect()}
    assert len(fact) == 5 and fact[4].days_to_ship == -3 and fact[5].days_to_ship == 4
    assert sorted(r.order_line_key for r in fact.values()) == [1, 2, 3, 4, 5]
    dates = {r.date_key for r in s.dim_date.collect()}
    assert {20161230, 20170103, 20160105} <= dates


def test_incremental_keeps_keys_and_updates(spark, scratch):
    before = _first_load(spark, scratch)
    updates = [line(2, customer_id="C-1", segment="Small Business", order_id="OR-2", order_date="1/8/2015",
                    ship_date="1/10/2015"),
               line(9, customer_id="C-9", customer_name="New Person"),
               line(10, sales="bad")]
    report = {(r.table_name, r.outcome): r.rows for r in
              load_star_incremental(spark, frame(spark, updates), scratch).collect()}
    after = open_star(Warehouse(spark, scratch))
    cust = {r.customer_id: (r.customer_key, r.segment) for r in after.dim_customer.collect()}
    assert cust == {"C-1": (1, "Small Business"), "C-9": (2, "Household")}
    fact = {r.source_row_id: r for r in after.fact_order_lines.collect()}
    old = {r.source_row_id: r for r in before.fact_order_lines.collect()}
    assert set(fact) == {1, 2, 3, 4, 5, 9}
    assert fact[2].order_line_key == old[2].order_line_key and fact[2].order_date_key == 20150108
    assert fact[9].order_line_key == 6
    assert after.fact_order_lines.where("source_row_id = 2").count() == 1
    assert report[("fact_order_lines", "inserted")] == 1 and report[("fact_order_lines", "updated")] == 1
    assert report[("fact_order_lines", "untouched")] == 4
    assert report[("order_line_updates", "rejected")] == 1
    # Loading the same extract again changes nothing.
    again = {(r.table_name, r.outcome): r.rows for r in
             load_star_incremental(spark, frame(spark, updates), scratch).collect()}
    assert again[("fact_order_lines", "updated")] == 0 and again[("dim_customer", "updated")] == 0
    repeat = open_star(Warehouse(spark, scratch))
    for t in STAR_TABLES:
        cols = t.columns
        assert repeat[t.name].select(cols).exceptAll(after[t.name].select(cols)).count() == 0


def test_resume_redoes_only_unfinished_tables(spark, scratch):
    rows = [line(i, customer_id=f"C-{i % 3}", product_id=f"P-{i % 4}") for i in range(1, 40)]
    raw = frame(spark, rows)
    whole = f"{scratch}/whole"
    load_star(spark, raw, whole, fingerprint="same")
    part = f"{scratch}/part"
    load_star(spark, raw, part, load_id="L000001", fingerprint="same", tables=("dim_date", "dim_customer"))
    wh = Warehouse(spark, part)
    assert wh.current_load() is None  # nothing committed yet
    load_star(spark, raw, part, load_id="L000001", fingerprint="same")
    a, b = open_star(Warehouse(spark, whole)), open_star(wh)
    for t in STAR_TABLES:
        assert a[t.name].select(t.columns).exceptAll(b[t.name].select(t.columns)).count() == 0


def test_lookup_miss_is_reported(spark, scratch):
    s = _first_load(spark, scratch)
    facts = spark.createDataFrame([("C-404", "P-1", "x", "05408", "Alpha", "Express")],
                                  "customer_id string, product_id string, product_name string, postal_code string,"
                                  " city string, ship_mode string")
    joined = resolve_keys(facts, {t.name: s[t.name] for t in STAR_TABLES})
    from starloom.plans.star import _check_lookups
    with pytest.raises(LookupMissError, match="customer_key: 1 lines"):
        _check_lookups(joined)


def test_failed_load_leaves_previous_star_current(spark, scratch, monkeypatch):
    import starloom.plans.star as star_module

    before = _first_load(spark, scratch)
    wh = Warehouse(spark, scratch)
    assert wh.current_load() == "L000001"

    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure while writing the fact")

    monkeypatch.setattr(star_module, "replace_fact_lines", broken)
    with pytest.raises(RuntimeError, match="made-up failure"):
        load_star_incremental(spark, frame(spark, [line(9, customer_id="C-9")]), scratch)
    assert wh.current_load() == "L000001"
    after = open_star(wh)
    for t in STAR_TABLES:
        assert after[t.name].select(t.columns).exceptAll(before[t.name].select(t.columns)).count() == 0


def test_update_leaves_files_of_other_years_alone(spark, scratch):
    load_star(spark, frame(spark, [
        line(1, order_date="1/8/2014", ship_date="1/9/2014"), line(2, order_date="1/8/2015", ship_date="1/9/2015"),
        line(3, order_date="1/8/2016", ship_date="1/9/2016"), line(4, order_date="1/8/2017", ship_date="1/9/2017")]),
        scratch)
    wh = Warehouse(spark, scratch)
    files = lambda load: {f for f in open_star(wh, load).fact_order_lines.inputFiles()}
    year = lambda names, y: {f for f in names if f"order_year={y}" in f}
    # Line 3 moves from 2016 to 2015, line 1 is sent again as it was.
    load_star_incremental(spark, frame(spark, [
        line(1, order_date="1/8/2014", ship_date="1/9/2014"), line(3, order_date="1/8/2015", ship_date="1/9/2015")]),
        scratch)
    before, after = files("L000001"), files("L000002")
    assert year(before, 2014) == year(after, 2014) and year(before, 2017) == year(after, 2017)
    assert not year(after, 2016) and not year(before, 2015) & year(after, 2015)
    rows = open_star(wh).fact_order_lines.select("source_row_id", "order_line_key", "order_year").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 2014), (2, 2, 2015), (3, 3, 2015), (4, 4, 2017)]
    # A third load finds files of two earlier ones and changes nothing.
    load_star_incremental(spark, frame(spark, [line(4, order_date="1/8/2017", ship_date="1/9/2017")]), scratch)
    assert files("L000003") == after


def test_star_of_an_extract_without_valid_lines_is_empty(spark, scratch):
    counts = load_star(spark, frame(spark, [line(1, sales="bad")]), scratch)
    assert {r.table_name: r.rows for r in counts.collect()} == {t.name: 0 for t in STAR_TABLES}


def test_replaced_input_is_loaded_anew_in_the_same_session(spark, scratch):
    from starloom import jobs

    path = f"{scratch}/order_lines.parquet"
    frame(spark, [line(1)]).write.parquet(path)
    assert jobs.order_count(spark, scratch).first()[0] == 1
    frame(spark, [line(1), line(2, order_id="OR-2")]).write.mode("overwrite").parquet(path)
    assert jobs.order_count(spark, scratch).first()[0] == 2


def test_customers_are_looked_up_without_shuffling_names(spark):
    names = ["customer_id", "product_id", "product_name", "postal_code", "city", "ship_mode"]
    facts = spark.createDataFrame([(1, *names)], ["source_row_id", *names])
    plan = resolve_keys(facts, {t.name: t.empty(spark) for t in STAR_TABLES}).select(
        "source_row_id", "customer_key", "product_key", "geography_key", "ship_mode_key")
    lines = plan._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [line for line in lines if "Join" in line]
    assert "customer_id" in joins[0] and "ship_mode" in joins[-1]
