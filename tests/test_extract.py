from decimal import Decimal

from starloom.sources.extract import (assess_extract, collapse_copies, duplicate_source_rows, numbered_lines,
                                      read_extract_csv, rejected_values, valid_lines)

from .lines import frame, line


def _rejects(spark, rows):
    return {(r.row_id, r.column_name): (r.reason, r.value)
            for r in rejected_values(assess_extract(frame(spark, rows))).collect()}


def test_reasons_per_value(spark):
    rows = [line(1), line(2, order_date="2/30/2016"), line(3, ship_date=""), line(4, quantity="1.5"),
            line(5, sales="100000000"), line(6, discount="abc"), line(7, customer_name=None),
            line(8, sales=" 5"), line(9, quantity="40000")]
    got = _rejects(spark, rows)
    assert got == {
        (2, "order_date"): ("bad_date", "2/30/2016"), (3, "ship_date"): ("missing", ""),
        (4, "quantity"): ("bad_number", "1.5"), (5, "sales"): ("out_of_range", "100000000"),
        (6, "discount"): ("bad_number", "abc"), (7, "customer_name"): ("missing", None),
        (8, "sales"): ("bad_number", " 5"), (9, "quantity"): ("out_of_range", "40000")}


def test_copies_collapse_and_conflicts_are_rejected(spark):
    rows = [line(1), line(1), line(2, segment="Household"), line(2, segment="Enterprise", ship_date="x")]
    a = assess_extract(frame(spark, rows))
    assert [r.row_id for r in valid_lines(a).collect()] == [1]
    got = {(r.row_id, r.column_name): r.reason for r in rejected_values(a).collect()}
    assert got == {(2, "segment"): "conflict", (2, "ship_date"): "conflict"}
    dups = {r.row_id: (r.copies, r.identical) for r in duplicate_source_rows(a).collect()}
    assert dups == {1: (2, True), 2: (2, False)}


def test_copies_that_differ_in_a_missing_value_are_a_conflict(spark):
    rows = [line(1, segment=None), line(1, segment=None), line(1), line(2, city=None), line(2, city=None), line(3)]
    a = assess_extract(frame(spark, rows))
    got = {(r.row_id, r.column_name): r.reason for r in rejected_values(a).collect()}
    assert got == {(1, "segment"): "conflict", (2, "city"): "missing"}
    dups = {r.row_id: (r.copies, r.identical) for r in duplicate_source_rows(a).collect()}
    assert dups == {1: (3, False), 2: (2, True)}


def test_lines_are_sorted_by_row_id_and_not_grouped_by_their_text(spark):
    plan = collapse_copies(frame(spark, [line(1), line(1), line(2)]))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange ") == 1 and plan.count(" Sort ") == 1


def test_typed_values_round_and_keep_text(spark):
    rows = [line(1, sales="0.00005", profit="-3.04125", discount="0"), line(2, order_date="01/08/2016")]
    got = {r.row_id: r for r in valid_lines(assess_extract(frame(spark, rows))).collect()}
    assert got[1].sales == Decimal("0.0001") and got[1].profit == Decimal("-3.0413")
    assert got[1].postal_code == "05408" and got[1].product_name == 'Café 24" stand, oak'
    assert got[1].order_date == got[2].order_date


def test_csv_reader_latin1_quotes_and_names(spark, scratch):
    # A made-up two-line export with columns in a different order than ours.
    header = ["Product Name", "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
              "Customer Name", "Segment", "Country", "City", "State", "Postal Code", "Region", "Product ID",
              "Category", "Sub-Category", "Sales", "Quantity", "Discount", "Profit"]
    body = ['"Café 24"" stand, oak",1,OR-1,1/8/2016,1/10/2016,Express,C-1,Ann,Household,T,Alpha,S,05408,'
            'North,P-1,Stationery,Pens,10.00,2,0.1,1.5']
    path = f"{scratch}/extract.csv"
    with open(path, "w", encoding="latin-1") as fh:
        fh.write(",".join(header) + "\n" + "\n".join(body) + "\n")
    r = valid_lines(assess_extract(read_extract_csv(spark, path))).first()
    assert r.product_name == 'Café 24" stand, oak' and r.postal_code == "05408" and r.row_id == 1


def test_valid_lines_are_numbered_by_row_id_across_staged_files(spark):
    rows = [line(n * 7 % 1000, quantity="x" if n % 5 == 0 else "2") for n in range(1000)]
    small_ranges = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(small_ranges, "false")
    try:
        assessed = assess_extract(frame(spark, rows).repartition(8))
    finally:
        spark.conf.unset(small_ranges)
    assert assessed.where("_usable").select("_part").distinct().count() > 1
    got = numbered_lines(assessed, "line_key").orderBy("row_id").select("row_id", "line_key").collect()
    assert [r.line_key for r in got] == list(range(1, 801))
    assert valid_lines(assessed).count() == 800


def test_consumers_read_only_their_columns_of_usable_lines(spark):
    plan = valid_lines(assess_extract(frame(spark, [line(1)]))).select("customer_id")._jdf.queryExecution().toString()
    scan = plan[plan.rindex("== Physical Plan =="):]
    assert "ReadSchema: struct<customer_id:string>" in scan and "PartitionFilters: [isnotnull(_usable" in scan


def test_dates_and_numbers_are_parsed_once_when_lines_are_staged(spark):
    lines = valid_lines(assess_extract(frame(spark, [line(1)]))).select("order_date", "sales", "quantity", "discount")
    plan = lines._jdf.queryExecution().toString()
    assert "RLIKE" not in plan and "cast(" not in plan.lower()
    assert [type(v).__name__ for v in lines.first()] == ["date", "Decimal", "int", "Decimal"]
