import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.plans.lookups import CLUSTERED, INDEXED, clustered_lines, look_up_lines
from starloom.plans.star import load_star, open_star
from starloom.sources.extract import read_extract_table
from starloom.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def warehouse(spark, small, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("lookups")))
    load_star(spark, read_extract_table(spark, f"{small}/order_lines.parquet"), wh)
    clustered_lines(wh, lines_per_file=20)
    return wh


def test_lookups_equal_a_filter_over_the_fact(warehouse):
    fact = open_star(warehouse).fact_order_lines
    some = fact.orderBy(F.desc("source_row_id")).first()
    asked = [(c, some[c]) for c in INDEXED] + [("quantity", some["quantity"]), ("customer_key", str(some["customer_key"]))]
    got = look_up_lines(warehouse, asked + [("order_id", " "), ("customer_key", "x"), ("product_key", None)]).collect()
    assert len(set(got)) == len(got)
    for column in {c for c, _ in asked}:
        expected = {r[0] for r in fact.where(F.col(column) == some[column]).select("source_row_id").collect()}
        assert {r["source_row_id"] for r in got if r["column_name"] == column} == expected
        assert {r["value"] for r in got if r["column_name"] == column} == {str(some[column])}
    assert look_up_lines(warehouse, []).collect() == []


def test_statistics_rule_out_most_files_for_every_key(warehouse):
    footers = [pq.ParquetFile(f).metadata for f in glob.glob(f"{warehouse.root}/{CLUSTERED}/*/a-*/*.parquet")]
    groups = [footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)]
    names = [groups[0].column(n).path_in_schema for n in range(groups[0].num_columns)]
    lines = clustered_lines(warehouse)
    assert len(groups) > 16
    for key in (k for k in INDEXED if k != "order_id"):
        spans = [groups[n].column(names.index(key)).statistics for n in range(len(groups))]
        values = [r[0] for r in lines.select(key).distinct().collect()]
        read = sum(s.min <= v <= s.max for s in spans for v in values) / len(values)
        assert read < 0.5 * len(groups), key
    assert all(g.column(names.index("order_id")).is_stats_set for g in groups)


def test_the_copy_is_written_once_and_an_empty_star_has_no_lines(spark, small, scratch, warehouse):
    loads = warehouse.load_ids()
    clustered_lines(warehouse)
    assert warehouse.load_ids() == loads
    wh = Warehouse(spark, scratch)
    load_star(spark, read_extract_table(spark, f"{small}/order_lines.parquet").limit(0), wh)
    assert look_up_lines(wh).collect() == []
