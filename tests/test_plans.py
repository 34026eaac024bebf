"""Plan checks: no Python in report plans, filters reach the scan, partitions are pruned."""

from starloom import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, small):
    for name in ("sales_by_region", "top_products", "sales_by_segment", "loss_making_subcategories"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_year_filter_prunes_partitions_and_pushes_down(spark, small):
    plan = _plan(jobs.placed_vs_shipped(spark, small))
    assert "PartitionFilters: [isnotnull(order_year" in plan and "PushedFilters" in plan
    assert "order_date_key" in plan and "ReadSchema" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.total_revenue(spark, small))
    assert "ReadSchema: struct<sales:decimal(12,4)>" in plan
